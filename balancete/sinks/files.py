"""File sinks: ';'-separated UTF-8 CSV, as plain files or as one CSV inside a ZIP archive.

Spark has no ZIP codec. Every task deflates its own rows and ends on a whole byte, so the parts of all tasks,
one after the other, are the compressed member of one archive. Only these finished bytes pass through
the one task that writes the archive, a piece at a time. The archive's checksum follows from those of the parts.
As no part needs another to be unpacked, tasks can also read the archive back in parallel.
"""

from __future__ import annotations

import codecs
import csv
import struct
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

from balancete.storage import filesystem_of
from balancete.workspace import new_folder, qualified_path

CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
PIECE_BYTES = 1 << 20
ROWS_PER_BATCH = 10_000

#: An empty last block, which ends deflated data.
END = b"\x03\x00"
#: CRC-32's polynomial without its highest term; the lowest bit stands for x**31.
CRC_POLYNOMIAL = 0xEDB88320


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as ';'-separated UTF-8 CSV files with a header, texts untrimmed."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv_texts(spark: SparkSession, path: str) -> DataFrame:
    """All columns of files written by :func:`write_csv`, as text; fields may hold line breaks."""
    return spark.read.options(**CSV_OPTIONS, multiLine="true").csv(path)


def as_text(df: DataFrame, money_decimals: int = 2) -> DataFrame:
    """Every column as text: decimals and doubles with fixed decimals, dates ISO, ids unchanged."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, DecimalType | DoubleType):
            c = F.round(c.cast(f"decimal(38,{money_decimals + 4})"), money_decimals).cast(f"decimal(38,{money_decimals})")
        cols.append(c.cast("string").alias(field.name))
    return df.select(*cols)


def _times(one: int, other: int) -> int:
    """Product of two polynomials over single bits, modulo that of CRC-32."""
    product = 0
    for place in range(31, -1, -1):
        if one >> place & 1:
            product ^= other
        other = other >> 1 ^ (CRC_POLYNOMIAL if other & 1 else 0)
    return product


def joined_crc(first: int, second: int, length: int) -> int:
    """CRC-32 of two pieces of data one after the other; ``length`` is the second one's in bytes."""
    shift, power = 1 << 31, 1 << 23  # 1 and x**8
    while length:
        if length & 1:
            shift = _times(shift, power)
        power, length = _times(power, power), length >> 1
    return _times(shift, first) ^ second


@dataclass(frozen=True)
class Part:
    """A piece of the archive that unpacks on its own: its place there, checksum and size before and after."""

    offset: int
    packed: int
    plain: int
    crc: int
    rows: int


@dataclass(frozen=True)
class ZippedCsv:
    """A written archive and where its rows are; the header line is not among the ``parts``."""

    path: str
    columns: list[str]
    parts: list[Part]


def _deflate_lines(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        filesystem, root = filesystem_of(folder)
        filesystem.create_dir(root, recursive=True)
        # Each attempt has its own file; only that of the successful one is named in the result.
        name = f"part-{context.partitionId()}-{context.taskAttemptId()}"
        packer, crc, plain, rows = zlib.compressobj(wbits=-15), 0, 0, 0
        with filesystem.open_output_stream(f"{root}/{name}") as out:
            for batch in batches:
                text = "".join(f"{line}\n" for line in batch.column(0).to_pylist()).encode()
                crc, plain, rows = zlib.crc32(text, crc), plain + len(text), rows + batch.num_rows
                out.write(packer.compress(text))
            out.write(packer.flush(zlib.Z_SYNC_FLUSH))
        packed = filesystem.get_file_info(f"{root}/{name}").size
        yield pa.RecordBatch.from_pylist([{"number": context.partitionId(), "name": name, "packed": packed, "plain": plain, "crc": crc, "rows": rows}])

    return write


def _frame(member: str, crc: int, packed: int, plain: int) -> tuple[bytes, bytes]:
    """What stands before and after the packed data of an archive with one member."""
    name, full = member.encode(), 0xFFFFFFFF
    large = max(packed, plain) >= full - 1024
    sizes = (crc, full, full) if large else (crc, packed, plain)
    extra = struct.pack("<2H2Q", 1, 16, plain, packed) if large else b""
    # Version, UTF-8 name, deflated, and the first day that the format knows.
    common = struct.pack("<5H3L2H", 45 if large else 20, 0x800, 8, 0, 0x21, *sizes, len(name), len(extra))
    before = b"PK\x03\x04" + common + name + extra
    entry = b"PK\x01\x02" + struct.pack("<H", 45 if large else 20) + common + struct.pack("<3H2L", 0, 0, 0, 0, 0) + name + extra
    start = len(before) + packed
    after = entry
    if large:
        after += b"PK\x06\x06" + struct.pack("<Q2H2L4Q", 44, 45, 45, 0, 0, 1, 1, len(entry), start)
        after += b"PK\x06\x07" + struct.pack("<LQL", 0, start + len(entry), 1)
    after += b"PK\x05\x06" + struct.pack("<4H2LH", 0, 0, 1, 1, len(entry), full if large else start, 0)
    return before, after


def _join_parts(folder: str, names: list[str], target: str, before: bytes, after: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            source, root = filesystem_of(folder)
            filesystem, path = filesystem_of(target)
            filesystem.create_dir(path.rpartition("/")[0], recursive=True)
            unfinished = f"{path}.{TaskContext.get().taskAttemptId()}"
            with filesystem.open_output_stream(unfinished) as out:
                out.write(before)
                for name in names:
                    with source.open_input_stream(f"{root}/{name}") as part:
                        while piece := part.read(PIECE_BYTES):
                            out.write(piece)
                out.write(after)
            filesystem.move(unfinished, path)
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return write


def write_zipped_csv(df: DataFrame, folder: str, member: str, *, order: list[Column | str] | None = None, money_decimals: int = 2) -> ZippedCsv:
    """Write ``df`` as the one CSV ``member`` of one ZIP archive in ``folder``, in place of an earlier one.

    The archive has the member's name. Rows come in the given ``order``, or else as their partitions follow each other. A folder without a
    scheme is on Spark's default file system. An empty ``df`` gives a header line.
    """
    spark = df.sparkSession
    text = as_text(df.orderBy(*order) if order else df, money_decimals)
    options = {k: v for k, v in CSV_OPTIONS.items() if k not in ("header", "encoding")}
    lines = text.select(F.to_csv(F.struct(*(F.col(f"`{c}`") for c in text.columns)), options).alias("line"))
    parts_folder = qualified_path(spark, new_folder(spark, "archive-parts"))
    schema = "number bigint, name string, packed bigint, plain bigint, crc bigint, rows bigint"
    # A row per task.
    written = sorted(lines.mapInArrow(_deflate_lines(parts_folder), schema).collect())

    packer, header = zlib.compressobj(wbits=-15), (";".join(text.columns) + "\n").encode()
    first = packer.compress(header) + packer.flush(zlib.Z_SYNC_FLUSH)
    crc, plain, packed = zlib.crc32(header), len(header), len(first)
    for part in written:
        crc, plain, packed = joined_crc(crc, part.crc, part.plain), plain + part.plain, packed + part.packed
    before, after = _frame(member, crc, packed + len(END), plain)
    path = f"{qualified_path(spark, folder)}/{member.rpartition('.')[0] or member}.zip"
    join = _join_parts(parts_folder, [part.name for part in written], path, before + first, END + after)
    spark.range(1, numPartitions=1).mapInArrow(join, "path string").collect()
    if written:
        filesystem, root = filesystem_of(parts_folder)
        filesystem.delete_dir(root)

    parts, offset = [], len(before) + len(first)
    for part in written:
        parts.append(Part(offset, part.packed, part.plain, part.crc, part.rows))
        offset += part.packed
    return ZippedCsv(path, text.columns, parts)


def _inflated(path: str, offset: int, packed: int, crc: int) -> Iterator[str]:
    """Lines of one part of an archive, checked against its checksum at the end."""
    filesystem, root = filesystem_of(path)
    packer, decoder, found, rest = zlib.decompressobj(wbits=-15), codecs.getincrementaldecoder("utf-8")(), 0, ""
    with filesystem.open_input_file(root) as archive:
        archive.seek(offset)
        while packed:
            piece = archive.read(min(packed, PIECE_BYTES))
            if not piece:
                break
            packed -= len(piece)
            plain = packer.decompress(piece)
            found = zlib.crc32(plain, found)
            *lines, rest = (rest + decoder.decode(plain)).split("\n")
            yield from (f"{line}\n" for line in lines)
    if packed or found != crc or rest:
        raise zipfile.BadZipFile(f"{path} is damaged from byte {offset} on")


def _read_parts(path: str, columns: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    schema = pa.schema([(c, pa.string()) for c in columns])

    def batch_of(rows: list[list[str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([row[i] or None for row in rows], pa.string()) for i in range(len(columns))], schema=schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(sys.maxsize)
        for part in (row for batch in batches for row in batch.to_pylist()):
            rows = []
            for row in csv.reader(_inflated(path, part["offset"], part["packed"], part["crc"]), delimiter=";"):
                rows.append(row)
                if len(rows) == ROWS_PER_BATCH:
                    yield batch_of(rows)
                    rows = []
            yield batch_of(rows)

    return read


def read_zipped_csv(spark: SparkSession, archive: ZippedCsv) -> DataFrame:
    """All columns of a written archive as text, read from the file by one task per part; empty fields are null."""
    parts = spark.createDataFrame([(p.offset, p.packed, p.crc) for p in archive.parts], "offset bigint, packed bigint, crc bigint")
    schema = ", ".join(f"`{c}` string" for c in archive.columns)
    return parts.repartition(max(len(archive.parts), 1)).mapInArrow(_read_parts(archive.path, archive.columns), schema)


def read_zipped_csv_text(path: str) -> str:
    """The text of the single CSV member of a local archive (used to check outputs)."""
    with zipfile.ZipFile(path) as zf:
        return zf.read(zf.namelist()[0]).decode("utf-8")
