"""Landed ZIP archives of quarterly filings.

A ZIP cannot be split, so each archive is opened by one Python task with the
standard library's ``zipfile``; everything after decoding (filtering, parsing,
de-duplication) runs as ordinary Spark expressions. Archives arrive as a
``binaryFile``-style table (path, modification_time, length, content), or as files
in a folder, of which tasks read the ranges they need.
"""

from __future__ import annotations

import codecs
import csv
import io
import lzma
import sys
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.functions.amounts import parse_locale_amount
from balancete.functions.quarters import detect_quarter, file_name, folder_year
from balancete.functions.text import strip_ws
from balancete.operators.ledger import CLAIMS_NEEDLE
from balancete.sources.tables import FILING_ARCHIVES, Tables
from balancete.storage import open_ranges
from balancete.workspace import materialize

# Header names of a filing CSV member, and the ones the report reads.
LEDGER_FIELDS = ["DATA", "REG_ANS", "CD_CONTA_CONTABIL", "DESCRICAO", "VL_SALDO_INICIAL", "VL_SALDO_FINAL"]
DATA_MEMBER_SUFFIXES = (".csv", ".xlsx")

MEMBER_SCHEMA = "path string, position int, member string"
DECODED_SCHEMA = (
    "source_file string, line_no bigint, data string, reg_ans string, cd_conta_contabil string, "
    "descricao string, vl_saldo_inicial string, vl_saldo_final string, status string"
)
OUTCOME_SCHEMA = "listing string, path string, member string, outcome string, data_lines bigint, kept_lines bigint"
LINES_PER_BATCH = 50_000
CHARACTERS_PER_BATCH = 8_000_000
PIECE_BYTES = 1 << 20

# Reasons an archive yields no lines.
NOT_A_ZIP = "not a readable ZIP"
NO_DATA_MEMBER = "no .csv or .xlsx member"
XLSX_MEMBER = "data member is .xlsx"
UNREADABLE = "member cannot be unpacked"
NOT_UTF8 = "member is not valid UTF-8"
NO_DESCRIPTION = "no DESCRICAO column"
NO_DATA_LINES = "no data lines"
OK = "ok"

# Short names of the reasons, as the status table has them.
OUTCOMES = {
    NOT_A_ZIP: "not_zip",
    NO_DATA_MEMBER: "no_data_file",
    XLSX_MEMBER: "spreadsheet",
    UNREADABLE: "unreadable",
    NOT_UTF8: "not_utf8",
    NO_DESCRIPTION: "no_description",
    NO_DATA_LINES: "no_lines",
    OK: "ok",
}
# Damaged data, a missing password, an unknown method of compression.
UNREADABLE_ERRORS = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, EOFError, OSError, RuntimeError, NotImplementedError, ValueError)


def _arrow_schema(columns: str) -> pa.Schema:
    types = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64()}
    return pa.schema([(name, types[kind]) for name, kind in map(str.split, columns.split(", "))])


_MEMBERS, _DECODED, _OUTCOMES = map(_arrow_schema, (MEMBER_SCHEMA, DECODED_SCHEMA, OUTCOME_SCHEMA))


def _contents(batch: pa.RecordBatch) -> Iterator[BinaryIO | None]:
    """The archives of a batch as files that read from its own memory, as an archive may fill much of a task's."""
    column = batch.column("content").cast(pa.large_binary())
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset :] if len(column) else ()
    for valid, begin, end in zip(column.is_valid().to_pylist(), ends, ends[1:]):
        yield pa.BufferReader(data[begin:end] if data else b"") if valid else None


def _open_zip(content: BinaryIO) -> zipfile.ZipFile | None:
    try:
        return zipfile.ZipFile(content)
    except (zipfile.BadZipFile, OSError, ValueError):
        return None


def _list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for path, content in zip(batch.column("path").to_pylist(), _contents(batch)):
            zf = _open_zip(content) if content is not None else None
            if zf is None:
                continue
            for pos, info in enumerate(zf.infolist(), start=1):
                out.append({"path": path, "position": pos, "member": info.filename})
        yield pa.RecordBatch.from_pylist(out, _MEMBERS)


def archive_members(archives: DataFrame) -> DataFrame:
    """Member names of every readable archive, in central-directory order.

    Unreadable content (corrupt bytes, a text file) yields no rows and no error.
    """
    return archives.select("path", "content").mapInArrow(_list_members, MEMBER_SCHEMA)


def detect_quarters(archives: DataFrame) -> DataFrame:
    """Year (from the folder), quarter (from the name) and ZIP flag of every landed file."""
    name = file_name("path")
    return archives.select(
        "path",
        name.alias("file_name"),
        folder_year("path").alias("year"),
        detect_quarter(name).alias("quarter"),
        F.lower(name).endswith(".zip").alias("is_zip"),
    )


def _status_row(source: str, status: str) -> dict:
    return {"source_file": source, "line_no": 0, "status": status}


def _data_member(content: BinaryIO | None) -> tuple[zipfile.ZipFile | None, str | None, str]:
    """The archive, its first data member, and what keeps the member from being read ('ok' if nothing).

    The member is unpacked once in small pieces and not kept, so that damage at its end
    is known before any of its lines is used.
    """
    zf = _open_zip(content) if content is not None else None
    if zf is None:
        return None, None, NOT_A_ZIP
    member = next((i.filename for i in zf.infolist() if i.filename.lower().endswith(DATA_MEMBER_SUFFIXES)), None)
    if member is None:
        return zf, None, NO_DATA_MEMBER
    if member.lower().endswith(".xlsx"):
        return zf, member, XLSX_MEMBER
    decoder, problem = codecs.getincrementaldecoder("utf-8")(), OK
    try:
        with zf.open(member) as raw:
            while piece := raw.read(PIECE_BYTES):
                if problem == OK:
                    try:
                        decoder.decode(piece)
                    except UnicodeDecodeError:
                        problem = NOT_UTF8
        if problem == OK:
            decoder.decode(b"", final=True)
    except UnicodeDecodeError:
        problem = NOT_UTF8
    except UNREADABLE_ERRORS:
        problem = UNREADABLE
    return zf, member, problem


def _records(zf: zipfile.ZipFile, member: str) -> Iterator[list[str]]:
    """Header and lines of a CSV member, blank lines left out; fields may have any length."""
    csv.field_size_limit(sys.maxsize)
    with zf.open(member) as raw, io.TextIOWrapper(raw, encoding="utf-8", newline="") as text:
        yield from filter(None, csv.reader(text, delimiter=";", quotechar='"', doublequote=True))


def _field_places(header: list[str] | None) -> dict[str, int]:
    names = [h.lstrip("\ufeff").strip().upper() for h in header or []]
    return {f: names.index(f) for f in LEDGER_FIELDS if f in names}


def _decode_archive(path: str, content: BinaryIO | None) -> Iterator[list[dict]]:
    """Yields batches of decoded lines of one archive, ending with its status row."""
    source = path.rsplit("/", 1)[-1]
    zf, member, problem = _data_member(content)
    if problem != OK:
        yield [_status_row(source, problem)]
        return
    records = _records(zf, member)
    header = next(records, None)
    index = _field_places(header)
    if header is not None and "DESCRICAO" not in index:
        yield [_status_row(source, NO_DESCRIPTION)]
        return
    batch: list[dict] = []
    n = held = 0
    for n, record in enumerate(records, 1):
        row = {"source_file": source, "line_no": n, "status": None}
        for field, i in index.items():
            row[field.lower()] = (record[i] if i < len(record) else None) or None
        batch.append(row)
        held += sum(map(len, record))
        if len(batch) >= LINES_PER_BATCH or held >= CHARACTERS_PER_BATCH:
            yield batch
            batch, held = [], 0
    batch.append(_status_row(source, OK if n else NO_DATA_LINES))
    yield batch


def _archive_outcomes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for listing, path, content in zip(batch.column("listing").to_pylist(), batch.column("path").to_pylist(), _contents(batch)):
            zf, member, problem = _data_member(content)
            lines = kept = 0
            if problem == OK:
                records = _records(zf, member)
                header = next(records, None)
                place = _field_places(header).get("DESCRICAO")
                for lines, record in enumerate(records, 1):
                    kept += place is not None and place < len(record) and CLAIMS_NEEDLE.lower() in record[place].lower()
                problem = NO_DESCRIPTION if place is None and header is not None else OK if lines else NO_DATA_LINES
                if place is None:
                    lines = kept = 0
            out.append(dict(zip(_OUTCOMES.names, (listing, path, member, OUTCOMES[problem], lines, kept))))
        yield pa.RecordBatch.from_pylist(out, _OUTCOMES)


def archive_outcomes(archives: DataFrame) -> DataFrame:
    """Per archive (listing, path, content): its data member, whether it could be read, and its lines."""
    spread = archives.select("listing", "path", "content").repartition("path")
    return spread.mapInArrow(_archive_outcomes, OUTCOME_SCHEMA)


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), _contents(batch)):
            for rows in _decode_archive(path, content):
                yield pa.RecordBatch.from_pylist(rows, _DECODED)


def _decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column("path").to_pylist():
            with open_ranges(path) as archive:
                for rows in _decode_archive(path, archive):
                    yield pa.RecordBatch.from_pylist(rows, _DECODED)


def decode_archives(archives: DataFrame) -> DataFrame:
    """Raw text lines of each archive's data member plus one status row per archive.

    Status rows have ``line_no`` 0 and the archive's ``status``; data lines count from 1. A failing
    archive only produces its status row; it never stops the others. Archives are
    spread over tasks by path first (AQE packs small ones together by size), so a
    table stored in a few files is still decoded in parallel.
    """
    spread = archives.select("path", "content").repartition("path")
    return spread.mapInArrow(_decode_batches, DECODED_SCHEMA)


def decode_archive_files(files: DataFrame) -> DataFrame:
    """As :func:`decode_archives`, for a ``binaryFile`` scan or stream, of which only ``path`` is read.

    Spark lists the files and deals them to tasks by size. Each task opens its archives where they lie and
    fetches them in pieces, so no archive passes through a shuffle or has to fit in memory, and none is too large.
    A file system that fails ends the task, to be tried again; it never counts as a damaged archive.
    Files without a byte are skipped, as in all of Spark's file scans.
    """
    return files.select("path").mapInArrow(_decode_files, DECODED_SCHEMA)


def scan_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded lines and status rows of every file in ``folder`` and the folders below it."""
    return decode_archive_files(spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder))


def ingested_lines(decoded: DataFrame, needle: str = CLAIMS_NEEDLE) -> DataFrame:
    """Claims-expense lines of decoded archives with parsed balances."""
    lines = decoded.filter(F.col("line_no") > 0)
    described = lines.withColumn("descricao", strip_ws("descricao"))
    kept = described.filter(F.lower("descricao").contains(needle.lower()))
    return kept.select(
        "source_file",
        "line_no",
        "data",
        "reg_ans",
        "cd_conta_contabil",
        "descricao",
        parse_locale_amount("vl_saldo_inicial").alias("vl_saldo_inicial"),
        parse_locale_amount("vl_saldo_final").alias("vl_saldo_final"),
    )


def archive_status(decoded: DataFrame) -> DataFrame:
    """One row per archive: its source file name and why it yielded no lines ('ok' otherwise)."""
    return decoded.filter(F.col("line_no") == 0).select("source_file", "status")


def ingest_archives(archives: DataFrame, needle: str = CLAIMS_NEEDLE) -> tuple[DataFrame, DataFrame]:
    """Claims-expense lines of every archive and the per-archive status table."""
    decoded = decode_archives(archives)
    return ingested_lines(decoded, needle), archive_status(decoded)


def run_archive_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive_members(Tables(spark, tables_dir).filing_archives())


def run_detect_quarters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detect_quarters(Tables(spark, tables_dir).filing_archives())


def run_ingest_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodes every archive once, stores its claims-expense lines and a status table, and returns the lines."""
    decoded = materialize(decode_archives(Tables(spark, tables_dir).filing_archives()), "decoded-archives")
    materialize(archive_status(decoded), "archive-status")
    return materialize(ingested_lines(decoded), "ingested-lines")


def run_archive_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores and returns the status of every quarterly and annual archive."""
    t = Tables(spark, tables_dir)
    both = [t.read(name).select(F.lit(name).alias("listing"), "path", "content") for name in (FILING_ARCHIVES, "annual_archives")]
    return materialize(archive_outcomes(both[0].unionByName(both[1])), "archive-outcomes")
