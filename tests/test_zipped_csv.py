"""One archive from many tasks: read back by Python's zipfile and in parallel by Spark."""

import csv
import io
import random
import struct
import zipfile
import zlib

import pytest

from balancete.sinks import files
from balancete.sinks.files import joined_crc, read_csv_texts, read_zipped_csv, write_csv, write_zipped_csv

ODD = ["a;b", 'say "x"', '"', "two\nlines", "carriage\rreturn", "both\r\nends", "  outer  ", "000515", "", None, "ação", "\\", 'end\\"', "#", "\t", "'"]


def table(spark, rows=500, partitions=20):
    rng = random.Random(1)
    values = [(f"{i:06d}", rng.choice(ODD), rng.choice(ODD)) for i in range(rows)]
    return values, spark.createDataFrame(values, "carrier_id string, note string, other string").repartition(partitions)


def test_one_member_and_one_header_from_twenty_partitions(spark, tmp_path):
    values, df = table(spark)
    archive = write_zipped_csv(df, f"{tmp_path}/out", "ledger.csv")
    assert len(archive.parts) == 20 and [p.name for p in tmp_path.joinpath("out").iterdir() if p.suffix == ".zip"] == ["ledger.zip"]
    with zipfile.ZipFile(f"{tmp_path}/out/ledger.zip") as zf:
        assert zf.testzip() is None and zf.namelist() == ["ledger.csv"]
        header, *rows = csv.reader(io.StringIO(zf.read("ledger.csv").decode(), newline=""), delimiter=";")
    assert header == ["carrier_id", "note", "other"]
    expected = sorted((i, n or "", o or "") for i, n, o in values)
    assert sorted(map(tuple, rows)) == expected
    assert sorted(tuple(x or "" for x in row) for row in read_zipped_csv(spark, archive).collect()) == expected


def test_rows_keep_their_order_and_an_earlier_archive_is_replaced(spark, tmp_path):
    _, df = table(spark)
    for least in (0, 100):
        write_zipped_csv(df.where(f"carrier_id >= {least}"), f"{tmp_path}/out", "ledger.csv", order=[df.carrier_id.desc()])
    rows = list(csv.reader(io.StringIO(files.read_zipped_csv_text(f"{tmp_path}/out/ledger.zip"), newline=""), delimiter=";"))[1:]
    assert [row[0] for row in rows] == [f"{i:06d}" for i in range(499, 99, -1)]


def test_an_empty_table_gives_a_header(spark, tmp_path):
    _, df = table(spark)
    archive = write_zipped_csv(df.where("false"), f"{tmp_path}/out", "ledger.csv")
    assert files.read_zipped_csv_text(f"{tmp_path}/out/ledger.zip") == "carrier_id;note;other\n"
    assert read_zipped_csv(spark, archive).count() == 0


def test_damage_is_noticed_on_reading_back(spark, tmp_path):
    # Deliberately corrupted archive, made for this test.
    archive = write_zipped_csv(table(spark)[1], f"{tmp_path}/out", "ledger.csv")
    path = tmp_path / "out" / "ledger.zip"
    content = bytearray(path.read_bytes())
    at = archive.parts[3].offset + archive.parts[3].packed // 2
    content[at] ^= 1
    path.write_bytes(content)
    with pytest.raises(Exception, match="damaged|Error -3"):
        read_zipped_csv(spark, archive).count()


def test_sizes_beyond_four_gigabytes_stand_in_the_long_form():
    crc, packed, plain = 7, 5 << 32, 9 << 32
    before, after = files._frame("x.csv", crc, packed, plain)

    class Sparse(io.RawIOBase):
        """An archive whose packed data is all zeros and not held."""

        def __init__(self):
            self.at, self.size = 0, len(before) + packed + len(after)

        def seekable(self):
            return True

        def seek(self, offset, whence=0):
            self.at = offset + (0, self.at, self.size)[whence]
            return self.at

        def tell(self):
            return self.at

        def read(self, count=-1):
            end = self.size if count < 0 else min(self.at + count, self.size)
            tail = len(before) + packed
            data = before[self.at : end] if self.at < len(before) else after[self.at - tail : end - tail]
            self.at = end
            return data

    (info,) = zipfile.ZipFile(Sparse()).infolist()
    assert (info.filename, info.CRC, info.compress_size, info.file_size) == ("x.csv", crc, packed, plain)
    assert struct.unpack("<L", before[14:18]) == (crc,)


def test_checksums_join():
    rng = random.Random(2)
    for size in (0, 1, 7, 4096, 100_001):
        one, two = rng.randbytes(50), rng.randbytes(size)
        assert joined_crc(zlib.crc32(one), zlib.crc32(two), size) == zlib.crc32(one + two)


def test_plain_csv_reads_back(spark, tmp_path):
    values, df = table(spark)
    write_csv(df, f"{tmp_path}/csv")
    assert sorted(tuple(x or "" for x in row) for row in read_csv_texts(spark, f"{tmp_path}/csv").collect()) == sorted((i, n or "", o or "") for i, n, o in values)
