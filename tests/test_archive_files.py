"""Archives opened where they lie, on files written by the test (contents are made up, some damaged on purpose)."""

import io
import zipfile

import pyarrow as pa
import pytest

from balancete.sources.archives import _contents, archive_status, decode_archives, ingested_lines, scan_archive_files
from balancete.storage import StorageError, filesystem_of, open_ranges
from balancete.streaming.filings import read_ingested, stream_ingest_archives

HEADER = "DATA;REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_INICIAL;VL_SALDO_FINAL\n"


def zipped(name, lines):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr(name, HEADER + "".join(f"2025-01-01;{i:06d};411111061;Despesas com Eventos / Sinistros;0,00;{i},50\n" for i in range(lines)))
    return buffer.getvalue()


@pytest.fixture
def landing(tmp_path):
    """A folder of archives: good, empty, damaged, cut short, and one of more than 2 GiB."""
    folder = tmp_path / "landing"
    (folder / "2025 novo").mkdir(parents=True)
    good = zipped("1T2025.csv", 3000)
    files = {"1T2025.zip": good, "2025 novo/2T 100%.zip": zipped("2T.csv", 5), "empty.zip": b"", "short.zip": good[: len(good) // 2], "text.zip": b"no archive"}
    damaged = bytearray(good)
    damaged[len(good) // 2] ^= 255
    files["damaged.zip"] = bytes(damaged)
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return folder, files


def put_large_archive(folder):
    """An archive behind 3 GiB that were never written, as a self-extracting one has a program in front."""
    with open(folder / "large.zip", "wb") as out:
        out.seek(3 << 30)
        out.write(zipped("3T2025.csv", 7))


def test_files_decode_as_table_rows_do(spark, landing):
    folder, files = landing
    # Spark's file scans skip files without a byte.
    rows = spark.createDataFrame([x for x in files.items() if x[1]], "path string, content binary")
    found = scan_archive_files(spark, str(folder))
    assert sorted(map(str, found.collect())) == sorted(map(str, decode_archives(rows).collect()))
    assert {r.source_file: r.status for r in archive_status(found).collect()}["damaged.zip"] != "ok"


def test_archives_beyond_two_gigabytes_load_without_a_shuffle(spark, landing):
    put_large_archive(landing[0])
    found = scan_archive_files(spark, str(landing[0]))
    assert ingested_lines(found).where("source_file = 'large.zip'").count() == 7
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "ReadSchema: struct<path:string>" in plan


def test_the_stream_takes_large_archives_and_reads_each_once(spark, landing, tmp_path):
    folder, out, progress = landing[0], f"{tmp_path}/out", f"{tmp_path}/progress"
    put_large_archive(folder)
    for _ in range(2):
        stream_ingest_archives(spark, str(folder), out, progress).awaitTermination()
    assert {r.source_file: r["count"] for r in read_ingested(spark, out).groupBy("source_file").count().collect()} == {"1T2025.zip": 3000, "2T 100%.zip": 5, "large.zip": 7}


def test_a_failing_file_system_is_no_damaged_archive(tmp_path):
    with pytest.raises(StorageError):
        open_ranges(f"{tmp_path}/missing.zip")
    path = tmp_path / "shrinking.zip"
    path.write_bytes(zipped("a.csv", 50_000) * 4)
    with open_ranges(str(path)) as archive:
        path.write_bytes(b"")
        with pytest.raises(StorageError):
            archive.read()


def test_paths_as_spark_writes_them(tmp_path):
    (tmp_path / "a b%20.txt").write_bytes(b"0123456789")
    for path in (f"{tmp_path}/a b%20.txt", f"file:{tmp_path}/a b%20.txt", f"file://{tmp_path}/a b%20.txt"):
        filesystem, place = filesystem_of(path)
        assert filesystem.get_file_info(place).size == 10
        with open_ranges(path) as file:
            assert file.seek(-3, 2) == 7 and file.read() == b"789" and file.read() == b""


def test_archives_are_read_where_they_lie_in_memory():
    batch = pa.record_batch({"content": pa.array([b"first", None, b"", b"the last"], pa.binary())})
    files = list(_contents(batch[1:]))
    assert files[0] is None and files[1].read() == b""
    part, whole = files[2].read_buffer(), batch.column("content").buffers()[2]
    assert part.to_pybytes() == b"the last"
    assert part.address == whole.address + len(b"first")
