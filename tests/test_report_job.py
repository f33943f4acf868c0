"""The report job writes its files, and the summary archive is ordered and formatted."""

import csv
import glob
import io
import os

from balancete.plans.report import report_etl
from balancete.operators.summary import write_summary
from balancete.sinks.files import read_zipped_csv_text
from balancete.sources.tables import Tables
from balancete.workspace import new_folder


def test_report_writes_every_output(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    out = new_folder(spark, "test-report")
    result = report_etl(spark, t.index_pages(), t.filing_archives(), t.carrier_registry(), out)
    summary_rows = result.summary.collect()
    for folder in ("consolidated", "enriched", "summary"):
        assert glob.glob(f"{out}/{folder}/*.zip"), folder
    for folder in ("clean", "quarantine"):
        assert glob.glob(f"{out}/{folder}/*.csv"), folder
    archives = glob.glob(f"{out}/summary/*.zip")
    assert len(archives) == 1
    lines = list(csv.reader(io.StringIO(read_zipped_csv_text(archives[0])), delimiter=";"))
    header = lines[0]
    assert header == ["carrier_id", "legal_name", "state", "modality", "total", "std_dev", "active_quarters",
                      "avg_per_quarter"]
    body = lines[1:]
    assert len(body) == len(summary_rows)
    totals = [float(r[4]) for r in body]
    assert totals == sorted(totals, reverse=True)
    assert all(len(r[4].split(".")[1]) == 2 for r in body)
    assert all(r[0].isdigit() and len(r[0]) == 6 for r in body)
    status = {r.source_file: r.status for r in result.status.collect()}
    assert status and all(v for v in status.values())


def test_summary_file_has_two_decimals_in_report_order(spark, tmp_path):
    # Carriers and values are made up for this test.
    rows = [("310042", "A", "TO", "X", 5.0, 1234567.891, 2, 2.5), ("310777", "B", "AC", "X", 70000000.0, 0.0, 1, 7.0)]
    schema = "carrier_id string, legal_name string, state string, modality string, total double, std_dev double, active_quarters bigint, avg_per_quarter double"
    write_summary(spark.createDataFrame(rows, schema).repartition(4), str(tmp_path / "out"))
    (archive,) = glob.glob(str(tmp_path / "out" / "*.zip"))
    assert read_zipped_csv_text(archive).splitlines()[1:] == ["310777;B;AC;X;70000000.00;0.00;1;7.00", "310042;A;TO;X;5.00;1234567.89;2;2.50"]
