"""The reconciliation's parts add up, and the year-to-date stream recovers from a crash."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from balancete.functions.text import fold_accents, fold_accents_py
from balancete.operators.analytics import carrier_period_ytd
from balancete.operators.summary import clean_ledger
from balancete.plans.warehouse_job import DIFFERENCE_PARTS, run_report_warehouse_reconciliation
from balancete.sources.tables import Tables
from balancete.streaming.filings import read_ytd, upsert_by_period


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parts_of_each_difference_add_up(spark, data_dir, folder):
    tables_dir = os.path.join(data_dir, folder)
    rows = run_report_warehouse_reconciliation(spark, tables_dir).collect()
    assert rows and len({r.period for r in rows}) == 1
    for r in rows:
        assert r.report_total - r.warehouse_total == r.difference == sum(r[part] for part in DIFFERENCE_PARTS)
    t = Tables(spark, tables_dir)
    clean = clean_ledger(t.filing_lines(), t.carrier_registry()).where(F.col("period") == rows[0].period)
    assert sum(r.report_total for r in rows) == clean.agg(F.sum("amount")).first()[0]
    loaded = carrier_period_ytd(t.expense_facts()).join(t.carrier_dim().select("reg_ans").distinct(), "reg_ans")
    assert sum(r.warehouse_total for r in rows) == loaded.where(F.col("data_trimestre") == rows[0].period).agg(F.sum("ytd")).first()[0]


def test_replayed_batch_restores_a_lost_period(spark, tmp_path):
    first, second = dt.date(2024, 1, 1), dt.date(2024, 4, 1)
    schema = "carrier_id string, period date, ytd decimal(28,2), lines bigint"

    def frame(*rows):
        return spark.createDataFrame([(c, p, None, n) for c, p, n in rows], schema)

    write = upsert_by_period(f"{tmp_path}/out", f"{tmp_path}/staged")
    write(frame(("001", first, 1), ("002", first, 1), ("001", second, 1)), 0)
    change = frame(("002", first, 5), ("003", first, 2))
    write(change, 1)
    expected = [("001", first, 1), ("001", second, 1), ("002", first, 5), ("003", first, 2)]
    assert sorted((r.carrier_id, r.period, r.lines) for r in read_ytd(spark, f"{tmp_path}/out").collect()) == expected
    # As a crash leaves it that comes between removing the old period and moving the new one in.
    shutil.rmtree(f"{tmp_path}/out/table/period=2024-01-01")
    write(change, 1)
    assert sorted((r.carrier_id, r.period, r.lines) for r in read_ytd(spark, f"{tmp_path}/out").collect()) == expected


def test_all_diacritics_fold(spark):
    names = ["SAÚDE", "Saúde", "Őszi Šťastný Ũ", "ẤẾ", "ß 漢 7%_"]
    folded = ["saude", "saude", "oszi stastny u", "ae", "ß 漢 7%_"]
    rows = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, name string").select("i", fold_accents("name").alias("name"))
    assert [r.name for r in sorted(rows.collect())] == folded == [fold_accents_py(n) for n in names]
