"""Balances in the wrong unit, planted by the test among the given ones, get the highest scores."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from balancete.operators.audits import unusual_balances
from balancete.sources.tables import Tables

GROUP = ["reg_ans", "conta_contabil", "data_trimestre"]


@pytest.mark.parametrize("seed", [1, 2])
def test_planted_errors_are_among_the_highest_scores(spark, data_dir, seed):
    facts = Tables(spark, f"{data_dir}/sf0.01").expense_facts()
    groups = unusual_balances(facts)
    long = groups.groupBy("reg_ans", "conta_contabil").count().where("count >= 8")
    eligible = groups.where("ytd != 0").join(long, ["reg_ans", "conta_contabil"], "left_semi")
    draw = F.pmod(F.xxhash64(F.lit(seed), *GROUP), F.lit(400))
    chosen = eligible.where(draw < 2).select(*GROUP, F.when(draw == 0, F.lit(1000.0)).otherwise(F.lit(0.001)).alias("factor"))
    value = (F.col("vl_saldo_final") * F.coalesce("factor", F.lit(1.0))).cast("decimal(18,2)")
    scores = unusual_balances(facts.join(chosen, GROUP, "left").withColumn("vl_saldo_final", value)).toPandas()
    highest = set(scores.nlargest(len(scores) // 50, "score")[GROUP].itertuples(index=False, name=None))
    planted = [tuple(r[c] for c in GROUP) for r in chosen.collect()]
    assert len(planted) > 20 and sum(p in highest for p in planted) >= 0.8 * len(planted)
    assert scores["score"].between(0, 1000).all() and len(scores) == groups.count()


def test_scores_of_zeros_and_lone_balances(spark):
    rows = [("1", "411111061", dt.date(2024, 3 * q - 2, 1), Decimal(100 * q)) for q in (1, 2, 3)] + [
        ("1", "411111061", dt.date(2024, 10, 1), Decimal(0)),
        ("2", "411111061", dt.date(2024, 1, 1), Decimal(-5)),
        ("2", "4111", dt.date(2024, 1, 1), Decimal(7)),
    ]
    facts = spark.createDataFrame(rows, "reg_ans string, conta_contabil string, data_trimestre date, vl_saldo_final decimal(18,2)")
    scores = {(r.reg_ans, r.data_trimestre.month): r.score for r in unusual_balances(facts).collect()}
    assert scores.pop(("1", 10)) > 9 and len(scores) == 4 and max(scores.values()) < 1e-9
    assert unusual_balances(facts.limit(0)).count() == 0
