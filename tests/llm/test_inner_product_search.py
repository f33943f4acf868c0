"""Exact nearest vectors against a full comparison."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from balancete.llm import inner_product_search as search


@pytest.mark.parametrize("block", [4096, 7])
def test_equals_full_comparison(spark, monkeypatch, block):
    monkeypatch.setattr(search, "QUERY_BLOCK", block)
    rng = random.Random(2)
    # Few different values, so that scores tie; ids repeat, and some vectors are odd.
    rows = [(rng.randrange(900), [rng.choice([-0.5, 0.1, 0.26, 1.0]) for _ in range(6)]) for _ in range(1200)]
    rows += [(50, None), (100, []), (150, [1.0, None]), (150, [math.nan] * 6), (None, [0.1] * 6), (200, [1.0, 2.0]), (250, [3.0, 1.0]), (300, [1.0]), rows[0], rows[0]]
    table = spark.createDataFrame(rows, "id bigint, vector array<float>").select("id", search.quantised(F.col("vector")).alias("vector"))
    got = sorted(map(tuple, search.top_inner_products(table, F.col("id") % 50 == 0).collect()))
    whole = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    expected = []
    for k, (i, v) in enumerate(whole):
        if i % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j) for m, (j, w) in enumerate(whole) if m != k and len(w) == len(v))
            expected += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:5], 1)]
    assert got == sorted(expected)


def test_empty_table(spark):
    table = spark.createDataFrame([], "id bigint, vector array<double>")
    assert search.top_inner_products(table, F.col("id") % 50 == 0).count() == 0
