"""Frequent hashes against plain counts."""

import tracemalloc

import numpy as np
import pyarrow as pa

from balancete.llm import frequent_hashes as frequent
from balancete.llm.words import mixed


def test_bits_equal_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(frequent, "GATHERED", 1000)
    numbers = np.random.default_rng(0).zipf(1.3, 20_000) % 5000
    numbers[:3] = 7000  # three times, in one place
    rows = spark.createDataFrame(pa.table({"n": numbers})).repartition(5)
    own = lambda batches: (mixed(batch.column("n").to_numpy().astype(np.uint64)) for batch in batches)
    twice, often = frequent.frequent_hashes(rows, own, (2, 30))
    found, counts = np.unique(numbers, return_counts=True)
    hashes = mixed(found.astype(np.uint64))
    assert (frequent.is_set(twice, hashes) == (counts >= 2)).all()
    assert (frequent.is_set(often, hashes) == (counts >= 30)).all()


def test_no_rows(spark):
    (bits,) = frequent.frequent_hashes(spark.createDataFrame([], "n bigint"), lambda batches: iter(()), (1,))
    assert len(bits) == frequent.BITS // 8 and not bits.any()


def test_driver_holds_the_bits_once(spark):
    rows = spark.range(20_000)
    own = lambda batches: (mixed(batch.column("id").to_numpy().astype(np.uint64)) for batch in batches)
    tracemalloc.start()
    (bits,) = frequent.frequent_hashes(rows, own, (1,))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert frequent.is_set(bits, mixed(np.arange(20_000, dtype=np.uint64))).all()
    assert peak < 1.5 * bits.nbytes
