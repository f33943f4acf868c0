"""Exact copies against plain grouping, over several arrivals and with digests that clash."""

import random
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from balancete.llm import exact_copies
from tests.compare import assert_same_rows

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "text string, doc_id bigint, digest string, place string, _metadata string"


def plain(rows):
    groups = defaultdict(list)
    for text, i in rows:
        groups[(text or "").translate(LOWER)].append(i)
    return sorted((i, max(own), len(own), i == max(own)) for own in groups.values() for i in own)


def texts(rng, first, size):
    pool = ["", None, "Ä", "ä", "one text", "One Text", "one  text", "x" * 70000, "X" * 70000, "line\nbreak"]
    return [(rng.choice([*pool, f"text {rng.randrange(60)}"]), first + i) for i in range(size)]


@pytest.mark.parametrize("digest", [exact_copies.sha256, lambda text: F.encode(F.length(text).cast("string"), "utf-8")])
def test_later_files_join_what_was_seen(spark, tmp_path, digest):
    rng, seen = random.Random(6), []
    for arrival in range(3):
        rows = texts(rng, 100 * arrival, 80)
        seen += rows
        # The other columns have names that the operator uses itself.
        spark.createDataFrame([(*row, "a", "b", "c") for row in rows], SCHEMA).write.mode("append").parquet(f"{tmp_path}/texts")
        found = exact_copies.exact_copies(spark, f"{tmp_path}/texts", f"{tmp_path}/state", digest=digest)
        assert sorted(tuple(row)[:4] for row in found.collect()) == plain(seen)


def test_one_of_repeated_rows_stays(spark, tmp_path):
    rows = [("same", 5), ("same", 5), ("Same", None), (None, None)]
    spark.createDataFrame(rows, "text string, doc_id bigint").coalesce(1).write.parquet(f"{tmp_path}/texts")
    found = exact_copies.exact_copies(spark, f"{tmp_path}/texts", f"{tmp_path}/state").collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in found) == [
        ("5", "5", 3, False), ("5", "5", 3, True), ("None", "5", 3, False), ("None", "None", 1, True)
    ]


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "text string, doc_id bigint").write.parquet(f"{tmp_path}/texts")
    assert exact_copies.exact_copies(spark, f"{tmp_path}/texts", f"{tmp_path}/state").collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_sql(spark, data_dir, folder):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/{folder}/documents.parquet'")
    expected = connection.execute(exact_copies.EXACT_COPIES_SQL).fetchall()
    assert_same_rows(exact_copies.run_exact_copies(spark, f"{data_dir}/{folder}").collect(), expected)
