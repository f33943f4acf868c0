"""Quality scores on documents that no training saw. All texts are made up for this test."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from balancete.llm.quality import drop_low_quality, quality_score, run_quality_scores, train

PLAIN = "the river runs past an old town where people walk and talk about work and weather".split()
LOUD = "buy now cheap click free win best deal offer !!! *** >>>".split()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(PLAIN if i % 2 else LOUD, k=rng.randint(8, 60))), "x", -1.0) for i in range(400)]
    odd = [(1000, None, None, None), (1001, "", "x", 0.0), (1002, " \n", "x", 0.0), (1003, "the river " * 50_000, "x", 0.0), (None, "buy now", "x", 0.0), (1, rows[1][1], "x", 0.0)]
    labels = [(i, i % 2) for i in range(400)] + [(1001, None), (1002, 5), (None, 1), (3, 1), (9999, 0)]
    folder = tmp_path_factory.mktemp("quality")
    spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string, score double").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_held_out_documents(spark, tables):
    rows = run_quality_scores(spark, tables).collect()
    assert len(rows) == 406
    for row in rows:
        assert row.held_out == (row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    held_out = [row for row in rows if row.held_out and row.doc_id < 400]
    assert len(held_out) > 100
    assert sum(row.predicted == row.doc_id % 2 for row in held_out) >= 0.97 * len(held_out)
    by_id = {row.doc_id: row for row in rows}
    assert by_id[1000].score == by_id[1001].score == by_id[1002].score
    assert by_id[1003].predicted == 1


def test_filter_keeps_good_documents_and_their_columns(spark, tables):
    documents, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    kept = drop_low_quality(documents, labels)
    assert kept.columns == documents.columns
    ids = [r.doc_id for r in kept.where("doc_id < 400").collect()]
    assert sorted(ids) == sorted([1, *range(1, 400, 2)])


def test_without_labels_every_score_is_a_half(spark, tables):
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    weights = train(documents, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert [r[0] for r in documents.select(quality_score(spark, weights, F.col("text"))).distinct().collect()] == [0.5]
    assert documents.limit(0).select(quality_score(spark, weights, F.col("text"))).count() == 0
