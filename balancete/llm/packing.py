"""Batches of similar length for training, with the least padding.

Documents are cut into sequences of at most ``max_length`` tokens. From the global histogram of
sequence lengths, dynamic programming chooses the bucket boundaries that pad
least. Inside each bucket, sequences fill batches of one token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balancete.sources.tables import read_table
from balancete.workspace import materialize

MAX_LENGTH = 2048
BUCKETS = 12
BATCH_TOKENS = 65_536
#: Sequences of a bucket are numbered in so many groups, each of which one task sorts.
GROUPS = 4096


def word_pieces(text: Column) -> Column:
    """Tokens of a text: its words and its punctuation marks, none for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")), F.lit(0))


def token_texts(text: Column) -> Column:
    """The tokens that :func:`word_pieces` counts, each with the white space after it."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"(?:[\p{L}\p{N}]+|[^\s\p{L}\p{N}])\s*"), F.lit(0))


def bucket_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets that minimise padding.

    ``lengths`` are distinct and ascending. The cost of a bucket is its bound times its
    sequences; the tokens in them are the same for any choice.
    """
    held = np.concatenate(([0], np.cumsum(counts)))
    best = np.where(held == 0, 0.0, np.inf)  # cost of the first k lengths with the buckets so far
    choices = []
    for _ in range(min(buckets, len(lengths))):
        costs = np.full(len(held), np.inf)
        choice = np.zeros(len(held), dtype=np.int64)
        for k in range(1, len(held)):
            options = best[:k] + lengths[k - 1] * (held[k] - held[:k])
            choice[k] = options.argmin()
            costs[k] = options[choice[k]]
        best = costs
        choices.append(choice)
    bounds, k = [], len(lengths)
    for choice in reversed(choices):
        bounds.append(int(lengths[k - 1]))
        k = int(choice[k])
    return bounds[::-1]


def pack(
    documents: DataFrame,
    tokens: Column,
    id_column: str = "doc_id",
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
    texts: Column | None = None,
) -> DataFrame:
    """Every sequence of ``documents`` with its bucket and batch.

    ``tokens`` is the number of tokens of a row. Returns the id column, ``first_token`` and
    ``n_tokens`` (which part of the document the sequence is), ``padded_length`` (its bucket) and
    ``batch``, numbered from 0 in each bucket. A batch holds as many sequences as fit
    ``batch_tokens`` after padding, one at least; only the last of a bucket may hold fewer. A row
    without tokens has one empty sequence, of bucket and batch null. Repeated rows stay. With ``texts``, the array of
    a row's tokens, each sequence also has its ``text``.
    """
    lengths = documents.select(F.col(id_column).alias("id"), tokens.cast("bigint").alias("total"))
    starts = F.sequence(F.lit(0).cast("bigint"), F.greatest("total", F.lit(1)) - 1, F.lit(max_length).cast("bigint"))
    text = []
    if texts is not None:
        lengths, text = documents.select(F.col(id_column).alias("id"), tokens.cast("bigint").alias("total"), texts.alias("texts")), ["text"]
        cut = lambda start: F.struct(start.alias("first_token"), F.array_join(F.slice("texts", start.cast("int") + 1, F.lit(max_length)), "").alias("text"))
        exploded = lengths.select("id", "total", F.inline(F.transform(starts, cut)))
    else:
        exploded = lengths.select("id", "total", F.explode(starts).alias("first_token"))
    sequences = exploded.select("id", "first_token", F.least(F.col("total") - F.col("first_token"), F.lit(max_length)).alias("n_tokens"), *text)
    sequences = materialize(sequences, "sequences")
    # One row per length, so max_length rows at most.
    histogram = sequences.where("n_tokens > 0").groupBy("n_tokens").count().orderBy("n_tokens").toPandas()
    bounds = bucket_boundaries(histogram.n_tokens.to_numpy(), histogram["count"].to_numpy(), buckets)
    bucket = F.lit(None).cast("bigint")
    for bound in reversed(bounds):
        bucket = F.when(F.col("n_tokens") <= bound, F.lit(bound).cast("bigint")).otherwise(bucket)
    placed = sequences.withColumn("bucket", F.when(F.col("n_tokens") > 0, bucket)).withColumn(
        "part", F.pmod(F.xxhash64("id", "first_token"), F.lit(GROUPS))
    )
    # A sequence's number in its bucket: those in earlier groups, then its place in its own group.
    sizes = placed.groupBy("bucket", "part").agg(F.count("*").alias("size"))
    earlier = Window.partitionBy("bucket").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("bucket", "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("bucket", "part").orderBy("id", "first_token", "n_tokens"))
    numbered = placed.withColumn("place", place).join(F.broadcast(offsets), ["bucket", "part"], "left")
    in_batch = F.greatest(F.floor(F.lit(batch_tokens) / F.col("bucket")), F.lit(1))
    return numbered.select(
        F.col("id").alias(id_column),
        "first_token",
        "n_tokens",
        F.col("bucket").alias("padded_length"),
        F.floor((F.col("offset") + F.col("place") - 1) / in_batch).alias("batch"),
        *text,
    )


def run_pack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in batches of 65,536 tokens."""
    return pack(read_table(spark, tables_dir, "documents"), word_pieces(F.col("text")))
