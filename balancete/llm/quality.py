"""Quality scores of documents by logistic regression over hashed word n-grams.

Words and runs of punctuation are the tokens. Features are single tokens, pairs, and
one feature for a token that repeats one of the two before it. Follow-the-regularised-
leader updates learn the weights on a bounded sample of labelled documents, in a few
shards side by side whose weights are averaged; a score is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.llm.columns import unused
from balancete.llm.words import ALPHANUMERIC, NOT_BLANK, runs, slices, split_words
from balancete.sources.tables import read_table

FEATURE_BITS = 18
BIAS, REPEAT = 0, 1  # features of their own
#: At most about so many labelled documents are learnt from, picked by the hash of their id.
TRAINING_DOCUMENTS = 20_000
SHARDS = 6
KINDS = np.where(ALPHANUMERIC, 1, np.where(NOT_BLANK, 2, 0)).astype(np.uint8)


@dataclass
class Features:
    """Features of several texts, one entry for each time a text has one."""

    slots: np.ndarray
    texts: np.ndarray
    scale: np.ndarray  # one per text, by which its counts are multiplied


def features(texts: pa.Array) -> Features:
    words = split_words(texts, KINDS)
    hashes = words.hashes
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    same = np.zeros(len(hashes), dtype=bool)
    for back in (1, 2):
        same[back:] |= (hashes[back:] == hashes[:-back]) & (text[back:] == text[:-back])
    pairs, first = runs(hashes, words.first, 2)
    slots = (np.concatenate((hashes, pairs)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    everyone = np.arange(len(words.counts))
    owner = np.concatenate((text, np.repeat(everyone, np.diff(first)), text[same], everyone))
    slots = np.concatenate((np.maximum(slots, 2), np.full(same.sum(), REPEAT), np.full(len(everyone), BIAS)))
    return Features(slots, owner, 1 / np.sqrt(np.bincount(owner, minlength=len(everyone))))


class Leader:
    """Follow-the-regularised-leader for logistic loss, with a learning rate per feature."""

    def __init__(self, rate: float = 2.0, smoothing: float = 1.0, l1: float = 0.0, l2: float = 1e-3):
        self.rate, self.smoothing, self.l1, self.l2 = rate, smoothing, l1, l2
        self.pull = np.zeros(1 << FEATURE_BITS)
        self.squares = np.zeros(1 << FEATURE_BITS)

    def weights(self, slots: np.ndarray | slice = slice(None)) -> np.ndarray:
        pull = self.pull[slots]
        shrunk = np.sign(pull) * np.maximum(np.abs(pull) - self.l1, 0)
        return -shrunk / ((self.smoothing + np.sqrt(self.squares[slots])) / self.rate + self.l2)

    def learn(self, slots: np.ndarray, values: np.ndarray, label: float) -> None:
        weights = self.weights(slots)
        slope = (_logistic(weights @ values) - label) * values
        squares = self.squares[slots]
        self.pull[slots] += slope - (np.sqrt(squares + slope**2) - np.sqrt(squares)) / self.rate * weights
        self.squares[slots] = squares + slope**2


def _logistic(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def train(documents: DataFrame, labels: DataFrame, epochs: int = 4) -> np.ndarray:
    """Weights learnt from ``documents`` (doc_id, text) with a ``quality`` of 0 or 1 in ``labels``.

    Rows with another or no quality are left out; a document labelled more than once takes
    the larger label. Without any labelled document all weights are zero, and every score is 0.5.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    share = min(1.0, TRAINING_DOCUMENTS / max(known.count(), 1))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    sample = known.where(place < int(share * (1 << 20)))
    labelled = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "label")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            texts, labels = batch.column("text"), batch.column("label").to_numpy()
            for rows in slices(texts):
                found = features(texts[rows])
                cells, counts = np.unique(found.texts << FEATURE_BITS | found.slots, return_counts=True)
                owner, slots = cells >> FEATURE_BITS, (cells & ((1 << FEATURE_BITS) - 1)).astype(np.int32)
                values = (counts * found.scale[owner]).astype(np.float32)
                cuts = np.searchsorted(owner, np.arange(1, rows.stop - rows.start))
                examples += zip(np.split(slots, cuts), np.split(values, cuts), labels[rows], strict=True)
        leader, order = Leader(), np.random.default_rng(len(examples))
        for _ in range(epochs if examples else 0):
            for at in order.permutation(len(examples)):
                leader.learn(*examples[at])
        weights = leader.weights()
        slots = np.flatnonzero(weights)
        if examples:
            yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(weights[slots]), pa.array(slots == BIAS)], ["slot", "weight", "shard"])

    # Sorted by id, so that a rerun sees the documents of a shard in the same order.
    shards = labelled.repartition(SHARDS, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    learnt = shards.mapInArrow(learn, "slot bigint, weight double, shard boolean")
    sums = learnt.groupBy("slot").agg(F.sum("weight").alias("weight"), F.count_if("shard").alias("shards")).toPandas()
    weights = np.zeros(1 << FEATURE_BITS)
    weights[sums.slot.to_numpy(dtype=np.int64)] = sums.weight / max(sums.shards.max() if len(sums) else 1, 1)
    return weights


def quality_score(spark: SparkSession, weights: np.ndarray, text: Column) -> Column:
    """Score from 0 to 1 of each whole text; a null text scores as an empty one."""
    shared = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for rows in slices(texts):
            found = features(texts[rows])
            out.append(_logistic(np.bincount(found.texts, shared.value[found.slots]) * found.scale))
        return pa.array(np.concatenate(out))

    return score(text)


def _remainder(divisor: int) -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor, F.lit(-1))


def drop_low_quality(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``documents`` whose text scores at least ``threshold`` after learning from all labels."""
    score = unused(documents, "score")
    scored = documents.withColumn(score, quality_score(documents.sparkSession, train(documents, labels), F.col("text")))
    return scored.where(F.col(score) >= threshold).select(*documents.columns)


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt without the third of the documents that is held out."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels")
    weights = train(documents.where(_remainder(3) != 1), labels.where(_remainder(3) != 1))
    return documents.select(
        "doc_id", (_remainder(3) == 1).alias("held_out"), quality_score(spark, weights, F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
