"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint takes the majority of each bit over the hashes of all word shingles.
Two fingerprints link when they differ in at most ``max_distance`` bits.

Fingerprints that differ in d bits agree in all but d of their eight bytes. So each
fingerprint goes to one group for every choice of d bytes, named by the bytes left.
A group holds at most 256 ** d different fingerprints, however large the corpus, and
its BK-tree finds the links inside. Fingerprints meet by shuffle; none are gathered
on the driver. Copies of a text share one fingerprint and count as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.llm.columns import unused
from balancete.llm.words import NOT_BLANK, slices, split_words, within
from balancete.operators.components import components
from balancete.sources.tables import read_table
from balancete.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def _ones(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often each of the 64 bits is set in each group of consecutive hashes."""
    # Eight one-byte counters share a 64-bit sum, so that no sum may have over 255 terms.
    pieces = -(-counts // 255)
    begin = np.repeat(np.cumsum(counts) - counts, pieces) + 255 * within(pieces)
    bits = np.unpackbits(hashes, axis=1).view(np.uint64)
    sums = np.add.reduceat(bits, begin, axis=0).view(np.uint8).astype(np.int64)
    return np.add.reduceat(sums, np.cumsum(pieces) - pieces, axis=0)


def fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """SimHash fingerprints as unsigned 64-bit values; zero for a text without words."""
    out = []
    for rows in slices(texts):
        words = split_words(texts[rows], NOT_BLANK).joined()
        # A text of fewer words than a shingle is one shingle.
        counts = np.where(words.counts > 0, np.maximum(words.counts - shingle_words + 1, 1), 0)
        begin = np.repeat(words.first[:-1], counts) + within(counts)
        last = np.minimum(begin + shingle_words, np.repeat(words.first[1:], counts)) - 1
        text, digest = words.data.tobytes(), xxhash.xxh64_digest
        spans = zip(words.starts[begin].tolist(), words.ends[last].tolist(), strict=True)
        hashes = np.frombuffer(b"".join([digest(text[a:b], HASH_SEED) for a, b in spans]), dtype=np.uint8).reshape(-1, 8)
        values = np.zeros(len(counts), dtype=np.uint64)
        full = np.flatnonzero(counts)
        if len(full):
            majority = np.packbits(2 * _ones(hashes, counts[full]) > counts[full, None], axis=1)
            values[full] = majority.view(">u8")[:, 0]
        out.append(values)
    return np.concatenate(out) if out else np.zeros(0, dtype=np.uint64)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a bigint."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints(texts, shingle_words).view(np.int64))

    return simhash(text)


class BKTree:
    """Integers by Hamming distance: a child hangs from its parent on the edge of their distance."""

    def __init__(self, root: int):
        self.root = root
        self.edges: dict[int, dict[int, int]] = {root: {}}

    def add(self, value: int) -> None:
        node = self.root
        while node != value:
            distance = (node ^ value).bit_count()
            child = self.edges[node].get(distance)
            if child is None:
                self.edges[node][distance] = value
                self.edges[value] = {}
                return
            node = child

    def near(self, value: int, radius: int) -> Iterator[int]:
        """Held values within ``radius`` bits; only edges that can lead to one are followed."""
        ahead = [self.root]
        while ahead:
            node = ahead.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                yield node
            edges = self.edges[node]
            for step in range(distance - radius, distance + radius + 1):
                if step in edges:
                    ahead.append(edges[step])


def _group_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join whatever is reachable inside one group: one fewer than its members at most."""
    tree = BKTree(values[0])
    leader = {values[0]: values[0]}

    def lead(value: int) -> int:
        while leader[value] != value:
            leader[value] = value = leader[leader[value]]
        return value

    for value in values[1:]:
        if value in leader:
            continue
        leader[value] = value
        for other in tree.near(value, radius):
            a, b = lead(value), lead(other)
            if a != b:
                leader[a] = b
                yield value, other
        tree.add(value)


def fingerprint_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that join all fingerprints reachable over ``max_distance`` bits or fewer."""
    value = F.col("fingerprint")
    keys = []
    for number, free in enumerate(combinations(range(8), max_distance)):
        mask = sum(0xFF << 8 * byte for byte in range(8) if byte not in free)
        mark = number << 8 * free[0] if free else 0  # tells apart groups of other choices
        signed = [x - (1 << 64) if x >> 63 else x for x in (mask, mark)]
        keys.append(value.bitwiseAND(F.lit(signed[0])).bitwiseOR(F.lit(signed[1])))
    groups = (
        distinct.select(F.explode(F.array(*keys)).alias("key"), value)
        .groupBy("key")
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0)
            values = members.flatten().to_numpy().view(np.uint64).tolist()
            ends = np.cumsum(members.value_lengths().to_numpy()).tolist()
            groups = (values[begin:end] for begin, end in zip([0, *ends], ends, strict=False))
            found = [link for group in groups for link in _group_links(group, max_distance)]
            links = np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    return groups.mapInArrow(search, "a bigint, b bigint")


def _grouped(documents: DataFrame, id_column: str, text_column: str, shingle_words: int, max_distance: int) -> tuple[DataFrame, DataFrame]:
    """Each row's id, fingerprint and key; each fingerprint's group and that group's first row."""
    marked = materialize(
        documents.select(
            F.col(id_column).alias("id"),
            fingerprint(F.col(text_column), shingle_words).alias("fingerprint"),
            F.xxhash64(id_column, text_column).alias("row_key"),
        ),
        "fingerprints",
    )
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row_key")).alias("first")
    distinct = materialize(marked.groupBy("fingerprint").agg(first), "distinct-fingerprints")
    reached = components(fingerprint_links(distinct, max_distance))
    grouped = distinct.join(reached, distinct.fingerprint == reached.node, "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"), "first"
    )
    least = grouped.groupBy("component").agg(F.min("first").alias("first"))
    return marked, materialize(grouped.drop("first").join(least, "component"), "fingerprint-groups")


def near_duplicate_groups(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Fingerprint and component of every document.

    Returns the id column, ``fingerprint`` (bigint) and ``component_id``, the smallest id
    reachable over linked fingerprints, the document's own included. Every row
    of ``documents`` gives one row, repeated rows and ids included. A null or
    empty text has fingerprint zero and links like any other; a null id names a
    component only if it has no other. Other columns are not read.
    """
    marked, groups = _grouped(documents, id_column, text_column, shingle_words, max_distance)
    named = groups.select("fingerprint", F.col("first.id").alias("component_id"))
    return marked.join(named, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def keep_one_per_group(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """``documents`` with one row of each near-duplicate group: one that has the group's smallest id."""
    _, groups = _grouped(documents, id_column, text_column, shingle_words, max_distance)
    key = unused(documents, "row_key")
    kept = groups.select(F.col("first.row_key").alias(key)).distinct()
    keyed = documents.withColumn(key, F.xxhash64(id_column, text_column))
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).select(*documents.columns)


def run_near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, with fingerprints as 16 hexadecimal digits."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
