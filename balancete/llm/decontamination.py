"""Benchmark passages inside documents, by Wu-Manber search over words.

The texts to find are all windows of ten consecutive words of the benchmark items; an
item of fewer words is one window. The search looks at the last two words under a
window: a shift table says how far it can move on. Where it can't, the
hash of the words selects the windows that may end there, and comparing word by word
confirms them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.llm.columns import unused
from balancete.llm.words import ALPHANUMERIC, mixed, runs, slices, split_words, within
from balancete.sources.tables import read_table
from balancete.workspace import materialize

WINDOW_WORDS = 10
#: Benchmark text searched for in one pass. A larger benchmark takes several passes.
PASS_BYTES = 32 << 20
SHIFT_BITS = 20
#: A search starts anew after so many window positions, so that long texts are searched side by side.
STRIDE = 128

HITS = "struct<n_words: bigint, begins: array<int>, ends: array<int>, items: array<string>>"
HITS_ARROW = pa.struct(
    [("n_words", pa.int64()), ("begins", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))]
)


def _block(hashes: np.ndarray, last: np.ndarray, length: int) -> np.ndarray:
    """Slot in the shift table of the block of words that ends at ``last``."""
    value = hashes[last]
    if length > 1:
        value = value + mixed(hashes[last - 1])
    return (value >> np.uint64(64 - SHIFT_BITS)).astype(np.int64)


@dataclass
class Windows:
    """Windows of one length: their words, the items that hold each, and the search tables."""

    length: int
    words: np.ndarray  # one row of word hashes per distinct window
    keys: np.ndarray  # hash of each row, ascending
    owners: list[frozenset[int]]
    shifts: np.ndarray

    @classmethod
    def build(cls, length: int, words: np.ndarray, items: np.ndarray) -> Windows:
        keys, _ = runs(words.ravel(), np.arange(len(words) + 1) * length, length)
        keys, at, group = np.unique(keys, return_index=True, return_inverse=True)
        owners = defaultdict(set)
        for window, item in zip(group.tolist(), items.tolist(), strict=True):
            owners[window].add(item)
        words = words[at]
        block = min(length, 2)
        shifts = np.full(1 << SHIFT_BITS, length - block + 1, dtype=np.int64)
        flat = words.ravel()
        for place in range(block - 1, length):
            slots = _block(flat, np.arange(len(words)) * length + place, length)
            shifts[slots] = np.minimum(shifts[slots], length - 1 - place)
        return cls(length, words, keys, [frozenset(owners[k]) for k in range(len(keys))], shifts)

    def search(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Last words of all occurrences, and the window found at each."""
        counts = np.maximum(np.diff(first) - self.length + 1, 0)
        starts = -(-counts // STRIDE)
        offset = within(starts) * STRIDE
        at = np.repeat(first[:-1] + self.length - 1, starts) + offset
        end = np.minimum(at + STRIDE, np.repeat(first[1:], starts))
        stops = [np.zeros(0, dtype=np.int64)]
        while len(at):
            shift = self.shifts[_block(hashes, at, self.length)]
            stops.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            ahead = at < end
            at, end = at[ahead], end[ahead]
        last = np.concatenate(stops)
        under = hashes[last[:, None] + np.arange(1 - self.length, 1)]
        keys, _ = runs(under.ravel(), np.arange(len(last) + 1) * self.length, self.length)
        window = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        same = (self.words[window] == under).all(axis=1)
        return last[same], window[same]


def build_windows(texts: list[str | None]) -> list[Windows]:
    """Search tables for all windows of the items, by window length."""
    words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC)
    by_length = defaultdict(list)
    for item, count in enumerate(words.counts.tolist()):
        length = min(count, WINDOW_WORDS)
        if length:
            own = words.hashes[words.first[item] : words.first[item + 1]]
            rows = np.lib.stride_tricks.sliding_window_view(own, length)
            by_length[length].append((rows, np.full(len(rows), item)))
    return [Windows.build(n, *(np.concatenate(x) for x in zip(*found, strict=True))) for n, found in sorted(by_length.items())]


def _search(texts: pa.Array, before: pa.Array | None, windows: list[Windows], names: list[str | None]) -> Iterator[dict]:
    for rows in slices(texts):
        words = split_words(texts[rows], ALPHANUMERIC)
        edges = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        items: list[set[str]] = [set() for _ in words.counts]
        if before is not None:
            for row, hits in enumerate(before[rows].to_pylist()):
                np.add.at(edges, words.first[row] + np.array(hits["begins"], dtype=np.int64), 1)
                np.add.at(edges, words.first[row] + np.array(hits["ends"], dtype=np.int64), -1)
                items[row].update(hits["items"])
        for table in windows:
            last, window = table.search(words.hashes, words.first)
            np.add.at(edges, last - table.length + 1, 1)
            np.add.at(edges, last + 1, -1)
            text = np.searchsorted(words.first, last, side="right") - 1
            for row, found in set(zip(text.tolist(), window.tolist(), strict=True)):
                items[row].update(names[item] for item in table.owners[found] if names[item] is not None)
        hit = np.concatenate(([False], np.cumsum(edges[:-1]) > 0, [False]))
        hit = np.flatnonzero(hit[1:] != hit[:-1])
        begins, ends = hit[::2], hit[1::2]
        for row, (first, end) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
            # A hit may run on from one text into the next, so it is cut at both ends.
            a, b = np.searchsorted(ends, first, side="right"), np.searchsorted(begins, end)
            yield {
                "n_words": int(end - first),
                "begins": np.maximum(begins[a:b] - first, 0).tolist(),
                "ends": (np.minimum(ends[a:b], end) - first).tolist(),
                "items": sorted(items[row]),
            }


def _found(text: Column, before: Column | None, tables: Broadcast) -> Column:
    """Hits of one pass over ``text``, together with those of earlier passes."""

    @F.arrow_udf(HITS)
    def first(texts: pa.Array) -> pa.Array:
        return pa.array(_search(texts, None, *tables.value), type=HITS_ARROW)

    @F.arrow_udf(HITS)
    def further(texts: pa.Array, before: pa.Array) -> pa.Array:
        return pa.array(_search(texts, before, *tables.value), type=HITS_ARROW)

    return first(text) if before is None else further(text, before)


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, text: Column, into: str) -> DataFrame:
    """``documents`` with a struct column ``into`` of the benchmark passages in each text.

    The struct holds the number of words, begin and end (exclusive) of each run of words
    inside any occurrence of a window, and the ids of the items whose windows occur. Texts and items are
    taken whole; a null one has no words. Rows that repeat an item count once, and an
    item whose id is null marks words but is not named. An empty benchmark hits nothing.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // PASS_BYTES) or 1
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number).collect()
        tables = documents.sparkSession.sparkContext.broadcast((build_windows([x.text for x in part]), [x.item for x in part]))
        documents = documents.withColumn(into, _found(text, F.col(into) if number else None, tables))
        if passes > 1:  # a task then holds the tables of one pass only
            documents = materialize(documents, "benchmark-hits")
    return documents


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """``documents`` without those that hold a benchmark window."""
    hits = unused(documents, "hits")
    found = benchmark_hits(documents, benchmark, F.col(text_column), hits)
    return found.where(F.size(F.col(hits).begins) == 0).select(*documents.columns)


def run_benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document comes from benchmark items, and from which."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    hits = benchmark_hits(documents, read_table(spark, tables_dir, "benchmark"), F.col("text"), "hits").select("doc_id", "hits")
    n_hit = F.aggregate(F.zip_with("hits.begins", "hits.ends", lambda a, b: (b - a).cast("bigint")), F.lit(0).cast("bigint"), lambda x, y: x + y)
    return hits.select(
        "doc_id",
        F.col("hits.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("hits.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        (F.size("hits.begins") > 0).alias("contaminated"),
    )
