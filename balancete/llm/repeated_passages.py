"""Documents that share near-duplicate passages of fifty words or more.

The elements of a text are its shingles of five words. Passages of fifty words are near-duplicates from a similarity of 0.8 on, so
at most five of their shingles are found nowhere else. Half of all shingles, chosen by hash, are counted
first; only stretches of a text whose shingles repeat go on.

For several hash functions, a Cartesian tree over a stretch splits it at its least shingle, then splits both sides again, down
to the length of a passage. Each node is a compact window: all passages inside it that hold its least shingle have
that shingle as their signature. Common shingles rank last, so that a notice in very many texts gives a signature only where nothing
rarer is near. The least shingle on either side of the node's own completes the key, and texts with passages in
common meet by it. Every text of a key is compared with the key's first text, which joins nearly all that belong
together. Where a key's texts are still in several parts, each is compared with all of the other parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.llm.frequent_hashes import frequent_hashes, is_set
from balancete.llm.words import ALPHANUMERIC, mixed, runs, slices, split_words, within
from balancete.operators.components import components
from balancete.sources.tables import read_table
from balancete.workspace import materialize

SHINGLE_WORDS = 5
PASSAGE_WORDS = 50
#: Shingles of the shortest passage.
PASSAGE = PASSAGE_WORDS - SHINGLE_WORDS + 1
SIMILARITY = 0.8
#: Shingles of a passage that need not occur in its near-duplicate.
ODD = PASSAGE - int(np.ceil(2 * PASSAGE * SIMILARITY / (1 + SIMILARITY)))
#: Shingles beside a window's least one that complete its key: a passage has so many on one side at least.
SIDE = PASSAGE // 2 - 1
HASH_FUNCTIONS = 3
#: How often a shingle counts as common.
COMMON = 32
#: Shingles whose trees are built at once, and the longest stretch of one tree; longer ones overlap by a passage.
BLOCK = 1 << 17
#: Pairs of passages compared at once.
COMPARED = 512
NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, ALPHANUMERIC)
    return runs(words.hashes, words.first, SHINGLE_WORDS)


def _counted(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(1)) == 0


def _counted_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for rows in slices(batch.column("text")):
            hashes, _ = _shingles(batch.column("text")[rows])
            yield hashes[_counted(hashes)]


def repeated_shingles(texts: DataFrame) -> list[np.ndarray]:
    """Bits for the counted shingles that occur twice or more, and for the common ones."""
    return frequent_hashes(texts.select("text"), _counted_shingles, (2, COMMON))


def stretches(lone: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the stretches of texts in which every shingle is in a passage with at most ``ODD`` ``lone`` ones."""
    counts = np.maximum(np.diff(first) - PASSAGE + 1, 0)
    starts = np.repeat(first[:-1], counts) + within(counts)
    held = np.concatenate(([0], np.cumsum(lone)))
    starts = starts[held[starts + PASSAGE] - held[starts] <= ODD]
    text = np.searchsorted(first, starts, side="right")
    new = np.flatnonzero(np.diff(starts, prepend=-PASSAGE - 1) > PASSAGE) if len(starts) else starts
    new = np.union1d(new, np.flatnonzero(np.diff(text, prepend=-1))).astype(np.int64)
    begin, end = starts[new], starts[np.append(new[1:], len(starts))[: len(new)] - 1] + PASSAGE
    # Long stretches become several, so that a tree's size is bounded.
    pieces = np.maximum(-(-(end - begin - PASSAGE) // (BLOCK - PASSAGE)), 1)
    at = np.repeat(begin, pieces) + within(pieces) * (BLOCK - PASSAGE)
    return at, np.minimum(at + BLOCK, np.repeat(end, pieces))


class LeastShingle:
    """Places of the least of any consecutive values, from a table for lengths that are powers of two."""

    def __init__(self, order: np.ndarray, longest: int):
        self.order, places = order, np.arange(len(order), dtype=np.int32)
        self.table = [places]
        for step in (1 << k for k in range(int(longest).bit_length() - 1)):
            places = self.lesser(places, np.append(places[step:], np.full(min(step, len(places)), places[-1])))
            self.table.append(places)
        self.table = np.array(self.table)

    def lesser(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        return np.where(self.order[two] < self.order[one], two, one)

    def within(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        level = np.frexp((end - begin).astype(np.float64))[1] - 1
        return self.lesser(self.table[level, begin], self.table[level, end - (1 << level)])


def window_keys(hashes: np.ndarray, order: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and places of the compact windows of the stretches from ``begin`` to ``end``."""
    least = LeastShingle(order, int((end - begin).max(initial=1)))
    keys, places, low, high = [], [], begin, end
    bounds = begin, end
    while len(low):
        at = least.within(low, high).astype(np.int64)
        known = order[at] < NEVER
        low, high, at, bounds = low[known], high[known], at[known], tuple(x[known] for x in bounds)
        for side, (left, right) in enumerate(((at - SIDE, at), (at + 1, at + 1 + SIDE))):
            inside = (left >= bounds[0]) & (right <= bounds[1])
            beside = least.within(left[inside], right[inside])
            keys.append(mixed(mixed(hashes[at[inside]]) + hashes[beside] + np.uint64(side)))
            places.append(at[inside])
        low, high, bounds = np.append(low, at + 1), np.append(at, high), tuple(np.append(x, x) for x in bounds)
        going = high - low >= PASSAGE
        low, high, bounds = low[going], high[going], tuple(x[going] for x in bounds)
    return np.concatenate([np.zeros(0, np.uint64), *keys]), np.concatenate([np.zeros(0, np.int64), *places])


def _keyed(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per repeating stretch: its shingles as 32-bit hashes, and the keys of its windows with their places in it."""
    schema = pa.schema([("name", pa.int64()), ("begin", pa.int32()), ("shingles", pa.list_(pa.int32())), ("keys", pa.list_(pa.int64())), ("places", pa.list_(pa.int32()))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice, common = shared.value
        for batch in batches:
            for rows in slices(batch.column("text")):
                hashes, first = _shingles(batch.column("text")[rows])
                counted = _counted(hashes)
                repeated = counted & is_set(twice, hashes)
                begin, end = stretches(counted & ~repeated, first)
                if not len(begin):
                    continue
                owner = np.searchsorted(first, begin, side="right") - 1
                names = batch.column("name").to_numpy()[rows][owner]
                rank = is_set(common, hashes).astype(np.uint64) << np.uint64(63)
                block = np.cumsum(end - begin) // BLOCK
                for number in np.unique(block):
                    own = np.flatnonzero(block == number)
                    low, high = begin[own].min(), end[own].max()
                    keys, places = [], []
                    for function in range(HASH_FUNCTIONS):
                        order = np.where(repeated[low:high], rank[low:high] | mixed(hashes[low:high] + np.uint64(function)) >> np.uint64(1), NEVER)
                        found = window_keys(hashes[low:high], order, begin[own] - low, end[own] - low)
                        keys.append(found[0])
                        places.append(found[1] + low)
                    keys, places = np.concatenate(keys), np.concatenate(places)
                    line = np.searchsorted(begin[own], places, side="right") - 1
                    sort = np.lexsort((keys, line))
                    sort = sort[(np.diff(line[sort], prepend=-1) != 0) | (np.diff(keys[sort], prepend=np.uint64(0)) != 0)]
                    keys, places, line = keys[sort], places[sort], line[sort]
                    cuts = np.searchsorted(line, np.arange(len(own) + 1)).astype(np.int32)
                    sizes = end[own] - begin[own]
                    short = (hashes[np.repeat(begin[own], sizes) + within(sizes)] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(names[own]),
                            pa.array((begin[own] - first[owner[own]]).astype(np.int32)),
                            pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), pa.array(short)),
                            pa.ListArray.from_arrays(cuts, pa.array(keys.view(np.int64))),
                            pa.ListArray.from_arrays(cuts, pa.array((places - begin[own][line]).astype(np.int32))),
                        ],
                        schema=schema,
                    )

    return find


def near_duplicates(ones: pa.ListArray, twos: pa.ListArray) -> np.ndarray:
    """For each pair of shingle lists, whether the first has a passage that is similar enough to the second's shingles."""
    out = np.zeros(len(ones), dtype=bool)
    for low in range(0, len(ones), COMPARED):
        (one, has_one), (two, has_two) = (_padded(side.slice(low, COMPARED)) for side in (ones, twos))
        found = np.zeros(one.shape, dtype=bool)
        for place in range(two.shape[1]):
            found |= (one == two[:, place, None]) & has_two[:, place, None]
        held = np.cumsum(np.pad(found & has_one, ((0, 0), (1, max(PASSAGE - one.shape[1], 0)))), axis=1, dtype=np.int32)
        common = (held[:, PASSAGE:] - held[:, :-PASSAGE]).max(axis=1)
        out[low : low + COMPARED] = common >= SIMILARITY * (2 * PASSAGE - common)
    return out


def _padded(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Lists as rows of one array, and which of its places they fill."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    filled = np.arange(sizes.max(initial=1)) < sizes[:, None]
    values = np.zeros(filled.shape, dtype=np.int32)
    values[filled] = lists.flatten().to_numpy()
    return values, filled


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        same = near_duplicates(batch.column("one"), batch.column("two"))
        yield batch.select(["name", "other"]).filter(pa.array(same))


def _around(found: DataFrame, places: DataFrame) -> DataFrame:
    """The shingles around ``places`` (name, begin, place), from ``PASSAGE`` before to as many after."""
    low = F.greatest(F.col("place") - PASSAGE, F.lit(0))
    around = F.slice("shingles", low + 1, F.col("place") + PASSAGE + 1 - low).alias("around")
    # Copies of a text have one name; the shingles of any of them do.
    return found.select("name", "begin", "shingles").join(places.distinct(), ["name", "begin"]).select("name", "begin", "place", around).dropDuplicates(["name", "begin", "place"])


def _links(found: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the ``pairs`` (name, at, other, other_at) with a near-duplicate passage around these places."""
    pairs = materialize(pairs, "passage-pairs")
    sides = pairs.select("name", "at.*").unionByName(pairs.select(F.col("other").alias("name"), "other_at.*"))
    around = materialize(_around(found, sides), "passage-shingles").select("name", F.struct("begin", "place").alias("at"), "around")
    one = around.withColumnRenamed("around", "one")
    two = around.select(F.col("name").alias("other"), F.col("at").alias("other_at"), F.col("around").alias("two"))
    compared = pairs.join(one, ["name", "at"]).join(two, ["other", "other_at"]).select("name", "other", "one", "two")
    return materialize(compared.mapInArrow(_verified, "name bigint, other bigint").distinct(), "passage-links")


def _with_first(keyed: DataFrame) -> DataFrame:
    """Every text of a key beside the first text of the key: (name, at, other, other_at)."""
    first = keyed.groupBy("key").agg(F.min("name").alias("other"), F.max("name").alias("last"), F.min_by("at", "name").alias("other_at"))
    # Stored, so that the join with them can split a key that very many texts share.
    first = materialize(first.where(F.col("other") < F.col("last")).drop("last"), "passage-leaders")
    return keyed.join(first, "key").where(F.col("name") != F.col("other")).drop("key")


def _joined(found: DataFrame, keyed: DataFrame) -> DataFrame:
    """Links between the texts of a key and its first one, for all keys, looked for at the first place where both meet."""
    pairs = _with_first(keyed)
    both = F.min(F.struct("at", "other_at")).alias("both")
    return _links(found, pairs.groupBy("name", "other").agg(both).select("name", "other", "both.*"))


def _rest(found: DataFrame, keyed: DataFrame, links: DataFrame) -> DataFrame:
    """Links between all texts of a key that ``links`` doesn't join.

    Texts of one part with the same words around the key's place count once, as they have the same links.
    """
    parts = components(links).select(F.col("node").alias("name"), F.col("component").alias("part"))
    parted = keyed.join(parts, "name", "left").withColumn("part", F.coalesce("part", "name"))
    split = materialize(parted.groupBy("key").agg(F.min("part").alias("least"), F.max("part").alias("most")).where("least < most").select("key"), "passage-split")
    apart = materialize(parted.join(split, "key").select("key", "part", "name", "at.*"), "passage-apart")
    around = _around(found, apart.select("name", "begin", "place"))
    texts = apart.join(around, ["name", "begin", "place"]).groupBy("key", "part", F.xxhash64("around")).agg(F.min_by(F.struct("name", "around"), "name").alias("text"))
    texts = materialize(texts.select("key", "part", "text.*"), "passage-rest")
    one = texts.select("key", "part", "name", F.col("around").alias("one"))
    two = texts.select("key", F.col("part").alias("other_part"), F.col("name").alias("other"), F.col("around").alias("two"))
    pairs = one.join(two, "key").where("part != other_part AND name > other").select("name", "other", "one", "two")
    return pairs.mapInArrow(_verified, "name bigint, other bigint").distinct()


def passage_links(texts: DataFrame) -> DataFrame:
    """Links (name, other) that join ``texts`` (name, text) with a common near-duplicate passage, directly or over others."""
    shared = texts.sparkSession.sparkContext.broadcast(repeated_shingles(texts))
    schema = "name bigint, begin int, shingles array<int>, keys array<bigint>, places array<int>"
    found = materialize(texts.mapInArrow(_keyed(shared), schema), "passage-windows")
    shared.destroy()
    windows = found.select("name", "begin", F.inline(F.arrays_zip("keys", "places")))
    keyed = windows.select(F.col("keys").alias("key"), "name", F.struct("begin", F.col("places").alias("place")).alias("at"))
    links = _joined(found, keyed)
    return links.unionByName(_rest(found, keyed, links)).distinct()


def passage_classes(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The class of every document: documents reachable over shared near-duplicate passages.

    Returns the id column, ``class_id`` (the smallest id of the class, the document's own included) and
    ``n_links``, the number of links found for its text. A document that shares no passage is a
    class of its own, and so is one that is null or shorter than a passage, unless it has an exact copy.
    Every row gives one row; a null id names a class only if it has no other.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    named = documents.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("name"), text.alias("text"))
    links = materialize(passage_links(named.where(F.length("text") >= 2 * PASSAGE_WORDS - 1).select("name", "text")).distinct(), "passage-links")
    reached = components(links)
    counted = links.select(F.explode(F.array("name", "other")).alias("node")).groupBy("node").agg(F.count("*").alias("n_links"))
    texts = materialize(named.groupBy("name").agg(F.min("id").alias("least_id")), "text-names")
    classes = texts.join(reached.join(counted, "node"), F.col("name") == F.col("node"), "left").select(
        "name", "least_id", F.coalesce("component", "name").alias("component"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
    least = classes.groupBy("component").agg(F.min("least_id").alias("class_id"))
    known = materialize(classes.join(least, "component").select("name", "class_id", "n_links"), "passage-classes")
    return named.select("id", "name").join(known, "name").select(F.col("id").alias(id_column), "class_id", "n_links")


def run_passage_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of all documents that share passages of fifty words or more."""
    return passage_classes(read_table(spark, tables_dir, "documents"))
