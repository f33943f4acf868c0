"""Phrases whose words stand together far more often than apart.

Candidates are found as Apriori does: a phrase occurs often enough only if the phrases in it do. One pass over the
texts per length sums phrases by hash, and what reaches the minimum sets a bit that the next length asks for. A last
pass counts the candidates themselves. Each block of texts, of bounded size, writes out its own as a double-array trie over
bytes, puts all their first words at its root and advances all of them at once, byte by byte; a phrase is counted wherever
one arrives at its end. Spark sums the blocks' counts by phrase. However many phrases there are, texts are read once per
length and once more, and no task holds the phrases of more than a block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balancete.llm.frequent_hashes import BITS, frequent_hashes, is_set
from balancete.llm.words import byte_class, mixed, slices, split_words, within
from balancete.sources.tables import read_table
from balancete.workspace import materialize

LONGEST = 4
#: Bytes of the phrases in one trie, and of the texts that it counts. Either ends a block; the next one has its own trie.
TRIE_BYTES = 2 << 20
BLOCK_BYTES = 8 << 20
UNKNOWN = "und"

WORD, BREAK = 1, 2
KINDS = np.where(byte_class(b".,;:!?\n\x0b\x0c\r"), BREAK, WORD).astype(np.uint8)
KINDS[list(b" \t")] = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Pieces:
    """Words of several texts, with the breaks between pieces as words of their own."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    room: np.ndarray  # words from each one to the end of its piece, itself included; 0 for a break
    lang: np.ndarray  # number of each word's language in ``langs``
    langs: list[str]

    def spaced(self) -> Pieces:
        """The same words with exactly one space after each."""
        sizes = self.ends - self.starts + 1
        data = self.data[np.repeat(self.starts, sizes) + within(sizes)]
        ends = np.cumsum(sizes) - 1
        data[ends] = 0x20
        return replace(self, data=data, starts=ends - sizes + 1, ends=ends)


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Pieces]:
    """The words of ``batches`` (``text``, ``lang``), about a megabyte at a time."""
    for batch in batches:
        coded = batch.column("lang").dictionary_encode()
        codes, langs = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_pylist()
        for rows in slices(batch.column("text")):
            # The line end keeps words of different texts apart.
            texts = pc.binary_join_element_wise(pc.fill_null(batch.column("text")[rows], ""), "\n", "")
            words = split_words(texts, KINDS)
            kinds = KINDS[words.data[words.starts]]
            breaks = np.flatnonzero(kinds == BREAK)
            room = breaks[np.searchsorted(breaks, np.arange(len(kinds)))] - np.arange(len(kinds))
            yield Pieces(words.data, words.starts, words.ends, words.hashes, room, np.repeat(codes[rows], words.counts), langs)


def phrases(own: Pieces, likely: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``longest``, where phrases begin whose parts may all be frequent, and the phrases' hashes."""
    seeds = np.array([xxhash.xxh64_intdigest(lang) for lang in own.langs], dtype=np.uint64)
    at = np.flatnonzero(own.room)
    hashes = mixed(own.hashes[at] * _STEP + seeds[own.lang[at]])
    yield at, hashes
    for length in range(2, longest + 1):
        frequent = np.zeros(len(own.starts) + 1, dtype=bool)
        frequent[at] = is_set(likely, hashes)
        going = frequent[at] & frequent[at + 1] & (own.room[at] >= length)
        at = at[going]
        hashes = mixed(hashes[going] * _STEP + own.hashes[at + length - 1])
        yield at, hashes


def _hashed(shared: Broadcast, length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]:
    """Hashes of all phrases of ``length`` words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for own in pieces(batches):
            *_, (_, hashes) = phrases(own, shared.value, length)
            yield hashes

    return run


def _likely(texts: DataFrame, least: int, longest: int) -> np.ndarray:
    """A bit for the hash of every phrase that occurs ``least`` times, and by chance for a few others."""
    bits = np.zeros(BITS >> 3, dtype=np.uint8)
    for length in range(1, longest + 1):
        shared = texts.sparkSession.sparkContext.broadcast(bits.copy())
        bits |= frequent_hashes(texts, _hashed(shared, length), (least,))[0]
        shared.destroy()
    return bits


def _strings(own: Pieces, first: np.ndarray, length: int) -> pa.Array:
    """The phrases of ``length`` words that begin at ``first``."""
    begin, sizes = own.starts[first], own.ends[first + length - 1] - own.starts[first]
    data = own.data[np.repeat(begin, sizes) + within(sizes)]
    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


class Known:
    """Hashes seen before, in two sorted arrays, so that adding a few does not sort all of them again."""

    def __init__(self):
        self.old = self.recent = np.zeros(0, dtype=np.uint64)

    def unseen(self, hashes: np.ndarray) -> np.ndarray:
        """Which of the sorted ``hashes`` are new; they are known from now on."""
        new = np.ones(len(hashes), dtype=bool)
        for held in filter(len, (self.old, self.recent)):
            new &= held[np.minimum(np.searchsorted(held, hashes), len(held) - 1)] != hashes
        self.recent = np.union1d(self.recent, hashes[new])
        if 4 * len(self.recent) > len(self.old):
            self.old, self.recent = np.union1d(self.old, self.recent), np.zeros(0, dtype=np.uint64)
        return new


class DoubleArray:
    """A trie over byte strings in two arrays: the child of state s by byte b is ``base[s] + b`` if ``parent`` of that is s."""

    def __init__(self, keys: pa.Array):
        order = pc.sort_indices(keys).to_numpy()
        keys = keys.take(pa.array(order)).cast(pa.large_binary())
        offsets, data = (np.frombuffer(x, t) for x, t in zip(keys.buffers()[1:], (np.int64, np.uint8), strict=True))
        starts, lengths = offsets[: len(keys)], np.diff(offsets[: len(keys) + 1])
        # Nodes by depth; those of one parent follow each other, as the keys are sorted.
        node, total, parents, labels = np.zeros(len(keys), dtype=np.int32), 1, [np.zeros(1, np.int32)], [np.zeros(1, np.uint8)]
        depth, going = 0, np.flatnonzero(lengths)
        while len(going):
            above, letter = node[going], data[starts[going] + depth]
            new = np.append(True, (above[1:] != above[:-1]) | (letter[1:] != letter[:-1]))
            parents.append(above[new])
            labels.append(letter[new])
            node[going] = total - 1 + np.cumsum(new)
            total, depth = total + len(parents[-1]), depth + 1
            going = going[lengths[going] > depth]
        parent, label = np.concatenate(parents), np.concatenate(labels)
        base, slot = self._placed(parent, label)
        self.base, self.parent, self.key = (np.full(int(slot.max()) + 257, x, dtype=np.int32) for x in (0, -1, -1))
        self.base[slot] = base
        self.parent[slot[1:]] = slot[parent[1:]]
        self.key[slot[node]] = order

    @staticmethod
    def _placed(parent: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bases of all nodes and their places, such that no two nodes share one."""
        random, size = np.random.default_rng(0), 2 * len(parent) + 512
        children = np.bincount(parent[1:], minlength=len(parent)).astype(np.int32)
        first = np.cumsum(children, dtype=np.int32) - children + 1
        base, slot = np.zeros(len(parent), np.int32), np.zeros(len(parent), np.int32)
        taken = np.full(size, -1, dtype=np.int32)
        taken[0] = 0
        # Nodes with many children are placed while there is room for them.
        for count in np.unique(children[children > 0])[::-1].tolist():
            left = np.flatnonzero(children == count)
            while len(left):
                tried = random.integers(1, len(taken) - 256, len(left))
                kids = first[left][:, None] + np.arange(count)
                wanted = tried[:, None] + label[kids]
                free = np.flatnonzero((taken[wanted] < 0).all(axis=1))
                claims, mine = wanted[free], left[free][:, None]
                taken[claims] = mine
                won = (taken[claims] == mine).all(axis=1)
                lost = claims[~won]
                # What losers took is free again, unless a winner holds it.
                taken[lost[taken[lost] == np.broadcast_to(mine[~won], lost.shape)]] = -1
                placed = free[won]
                base[left[placed]] = tried[placed]
                slot[kids[placed]] = wanted[placed]
                if 8 * len(placed) < len(left) or not len(placed):
                    taken = np.concatenate((taken, np.full(len(taken) // 2, -1, dtype=np.int32)))
                left = np.delete(left, placed)
        return base, slot

    def find(self, key: bytes) -> int:
        """The state that ``key`` leads to, or -1."""
        state = 0
        for byte in key:
            ahead = int(self.base[state]) + byte
            if self.parent[ahead] != state:
                return -1
            state = ahead
        return state

    def ends(self, data: np.ndarray, at: np.ndarray, states: np.ndarray) -> Iterator[np.ndarray]:
        """Keys that end where walks from ``states`` over the bytes from ``at`` on pass, all walks one byte at a time."""
        while len(at):
            keys = self.key[states]
            yield keys[keys >= 0]
            inside = at < len(data)
            if not inside.all():
                states, at = states[inside], at[inside]
            ahead = self.base[states] + data[at]
            right = self.parent[ahead] == states
            states, at = ahead[right], at[right] + 1


def _key(lang: str | pa.Array, phrase: pa.Array) -> pa.Array:
    """Language, line end, phrase, space: no phrase holds a line end, and a space ends each of its words."""
    return pc.binary_join_element_wise(lang, "\n", phrase, " ", "")


class Block:
    """Texts whose phrases are counted together: each different one that may be frequent, and where words begin."""

    def __init__(self, longest: int):
        self.known = [Known() for _ in range(longest)]
        self.found: list[pa.RecordBatch] = []
        self.places: list[tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]] = []
        self.phrase_bytes = self.text_bytes = 0

    def add(self, own: Pieces, likely: np.ndarray) -> None:
        own = own.spaced()
        for length, (at, hashes) in enumerate(phrases(own, likely, len(self.known)), 1):
            frequent = is_set(likely, hashes)
            at, hashes = at[frequent], hashes[frequent]
            if length == 1:
                self.places.append((own.data, own.starts[at].astype(np.int32), own.lang[at], own.langs))
            hashes, places = np.unique(hashes, return_index=True)
            first = at[places[self.known[length - 1].unseen(hashes)]]
            strings = _strings(own, first, length)
            langs = pa.array(own.langs, pa.string()).take(pa.array(own.lang[first]))
            self.found.append(pa.RecordBatch.from_arrays([langs, strings, pa.array(np.full(len(first), length, np.int32))], ["lang", "phrase", "words"]))
            self.phrase_bytes += strings.nbytes
        self.text_bytes += len(own.data)

    def counted(self) -> Iterator[pa.RecordBatch]:
        found = pa.Table.from_batches(self.found).combine_chunks()
        if not len(found):
            return
        trie = DoubleArray(_key(found.column("lang"), found.column("phrase")).combine_chunks())
        totals = np.zeros(len(found), dtype=np.int64)
        for data, starts, lang, langs in self.places:
            states = np.array([trie.find(f"{lang}\n".encode()) for lang in langs])[lang]
            ended = [np.zeros(0, np.int32), *trie.ends(data, starts[states >= 0], states[states >= 0])]
            totals += np.bincount(np.concatenate(ended), minlength=len(totals))
        yield from found.append_column("a", pa.array(totals)).to_batches()


def _counted(shared: Broadcast, longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How often phrases that may be frequent occur in each block of texts, and as an empty phrase all words of a language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = Block(longest)
        for own in pieces(batches):
            words = np.bincount(own.lang[own.room > 0], minlength=len(own.langs))
            nothing = [pa.array([""] * len(words), pa.string()), pa.array(np.zeros(len(words), np.int32))]
            yield pa.RecordBatch.from_arrays([pa.array(own.langs, pa.string()), *nothing, pa.array(words)], ["lang", "phrase", "words", "a"])
            block.add(own, shared.value)
            if block.phrase_bytes >= TRIE_BYTES or block.text_bytes >= BLOCK_BYTES:
                yield from block.counted()
                block = Block(longest)
        if block.found:
            yield from block.counted()

    return run


def phrase_counts(texts: DataFrame, least: int, longest: int = LONGEST) -> DataFrame:
    """Exact counts ``a`` of all phrases with ``least`` occurrences in ``texts`` (``text``, ``lang``).

    Returns ``lang``, ``phrase``, ``words`` (its length) and ``a``; the empty phrase has the number of all words of a language.
    """
    likely = texts.sparkSession.sparkContext.broadcast(_likely(texts, least, longest))
    counted = texts.mapInArrow(_counted(likely, longest), "lang string, phrase string, words int, a bigint")
    counts = counted.groupBy("lang", "phrase", "words").agg(F.sum("a").alias("a"))
    counts = materialize(counts.where(F.when(F.col("words") == 0, F.col("a") > 0).otherwise(F.col("a") >= least)), "frequent-phrases")
    likely.destroy()
    return counts


def _part(first: Column, length: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, length), " ")


def collocations(documents: DataFrame, least: int = 30, top: int = 2000, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The ``top`` phrases of two to four words of each language that keep together best.

    Texts are split into pieces at ``.,;:!?`` and line ends, and those into words at spaces and tabs, after A-Z became a-z. A null
    text has no words; a null language is ``und``. A phrase counts from ``least`` occurrences ``a`` on. Cutting it in two gives ``l``
    and ``r``, the occurrences of both parts, and the score ``floor(2000000 * a / (l + r))``; the cut with the lowest score
    counts, the first of several. A phrase inside a longer one with at least four fifths of its occurrences is left out.
    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``; ties rank by ``a``,
    then by the phrase's bytes. Repeated rows count again, an empty table has no phrases, and other columns are not read.
    """
    texts = documents.select(F.col(text_column).alias("text"), F.coalesce(F.col(lang_column), F.lit(UNKNOWN)).alias("lang"))
    counts = phrase_counts(texts, least)
    long = counts.where("words > 1")
    exact = "decimal(20,0)"

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: _part(at, size))))
    covering = long.where("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    covered = F.coalesce(100 * F.col("longer").cast(exact) >= 80 * F.col("a").cast(exact), F.lit(False))
    kept = long.join(covering, ["lang", "phrase"], "left").where(~covered).drop("longer")

    cuts = kept.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumn("first", _part(F.lit(1), F.col("cut"))).withColumn("rest", _part(F.col("cut") + 1, F.col("words") - F.col("cut")))
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("a").alias(count)), ["lang", part])
    cuts = cuts.withColumn("score", F.expr(f"(2000000 * CAST(a AS {exact})) DIV (CAST(l AS {exact}) + CAST(r AS {exact}))"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best).cast("bigint")).where(F.col("rank") <= top)
    words = counts.where("words = 0").select("lang", F.col("a").alias("n"))
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collocations of the table ``documents``, per language."""
    return collocations(read_table(spark, tables_dir, "documents"))
