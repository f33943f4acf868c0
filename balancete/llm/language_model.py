"""Log-probabilities of texts under a hierarchical Pitman-Yor language model.

The model has four kinds of restaurants, each of which asks the next for what its new tables
serve. The first serves stretches of words; a stretch ends with a word that marks an end by
its hash, about every sixteenth, or with the text. The second kind serves the words that follow a word, with one restaurant
for each preceding word; all of them share their parent, the third, which serves words without context. The fourth kind spells
words: one restaurant for each context of up to three letters, each of which shares its parent, the
restaurant after one letter fewer. So repeated passages, pairs of words and known words weigh by their
counts, and unknown words by their spelling. Each stretch sits at one table; seats of words and
letters are sampled by Gibbs sweeps, and probabilities of words without context and letters averaged over samples. All seats follow from
counts over the whole corpus and from hashes, so scores do not depend on how the input is partitioned.

The corpus is read once. Each task turns its documents into chunks: numbers into a list of the
chunk's different words. Pairs of words and stretches are counted by hash: each chunk sends its own as sorted, compressed lists, a range of
hashes meets in one group, and the chunk gets back the counts over the corpus in the same order. Counts stay in Spark at any size;
the spelling model has at most ``CONTEXTS * 256`` cells and is the only thing broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.llm.words import NOT_BLANK, mixed, slices, split_words, within
from balancete.sources.tables import read_table
from balancete.workspace import materialize

#: Words of one chunk of documents; a longer document is a chunk of its own.
CHUNK_WORDS = 4_500_000
#: Earlier letters that the spelling model looks at. It tells them apart by their five low bits.
LETTERS = 3
CONTEXTS = 32**LETTERS
CONCENTRATION = 1.0
BURN_IN, SAMPLES = 4, 4
END = np.uint64(0)  # stands for the end of a text, spelt as the empty word; the least hash, so first of a chunk's sorted words

#: A word ends a stretch if its hash is a multiple of this.
STRETCH = np.uint64(16)
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Tokens or pairs of a chunk that are worked on at once, so that only results are as long as the chunk.
AT_ONCE = 1 << 18

#: Bits of the hash of a pair of words, a stretch or a word that are its key.
KEY_BITS = 48
#: Groups that count pairs, then those for stretches, then those for words, each a range of keys.
PAIR_RANGES, STRETCH_RANGES, WORD_RANGES = 1 << 10, 1 << 6, 1 << 6

#: Documents of a chunk, their tokens as numbers into its list of words, and this list. Counts are
#: over training documents.
CHUNK = "chunk bigint, ids array<bigint>, lengths array<bigint>, training array<boolean>, tokens binary, words array<binary>, counts array<bigint>"
#: One chunk's keys of one range, and what comes back for them. The last four are over all keys of the range, and stand in one of its rows.
KEYS = "chunk bigint, range int, steps binary, counts binary"
TOTALS = "chunk bigint, range int, totals binary, customers bigint, tables bigint, once bigint, twice bigint"
TABLES = "word binary, count bigint, customers bigint, opened bigint"
SCORES = "id bigint, n_tokens bigint, n_known bigint, log_counts double, score double"


def packed(numbers: np.ndarray, width: int = 4) -> bytes:
    """Numbers of at most ``width`` bytes in compressed form, all their low bytes first."""
    planes = numbers.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(data: bytes, width: int = 4) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, dtype=np.uint8).reshape(width, -1).T).view(f"<u{width}")[:, 0].astype(np.int64)


class _Chunk:
    """Documents whose words are being gathered."""

    def __init__(self) -> None:
        self.ids: list[pa.Array] = []
        self.lengths: list[np.ndarray] = []
        self.slots: list[np.ndarray] = []
        self.hashes = [np.array([END])]
        self.words = [pa.array([b""], pa.large_binary())]
        self.counts = [np.zeros(1, dtype=np.int64)]
        self.training: list[np.ndarray] = []
        self.held = 1
        self.tokens = 0

    def add(self, ids: pa.Array, texts: pa.Array, training: np.ndarray) -> None:
        words = split_words(texts, NOT_BLANK).joined()
        hashes, at, slots = np.unique(words.hashes, return_index=True, return_inverse=True)
        learnt = np.bincount(slots, np.repeat(training, words.counts), minlength=len(hashes))
        every = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(words.starts), [None, pa.py_buffer(np.append(words.starts, len(words.data))), pa.py_buffer(words.data)]
        )
        self.ids.append(ids)
        self.lengths.append(words.counts)
        self.training.append(training)
        self.slots.append((slots + self.held).astype(np.int32))
        self.hashes.append(hashes)
        self.words.append(every.take(pa.array(at)))
        self.counts.append(learnt.astype(np.int64))
        self.counts[0] += int(training.sum())
        self.held += len(hashes)
        self.tokens += len(slots)

    def row(self, number: int) -> pa.RecordBatch:
        hashes, at, merged = np.unique(np.concatenate(self.hashes), return_index=True, return_inverse=True)
        counts = np.bincount(merged, np.concatenate(self.counts), minlength=len(hashes)).astype(np.int64)
        lengths = np.concatenate(self.lengths)
        # The end of each text is a token, the first of the chunk's words.
        tokens, spoken = np.zeros(self.tokens + len(lengths), dtype=np.int32), np.ones(self.tokens + len(lengths), dtype=bool)
        spoken[np.cumsum(lengths + 1) - 1] = False
        tokens[spoken] = merged.astype(np.int32)[np.concatenate(self.slots)]
        # Common words get small numbers, which take less room.
        common = np.argsort(-np.bincount(tokens, minlength=len(hashes)), kind="stable")
        rank = np.argsort(common).astype(np.int32)
        columns = {
            "chunk": number,
            "ids": pa.concat_arrays(self.ids),
            "lengths": lengths,
            "training": np.concatenate(self.training),
            "tokens": packed(rank[tokens]),
            "words": pa.concat_arrays(self.words).take(pa.array(at[common])),
            "counts": counts[common],
        }
        return pa.RecordBatch.from_arrays([_single(value) for value in columns.values()], list(columns))


def _single(value: int | bytes | np.ndarray | pa.Array) -> pa.Array:
    """An array of one value; an array becomes a list without a Python object per element."""
    if isinstance(value, int | bytes):
        return pa.array([value])
    values = value if isinstance(value, pa.Array) else pa.array(value)
    if pa.types.is_large_binary(values.type):
        values = values.cast(pa.binary())
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number, chunk = TaskContext.get().partitionId() << 16, _Chunk()
    for batch in batches:
        training = batch.column("training").to_numpy(zero_copy_only=False)
        for rows in slices(batch.column("text")):
            chunk.add(batch.column("id")[rows], batch.column("text")[rows], training[rows])
            if chunk.tokens >= CHUNK_WORDS:
                yield chunk.row(number)
                number, chunk = number + 1, _Chunk()
    if chunk.ids:
        yield chunk.row(number)


def word_hashes(words: pa.Array) -> np.ndarray:
    """A hash for each of a chunk's words; the end of a text has ``END``."""
    found = split_words(words, NOT_BLANK, lower=False)
    hashes = np.full(len(words), END)
    hashes[found.counts > 0] = found.hashes
    return hashes


def parts(size: int) -> Iterator[slice]:
    """Slices of ``AT_ONCE`` that cover ``size`` places."""
    return (slice(low, low + AT_ONCE) for low in range(0, size, AT_ONCE))


def distinct(values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Different ``values`` of so many bits, ascending, and the number of each value among them. Overwrites ``values``."""
    beside = len(values).bit_length()
    if bits + beside > 64:
        return np.unique(values, return_inverse=True)
    # Numbers that hold their own places sort several times faster than places by number.
    values <<= np.uint64(beside)
    values |= np.arange(len(values), dtype=np.uint64)
    values.sort()
    slots, found, last = np.zeros(len(values), dtype=np.int32), [], -1
    for part in parts(len(values)):
        places = (values[part] & np.uint64((1 << beside) - 1)).astype(np.int64)
        own = values[part] >> np.uint64(beside)
        new = np.append(not found or own[0] != found[-1][-1], own[1:] != own[:-1])
        slots[places] = last + np.cumsum(new)
        last += int(new.sum())
        if new.any():
            found.append(own[new])
    return np.concatenate(found) if found else values, slots


def by_key(keys: np.ndarray) -> np.ndarray:
    """The order of keys by those of their high bits that fit into 64 beside a place; nearly always all that matter."""
    beside = len(keys).bit_length()
    both = keys >> np.uint64(max(KEY_BITS + beside - 64, 0))
    both <<= np.uint64(beside)
    both |= np.arange(len(keys), dtype=np.uint64)
    both.sort()
    both &= np.uint64((1 << beside) - 1)
    return both.view(np.int64)


class Spoken:
    """A chunk's tokens, and the keys of its different pairs of words, stretches and words."""

    def __init__(self, row: pa.RecordBatch):
        lengths, words = (row.column(name).flatten() for name in ("lengths", "words"))
        self.lengths = lengths.to_numpy() + 1
        self.tokens = unpacked(row.column("tokens")[0].as_py()).astype(np.int32)
        hashes = word_hashes(words)
        ends = np.flatnonzero((hashes % STRETCH == 0)[self.tokens]) + 1
        self.starts = np.concatenate(([0], ends[:-1]))
        stretches, self.stretch = np.unique(self._stretches(hashes, ends), return_inverse=True)
        # The first word of a text follows the end of the text before, and that of the chunk its last end.
        bits = len(words).bit_length()
        both = np.roll(self.tokens, 1).astype(np.uint64)
        both <<= np.uint64(bits)
        both |= self.tokens.view(np.uint32)
        pairs, self.pair = distinct(both, 2 * bits)
        del both
        self.context, self.word = (pairs >> np.uint64(bits)).astype(np.int32), (pairs & np.uint64((1 << bits) - 1)).astype(np.int32)
        # The pairs' keys take the place of the pairs.
        self.pairs = pairs
        for part in parts(len(pairs)):
            pairs[part] = mixed(hashes[self.context[part]] * _STEP + hashes[self.word[part]]) >> np.uint64(64 - KEY_BITS)
        self.sides = self.pairs, stretches, hashes >> np.uint64(64 - KEY_BITS)

    def _stretches(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Keys of all stretches, in the chunk's order."""
        cuts = np.unique(np.append(np.searchsorted(self.starts, np.arange(0, len(self.tokens), AT_ONCE)), len(ends)))
        keys = [np.zeros(0, dtype=np.uint64)]
        for low, high in pairwise(cuts):
            starts, sizes = self.starts[low:high], ends[low:high] - self.starts[low:high]
            ordered = mixed(hashes[self.tokens[starts[0] : ends[high - 1]]] + within(sizes).astype(np.uint64) * _STEP)
            keys.append(np.add.reduceat(ordered, starts - starts[0]) >> np.uint64(64 - KEY_BITS))
        return np.concatenate(keys)

    def keys(self, training: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Ranges of keys with the steps between these and their counts in ``training`` documents: pairs, stretches, then words."""
        learnt = np.repeat(training, self.lengths)
        together, copied = (np.bincount(slots[own], minlength=len(keys)) for slots, own, keys in ((self.pair, learnt, self.pairs), (self.stretch, learnt[self.starts], self.sides[1])))
        first = 0
        for keys, own, ranges in zip(self.sides, (together, copied, counts), (PAIR_RANGES, STRETCH_RANGES, WORD_RANGES), strict=True):
            order = by_key(keys)
            keys, own = keys[order], own[order]
            lows = np.arange(ranges + 1, dtype=np.uint64) * np.uint64((1 << KEY_BITS) // ranges)
            cuts = np.searchsorted(keys, lows)
            for number in np.flatnonzero(np.diff(cuts)).tolist():
                held = slice(cuts[number], cuts[number + 1])
                yield first + number, np.diff(keys[held], prepend=lows[number]), own[held]
            first += ranges

    def counted(self, found: pa.Table) -> Counted:
        """What came back for this chunk's keys."""
        answers, totals = iter(found.sort_by("range").column("totals")), []
        for keys in self.sides:
            order, held = by_key(keys), 0
            totals.append(np.zeros(len(keys), dtype=np.int64))
            while held < len(keys):
                own = unpacked(next(answers).as_py(), 8)
                totals[-1][order[held : held + len(own)]] = own
                held += len(own)
        together, copied, alone = totals
        stands = (together & 1).astype(bool)
        together >>= 1
        return Counted(together, stands, copied >> 1, alone >> 1)


@dataclass
class Counted:
    """Counts over the corpus of a chunk's pairs, stretches and words, and which pairs the chunk stands for."""

    pairs: np.ndarray
    stands: np.ndarray
    stretches: np.ndarray
    words: np.ndarray


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for place in range(len(batch)):
            row = batch.slice(place, 1)
            training, own = (row.column(name).flatten().to_numpy(zero_copy_only=False) for name in ("training", "counts"))
            found = Spoken(row).keys(training, own)
            ranges, steps, counts = zip(*((number, packed(x, 8), packed(y)) for number, x, y in found), strict=True)
            columns = pa.array([row.column("chunk")[0].as_py()] * len(ranges)), pa.array(ranges, pa.int32()), pa.array(steps), pa.array(counts)
            yield pa.RecordBatch.from_arrays(list(columns), ["chunk", "range", "steps", "counts"])


def _added(group: pa.Table) -> pa.Table:
    """Twice each key's count over all chunks, and one more in the chunk that stands for the key."""
    keys = [np.cumsum(unpacked(x, 8)) for x in group.column("steps").to_pylist()]
    cuts = np.cumsum([0, *map(len, keys)])
    own = np.concatenate([unpacked(x) for x in group.column("counts").to_pylist()])
    found, first, slots = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    counts = np.bincount(slots, own, minlength=len(found)).astype(np.int64)
    answers = 2 * counts[slots]
    answers[first] += 1
    sums = np.zeros((4, len(keys)), dtype=np.int64)
    sums[:, 0] = counts.sum(), (counts > 0).sum(), (counts == 1).sum(), (counts == 2).sum()
    totals = pa.array([packed(answers[a:b], 8) for a, b in pairwise(cuts)], pa.binary())
    return pa.table([group.column("chunk"), group.column("range"), totals, *map(pa.array, sums)], names=["chunk", "range", "totals", "customers", "tables", "once", "twice"])


def seat(draw: Callable[[np.ndarray, int], np.ndarray], customers: np.ndarray, fresh: np.ndarray, discount: float) -> np.ndarray:
    """Tables that the customers of each dish open, seated one after the other.

    ``draw`` gives a number from 0 to 1 for each of some dishes with so many seated, ``fresh`` is the weight of a new table. Beyond sixteen
    customers those of a sixteenth more are seated at the odds of the first of them, and open as many tables
    as expected, rounded up or down by chance.
    """
    tables = np.minimum(customers, 1).astype(np.float64)
    seated, rows = 1, np.flatnonzero(customers > 1)
    while len(rows):
        group = max(1, seated // 16)
        new = fresh[rows] / (fresh[rows] + seated - discount * tables[rows])
        tables[rows] += np.floor(np.minimum(customers[rows] - seated, group) * np.clip(new, 0, 1) + draw(rows, seated))
        seated += group
        rows = rows[customers[rows] > seated]
    return tables


def hashed_draws(hashes: np.ndarray, sample: int) -> Callable[[np.ndarray, int], np.ndarray]:
    """Numbers from 0 to 1 that depend on the dish's hash, the sample and the customers seated, and on nothing else."""
    own = mixed(hashes + np.uint64(sample))
    return lambda rows, seated: mixed(own[rows] ^ np.uint64(seated)) / 2.0**64


def discount_of(once: float, twice: float) -> float:
    """The discount that fits how many dishes have one and two customers."""
    return float(np.clip(once / (once + 2 * twice) if once else 0.5, 0.05, 0.95))


@dataclass
class Level:
    """Restaurants after the same number of letters: customers and tables by cell (context, letter)."""

    cells: np.ndarray
    customers: np.ndarray
    tables: np.ndarray
    discount: float

    def totals(self, contexts: int) -> tuple[np.ndarray, np.ndarray]:
        context = self.cells >> 8
        return np.bincount(context, self.customers, minlength=contexts), np.bincount(context, self.tables, minlength=contexts)

    def predicted(self, parents: np.ndarray, contexts: int) -> np.ndarray:
        """Probability of each letter in each restaurant; ``parents`` has those of the level above."""
        customers, tables = self.totals(contexts)
        above = np.tile(parents, (contexts // len(parents), 1))
        out = above * ((CONCENTRATION + self.discount * tables) / (CONCENTRATION + customers))[:, None]
        out.ravel()[self.cells] += (self.customers - self.discount * self.tables) / (CONCENTRATION + customers)[self.cells >> 8]
        return out


def spelling_model(cells: np.ndarray, counts: np.ndarray, seed: int = 0) -> np.ndarray:
    """log10 of the probability of each letter after each context, averaged over Gibbs samples.

    ``cells`` are context * 256 + letter, ascending, and ``counts`` how often each occurs.
    """
    rng = np.random.default_rng(seed)
    levels = []
    for depth in range(LETTERS, -1, -1):
        discount = discount_of((counts == 1).sum(), (counts == 2).sum())
        levels.append(Level(cells, counts.astype(np.float64), np.minimum(counts, 1).astype(np.float64), discount))
        above = cells & ((32 ** max(depth - 1, 0) << 8) - 1)
        cells, parent = np.unique(above, return_inverse=True)
        counts = np.bincount(parent, np.minimum(counts, 1), minlength=len(cells))
    levels.reverse()
    total = np.zeros((CONTEXTS, 256))
    for sweep in range(BURN_IN + SAMPLES):
        letters = [np.full((1, 256), 1 / 256)]
        for depth, level in enumerate(levels):
            letters.append(level.predicted(letters[-1], 32**depth))
        if sweep >= BURN_IN:
            total += letters[-1] / SAMPLES
        for depth in range(LETTERS, -1, -1):
            level = levels[depth]
            contexts = 32**depth
            above = level.cells & ((max(contexts // 32, 1) << 8) - 1)
            _, tables = level.totals(contexts)
            fresh = (CONCENTRATION + level.discount * tables[level.cells >> 8]) * letters[depth].ravel()[above]
            level.tables = seat(lambda rows, _: rng.random(len(rows)), level.customers, fresh, level.discount)
            if depth:
                parents = levels[depth - 1]
                parents.customers = np.bincount(np.searchsorted(parents.cells, above), level.tables, minlength=len(parents.cells))
    return np.log10(total).astype(np.float32)


def spelt(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Cells of all letters of the words, each word followed by a blank, and each word's first cell."""
    lengths = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    lengths = np.where(lengths, lengths, 1)  # words come with their blank; the end of a text is a blank alone
    text = b"".join(word or b" " for word in words.to_pylist())
    letters = np.frombuffer(text, dtype=np.uint8).astype(np.int64)
    place, cells = within(lengths), letters.copy()
    for back in range(1, LETTERS + 1):
        earlier = np.concatenate((np.zeros(back, dtype=np.int64), letters[:-back]))[: len(letters)] & 31
        cells += np.where(place >= back, earlier, 0) << 8 + 5 * (back - 1)
    return cells, np.cumsum(lengths) - lengths


def _letter_counts(vocabulary: DataFrame, tables: Column) -> tuple[np.ndarray, np.ndarray]:
    """How often each cell occurs in the words, each taken as often as it has tables."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CONTEXTS * 256)
        for batch in batches:
            cells, first = spelt(batch.column("word"))
            lengths = np.diff(np.append(first, len(cells)))
            total += np.bincount(cells, np.repeat(batch.column("tables").to_numpy(), lengths), minlength=len(total))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "count"])

    counted = vocabulary.select("word", tables.cast("double").alias("tables")).mapInArrow(count, "cell bigint, count double")
    found = counted.groupBy("cell").agg(F.sum("count").alias("count")).orderBy("cell").toArrow()
    return found.column("cell").to_numpy(), found.column("count").to_numpy()


def _probabilities(vocabulary: DataFrame, spelling: np.ndarray, discount: float, customers: int, tables: float) -> DataFrame:
    """``vocabulary`` with ``tables`` (a sample) and ``score``, the log10 probability without context averaged over samples."""
    shared = vocabulary.sparkSession.sparkContext.broadcast(spelling)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, first = spelt(batch.column("word"))
            log_base = np.add.reduceat(shared.value.ravel()[cells].astype(np.float64), first) if len(first) else np.zeros(0)
            seated = batch.column("customers").to_numpy().astype(np.float64)
            hashes = batch.column("hash").to_numpy().view(np.uint64)
            weight = CONCENTRATION + discount * tables
            samples = [seat(hashed_draws(hashes, k), seated, weight * 10.0**log_base, discount) for k in range(SAMPLES)]
            log = _log_sum(seated - discount * np.mean(samples, axis=0), weight, log_base) - np.log10(CONCENTRATION + customers)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(samples[-1]), pa.array(log)], [*batch.schema.names, "tables", "score"])

    return vocabulary.select(F.xxhash64("word").alias("hash"), "*").mapInArrow(score, f"hash bigint, {TABLES}, tables double, score double")


def _log_sum(known: np.ndarray, weight: np.ndarray | float, log_parent: np.ndarray) -> np.ndarray:
    """log10 of ``known`` plus ``weight`` times the parent's probability, which may underflow if nothing is known."""
    return np.where(known > 0, np.log10(np.maximum(known + weight * 10.0**log_parent, 1e-300)), np.log10(weight) + log_parent)


@dataclass
class Seats:
    """What all restaurants of one kind hold: customers, tables (one for each dish at least) and their discount."""

    customers: int
    tables: int
    discount: float


def _seats(rows: DataFrame, *sums: Column) -> Seats:
    """Seats from the sums of customers, of dishes, and of those with one and two customers."""
    customers, dishes, once, twice = (x or 0 for x in rows.agg(*sums).first())
    return Seats(customers, dishes, discount_of(once, twice))


def pair_tables(spoken: Spoken, counted: Counted, pairs: Seats, part: slice) -> np.ndarray:
    """Tables of the second word of each pair in ``part`` in the restaurant of its first, after a sweep that begins with a table for every customer."""
    fresh = (CONCENTRATION + pairs.discount * counted.words[spoken.context[part]]) * (counted.words[spoken.word[part]] / max(pairs.customers, 1))
    return seat(hashed_draws(spoken.pairs[part], 0), counted.pairs[part], fresh, pairs.discount)


def _pair_seater(pairs: Seats) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each word of a chunk the tables that serve it after any word, and those that serve any word after it."""

    def run(chunk: pa.Table, found: pa.Table) -> pa.Table:
        row = chunk.to_batches()[0]
        spoken = Spoken(row)
        counted = spoken.counted(found)
        listed, counts = (row.column(name).flatten() for name in ("words", "counts"))
        customers, opened = np.zeros((2, len(listed)), dtype=np.int64)
        for part in parts(len(spoken.pairs)):
            tables = pair_tables(spoken, counted, pairs, part) * counted.stands[part]
            for total, side in ((customers, spoken.word), (opened, spoken.context)):
                total += np.bincount(side[part], tables, minlength=len(listed)).astype(np.int64)
        return pa.table([listed, counts, pa.array(customers), pa.array(opened)], names=["word", "count", "customers", "opened"])

    return run


def _chunk_scorer(pairs: Seats, stretches: Seats) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def score(chunk: pa.Table, found: pa.Table) -> pa.Table:
        row = chunk.to_batches()[0]
        spoken, sent = Spoken(row), pc.is_valid(found.column("totals"))
        counted, words = spoken.counted(found.filter(sent)), found.filter(pc.invert(sent))
        slots = words.column("range").to_numpy()
        counts, opened, alone = np.zeros((3, len(slots)))
        for own, name in ((counts, "count"), (opened, "opened"), (alone, "value")):
            own[slots] = words.column(name).to_numpy()
        after = np.zeros(len(spoken.pairs))
        for part in parts(len(after)):
            known, context = counted.pairs[part] - pairs.discount * pair_tables(spoken, counted, pairs, part), spoken.context[part]
            after[part] = _log_sum(known, CONCENTRATION + pairs.discount * opened[context], alone[spoken.word[part]]) - np.log10(CONCENTRATION + counts[context])
        spelt_out = np.add.reduceat(after[spoken.pair], spoken.starts)
        known, weight = counted.stretches - stretches.discount * np.minimum(counted.stretches, 1), CONCENTRATION + stretches.discount * stretches.tables
        stretch_scores = _log_sum(known[spoken.stretch], weight, spelt_out) - np.log10(CONCENTRATION + stretches.customers)
        first = np.cumsum(spoken.lengths) - spoken.lengths
        n_known, log_counts = (np.add.reduceat(own[spoken.tokens], first) for own in ((counts > 0).astype(np.int64), np.log10(counts + 1)))
        scores = np.add.reduceat(stretch_scores, np.searchsorted(spoken.starts, first))
        columns = row.column("ids").flatten(), *map(pa.array, (spoken.lengths, n_known, log_counts, scores))
        return pa.table(list(columns), names=["id", "n_tokens", "n_known", "log_counts", "score"])

    return score


def score_texts(documents: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log-probabilities of all whole texts, learnt from the rows where ``training`` holds.

    Returns the id column, ``n_tokens`` (words and one end), ``n_known`` (those that occur in training),
    ``train_tokens``, ``base_score`` (the sum of log10((count + 1) / (tokens + different tokens + 1))) and ``score``, the
    model's log10 probability. ``10 ** (-score / n_tokens)`` is the perplexity. A null text has its end
    only. Every row gives one row, repeated ones included. Without training rows, spelling alone decides.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    chunks = materialize(rows.mapInArrow(_chunks, CHUNK), "word-chunks")
    keys = chunks.select("chunk", "lengths", "training", "tokens", "words", "counts").mapInArrow(_keys, KEYS)
    totals = materialize(keys.groupBy("range").applyInArrow(_added, TOTALS), "phrase-totals")
    sums = [F.sum(name) for name in ("customers", "tables", "once", "twice")]
    pairs, stretches = (_seats(totals.where(f"range >= {a} AND range < {b}"), *sums) for a, b in ((0, PAIR_RANGES), (PAIR_RANGES, PAIR_RANGES + STRETCH_RANGES)))
    sent = totals.select(F.col("chunk").alias("of"), "range", "totals")
    own = chunks.drop("training").groupBy("chunk")
    seated = own.cogroup(sent.groupBy("of")).applyInArrow(_pair_seater(pairs), TABLES)
    seated = seated.groupBy("word").agg(*(F.sum(name).alias(name) for name in ("count", "customers", "opened")))
    vocabulary = materialize(seated, "vocabulary")
    known = vocabulary.where("customers > 0")
    words = _seats(known, F.sum("customers"), F.count("*"), *(F.count_if(F.col("customers") == n) for n in (1, 2)))
    # One sweep with a table per word, then one with sampled tables.
    spelling = spelling_model(*_letter_counts(known, F.lit(1)))
    sampled = materialize(_probabilities(known, spelling, words.discount, words.customers, words.tables).select("word", "tables"), "word-tables")
    tables = sampled.agg(F.sum("tables")).first()[0] or 0
    spelling = spelling_model(*_letter_counts(sampled, F.col("tables")))
    scored = _probabilities(vocabulary, spelling, words.discount, words.customers, tables)
    scored = scored.select("hash", "count", "opened", F.col("score").cast("float").alias("value"))
    # A word's row has its number in the chunk's list as its range.
    places = chunks.select(F.col("chunk").alias("of"), F.posexplode("words").alias("range", "word")).select("of", "range", F.xxhash64("word").alias("hash"))
    found = places.join(scored, "hash").drop("hash").unionByName(sent, allowMissingColumns=True)
    scores = own.cogroup(found.groupBy("of")).applyInArrow(_chunk_scorer(pairs, stretches), SCORES)
    # Each token follows another, or the end of a text.
    tokens = pairs.customers
    base = F.col("log_counts") - F.col("n_tokens") * float(np.log10(tokens + words.tables + 1))
    return scores.select(F.col("id").alias(id_column), "n_tokens", "n_known", F.lit(tokens).cast("bigint").alias("train_tokens"), base.alias("base_score"), "score")


def run_score_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probabilities of all documents, learnt without the seventh of them that is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scores = score_texts(read_table(spark, tables_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
