"""Languages of whole texts and of their parts.

Each word gets a score per language from the letter groups in it, learnt from labelled
documents. The script of a word leaves only languages that were seen in that script. A
Viterbi path with a penalty for each switch then labels every word, so that a passage in
another language becomes a span of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.llm.words import byte_class, slices, split_words, within
from balancete.sources.tables import read_table

SLOT_BITS = 18
#: Documents of one language that are learnt from, picked by the hash of their id.
TRAINING_DOCUMENTS = 10_000
SWITCH_PENALTY = 12.0
UNDETERMINED = "und"
LETTERS = byte_class([*range(0x61, 0x7B), *range(0x80, 0x100)])
#: Characters beyond ASCII that are no letters: typographic quotes, dashes, digits, symbols.
NO_LETTER = r"[^\x00-\x7F\p{L}\p{M}]"

#: First code point of each script's blocks. A word is in the last of these scripts that its letters are in.
SCRIPT_BLOCKS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"), (0x0600, "Arabic"),
    (0x0700, "Syriac"), (0x0750, "Arabic"), (0x0780, "Thaana"), (0x07C0, "Nko"), (0x0800, "Samaritan"), (0x0860, "Syriac"), (0x0870, "Arabic"),
    (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"), (0x0B00, "Oriya"), (0x0B80, "Tamil"),
    (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"), (0x0D80, "Sinhala"), (0x0E00, "Thai"), (0x0E80, "Lao"),
    (0x0F00, "Tibetan"), (0x1000, "Myanmar"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x13A0, "Cherokee"),
    (0x1400, "Canadian syllables"), (0x1680, "other"), (0x1780, "Khmer"), (0x1800, "Mongolian"), (0x18B0, "other"), (0x1C80, "Cyrillic"),
    (0x1C90, "Georgian"), (0x1CC0, "other"), (0x1D00, "Latin"), (0x1F00, "Greek"), (0x2000, "Latin"), (0x2C00, "other"), (0x2C60, "Latin"),
    (0x2C80, "other"), (0x2D00, "Georgian"), (0x2D30, "other"), (0x2D80, "Ethiopic"), (0x2DE0, "Cyrillic"), (0x2E00, "Han"), (0x3040, "Kana"),
    (0x3100, "Han"), (0x3130, "Hangul"), (0x3190, "Han"), (0x31F0, "Kana"), (0x3200, "Han"), (0xA000, "other"), (0xA640, "Cyrillic"),
    (0xA6A0, "other"), (0xA720, "Latin"), (0xA800, "other"), (0xA8E0, "Devanagari"), (0xA900, "other"), (0xA960, "Hangul"), (0xA980, "other"),
    (0xAB30, "Latin"), (0xAB70, "Cherokee"), (0xABC0, "other"), (0xAC00, "Hangul"), (0xD800, "other"), (0xF900, "Han"), (0xFB00, "Latin"),
    (0xFB13, "Armenian"), (0xFB1D, "Hebrew"), (0xFB50, "Arabic"), (0xFE00, "Latin"), (0xFE70, "Arabic"), (0xFF00, "Latin"), (0xFF66, "Kana"),
    (0xFFA0, "Hangul"), (0x10000, "other"), (0x1B000, "Kana"), (0x1B170, "other"), (0x20000, "Han"),
]
SCRIPTS = list(dict.fromkeys(name for _, name in SCRIPT_BLOCKS))
BLOCK_STARTS = np.array([start for start, _ in SCRIPT_BLOCKS])
BLOCK_SCRIPTS = np.array([SCRIPTS.index(name) for _, name in SCRIPT_BLOCKS], dtype=np.uint8)

FOUND = "struct<lang: string, score: double, spans: array<struct<lang: string, begin: int, end: int>>>"
FOUND_ARROW = pa.struct(
    [
        ("lang", pa.string()),
        ("score", pa.float64()),
        ("spans", pa.list_(pa.struct([("lang", pa.string()), ("begin", pa.int32()), ("end", pa.int32())]))),
    ]
)


@dataclass
class LetterGroups:
    """Per word of several texts: its script, and the slots of the letter groups in it."""

    begins: np.ndarray  # in characters from the start of its text
    ends: np.ndarray
    first: np.ndarray
    scripts: np.ndarray
    slots: np.ndarray
    groups: np.ndarray  # first slot of each word


def scripts_of(data: np.ndarray) -> np.ndarray:
    """Script of the character that begins at each byte of UTF-8 text; Latin, the first, for ASCII and later bytes."""
    scripts = np.zeros(len(data), dtype=np.uint8)
    heads = np.flatnonzero(data >= 0xC0)
    extra = (data[heads] >= 0xE0).astype(np.int64) + (data[heads] >= 0xF0) + 1
    codes = data[heads].astype(np.int64) & (0x3F >> extra)
    for step in (1, 2, 3):
        longer = np.flatnonzero(extra >= step)
        codes[longer] = codes[longer] << 6 | data[heads[longer] + step] & 0x3F
    scripts[heads] = BLOCK_SCRIPTS[np.searchsorted(BLOCK_STARTS, codes, side="right") - 1]
    return scripts


def letter_groups(texts: pa.Array) -> LetterGroups:
    # One blank for each such character, so that places in the text stay.
    words = split_words(pc.replace_substring_regex(texts, NO_LETTER, " "), LETTERS)
    lengths = words.ends - words.starts
    # Every run of two to four bytes that ends in a word or at its end, the byte before the word counted as blank.
    padded = np.where(LETTERS[words.data], words.data, 0x20).astype(np.uint32)
    padded = np.concatenate((np.full(3, 0x20, dtype=np.uint32), padded))
    at = np.repeat(words.starts, lengths + 1) + within(lengths + 1) + 3
    two = padded[at - 1] << 8 | padded[at]
    three = padded[at - 2] << 16 | two
    four = padded[at - 3] << 24 | three
    multiplier, shift = np.uint32(2654435761), np.uint32(32 - SLOT_BITS)
    slots = np.stack([(x * multiplier ^ np.uint32(order * 0x51ED27)) * multiplier >> shift for order, x in enumerate((two, three, four))], axis=1)
    scripts = np.maximum.reduceat(scripts_of(words.data), words.starts) if len(lengths) else np.zeros(0, dtype=np.uint8)
    characters = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
    before = np.repeat(characters[words.offsets[:-1]], words.counts)
    begins, ends = characters[words.starts] - before, characters[words.ends] - before
    return LetterGroups(begins, ends, words.first, scripts, slots.ravel(), 3 * (np.cumsum(lengths + 1) - lengths - 1))


@dataclass
class Model:
    """Languages, log-probabilities of letter-group slots by language, and the scripts each is written in."""

    languages: list[str]
    weights: np.ndarray
    written: np.ndarray

    def word_scores(self, words: LetterGroups) -> np.ndarray:
        """One row per language, one column per word."""
        scores = np.stack([np.add.reduceat(own[words.slots], words.groups) for own in self.weights]) / 3
        other = ~self.written[:, words.scripts]
        other &= ~other.all(axis=0)  # a script that no language has narrows nothing
        return np.where(other, scores.min(axis=0) - 2 * SWITCH_PENALTY, scores)


def _best_path(scores: np.ndarray) -> np.ndarray:
    """The language of each word on the best path, each switch costing ``SWITCH_PENALTY``."""
    languages, count = scores.shape
    came = np.zeros((count, languages), dtype=np.int32)
    total, everyone = scores[:, 0].tolist(), range(languages)
    for word, own in enumerate(scores.T[1:].tolist(), 1):
        top = max(total)
        leader, entry = total.index(top), top - SWITCH_PENALTY
        came[word] = [k if total[k] >= entry else leader for k in everyone]
        total = [max(total[k], entry) + own[k] for k in everyone]
    path = np.zeros(count, dtype=np.int64)
    path[-1] = total.index(max(total))
    for word in range(count - 1, 0, -1):
        path[word - 1] = came[word, path[word]]
    return path


def _paths(scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Best path of each text. Where no stretch of a text gains a switch's cost, one language holds for all of it."""
    full = np.flatnonzero(np.diff(first))
    counts = np.diff(first)[full]
    best = np.add.reduceat(scores, first[full], axis=1).argmax(axis=0)
    path = np.repeat(best, counts)
    gain = np.cumsum(scores - scores[path, np.arange(len(path))], axis=1)
    before = np.concatenate((np.zeros((len(scores), 1)), gain[:, :-1]), axis=1)
    mixed = np.zeros(len(full), dtype=bool)
    # Lower by more than all gains from text to text, so that a running minimum starts anew in each.
    drop = np.repeat(np.arange(len(full)), counts) * (2 * np.abs(gain).max() + 1)
    for own, earlier in zip(gain, before, strict=True):
        rise = own - drop - np.minimum.accumulate(earlier - drop)
        mixed |= np.maximum.reduceat(rise, first[full]) > SWITCH_PENALTY
    for text in full[mixed]:
        path[first[text] : first[text + 1]] = _best_path(scores[:, first[text] : first[text + 1]])
    return path


def _identify(texts: pa.Array, model: Model) -> Iterator[dict]:
    nothing = {"lang": UNDETERMINED, "score": 0.0, "spans": []}
    for rows in slices(texts):
        words = letter_groups(texts[rows])
        if not len(words.begins) or not model.languages:
            yield from (nothing for _ in range(rows.start, rows.stop))
            continue
        scores = model.word_scores(words)
        path = _paths(scores, words.first)
        for first, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            yield _label(model, scores[:, first:end], path[first:end], words.begins[first:end], words.ends[first:end]) if end > first else nothing


def _label(model: Model, scores: np.ndarray, path: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> dict:
    letters = np.bincount(path, ends - begins, minlength=len(scores))
    lang = int(letters.argmax())
    own = scores[:, path == lang].sum(axis=1)
    certain = 1 / np.exp(own - own[lang]).sum() if own.max() - own[lang] < 700 else 0.0
    cuts = np.flatnonzero(path[1:] != path[:-1]) + 1
    heads, tails = [0, *cuts.tolist()], [*cuts.tolist(), len(path)]
    spans = [{"lang": model.languages[path[a]], "begin": int(begins[a]), "end": int(ends[b - 1])} for a, b in zip(heads, tails, strict=True)]
    return {"lang": model.languages[lang], "score": float(certain * letters[lang] / letters.sum()), "spans": spans}


def train(documents: DataFrame) -> Model:
    """Letter-group statistics of each ``lang`` of ``documents`` (doc_id, text, lang).

    Documents without a language, a text or an id are left out. Without any left, every text is undetermined.
    """
    known = documents.select("doc_id", "text", "lang").dropna()
    share = F.least(F.lit(1.0), F.lit(TRAINING_DOCUMENTS) / F.count("*"))
    shares = known.groupBy("lang").agg(share.alias("share"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    # One row per language, which is few.
    sample = known.join(F.broadcast(shares), "lang").where(place < F.col("share")).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        scripts: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, languages = batch.column("text"), np.array(batch.column("lang").to_pylist())
            for rows in slices(texts):
                for lang in np.unique(languages[rows]).tolist():
                    words = letter_groups(texts[rows].filter(pa.array(languages[rows] == lang)))
                    totals[lang] = totals.get(lang, 0) + np.bincount(words.slots, minlength=1 << SLOT_BITS)
                    scripts[lang] = scripts.get(lang, 0) + np.bincount(words.scripts, minlength=len(SCRIPTS))
        for lang, total in totals.items():
            # Scripts follow the letter groups, each as a slot of its own.
            both = np.concatenate((total, scripts[lang]))
            slots = np.flatnonzero(both)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(slots), pa.string()), pa.array(slots), pa.array(both[slots])], ["lang", "slot", "count"])

    counted = sample.mapInArrow(count, "lang string, slot bigint, count bigint").groupBy("lang", "slot").agg(F.sum("count").alias("count"))
    found = counted.toPandas()
    languages = sorted(found.lang.unique().tolist())
    counts = np.zeros((len(languages), (1 << SLOT_BITS) + len(SCRIPTS)))
    counts[np.searchsorted(languages, found.lang.to_numpy(dtype=str)) if languages else [], found.slot.to_numpy(dtype=np.int64)] = found["count"]
    groups, scripts = counts[:, : 1 << SLOT_BITS], counts[:, 1 << SLOT_BITS :]
    smooth = groups + 0.5
    weights = np.log(smooth / smooth.sum(axis=1, keepdims=True)).astype(np.float32)
    # A language is written in a script that at least a hundredth of its words are in.
    return Model(languages, weights, scripts >= 0.01 * np.maximum(scripts.sum(axis=1, keepdims=True), 1))


def languages(spark: SparkSession, model: Model, text: Column) -> Column:
    """For each whole text its main language, a score from 0 to 1, and spans of one language each.

    The main language is the one most letters are in; the score is their share times how
    likely the language is for them. Spans are in characters, the end exclusive. A text that is
    null or has no letter is ``und`` with score 0 and no spans.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(FOUND)
    def identify(texts: pa.Array) -> pa.Array:
        return pa.array(_identify(texts, shared.value), type=FOUND_ARROW)

    return identify(F.when(text.rlike(r"\p{L}"), text))


def run_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt without the fifth of the documents that is held out."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = train(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), languages(spark, model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
