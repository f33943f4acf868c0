"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from balancete.llm import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, least, top):
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        own = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            own.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    result = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        found = []
        for phrase, a in frequent.items():
            inside = (b for longer, b in frequent.items() if any(longer[i : i + len(phrase)] == phrase for i in range(len(longer) - len(phrase) + 1)) and len(longer) > len(phrase))
            if all(100 * b < 80 * a for b in inside):
                score, _, l, r = min((2000000 * a // (own[phrase[:k]] + own[phrase[k:]]), k, own[phrase[:k]], own[phrase[k:]]) for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), l, r))
        result += [(lang, rank, p.decode(), -a, l, r, totals[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(result)


def texts(rng, size):
    words = ["the", "The", "of", "a", "red", "house", "über", "straße", "北京", " ", "x" * 300, "“so”", "a" * 9]
    marks = [" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", " ;"]
    rows = [("".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randrange(60))), rng.choice(["en", "en", "de", None, "a\nb", ""])) for _ in range(size)]
    return rows + [(None, "en"), ("", "de"), (" ., ", "xx"), ("alone", "yy"), ("new york city " * 50, "en"), rows[0], rows[0]]


@pytest.mark.parametrize("trie_bytes", [collocations.TRIE_BYTES, 3000])
def test_equals_plain_count(spark, monkeypatch, trie_bytes):
    monkeypatch.setattr(collocations, "TRIE_BYTES", trie_bytes)
    rows = texts(random.Random(7), 300)
    frame = spark.createDataFrame([(*row, "p", 1) for row in rows], "text string, lang string, phrase string, n int").repartition(4)
    got = collocations.collocations(frame, least=5, top=40)
    expected = plain(rows, 5, 40)
    assert len(expected) > 100
    assert sorted(map(tuple, got.collect())) == expected


def test_more_phrases_take_no_more_passes(spark, monkeypatch):
    monkeypatch.setattr(collocations, "TRIE_BYTES", 3000)
    read = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [(text, lang or "") for text, lang in texts(random.Random(9), 200)]
    frame = spark.createDataFrame(rows, "text string, lang string").mapInArrow(seen, "text string, lang string")
    assert collocations.phrase_counts(frame, 2).count() > 800
    assert read.value == (collocations.LONGEST + 1) * len(rows)


def test_empty_tables(spark):
    for rows in ([], [(None, None)]):
        assert collocations.collocations(spark.createDataFrame(rows, "text string, lang string")).collect() == []


def test_double_array_finds_exactly_its_keys():
    rng = random.Random(8)
    keys = sorted({bytes(rng.choice(b"abcdefgh") for _ in range(rng.randrange(1, 9))) for _ in range(4000)} | {bytes([b]) for b in range(256)})
    trie = collocations.DoubleArray(pa.array(keys, pa.large_binary()))
    assert [trie.key[trie.find(key)] for key in keys] == list(range(len(keys)))
    others = {bytes(rng.choice(b"abcdefgh") for _ in range(rng.randrange(1, 9))) for _ in range(4000)} - set(keys)
    assert all(trie.find(key) < 0 or trie.key[trie.find(key)] < 0 for key in others)
    data = np.frombuffer(b"abcabc", np.uint8)
    ends = np.concatenate(list(trie.ends(data, np.arange(6), np.zeros(6, np.int64))))
    assert sorted(keys[k] for k in ends) == sorted(data[i:j].tobytes() for i in range(6) for j in range(i + 1, 7) if data[i:j].tobytes() in set(keys))
