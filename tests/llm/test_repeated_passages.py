"""Shared passages planted in texts of otherwise unique words. All texts are made up for this test."""

import random

import numpy as np
import pytest

from balancete.llm import repeated_passages as passages


def test_planted_passages(spark):
    rng = random.Random(8)
    words = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    shared, close, hot, short = words(51), words(120), words(60), words(30)
    edited = close[:40] + words(1) + close[41:]
    plant = lambda passage: " ".join(words(rng.randint(0, 300)) + passage + words(rng.randint(0, 300)))
    texts = {i: plant([]) for i in range(20)}
    texts |= {20: plant(shared), 21: plant(shared).upper(), 30: plant(close), 31: plant(edited)}
    texts |= {i: plant(hot) for i in range(40, 70)} | {i: plant(short) for i in range(70, 80)}
    texts |= {80: texts[3], 81: None, 82: "", 83: "a b", 84: "a b"}
    rows = [(i, t, 0) for i, t in texts.items()] + [(20, texts[20], 0), (None, texts[5], 0)]
    got = passages.passage_classes(spark.createDataFrame(rows, "doc_id bigint, text string, name int")).collect()
    assert len(got) == len(rows)
    expected = {i: i for i in texts} | {21: 20, 31: 30, 80: 3, 82: 81, 84: 83} | {i: 40 for i in range(40, 70)}
    assert {r.doc_id: r.class_id for r in got if r.doc_id is not None} == expected
    assert [r.class_id for r in got if r.doc_id is None] == [5]


def classes(spark, texts):
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)]
    return [r.class_id for r in passages.passage_classes(spark.createDataFrame(rows, "doc_id bigint, text string")).orderBy("doc_id").collect()]


def test_passage_after_a_shared_notice(spark):
    rng = random.Random(1)
    words = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    texts = []
    for _ in range(12):
        notice, passage = words(30), words(60)
        texts += [words(20) + notice + words(80) + passage + words(20) for _ in range(2)]
    assert classes(spark, texts) == [i // 2 * 2 for i in range(24)]


def test_texts_apart_from_the_first_of_a_key(spark):
    rng = random.Random(2)
    words = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    expected, texts = [], []
    for _ in range(10):
        passage = words(50)
        # Six texts hold only a part of the passage, two the whole.
        start = len(texts)
        texts += [words(60) + passage[10:40] + words(60) for _ in range(6)] + [words(60) + passage + words(60) for _ in range(2)]
        expected += [*range(start, start + 6), start + 6, start + 6]
    assert classes(spark, texts) == expected


def test_many_texts_hold_a_part_of_the_passage(spark):
    """Whatever key the two whole texts meet by, ten others or more have it too, with too little in common to be linked."""
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    expected, texts = [], []
    for _ in range(10):
        passage, start = words(50), len(texts)
        texts += [words(60) + passage[at : at + 38] + words(60) for at in (0, 4, 8, 12) for _ in range(7)]
        texts += [words(60) + passage + words(60) for _ in range(2)]
        expected += [*range(start, start + 28), start + 28, start + 28]
    assert classes(spark, texts) == expected


@pytest.mark.parametrize("edit", ["changed", "added", "missing"])
def test_nearly_every_short_passage_with_one_edit(spark, edit):
    rng = random.Random(3)
    words = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    texts = []
    for n in range(300):
        passage = words(51 + n % 11)
        at = n % len(passage)
        edited = passage[:at] + words(edit != "missing") + passage[at + (edit != "added") :]
        texts += [words(70) + passage + words(70), words(70) + edited + words(70)]
    found = classes(spark, texts)
    # By a full comparison, all of them have a passage in common.
    assert sum(found[i + 1] == i for i in range(0, 600, 2)) >= 285
    assert all(c in (i, i // 2 * 2) for i, c in enumerate(found))


def test_windows_hold_every_passage():
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**63, 900, dtype=np.uint64)
    order = np.where(rng.random(900) < 0.5, hashes, passages.NEVER)
    begin, end = np.array([0, 300]), np.array([300, 900])
    _, places = passages.window_keys(hashes, order, begin, end)
    for low, high in zip(begin, end):
        for at in range(low, high - passages.PASSAGE + 1):
            least = at + order[at : at + passages.PASSAGE].argmin()
            beside = least - passages.SIDE >= low or least + passages.SIDE < high
            assert not beside or least in places


def test_long_stretches_overlap_by_a_passage(monkeypatch):
    monkeypatch.setattr(passages, "BLOCK", 100)
    lone = np.zeros(1000, dtype=bool)
    lone[400:460] = True
    begin, end = passages.stretches(lone, np.array([0, 250, 250, 1000]))
    covered = {at for low, high in zip(begin.tolist(), end.tolist()) for at in range(low, high - passages.PASSAGE + 1)}
    few = lambda at: lone[at : at + passages.PASSAGE].sum() <= passages.ODD
    whole = {at for low, high in ((0, 250), (250, 1000)) for at in range(low, high - passages.PASSAGE + 1) if few(at)}
    assert whole <= covered and (end - begin).max() <= 100 and (end - begin).min() >= passages.PASSAGE


def test_empty_table(spark):
    assert passages.passage_classes(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
