"""Benchmark passages found in documents, against a plain search of every position."""

import random
import re

import pytest
from pyspark.sql import functions as F

from balancete.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
A_TO_Z = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text):
    return WORD.findall((text or "").translate(A_TO_Z))


def plain(text, items):
    own, hit, found = words(text), set(), set()
    for name, item in items:
        item = words(item)
        length = min(len(item), 10)
        windows = {tuple(item[i : i + length]) for i in range(len(item) - length + 1)} if length else set()
        for i in range(len(own) - length + 1):
            if length and tuple(own[i : i + length]) in windows:
                hit.update(range(i, i + length))
                found.add(name)
    return len(own), len(hit), sorted(str(x) for x in found if x is not None)


@pytest.fixture(scope="module")
def tables(spark):
    # All texts are made up for this test.
    rng = random.Random(3)
    some = lambda n: " ".join(rng.choice("ab c dé ef G hi jk".split()) for _ in range(n))
    items = [(i, some(rng.randint(9, 30))) for i in range(30)] + [(40, "One"), (41, "two, THREE four"), (41, "two three four"), (42, None), (43, ""), (None, "null named item"), (44, "é" * 40)]
    texts = [None, "", "...", "one", "ONE", "x two three-four y", "null named item", "é" * 40]
    for _ in range(150):
        a, b = rng.choice(items[:30])[1], rng.choice(items[:30])[1]
        texts.append(f"{some(rng.randint(0, 20))}! {' '.join(a.split()[rng.randint(0, 3):])} -- {some(rng.randint(0, 300))}\n{b}")
    documents = spark.createDataFrame([(i % 150, t, "own") for i, t in enumerate(texts)], "doc_id bigint, text string, hits string")
    return documents, spark.createDataFrame(items, "item_id bigint, text string"), items


@pytest.mark.parametrize("pass_bytes", [32 << 20, 300])
def test_equals_plain_search(tables, monkeypatch, pass_bytes):
    documents, benchmark, items = tables
    monkeypatch.setattr(decontamination, "PASS_BYTES", pass_bytes)
    rows = decontamination.benchmark_hits(documents, benchmark, F.col("text"), "found").collect()
    assert len(rows) == documents.count()
    for row in rows:
        n_hit = sum(b - a for a, b in zip(row.found.begins, row.found.ends))
        assert (row.found.n_words, n_hit, row.found.items) == plain(row.text, items), row.text


def test_clean_documents_stay_and_columns_are_kept(tables):
    documents, benchmark, items = tables
    kept = decontamination.drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted(r.text or "" for r in documents.collect() if not plain(r.text, items)[1])


def test_empty_tables(tables):
    documents, benchmark, _ = tables
    assert decontamination.drop_contaminated(documents.limit(0), benchmark).count() == 0
    assert decontamination.drop_contaminated(documents, benchmark.limit(0)).count() == documents.count()
