"""Bucket boundaries against all choices, and the batches made with them."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from balancete.llm.packing import bucket_boundaries, pack, token_texts, word_pieces


def cost(lengths, counts, bounds):
    return sum(count * min(b for b in bounds if b >= length) for length, count in zip(lengths, counts))


def test_boundaries_pad_least():
    rng = random.Random(5)
    for _ in range(60):
        lengths = sorted(rng.sample(range(1, 60), rng.randint(1, 9)))
        counts = [rng.randint(1, 50) for _ in lengths]
        buckets = rng.randint(1, 5)
        least = min(cost(lengths, counts, [*some, lengths[-1]]) for n in range(buckets) for some in combinations(lengths[:-1], n))
        bounds = bucket_boundaries(np.array(lengths), np.array(counts), buckets)
        assert len(bounds) <= buckets and cost(lengths, counts, bounds) == least
    assert bucket_boundaries(np.array([], dtype=int), np.array([], dtype=int), 4) == []


def test_batches(spark):
    # Made-up texts: none, empty, one of 1,000 words, and many short ones with repeats.
    texts = [None, "", "w " * 1000, "?!"] + ["a b, c " * (i % 13) for i in range(500)]
    documents = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, batch string")
    rows = pack(documents, word_pieces(F.col("text")), max_length=64, buckets=4, batch_tokens=256).collect()
    assert sum(r.n_tokens for r in rows) == 1000 + 2 + sum(4 * (i % 13) for i in range(500))
    batches = defaultdict(list)
    for r in rows:
        assert (r.padded_length is None) == (r.n_tokens == 0) == (r.batch is None)
        if r.n_tokens:
            assert r.n_tokens <= r.padded_length
            batches[r.padded_length, r.batch].append(r)
    for bucket in {b for b, _ in batches}:
        numbers = sorted(n for b, n in batches if b == bucket)
        assert numbers == list(range(len(numbers)))
        full = max(256 // bucket, 1)
        assert [len(batches[bucket, n]) for n in numbers[:-1]] == [full] * (len(numbers) - 1)
        assert 0 < len(batches[bucket, numbers[-1]]) <= full
    assert pack(documents.limit(0), word_pieces(F.col("text"))).count() == 0


def test_sequences_have_their_texts(spark):
    texts = ["one, two  three\nfour five six.", "", None, "é" * 3 + " ¡so! " + "x " * 40]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = pack(table, word_pieces(F.col("text")), max_length=4, texts=token_texts(F.col("text"))).orderBy("doc_id", "first_token").collect()
    for i, text in enumerate(texts):
        assert "".join(r.text for r in rows if r.doc_id == i) == (text or "")
    assert [r.text for r in rows if r.doc_id == 0] == ["one, two  three\n", "four five six."]
