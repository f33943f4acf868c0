"""Language model scores: counts by hand, proper probabilities, and gain over plain counts."""

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from balancete.llm import language_model as model
from balancete.llm.words import NOT_BLANK, split_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
A_TO_Z = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def test_counts_and_scores(spark):
    rng = random.Random(1)
    # Made-up words of a few syllables, in passages that several texts share.
    word = lambda: "".join(rng.choice("the on er ing ati ou".split()) for _ in range(rng.choice([1, 1, 2, 3])))
    passages = [" ".join(word() for _ in range(60)) for _ in range(30)]
    texts = [None, "", " \n", "É é THE the", "x" * 3000] + [" ".join([word(), *rng.sample(passages, rng.randint(0, 3)), word()]) for _ in range(200)]
    rows = [(i // 2 if i < 8 else i, t, -1) for i, t in enumerate(texts)] + [(None, "the on", 0)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens int")
    got = model.score_texts(documents.repartition(1), F.col("doc_id") % 4 != 1).collect()
    # One model for the whole corpus: the same scores from other partitions, in another order.
    scores = lambda rows: sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, round(r.score, 4)) for r in rows)
    assert scores(got) == scores(model.score_texts(documents.repartition(8, "text"), F.col("doc_id") % 4 != 1).collect())
    tokens = lambda t: [*WORD.findall((t or "").translate(A_TO_Z)), ""]
    counts = Counter(w for i, t, _ in rows if i is not None and i % 4 != 1 for w in tokens(t))
    total = sum(counts.values())
    expected = sorted(
        (-1 if i is None else i, len(tokens(t)), sum(w in counts for w in tokens(t)), total, round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens(t)), 6))
        for i, t, _ in rows
    )
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == expected
    held = [r for r in got if r.doc_id and r.doc_id > 8 and r.doc_id % 4 == 1]
    assert all(r.score < 0 and math.isfinite(r.score) for r in got)
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_spelling_probabilities_sum_to_one():
    words = model.pa.array([b"the ", b"then ", b"on ", b"", "é ".encode()], model.pa.binary())
    cells, _ = model.spelt(words)
    cells, counts = np.unique(cells, return_counts=True)
    letters = 10.0 ** model.spelling_model(cells, counts).astype(np.float64)
    assert np.allclose(letters.sum(axis=1), 1, atol=1e-4)


def test_seats():
    rng = np.random.default_rng(0)
    customers = np.array([0, 1, 2, 50, 10**9])
    tables = model.seat(lambda rows, _: rng.random(len(rows)), customers, np.full(5, 0.5), 0.5)
    assert tables[0] == 0 and tables[1] == 1 and (tables <= customers).all() and tables[4] > tables[3] >= 1


def test_seats_of_a_word_do_not_depend_on_its_neighbours():
    hashes, customers = np.arange(1, 500, dtype=np.uint64), np.arange(1, 500) ** 2
    seats = lambda rows: model.seat(model.hashed_draws(hashes[rows], 1), customers[rows], np.full(len(hashes[rows]), 0.5), 0.5)
    assert (seats(slice(None))[:40] == seats(slice(40))).all()


def test_equals_plain_computation(spark):
    """Words that occur once have one table each, so the probabilities follow from a few lines."""
    learnt, other = "anna walks home", "anna runs"
    documents = spark.createDataFrame([(1, learnt), (2, other)], "doc_id bigint, text string")
    got = {r.doc_id: r.score for r in model.score_texts(documents, F.col("doc_id") == 1).collect()}
    known, theta, discount = [*learnt.split(), ""], model.CONCENTRATION, model.discount_of(1, 0)
    spell = lambda words: model.spelt(model.pa.array([f"{w} ".encode() if w else b"" for w in words], model.pa.binary()))[0]
    letters = model.spelling_model(*np.unique(spell(known), return_counts=True)).ravel()
    word = lambda w: ((w in known) * (1 - discount) + (theta + discount * len(known)) * 10.0 ** letters[spell([w])].sum(dtype=float)) / (theta + len(known))
    pairs = list(zip(["", *known], known))
    after = lambda u, w: (((u, w) in pairs) * (1 - discount) + (theta + discount * (u in known)) * word(w)) / (theta + (u in known))

    def stretches(text):
        hashes = [*split_words(model.pa.array([text]), NOT_BLANK).joined().hashes.tolist(), 0]
        words, cuts = [*text.split(), ""], [k + 1 for k, h in enumerate(hashes) if h % int(model.STRETCH) == 0]
        both = list(zip(["", *words], words))
        return [tuple(both[a:b]) for a, b in zip([0, *cuts], cuts)]

    held = stretches(learnt)
    stretch = lambda s: ((s in held) * (1 - discount) + (theta + discount * len(held)) * math.prod(after(u, w) for u, w in s)) / (theta + len(held))
    for number, text in ((1, learnt), (2, other)):
        assert math.isclose(got[number], sum(math.log10(stretch(s)) for s in stretches(text)), rel_tol=1e-4)


def test_word_order_changes_a_score(spark):
    """Words in an order that training knows are likelier than the same words in another, without a copied stretch."""
    rng = random.Random(2)
    # Made-up words, each with two that may follow it.
    follow = {f"w{i}": (f"w{i * 7 % 40}", f"w{(i * 3 + 1) % 40}") for i in range(40)}

    def text(length):
        words = [f"w{rng.randrange(40)}"]
        while len(words) < length:
            words.append(rng.choice(follow[words[-1]]))
        return words

    held = [text(30) for _ in range(20)]
    rows = [(i, " ".join(text(30))) for i in range(200)]
    rows += [(1000 + i, " ".join(words)) for i, words in enumerate(held)] + [(2000 + i, " ".join(rng.sample(words, 30))) for i, words in enumerate(held)]
    scores = {r.doc_id: r.score for r in model.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string"), F.col("doc_id") < 1000).collect()}
    assert all(scores[1000 + i] > scores[2000 + i] + 5 for i in range(20))


def test_no_documents(spark):
    assert model.score_texts(spark.createDataFrame([], "doc_id bigint, text string"), F.lit(True)).count() == 0
    alone = model.score_texts(spark.createDataFrame([(1, "a b")], "doc_id bigint, text string"), F.lit(False)).first()
    assert (alone.n_tokens, alone.n_known, alone.train_tokens) == (3, 0, 0) and math.isfinite(alone.score)


def test_memory_for_a_chunk():
    """Beside its tokens and pairs of words, a chunk needs little room: both of its numbers, and a key for each pair."""
    rng, length = np.random.default_rng(3), 1 << 21
    words = [b"", *(f"w{i} ".encode() for i in range(1, 2000))]
    tokens = rng.integers(1, len(words), length)
    tokens[-1] = 0
    columns = {"lengths": np.array([length - 1]), "tokens": model.packed(tokens), "words": model.pa.array(words, model.pa.binary())}
    row = model.pa.RecordBatch.from_arrays([model._single(value) for value in columns.values()], list(columns))
    tracemalloc.start()
    spoken = model.Spoken(row)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (spoken.word[spoken.pair] == tokens).all() and (spoken.context[spoken.pair] == np.roll(tokens, 1)).all()
    assert peak < 40 * length
