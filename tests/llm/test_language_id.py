"""Languages of texts that no training saw. All texts are made up for this test."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from balancete.llm.language_id import SCRIPTS, SWITCH_PENALTY, _best_path, _paths, languages, run_languages, scripts_of, train

WORDS = {
    "en": "the house stands near water and they were walking through this old street with their friends every night".split(),
    "es": "la casa está cerca del agua y ellos caminaban por esta vieja calle con sus amigos todas las noches".split(),
    "ru": "дом стоит возле воды и они гуляли по этой старой улице со своими друзьями каждую ночь".split(),
}


def sentence(rng, lang, words=25):
    return " ".join(rng.choices(WORDS[lang], k=words))


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(8)
    rows = [(i, sentence(rng, lang), lang, "x") for i, lang in enumerate(rng.choices(list(WORDS), k=300))]
    odd = [(1000, None, "en", None), (1001, "", "en", "x"), (1002, "12 + 34 = !?", "es", "x"), (1003, "the house " * 40_000, None, "x"), (None, "la casa", "es", "x"), (5, rows[5][1], rows[5][2], "x")]
    return spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string, lang_pred string")


def test_held_out_documents(spark, documents, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    rows = run_languages(spark, str(tmp_path)).collect()
    assert len(rows) == 306 and all(0 <= r.score <= 1 for r in rows)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    known = {r.doc_id: r.lang for r in documents.where("doc_id < 300").collect()}
    held_out = [r for r in rows if r.held_out and r.doc_id in known]
    assert len(held_out) > 40 and all(r.lang_pred == known[r.doc_id] for r in held_out)
    by_id = {r.doc_id: r.lang_pred for r in rows}
    assert [by_id[i] for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "en"]


def test_spans_of_a_mixed_text(spark, documents):
    rng = random.Random(9)
    parts = [sentence(rng, lang, 30) for lang in ("en", "es", "ru")]
    model = train(documents)
    found = spark.createDataFrame([(" — ".join(parts),)], "text string").select(languages(spark, model, F.col("text")).alias("found")).first().found
    assert [s.lang for s in found.spans] == ["en", "es", "ru"]
    begin = 0
    for part, span in zip(parts, found.spans, strict=True):
        # A dash between passages may fall to either side, and a word or two that both languages may have.
        assert abs(span.begin - begin) <= 12 and abs(span.end - begin - len(part)) <= 12
        begin += len(part) + 3


def test_typographic_marks_are_no_letters(spark):
    rng = random.Random(3)
    # Only the Spanish texts of the training have typographic marks.
    rows = [(i, sentence(rng, lang).replace(" ", " — “" if lang == "es" else " ", 3).replace(" ", "’ ", 9 * (lang == "es")), lang) for i, lang in enumerate(["en", "es", "ru"] * 40)]
    model = train(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    plain = "it isn't far - they said \"the house\" stands near water"
    marked = plain.replace("'", "’").replace("-", "—").replace(' "', " “").replace('"', "”")
    texts = spark.createDataFrame([(plain,), (marked,), ("— ’ “”",)], "text string")
    one, other, none = (r.found for r in texts.select(languages(spark, model, F.col("text")).alias("found")).collect())
    assert one == other and one.lang == "en" and len(one.spans) == 1 and none.lang == "und"


def test_scripts():
    letters = "aéЖअกあ漢한αב𠀀"
    data = np.frombuffer(letters.encode(), dtype=np.uint8)
    found = [SCRIPTS[k] for k in scripts_of(data)[(data & 0xC0) != 0x80]]
    assert found == ["Latin", "Latin", "Cyrillic", "Devanagari", "Thai", "Kana", "Han", "Hangul", "Greek", "Hebrew", "Han"]


def test_no_labelled_documents(spark, documents):
    model = train(documents.where("false"))
    rows = documents.select(languages(spark, model, F.col("text")).alias("found")).collect()
    assert {(r.found.lang, r.found.score) for r in rows} == {("und", 0.0)}


def path_value(scores, path):
    return scores[path, np.arange(len(path))].sum() - SWITCH_PENALTY * np.count_nonzero(np.diff(path))


def test_paths_are_as_good_as_any():
    rng = np.random.default_rng(2)
    for _ in range(40):
        scores = rng.normal(0, 12, (2, 9))
        every = (np.array([n >> k & 1 for k in range(9)]) for n in range(1 << 9))
        best = max(path_value(scores, path) for path in every)
        assert np.isclose(path_value(scores, _best_path(scores)), best)
        assert np.isclose(path_value(scores, _paths(scores, np.array([0, 0, 9]))), best)
