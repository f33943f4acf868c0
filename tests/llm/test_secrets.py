"""Secret spans against Python's regular expressions. All credentials here are made up for this test."""

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from balancete.llm.secrets import PARTS, mask_secrets, run_secret_spans, secret_spans

BASE = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
]
BLOB = "abcdefghijKLMNOPQRST" * 2


def plain(text):
    found = [(m.start(), k, m.end()) for k, (_, rx, g, least) in enumerate(BASE) for m in rx.finditer(text or "") if len(m[g]) >= least]
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    bits = ["token = ", "Secret:", "api_key=\"", "password", "AKIA", "AKIA1234567890ABCD", "0123456789abcdef01", "é🙂", " ", "\n", "=", "abcdefghijklmnop", "secret: 0123", "x", BLOB, "user=anna", "https://db.example.net/x"]
    return [None, "", " ", "token = token = abcdefghijklmnop", "AKIA" * 3000] + ["".join(rng.choice(bits) for _ in range(rng.randint(1, 40))) for _ in range(300)] + ["token=abcdefghijkl é " * 3000] * 2


def test_base_spans(spark, texts):
    documents = spark.createDataFrame([(i // 2, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, key int")
    rows = secret_spans(documents).collect()
    got = sorted((r.doc_id, [tuple(s) for s in r.spans if s.part < 3]) for r in rows)
    assert got == sorted((i // 2, plain(t)) for i, t in enumerate(texts))


def test_weak_parts_need_their_complements(spark):
    cases = [BLOB, "user=anna", f"user=anna {BLOB}", f"user=anna {'. ' * 150}{BLOB}", f"https://db.example.net {'. ' * 20} user=anna {BLOB}", "https://db.example.net user=anna"]
    rows = secret_spans(spark.createDataFrame(list(enumerate(cases)), "doc_id bigint, text string")).collect()
    got = {r.doc_id: [PARTS[s.part].kind for s in r.spans] for r in rows}
    assert got == {0: [], 1: [], 2: ["identifier", "blob"], 3: [], 4: ["endpoint", "identifier", "blob"], 5: []}


def test_masking_and_digest(spark, texts, tmp_path):
    documents = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id bigint, text string, spans string")
    masked = {r.doc_id: r for r in mask_secrets(documents).collect()}
    assert len(masked) == len(texts) and masked[0].text is None and masked[7].spans == "own"
    for i, text in enumerate(texts):
        assert not plain(masked[i].text) or i != 3
        if text and not plain(text) and "=" not in text and BLOB not in text and "://" not in text:
            assert masked[i].text == text
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    row = run_secret_spans(spark, str(tmp_path)).where(F.col("doc_id") == 3).first()
    expected = ",".join(f"{BASE[k][0]}:{a}:{b}" for a, k, b in plain(texts[3]))
    assert row.base_sha256 == hashlib.sha256(expected.encode()).hexdigest() and row.spans == expected


def test_many_secrets_in_one_text(spark):
    line = "\ufeffé🙂 0123456789abcdef token=0123456789abcdef0123\n"
    documents = spark.createDataFrame([(1, line * 50_000), (2, "\ufeff no secret"), (3, "0123456789abcdef")], "doc_id bigint, text string")
    began = time.monotonic()
    masked = {r.doc_id: r.text for r in mask_secrets(documents).collect()}
    assert time.monotonic() - began < 60
    assert masked == {1: "\ufeffé🙂 [secret] [secret]\n" * 50_000, 2: "\ufeff no secret", 3: "[secret]"}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert secret_spans(empty).count() == mask_secrets(empty).count() == 0
