"""SimHash groups against comparisons of all pairs. All texts are made up for this test."""

import random
import re

import xxhash

from balancete.llm.simhash import fingerprint_links, keep_one_per_group, near_duplicate_groups, run_near_duplicate_groups


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(values, radius):
    """The group of each value as its least index, found by comparing all pairs until nothing changes."""
    group, changed = list(range(len(values))), True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= radius and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def odd_texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["É", "🙂", "Straße"]
    texts = [None, "", " \t\n", "One", "one ", "one two", "ONE  TWO", "x" * 70_000]
    for _ in range(12):
        own = rng.choices(words, k=600)
        texts.append(" ".join(own))
        for _ in range(4):
            changed = list(own)
            changed[rng.randrange(len(own))] = "changed"
            texts.append("\n".join(changed))
    return texts + texts[8:12]


def test_groups_match_all_pairs(spark, tmp_path):
    texts = odd_texts()
    rows = [(1000 - i, text, "own", i) for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string, component_id int")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    prints = [plain_fingerprint(text) for text in reversed(texts)]
    ids = [1001 - len(texts) + i for i in range(len(texts))]
    expected = {(ids[i], f"{prints[i]:016x}", ids[group]) for i, group in enumerate(plain_groups(prints, 2))}
    assert {tuple(r) for r in run_near_duplicate_groups(spark, str(tmp_path)).collect()} == expected
    assert len({group for *_, group in expected}) < len(set(prints))  # some different fingerprints do link
    kept = keep_one_per_group(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({group for *_, group in expected})


def test_links_join_all_that_is_reachable(spark):
    rng = random.Random(6)
    values = {0, (1 << 64) - 1}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(6):
            values.add(value)
            for _ in range(rng.randint(1, 4)):
                value ^= 1 << rng.randrange(64)
    values = sorted(values)
    signed = [x - (1 << 64) if x >> 63 else x for x in values]
    for radius in (0, 1, 2, 3):
        links = fingerprint_links(spark.createDataFrame([(x,) for x in signed], "fingerprint bigint"), radius).collect()
        place = {x: i for i, x in enumerate(signed)}
        group = list(range(len(values)))
        for link in links:
            a, b = group[place[link.a]], group[place[link.b]]
            assert (values[place[link.a]] ^ values[place[link.b]]).bit_count() <= radius
            group = [min(a, b) if g in (a, b) else g for g in group]
        assert group == plain_groups(values, radius)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    schema = "doc_id bigint, text string"
    documents = spark.createDataFrame([(7, "a b c d"), (7, "a b c d"), (None, "a b c d"), (None, "q r s t u")], schema)
    rows = near_duplicate_groups(documents).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 7), (7, 7), (7, 7)]
    assert keep_one_per_group(documents).count() == 2
    empty = spark.createDataFrame([], schema)
    assert near_duplicate_groups(empty).count() == keep_one_per_group(empty).count() == 0
