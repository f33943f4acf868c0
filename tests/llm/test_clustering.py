"""Clusters against a plain version in Python's own integers."""

import hashlib
import math
import random

import numpy as np
import pytest

from balancete.llm import clustering


def plain(rows, length, count, rounds, scale=1024, seed=3):
    kept = [(i, v) for i, v in rows if v is not None and len(v) == length and all(x is not None and math.isfinite(x) for x in v)]
    whole = [(i, [math.floor(scale * float(np.float32(x))) for x in v]) for i, v in kept]
    centroids = [v for _, v in sorted((hashlib.sha256(f"{seed}:{i}".encode()).hexdigest(), v) for i, v in whole)[:count]]

    def place():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in whole]

    for _ in range(rounds):
        found = place()
        for n in range(len(centroids)):
            own = [v for (_, v), (_, m) in zip(whole, found) if m == n]
            if own:
                centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    found = place()
    inertia = [sum(d for d, m in found if m == n) for n in range(len(centroids))]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, n, d, inertia[n], sum(inertia), names[n]) for (i, _), (d, n) in zip(whole, found))


def rows(rng, size):
    # Few different values, so that distances tie.
    return [(i, [rng.choice([-1.5, 0.0, 0.1, 0.3, 2.0]) for _ in range(6)]) for i in range(size)]


def test_equals_plain_version(spark):
    rng = random.Random(4)
    table = rows(rng, 400)
    table += [(500, None), (501, []), (502, [1.0] * 5), (503, [math.nan] * 6), (504, [1.0] * 5 + [None]), (505, [math.inf] * 6), table[0], table[0], table[7]]
    frame = spark.createDataFrame([(*row, "x") for row in table], "id bigint, vector array<float>, cluster string").repartition(5)
    got = sorted(map(tuple, clustering.clusters(frame, 6, count=5, rounds=4).collect()))
    assert got == plain(table, 6, 5, 4)


def test_fewer_vectors_than_centroids(spark):
    table = rows(random.Random(5), 3)
    frame = spark.createDataFrame(table, "id bigint, vector array<float>")
    assert sorted(map(tuple, clustering.clusters(frame, 6).collect())) == plain(table, 6, 8, 10)


def test_empty_table(spark):
    frame = spark.createDataFrame([(1, None)], "id bigint, vector array<float>")
    assert clustering.clusters(frame, 6).collect() == []


@pytest.mark.parametrize("shift", range(3))
def test_components_beyond_64_bits_stay_exact(spark, shift):
    table = [(1, [1e30, 0.0]), (2, [1e30, 1.0]), (3, [-1e30, 5.0]), (4, [0.25, 0.5]), (5, [0.5, 0.5])]
    table = [(i, table[(i + shift) % 5][1]) for i in range(5)]
    frame = spark.createDataFrame(table, "id bigint, vector array<float>")
    got = sorted(clustering.clusters(frame, 2, count=3, rounds=5).collect())
    expected = plain(table, 2, 3, 5)
    assert [(r.id, r.cluster, r.centroid_sha256) for r in got] == [(r[0], r[1], r[5]) for r in expected]
    assert [r.distance for r in got] == [r[2] if r[2] < 2**63 else None for r in expected]


@pytest.mark.parametrize("length", [1, 3, 64])
def test_nearest_equals_full_comparison(length):
    rng = np.random.default_rng(length)
    vectors, centroids = (rng.integers(-40, 40, (size, length)) * rng.integers(1, 30, (size, 1)) for size in (3000, 37))
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    winner, best = clustering.nearest(vectors, centroids)
    assert (winner == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()
