"""Clusters of vectors around centroids, in exact whole numbers.

The nearest centroid is found by equal-average equal-variance search. Centroids lie in order of
their component sums. The search starts at the vector's own sum and moves outwards on both sides. No centroid
farther off in sum can be nearer once ``(difference of sums)**2`` exceeds ``length * distance`` of
the best one, and a difference in deviation rules out more. What remains is compared exactly.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.sources.tables import read_table
from balancete.workspace import materialize

#: Sums pass from tasks to Spark in pieces of so many bits, which 64-bit sums of any number of tasks can hold.
PIECE_BITS = 40
PIECES = 4
LONGEST = (1 << 63) - 1


def whole(vectors: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` as 64-bit integers, or as Python's where squares of sums would not fit."""
    floored = np.floor(vectors.astype(np.float64) * scale)
    return floored.astype(np.int64) if _small(floored) else _exact([[int(x) for x in row] for row in floored.tolist()], floored.shape)


def _small(vectors: np.ndarray) -> bool:
    return bool((np.abs(vectors) < (1 << 30) // max(vectors.shape[1], 1)).all())


def _exact(rows: list[list[int]], shape: tuple[int, int]) -> np.ndarray:
    vectors = np.array(rows, dtype=object).reshape(shape)
    return vectors.astype(np.int64) if _small(vectors) else vectors


def _deviations(vectors: np.ndarray, sums: np.ndarray) -> np.ndarray:
    spread = vectors.shape[1] * (vectors * vectors).sum(axis=1) - sums * sums
    return np.sqrt(spread.astype(np.float64))


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; equal distances go to the smaller number."""
    length, count = vectors.shape[1], len(centroids)
    if centroids.dtype != vectors.dtype:
        vectors, centroids = vectors.astype(object), centroids.astype(object)
    order = np.argsort(centroids.sum(axis=1), kind="stable")
    centroids = centroids[order]
    middles, sums = centroids.sum(axis=1), vectors.sum(axis=1)
    widths, own = _deviations(centroids, middles), _deviations(vectors, sums)
    winner = np.full(len(vectors), count)
    best = np.zeros(len(vectors), dtype=vectors.dtype)
    rows = np.arange(len(vectors))
    high = np.searchsorted(middles, sums)
    low = high - 1
    while len(rows):
        below, above = sums[rows] - middles[np.maximum(low, 0)], middles[np.minimum(high, count - 1)] - sums[rows]
        down = (high == count) | ((low >= 0) & (below <= above))
        at, gap = np.where(down, low, high), np.where(down, below, above)
        new = winner[rows] == count
        reach = length * best[rows]
        ahead = new | (gap * gap <= reach)
        # The deviations are rounded, so they rule out only what is clearly too far.
        apart = (own[rows] - widths[at]) ** 2 * (1 - 1e-9) - 1e-3 * (1 + own[rows] + widths[at])
        near = np.flatnonzero(ahead & (new | ((gap * gap).astype(np.float64) + apart <= reach.astype(np.float64) * (1 + 1e-9))))
        away = vectors[rows[near]] - centroids[at[near]]
        distance = (away * away).sum(axis=1)
        held, number = rows[near], order[at[near]]
        better = (winner[held] == count) | (distance < best[held]) | ((distance == best[held]) & (number < winner[held]))
        best[held[better]], winner[held[better]] = distance[better], number[better]
        low, high = low - down, high + ~down
        going = ahead & ((low >= 0) | (high < count))
        rows, low, high = rows[going], low[going], high[going]
    return winner, best


def _fitting(total: int) -> int | None:
    return total if total <= LONGEST else None


def _matrix(batch: pa.RecordBatch, scale: int) -> np.ndarray:
    flat = pc.list_flatten(batch.column("vector")).to_numpy(zero_copy_only=False)
    return whole(flat.reshape(batch.num_rows, -1), scale)


def _summed(centroids: np.ndarray, scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task and centroid, the sum of each component of its vectors, and their number as one component more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int], int] = defaultdict(int)
        for batch in filter(len, batches):
            vectors = _matrix(batch, scale)
            clusters, _ = nearest(vectors, centroids)
            for cluster in np.unique(clusters).tolist():
                own = vectors[clusters == cluster]
                for place, total in enumerate([*own.sum(axis=0).tolist(), len(own)]):
                    totals[cluster, place] += total
        rows = []
        for (cluster, place), total in totals.items():
            for piece in range(PIECES):
                shifted = total >> PIECE_BITS * piece
                rows.append((cluster, place, piece, shifted if piece == PIECES - 1 else shifted % (1 << PIECE_BITS)))
        columns = zip(*rows, strict=True) if rows else ((),) * 4
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["cluster", "place", "piece", "total"])

    return run


def _assigned(centroids: np.ndarray, scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            clusters, distances = nearest(_matrix(batch, scale), centroids)
            held = list(map(_fitting, distances.tolist()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(clusters, pa.int32()), pa.array(held, pa.int64())], ["id", "cluster", "distance"])

    return run


def _moved(vectors: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Each centroid at the floor of its vectors' mean; one without vectors stays."""
    # As many sums as the centroids have components reach this process, however many vectors there are.
    sums = vectors.mapInArrow(_summed(centroids, scale), "cluster bigint, place bigint, piece bigint, total bigint")
    totals: dict[tuple[int, int], int] = defaultdict(int)
    for cluster, place, piece, total in sums.groupBy("cluster", "place", "piece").agg(F.sum("total")).collect():
        totals[cluster, place] += total << PIECE_BITS * piece
    length = centroids.shape[1]
    moved = [[totals[c, p] // totals[c, length] for p in range(length)] if totals[c, length] else own for c, own in enumerate(centroids.tolist())]
    return _exact(moved, centroids.shape)


def usable(vector: Column, length: int) -> Column:
    """Whether ``vector`` has ``length`` components, none of them null, infinite or not a number."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & (F.size(vector) == length) & ~odd


def clusters(vectors: DataFrame, length: int, count: int = 8, rounds: int = 10, scale: int = 1024, seed: int = 3) -> DataFrame:
    """The cluster of every row of ``vectors`` (``id``, ``vector``) with ``length`` usable components.

    A component x counts as ``floor(scale * x)``. The first centroids are the ``count`` vectors whose
    ``seed:id`` has the smallest SHA-256, fewer if there are fewer vectors; the smaller vector goes first where ids repeat.
    In each round every vector goes to its nearest centroid, and each centroid to the floor of its vectors' mean. Returns ``id``,
    ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances summed over the cluster
    and over all) and ``centroid_sha256`` of the centroid's comma-joined components. Rows that are not usable are
    left out, repeated ones are not; a distance or sum beyond 64 bits is null. Other columns are not read.
    """
    spark = vectors.sparkSession
    kept = materialize(vectors.select("id", "vector").where(usable(F.col("vector"), length)), "vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(drawn, "vector").limit(count).select("vector").collect()
    centroids = whole(np.array([row.vector for row in first]).reshape(len(first), length), scale)
    if len(first):
        for _ in range(rounds):
            centroids = _moved(kept, centroids, scale)
    placed = materialize(kept.mapInArrow(_assigned(centroids, scale), f"id {kept.schema['id'].dataType.simpleString()}, cluster int, distance bigint"), "clusters")

    # A row per centroid.
    summed = placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")), F.count("distance") == F.count("*")).collect()
    inertias = {cluster: int(total) if complete else LONGEST + 1 for cluster, total, complete in summed}
    inertia = _fitting(sum(inertias.values()))
    digests = [hashlib.sha256(",".join(map(str, own)).encode()).hexdigest() for own in centroids.tolist()]
    facts = [(cluster, _fitting(own), inertia, digests[cluster]) for cluster, own in inertias.items()]
    return placed.join(F.broadcast(spark.createDataFrame(facts, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")), "cluster").select(
        "id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def run_embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of the table ``embeddings`` after ten rounds."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return clusters(embeddings.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")), length=64).withColumnRenamed("id", "vec_id")
