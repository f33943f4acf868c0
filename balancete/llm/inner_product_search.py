"""Exact nearest vectors by inner product, with a ball tree per shard.

Each shard of the vectors becomes a ball tree. No vector in a ball has a larger inner
product with a query than ``query . centre + |query| * radius``. A search opens
the nodes with the largest such bound first and stops at the query's kth score so far. That
score passes from shard to shard, and the first shards searched give all others a start.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balancete.sources.tables import read_table
from balancete.workspace import materialize

LEAF_VECTORS = 64
#: Vectors in one ball tree.
SHARD_VECTORS = 8192
#: Queries searched for at once; more take further rounds over the vectors.
QUERY_BLOCK = 4096
#: Vectors that give every query its first kth score to beat.
SEED_VECTORS = 4096


class BallTree:
    """Nested balls over the rows of a matrix; leaves hold a few rows each."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.centres: list[np.ndarray] = []
        self.radii: list[float] = []
        self.children: list[tuple[int, ...]] = []
        self.rows: list[np.ndarray] = []
        self._build(np.arange(len(vectors)))

    def _build(self, rows: np.ndarray) -> int:
        node, own = len(self.radii), self.vectors[rows]
        centre = own.mean(axis=0)
        away = np.sqrt(((own - centre) ** 2).sum(axis=1))
        self.centres.append(centre)
        self.radii.append(away.max())
        self.children.append(())
        self.rows.append(rows)
        if len(rows) > LEAF_VECTORS:
            # Two equal halves between a row far from the centre and the row farthest from it.
            one = own[away.argmax()]
            other = own[((own - one) ** 2).sum(axis=1).argmax()]
            halves, middle = np.argsort(own @ (other - one), kind="stable"), len(rows) // 2
            self.children[node] = (self._build(rows[halves[:middle]]), self._build(rows[halves[middle:]]))
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and node, a number that no inner product inside the node exceeds."""
        reach = queries @ np.array(self.centres).T + np.outer(np.sqrt((queries**2).sum(axis=1)), self.radii)
        return reach + 1e-9 * np.abs(reach) + 1e-6  # rounding never takes it below the true bound

    def leaves(self, bounds: list[float], least: list[float]) -> Iterator[np.ndarray]:
        """Rows of the leaves that may hold a score of ``least[0]`` or more, likeliest leaf first."""
        ahead = [(-bounds[0], 0)]
        while ahead and -ahead[0][0] >= least[0]:
            _, node = heappop(ahead)
            if not self.children[node]:
                yield self.rows[node]
            for child in self.children[node]:
                heappush(ahead, (-bounds[child], child))


@dataclass
class Queries:
    """Query vectors of one length, and each one's kth score known so far."""

    rows: np.ndarray
    vectors: np.ndarray
    least: np.ndarray

    def search(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray, best: list[list[tuple]], count: int) -> None:
        """Merge the shard's best candidates (score, -id, row) of each query into ``best``."""
        tree = BallTree(vectors)
        for query, bounds in enumerate(tree.bounds(self.vectors).tolist()):
            least, found = [float(self.least[query])], best[query]
            for leaf in tree.leaves(bounds, least):
                scores = vectors[leaf] @ self.vectors[query]
                near = (scores >= least[0]) & (rows[leaf] != self.rows[query])
                if near.any():
                    found += zip(scores[near].tolist(), (-ids[leaf[near]]).tolist(), strict=True)
                    found.sort(reverse=True)
                    del found[count:]
                    if len(found) == count:
                        least[0] = max(least[0], found[-1][0])
            self.least[query] = least[0]


def _by_length(frame: pa.Table | pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Row numbers, ids and matrix of the vectors of each length."""
    lengths = pc.list_value_length(frame.column("vector")).to_numpy(zero_copy_only=False) if frame.num_rows else np.zeros(0)
    for length in np.unique(lengths).tolist():
        own = frame.filter(pa.array(lengths == length))
        flat = pc.list_flatten(own.column("vector")).to_numpy(zero_copy_only=False)
        yield int(length), *(own.column(c).to_numpy(zero_copy_only=False) for c in ("row", "id")), flat.reshape(-1, int(length)).astype(np.float64)


def _searcher(shared: Broadcast, count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = {length: Queries(q.rows, q.vectors, q.least.copy()) for length, q in shared.value.items()}
        best = {length: [[] for _ in q.rows] for length, q in queries.items()}
        for batch in batches:
            for length, rows, ids, vectors in _by_length(batch):
                for begin in range(0, len(rows) if length in queries else 0, SHARD_VECTORS):
                    shard = slice(begin, begin + SHARD_VECTORS)
                    queries[length].search(rows[shard], ids[shard], vectors[shard], best[length], count)
        for length, found in best.items():
            flat = [(row, -other, score) for row, own in zip(queries[length].rows.tolist(), found, strict=True) for score, other in own]
            columns = zip(*flat, strict=True) if flat else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["query_row", "vec_id", "score"])

    return search


def quantised(embedding: Column) -> Column:
    """``floor(256 * x)`` of each component; null for a vector that is null, empty or holds null or non-finite ones."""
    odd = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when((F.size(embedding) > 0) & ~odd, F.transform(embedding, lambda x: F.floor(x.cast("double") * 256).cast("double")))


def top_inner_products(vectors: DataFrame, is_query: Column, count: int = 5) -> DataFrame:
    """The ``count`` vectors of largest inner product for every row where ``is_query`` holds.

    ``vectors`` has ``id`` and ``vector`` (array of double, whole numbers). Candidates are all other rows of
    the same length, rows that repeat an id included; equal scores rank by smaller id. A null vector
    or id takes no part. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``. Scores are exact up to 2**53.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col("vector").isNotNull() & F.col("id").isNotNull())
    rows = materialize(rows.select(F.monotonically_increasing_id().alias("row"), "id", "vector", is_query.alias("query")), "vectors")
    asked = rows.where("query")
    blocks = -(-asked.count() // QUERY_BLOCK)
    seeds = {length: (own, matrix) for length, own, _, matrix in _by_length(rows.limit(SEED_VECTORS).drop("query").toArrow())}
    found = []
    for block in range(max(blocks, 1)):
        part = asked.where(F.pmod(F.xxhash64("row"), F.lit(max(blocks, 1))) == block).drop("query").toArrow()
        queries = {}
        for length, own, _, matrix in _by_length(part):
            least = np.full(len(own), -np.inf)
            if length in seeds and len(seeds[length][0]) > count:
                scores = matrix @ seeds[length][1].T
                scores[own[:, None] == seeds[length][0]] = -np.inf
                least = np.partition(scores, -count, axis=1)[:, -count]
            queries[length] = Queries(own, matrix, least)
        shared = spark.sparkContext.broadcast(queries)
        near = rows.select("row", "id", "vector").mapInArrow(_searcher(shared, count), "query_row bigint, vec_id bigint, score double")
        # Stored before the next block begins, so that one block of queries is held at a time.
        found.append(materialize(near, "near-vectors"))
        shared.destroy()
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
    named = asked.select(F.col("row").alias("query_row"), F.col("id").alias("query_id"))
    return ranked.join(named, "query_row").select("query_id", "rank", "vec_id", F.col("score").cast("bigint").alias("score"))


def run_top_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, over whole-number components."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    vectors = embeddings.select(F.col("vec_id").alias("id"), quantised(F.col("embedding")).alias("vector"))
    return top_inner_products(vectors, F.col("id") % 50 == 0)
