"""Connected components of a graph held as a table of links.

Alternates two steps until nothing changes. Each node first points its larger
neighbours to its smallest one, then points its smaller neighbours and itself there.
Both only join links with one minimum per node, so a node with very many
links is split like any other skewed join, and the graph never leaves Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.workspace import materialize


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Links (a, b) between each node's larger neighbours and its smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (
        both.join(_smallest(both), "a")
        .where(F.col("b") > F.col("a"))
        .select(F.col("b").alias("a"), F.col("least").alias("b"))
        .distinct()
    )


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Links (a, b), a > b, between each node or its smaller neighbours and the smallest of them."""
    least = _smallest(links)
    neighbours = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return neighbours.unionByName(least.select("a", F.col("least").alias("b"))).where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Each linked node's component, named by the smallest node in it.

    ``links`` has two columns of one type, in any order and with repeats; links
    that hold a null or join a node to itself are ignored. Returns ``node`` and
    ``component`` for every node that has a link. No links: no rows.
    """
    first, second = links.columns
    links = materialize(
        links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
        .where(F.col(first).isNotNull() & F.col(second).isNotNull() & (F.col("a") > F.col("b")))
        .distinct(),
        "links",
    )
    state = None
    while True:
        links = materialize(_smaller_to_smallest(_towards_smallest(links)), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
