"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A task handles about this many edges, fewer only to keep all cores busy. Every
#: task of a round leaves shuffle files, however little is in them.
EDGES_PER_TASK = 100_000


def _pull(edges: DataFrame, upward_only: bool) -> DataFrame:
    """Point the neighbours of each node ``a`` to the smallest node among them.

    ``upward_only``: only neighbours above the node move (the large-star step);
    else only those below it, and the node itself (the small-star step).
    """
    if upward_only:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    near = edges.join(least, "a")
    if upward_only:
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = near.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
    return moved.where("a != b")


def _settled(edges: DataFrame) -> bool:
    """Whether every node points to one root, and no root points anywhere."""
    ends = edges.select("a", F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("b").alias("a"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    seen = ends.groupBy("a").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return seen.where("up + down > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node of each node's component: ``node``, ``component``.

    ``edges`` has the columns ``a`` and ``b`` of one comparable type, in either
    direction, repeated or not; loops and nulls are ignored. Only nodes with an
    edge are returned. Alternating star steps shorten every path by a constant
    factor, so the number of rounds grows with the logarithm of its length. A
    round joins and groups edges; no component is ever gathered in one task.
    """
    now = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    tasks = max(edges.sparkSession.sparkContext.defaultParallelism, -(-now.count() // EDGES_PER_TASK))
    now = now.coalesce(tasks)
    while True:
        now = _pull(_pull(now, True).coalesce(tasks), False).distinct().coalesce(tasks).checkpoint()
        if _settled(now):
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
