"""Connected components of an undirected graph held as an edge DataFrame.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): every round is a
grouped minimum and a join, the number of rounds grows with the logarithm of
the graph size, and no step gathers a component into one task. Each round
writes its edges to the shared folder, which keeps the plan short and tells
Spark their true size, so that small graphs are joined without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.session import run_dir

BUSY = 1_000_000  # edges of one node that a single task may receive


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _beside_minimum(both: DataFrame, edges: int) -> DataFrame:
    """``both`` with ``m``, the smallest ``v`` of each row's ``u``.

    The centre of a large component may hold most edges. Edges of such nodes
    stay where they are and meet a broadcast minimum: of nodes with over
    ``BUSY`` edges there are at most ``2 * edges / BUSY``.
    """
    mins = both.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("n"))
    if 2 * edges <= BUSY:
        return both.join(mins, "u")
    busy = F.broadcast(mins.where(F.col("n") > BUSY))
    return both.join(busy, "u").unionByName(both.join(busy.select("u"), "u", "left_anti").join(mins, "u"))


def _large_star(edges: DataFrame, n: int) -> DataFrame:
    return _beside_minimum(_both_ways(edges), n).where(F.col("v") > F.col("u")).select(
        F.col("v").alias("a"), F.least("m", "u").alias("b")
    ).where(F.col("a") != F.col("b"))


def _small_star(edges: DataFrame, n: int) -> DataFrame:
    both = _both_ways(edges).where(F.col("v") < F.col("u"))
    # A node's edge to its minimum stays; its other neighbours are linked to that minimum.
    return _beside_minimum(both, n).select(
        F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("a"), F.col("m").alias("b")
    ).distinct()


def _written(edges: DataFrame) -> DataFrame:
    path = run_dir(edges.sparkSession, "component-edges")
    edges.write.parquet(path)
    return edges.sparkSession.read.schema(edges.schema).parquet(path)


def _fingerprint(edges: DataFrame) -> tuple:
    """Values that differ between two sets of distinct edges, for telling whether a round changed anything."""
    low, high = (F.xxhash64("a", "b", F.lit(i)).cast("decimal(38,0)") for i in (0, 1))
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(low), F.sum(high)).first())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node on an edge; ``component`` is the smallest node id of its component.

    Rounds go on until one changes nothing.
    """
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))
    )
    e = e.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    e = _written(e)
    before, now = None, _fingerprint(e)
    while now != before:
        e = _written(_small_star(_large_star(e, now[0]), now[0]))
        before, now = now, _fingerprint(e)
    return e.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        e.select(F.col("b").alias("node"), F.col("b").alias("component"))
    ).distinct()


def star_edges(df: DataFrame, key: list[str], node: str) -> DataFrame:
    """Link every node sharing ``key`` to the smallest node with that key.

    This connects each group with one edge per member instead of one per
    pair, so a key shared by a third of all rows costs linear work.
    """
    keyed = df.select(*key, node).distinct()
    hubs = keyed.groupBy(*key).agg(F.min(node).alias("_hub"))
    return keyed.join(hubs, key).where(F.col(node) != F.col("_hub")).select(
        F.col(node).alias("src"), F.col("_hub").alias("dst")
    )
