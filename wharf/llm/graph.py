"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.workspace import run_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the least of its neighbours and itself."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least)


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node with a link.

    ``edges`` has two columns of longs; direction, loops and repeats do not
    matter. Links are rewired into stars by turns (large-star and small-star)
    until nothing changes, which takes a number of steps that grows with the
    logarithm of the longest path. Each step is written to the shared
    checkpoint folder, so a lost executor costs one step at most.
    """
    spark, folder = edges.sparkSession, run_dir(edges.sparkSession, "components")
    a, b = edges.columns
    edges = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    before, step = None, 0
    while True:
        path = f"{folder}/{step}"
        edges.distinct().write.parquet(path)
        edges = spark.read.schema("a long, b long").parquet(path)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before, step = state, step + 1
        edges = _small_star(_large_star(edges))
