"""Connected components of an edge table, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantsync.sources import materialize


def _least_neighbours(edges: DataFrame) -> DataFrame:
    """For each node u of directed edges (u, v): the least of u and its neighbours."""
    return edges.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))


def connected_components(edges: DataFrame, run_dir: str) -> DataFrame:
    """(node, component) for every node of the undirected edges (a, b); a component is named by its least node.

    Alternates two steps that keep components as they are: every node links its larger
    neighbours, then its smaller ones, to the least node next to it. The edges become
    stars in a number of rounds that grows with the logarithm of the nodes. Each round is
    written under ``run_dir``. No edges give no rows; a node linked only to itself is left out.
    """
    spark = edges.sparkSession
    # Each edge once, from its larger node u to its smaller node v.
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = materialize(spark, edges, run_dir, "edges-0")
    state, number = None, 0
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        state, number = now, number + 1
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (
            both.join(_least_neighbours(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        ).distinct()
        large = materialize(spark, large, run_dir, f"large-{number}")
        least = materialize(spark, _least_neighbours(large), run_dir, f"least-{number}")
        joined = large.join(least, "u").select("v", "least").where("v != least")
        small = joined.select(F.col("v").alias("u"), F.col("least").alias("v")).unionByName(
            least.select("u", F.col("least").alias("v"))
        )
        edges = materialize(spark, small.distinct(), run_dir, f"edges-{number}")
