"""Connected components of a graph given as links, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.sources.staging import stored


def _link_larger(links: DataFrame) -> DataFrame:
    """Every larger neighbour of a node linked to the least of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours linked to the least of them (``links`` point from larger to smaller)."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` (its least reachable node) for every node of ``links`` (``a``, ``b`` long).

    Each pass links all larger neighbours of a node to its least neighbour,
    then all smaller ones, until only stars are left: the number of passes
    grows with the logarithm of the longest path. Minima combine on the map
    side and the joins are left to adaptive execution, so a node with very many
    links is spread over tasks. Every pass is written to the shared folder,
    which cuts the lineage and outlives lost executors. Null ends and links of
    a node to itself are ignored; no links give no rows.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = stored(links.distinct(), "links"), None
    # The same links twice: every node points to the least node of its component.
    while (state := links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        links = stored(_link_smaller(_link_larger(links)), "links")
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
