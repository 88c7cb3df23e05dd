"""Connected components of an undirected graph held in a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portmon.session import ensure_checkpoint_dir


def component_of(links: DataFrame, spark: SparkSession) -> DataFrame:
    """``node``, ``component`` for every node in ``links`` (columns ``a``, ``b``); a component is named by its smallest node.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. Each step
    needs one grouping, keeps the number of links from growing, and shortens
    long chains by a constant factor, so the number of steps is logarithmic. The
    links are checkpointed after each pair of steps.
    """
    ensure_checkpoint_dir(spark)
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a")
        edges = (small.select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b")
                 .union(least.select("a", F.col("low").alias("b"))).distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
