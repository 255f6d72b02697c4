"""Connected components of a large link table, each named by its smallest member."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which ends its lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _to_smallest(links: DataFrame, node: str, other: str) -> DataFrame:
    """For each node the smallest of itself and its partners, beside every partner."""
    least = links.groupBy(node).agg(F.min(other).alias("least")).withColumn("least", F.least("least", node))
    return links.join(least, node)


def connected_components(spark: SparkSession, links: DataFrame, folder: str) -> DataFrame:
    """Rows (node, component) for every node in ``links`` (columns a, b; any order, repeats allowed).

    Alternates two steps until nothing changes: partners above a node move to its
    smallest partner, then partners below it do.  Each step is a grouped minimum
    and a join, so a node with very many links is reduced before the shuffle.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   f"{folder}/links-0")
    step, before = 0, None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, "a", "b").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b").distinct()
        small = _to_smallest(large, "a", "b")
        small = small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            small.select("a", F.col("least").alias("b"))).where("a <> b").distinct()
        step += 1
        edges = stored(small, f"{folder}/links-{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
