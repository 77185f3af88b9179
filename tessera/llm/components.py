"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .common import cut


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = F.least("a", F.min("b").over(Window.partitionBy("a")))
    return both.withColumn("m", least).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; links have a > b."""
    seen = links.withColumn("m", F.min("b").over(Window.partitionBy("a")))
    return (
        seen.select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("x"))
        .where("x.a > x.m")
        .select(F.col("x.a").alias("a"), F.col("x.m").alias("b"))
        .distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), where a component is named by its smallest node.

    Alternates two star contractions until nothing changes, each round kept in the shared
    checkpoint folder. Nodes without links are not returned. NULL ends are ignored.
    """
    now = cut(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        now = cut(_small_star(_large_star(now)))
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if tuple(state) == mark:
            break
        mark = tuple(state)
    members = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
