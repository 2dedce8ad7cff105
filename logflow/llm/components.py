"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.session import materialize


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``root``, the smallest node that it reaches, for each linked node.

    Alternates two steps until nothing changes: each node links its larger neighbours to its
    smallest one, then each node links all its smaller neighbours to the smallest. Both keep
    components whole, never add links, and end in stars around the roots. Each round is one
    checkpoint; the number of rounds grows with the logarithm of a component's width.
    """
    edges = materialize(links.select(F.greatest(left, right).alias("a"),
                                     F.least(left, right).alias("b")).where("a > b").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        edges = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        to_least = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), "m")
        edges = materialize(least.union(to_least).toDF("a", "b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.toDF("node", "root").unionByName(roots)
