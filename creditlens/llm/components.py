"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of an edge table (a, b) can reach.

    Returns (node, component) for every node that is not the smallest of its
    component. Every pass hooks each node's larger neighbours, then its
    smaller ones, to the smallest it knows; the number of passes grows with
    the logarithm of the longest path. A node with many neighbours is summed
    up by partial aggregation, and Spark splits its rows in the joins.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("high"),
                                                F.least("a", "b").alias("low")).distinct())
    while not _settled(links):
        either = links.unionAll(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = either.groupBy("high").agg(F.min("low").alias("least"))
        larger = (either.join(least, "high").where("low > high")
                  .select(F.col("low").alias("high"), F.least("least", "high").alias("low")).distinct())
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = (larger.join(least, "high").where("low > least")
                   .select(F.col("low").alias("high"), F.col("least").alias("low")))
        links = stored(smaller.unionAll(least.select("high", F.col("least").alias("low"))).distinct())
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _settled(links: DataFrame) -> bool:
    """True once every node has one link, straight to a node that has none."""
    ends = (links.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
            .unionAll(links.select("low", F.lit(0), F.lit(1))))
    return (ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
            .where("up > 1 or up = 1 and down = 1").isEmpty())
