"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkpulse.llm.staging import staged


def _large_star(links: DataFrame) -> DataFrame:
    """Points every larger neighbour of a node at the node's smallest neighbour."""
    both = links.union(links.select("b", "a")).toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("low"))
    return (
        both.join(least.hint("merge"), "node").where("near > node")
        .select(F.col("near").alias("a"), F.least("node", "low").alias("b")).distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Points a node and its smaller neighbours at the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    return (
        links.join(least.hint("merge"), "a")
        .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        .select("e.*").where("a > b").distinct()
    )


def component_members(links: DataFrame) -> DataFrame:
    """The component of every node that has a link.

    ``links`` holds two integer columns, the ends of each link; rows with a
    null end or two equal ends link nothing. Returns ``node`` and
    ``component``, the smallest node that can be reached. Alternating star
    steps need a number of rounds that grows with the logarithm of the number
    of nodes; each round is written to the shared folder, and nothing but two
    sums reaches the driver, since the merge hint rules out broadcast joins.
    """
    a, b = links.columns
    current = staged(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(),
        "links",
    )
    before = None
    while True:
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == before or not seen[0]:
            break
        before = seen
        current = staged(_small_star(_large_star(current)), "links")
    members = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(current.select("b", "b").distinct())
