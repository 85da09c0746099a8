"""Connected components of a table of links, as joins and minimum aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.llm.common import drop, stored


def _towards_minimum(links: DataFrame, smaller_side: bool) -> DataFrame:
    """Tie the neighbours of each node to the smallest of them and the node itself.

    ``links`` holds (a, b) with b < a. With ``smaller_side`` only a node's smaller
    neighbours move, otherwise only its larger ones. Minimum aggregates run before the
    shuffle, and the join back is one that adaptive execution splits when a node is hot.
    """
    if smaller_side:
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        tied = moved.unionByName(least.select("a", F.col("low").alias("b")))
    else:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        tied = (links.select(F.col("b").alias("node"), F.col("a").alias("larger"))
                .join(least.withColumnRenamed("a", "node"), "node")
                .select(F.col("larger").alias("a"), F.col("low").alias("b")))
    return tied.where("b < a").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component): each linked node but the smallest of its component, with that smallest node.

    ``links`` has columns a and b, in any order and with repeats. Alternating star steps
    need about log(n) rounds, also for long chains; each round is a stored table.
    """
    current = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .where("b < a").distinct(), "links", made := [])
    before = None
    while True:
        state = current.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        last, made = made, []
        current = stored(_towards_minimum(_towards_minimum(current, False), True), "links", made)
        drop(links.sparkSession, last)
