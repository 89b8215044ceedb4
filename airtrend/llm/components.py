"""Connected components of a graph that is spread over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtrend.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node it can reach.

    Returns (node, component). Links are turned into stars round the smallest
    node in alternating steps; each round is written out, and the last one left
    them unchanged. The number of rounds grows with the logarithm of the graph.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links")
    before = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct())
        before = now
        # Every node passes the smallest of itself and its neighbours to the larger ones.
        near = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(edges.select("low", "high"))
        least = near.groupBy("node").agg(F.min("other").alias("least"))
        large = (near.join(least, "node").where("other > node")
                 .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct())
        # Then it ties its smaller neighbours, and itself, to the smallest of them.
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = (large.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
                 .union(least))
        edges = stored(small.distinct(), "links")
