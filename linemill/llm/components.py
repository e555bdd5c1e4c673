"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.session import checkpoint_dir


def _downward(u: str, v: str) -> list:
    return [F.greatest(u, v).alias("u"), F.least(u, v).alias("v")]


def components(edges: DataFrame) -> DataFrame:
    """``node, component``: the smallest node each node of ``edges`` (``a, b``) is connected with.

    In a large star every node links its larger neighbours to its smallest one; in a small star
    it links its smaller neighbours and itself to it. Both keep the number of edges within that
    of the input and end in stars around the smallest nodes, after a number of rounds that
    grows with the logarithm of the longest chain. Edges with a missing end are left out. Each
    round is checkpointed, so a lost executor costs one round at most.
    """
    checkpoint_dir(edges.sparkSession)
    links = edges.filter("a != b").select(*_downward("a", "b")).distinct().checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.filter("v > u").join(lowest, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = small.unionByName(least.select("u", F.col("m").alias("v")))
        links = small.filter("u != v").select(*_downward("u", "v")).distinct().checkpoint()
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
        before = state
    stars = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
