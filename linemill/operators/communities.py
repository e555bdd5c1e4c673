"""Communities of a graph: groups tied among themselves far more than chance would have it.

Nodes move to the neighbouring group that raises the modularity most: the ties inside groups less
those expected if every node kept its number of ties but drew the other ends at random. When no
move helps any more, each group becomes one node of a smaller graph, and the search goes on there.

Joins are merged: a broadcast would pass the groups of all nodes through the driver in every step.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.sources.tables import stored

# A further pass must raise the modularity by this much, so the search always ends.
LEAST_GAIN = 1e-3

# Ties per partition while nodes move; a node with more of them has its ties spread over several tasks.
TIES_PER_PARTITION = 250_000


def _with_groups(ties: DataFrame, groups: DataFrame) -> DataFrame:
    """``ties`` with the groups of both ends, ``grp`` and ``to``."""
    near, far = groups.select("node", "grp"), groups.select(F.col("node").alias("other"), F.col("grp").alias("to"))
    return ties.join(near.hint("merge"), "node").join(far.hint("merge"), "other")


def modularity(ties: DataFrame, groups: DataFrame, total: int) -> float:
    """Modularity of ``groups`` (``node, grp``) over ``ties`` (``node, other, weight``, each in both directions) of weight ``total``."""
    within = F.when(F.col("grp") == F.col("to"), F.col("weight")).otherwise(0)
    sums = _with_groups(ties, groups).groupBy("grp").agg(F.sum("weight").alias("volume"), F.sum(within).alias("inside"))
    return sums.agg(F.sum(F.col("inside") / total - (F.col("volume") / total) ** 2)).first()[0]


def _salts(volume: str) -> F.Column:
    return F.ceil(F.col(volume) / F.lit(TIES_PER_PARTITION)).cast("int")


def _placed(ties: DataFrame, groups: DataFrame, parts: int) -> DataFrame:
    """``other, salt, node, weight, volume``: the ties between two nodes in ``parts`` partitions by ``other`` and ``salt``."""
    near, far = groups.select("node", "volume"), groups.select(F.col("node").alias("other"), _salts("volume").alias("salts"))
    known = ties.filter("node != other").join(near.hint("merge"), "node").join(far.hint("merge"), "other")
    salted = known.select("other", F.pmod(F.xxhash64("node"), "salts").cast("int").alias("salt"), "node", "weight", "volume")
    return salted.repartition(parts, "other", "salt").sortWithinPartitions("other", "salt")


def _moved(placed: DataFrame, groups: DataFrame, total: int, turn: int, parts: int) -> DataFrame:
    """``groups`` (``node, grp, volume, size``) after half of the nodes have moved where it raises the modularity most.

    Neighbours that move at the same time could swap groups for ever, so each ``turn`` picks its
    nodes anew. Gains are whole numbers and equal ones go to the smallest name, so repeated runs
    agree. ``score`` is what each node, its ties to itself left out, gave to the modularity before
    the move. The ``placed`` ties stay where they are.
    """
    salt = F.explode(F.sequence(F.lit(0), _salts("volume") - 1)).alias("salt")
    sent = groups.select(F.col("node").alias("other"), salt, F.col("grp").alias("to"), "size").repartition(parts, "other", "salt")
    links = placed.join(sent.hint("merge"), ["other", "salt"]).select("node", "volume", "to", "size", "weight", F.lit(False).alias("home"))
    stay = groups.select("node", "volume", F.col("grp").alias("to"), "size", F.lit(0).cast("bigint").alias("weight"), F.lit(True).alias("home"))
    options = links.unionByName(stay).groupBy("node", "volume", "to", "size").agg(F.sum("weight").alias("links"), F.max("home").alias("home"))
    others = F.col("size") - F.when(F.col("home"), F.col("volume")).otherwise(0)
    wide = "decimal(19,0)"
    loss = F.col("volume").cast(wide) * others.cast(wide) - F.col("links").cast(wide) * F.lit(total).cast(wide)
    score = F.col("links") / total - F.col("volume") / total * (F.col("size") / total)
    best = options.groupBy("node", "volume").agg(
        F.min(F.struct(loss.alias("loss"), (~F.col("home")).alias("away"), "to")).alias("best"),
        F.max(F.when(F.col("home"), F.struct("to", score.alias("score")))).alias("now"),
    )
    free = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0
    # stored, as both sides of the next join read it
    moved = stored(best.select("node", F.when(free, F.col("best.to")).otherwise(F.col("now.to")).alias("grp"), "volume", "now.score"))
    sizes = moved.groupBy("grp").agg(F.sum("volume").alias("size"))
    return stored(moved.join(sizes.hint("merge"), "grp"))


def _settled(ties: DataFrame, total: int) -> tuple[DataFrame, bool]:
    """The groups of the nodes of ``ties`` when moves no longer help, and whether any did."""
    volumes = ties.groupBy("node").agg(F.sum("weight").alias("volume"))
    groups = kept = stored(volumes.select("node", F.col("node").alias("grp"), "volume", F.col("volume").alias("size")))
    n, loops = ties.agg(F.count(F.lit(1)), F.sum(F.when(F.col("node") == F.col("other"), F.col("weight")).otherwise(0))).first()
    parts = min(int(ties.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n // TIES_PER_PARTITION))
    placed = _placed(ties, groups, parts).persist()
    scores = []
    for turn in count(step=2):
        # the first move of a turn also tells how good the groups were that the last turn left
        half = _moved(placed, groups, total, turn, parts)
        score = half.agg(F.sum("score")).first()[0] + loops / total
        if scores and score < scores[-1] + LEAST_GAIN:
            break
        scores.append(score)
        kept = groups
        groups = _moved(placed, half, total, turn + 1, parts)
    placed.unpersist()
    return kept, len(scores) > 1


def communities(nodes: DataFrame, edges: DataFrame, src: str = "person", dst: str = "friend") -> DataFrame:
    """``name, community, members, inside``: the community of every node of a directed graph.

    A community bears the name of its smallest node. ``inside`` is the share of its members' ties
    that stay in it; edges in both directions make a tie of weight two. Nodes without ties are
    communities of their own. Each step is stored in the shared checkpoint folder.
    """
    apart = edges.filter(F.col(src) != F.col(dst))
    ends = [(src, dst), (dst, src)]
    both = [apart.select(F.col(a).alias("node"), F.col(b).alias("other")) for a, b in ends]
    first = stored(both[0].unionByName(both[1]).groupBy("node", "other").agg(F.count(F.lit(1)).alias("weight")))
    ties, found = first, first.select("node", F.col("node").alias("grp")).distinct()
    total = first.agg(F.sum("weight")).first()[0]
    while total:
        kept, better = _settled(ties, total)
        if not better:
            break
        onward = kept.select(F.col("node").alias("grp"), F.col("grp").alias("next"))
        found = stored(found.join(onward.hint("merge"), "grp").select("node", F.col("next").alias("grp")))
        merged = _with_groups(ties, kept).groupBy(F.col("grp").alias("node"), F.col("to").alias("other"))
        ties = stored(merged.agg(F.sum("weight").alias("weight")))
    inside = _with_groups(first, found).groupBy("grp").agg((F.sum(F.when(F.col("grp") == F.col("to"), F.col("weight")).otherwise(0)) / F.sum("weight")).alias("inside"))
    named = found.groupBy("grp").agg(F.min("node").alias("community"), F.count(F.lit(1)).alias("members")).join(inside.hint("merge"), "grp")
    placed = found.join(named.hint("merge"), "grp").select(F.col("node").alias("name"), "community", "members", "inside")
    return nodes.select("name").join(placed.hint("merge"), "name", "left").select(
        "name", F.coalesce("community", "name").alias("community"), F.coalesce("members", F.lit(1)).alias("members"), "inside"
    )
