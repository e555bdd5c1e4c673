"""Ordering operators: positions inside groups, top-k reports and global sorts."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType
from pyspark.storagelevel import StorageLevel


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _same(a: pd.Series, b: pd.Series) -> pd.Series:
    """Element-wise equality where two missing values count as equal."""
    return (a == b) | (a.isna() & b.isna())


def _run_positions(group_cols: list[str], pos_col: str):
    """Positions inside runs of equal group keys over the rows of one sorted partition."""

    def run(batches):
        last = None
        count = 0
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(**{pos_col: pd.Series([], dtype="int32")})
                continue
            starts = pd.Series(False, index=pdf.index)
            for c in group_cols:
                starts |= ~_same(pdf[c], pdf[c].shift())
            first_continues = last is not None and all(
                bool(_same(pd.Series([pdf[c].iloc[0]]), pd.Series([last[c]])).iloc[0]) for c in group_cols
            )
            starts.iloc[0] = not first_continues
            run_id = starts.cumsum()
            pos = pdf.groupby(run_id).cumcount() + 1
            if first_continues:
                pos[run_id == run_id.iloc[0]] += count
            last = {c: pdf[c].iloc[-1] for c in group_cols}
            count = int(pos.iloc[-1])
            yield pdf.assign(**{pos_col: pos.astype("int32")})

    return run


def position_in_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    pos_col: str = "pos",
    partitions: int | None = None,
    few_groups: bool = False,
) -> DataFrame:
    """Add the 1-based position of every row inside its group, ordered by ``order_cols``.

    A window partitioned by the group would sort each group inside one task, which stalls
    when a group is huge (five prefix buckets, or one order holding a third of all lines).
    Instead the rows are range-partitioned and sorted on ``(group, order)``, so a large group
    is cut into ordered slices on several tasks; a running sum over a small table of rows per
    (partition, group) gives each slice its offset.

    With ``few_groups`` that table (bounded by partitions x groups) is broadcast and joined
    to the row ids. Otherwise each sorted slice numbers its own runs of equal groups in a
    vectorised pass over its Arrow batches, and only the offsets of groups continuing from
    earlier partitions are broadcast: a group can continue only as the first group of a
    partition, so there are at most as many as partitions. Either way no row is shuffled a
    second time and the output stays range-partitioned and sorted, ready for an ordered write.

    The offset table and the rows must see the very same slices: the range bounds are
    sampled from the data, and two separately planned exchanges could sample differently.
    The sorted slices are therefore persisted (memory and disk) and read by both; a lost
    cached block is rebuilt from the same exchange, and positions do not depend on the order
    of rows with equal keys, so the result is stable.
    """
    groups = list(group_cols)
    keys = [*_cols(groups), *_cols(order_cols)]
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    ranged = ranged.sortWithinPartitions(*keys).withColumn("_part", F.spark_partition_id())
    if few_groups:
        ranged = ranged.withColumn("_seq", F.monotonically_increasing_id())
    ranged = ranged.persist(StorageLevel.MEMORY_AND_DISK)
    measures = [F.count(F.lit(1)).alias("_rows")] + ([F.min("_seq").alias("_first")] if few_groups else [])
    stats = ranged.groupBy("_part", *groups).agg(*measures)
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop("_rows")
    if few_groups:
        joined = ranged.join(F.broadcast(stats), on=["_part", *groups], how="inner")
        pos = (F.col("_offset") + F.col("_seq") - F.col("_first") + F.lit(1)).cast("int")
        return joined.withColumn(pos_col, pos).drop("_part", "_seq", "_first", "_offset")
    schema = StructType([*ranged.schema.fields, StructField("_local", IntegerType())])
    local = ranged.mapInPandas(_run_positions(groups, "_local"), schema)
    continuing = stats.filter(F.col("_offset") > 0)
    cond = [local["_part"] == continuing["_part"], *[local[g].eqNullSafe(continuing[g]) for g in groups]]
    joined = local.join(F.broadcast(continuing.select("_part", *groups, "_offset").alias("c")), cond, "left")
    pos = (F.col("_local") + F.coalesce(F.col("c._offset"), F.lit(0))).cast("int")
    out = joined.select(*[local[c] for c in ranged.columns], pos.alias(pos_col))
    return out.drop("_part")


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | Column], k: int, pos_col: str = "pos"
) -> DataFrame:
    """The first ``k`` rows of every group with their 1-based position.

    ``row_number() <= k`` lets Spark insert a partial group limit before the shuffle, so each
    task forwards at most ``k`` rows per group even when one group holds most of the data.
    """
    w = Window.partitionBy(*group_cols).orderBy(*_cols(order_cols))
    return df.withColumn(pos_col, F.row_number().over(w)).filter(F.col(pos_col) <= k)


def top_k(df: DataFrame, order_cols: Sequence[str | Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order_cols`` with rank 1..k.

    The limit plans as a bounded top-k (each task keeps k rows, one task merges them); the
    rank is numbered afterwards over those k rows only.
    """
    order = _cols(order_cols)
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def global_sort(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Total order by ``keys``, duplicates kept (range exchange, no single-task funnel)."""
    return df.orderBy(*_cols(keys))
