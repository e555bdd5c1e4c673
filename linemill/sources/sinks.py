"""Writing DataFrames as delimited text: plain, compressed, routed by a column, or bucketed.

Every sink refuses to write into an existing folder unless ``mode`` says otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_text(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(""))


def text_line(cols: Sequence[str | Column], sep: str = "\t") -> Column:
    """One output line from ``cols``: values as text, NULL as empty, joined by ``sep``.

    NULLs are replaced before joining because ``concat_ws`` would skip them and shift later
    fields. Doubles print as Java does (``25.0``, ``1.0E7``).
    """
    return F.concat_ws(sep, *[_as_text(c) for c in cols])


def sink_delimited(
    df: DataFrame,
    out: str,
    cols: Sequence[str | Column] | None = None,
    sep: str = "\t",
    order_by: Sequence[str | Column] | None = None,
    compression: str | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write ``cols`` (default: all columns) as ``sep``-joined text lines to the folder ``out``.

    With ``order_by`` the output is globally sorted: a range exchange puts consecutive key
    ranges into consecutive part files, each sorted, so reading the parts in name order
    gives the total order without funnelling the data through one task.
    """
    cols = list(df.columns) if cols is None else list(cols)
    if order_by:
        df = df.orderBy(*order_by)
    writer = df.select(text_line(cols, sep).alias("value")).write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(out)


def sink_compressed(df: DataFrame, out: str, codec: str = "bzip2", **kwargs) -> None:
    """``sink_delimited`` with a compression codec (bzip2, gzip, deflate, lz4, snappy)."""
    sink_delimited(df, out, compression=codec, **kwargs)


def sink_routed(
    df: DataFrame,
    out: str,
    route_col: str,
    cols: Sequence[str | Column],
    sep: str = "\t",
    mode: str = "errorifexists",
) -> None:
    """One sub-folder ``<route_col>=<value>`` per distinct route; empty routes get no folder."""
    (
        df.select(F.col(route_col), text_line(cols, sep).alias("value"))
        .write.mode(mode)
        .partitionBy(route_col)
        .text(out)
    )


def sink_bucketed(
    df: DataFrame,
    out: str,
    bucket_col: str,
    cols: Sequence[str | Column],
    order_by: Sequence[str | Column] = (),
    sep: str = "\t",
    files_per_bucket_hint: int | None = None,
    mode: str = "errorifexists",
) -> None:
    """One sub-folder ``<bucket_col>=<value>`` per non-empty bucket, rows ordered inside it.

    Rows are range-partitioned on ``(bucket, *order_by)`` and sorted within partitions, so a
    large bucket is spread over several ordered part files instead of one task, and the
    partitioned writer needs no further sort.
    """
    keys = [F.col(bucket_col), *[F.col(c) if isinstance(c, str) else c for c in order_by]]
    ranged = df.repartitionByRange(files_per_bucket_hint, *keys) if files_per_bucket_hint else df.repartitionByRange(*keys)
    (
        ranged.sortWithinPartitions(*keys)
        .select(F.col(bucket_col), text_line(cols, sep).alias("value"))
        .write.mode(mode)
        .partitionBy(bucket_col)
        .text(out)
    )
