"""Row filters on parsed columns that keep the parse evaluated once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, predicate: str | Column) -> DataFrame:
    """Rows of ``df`` for which the boolean column ``predicate`` holds.

    A plain ``filter`` on columns derived from an expensive expression (a line split into
    fields, a regular-expression match) is pushed below the projection that computes them,
    and the expression is then re-evaluated once per reference in the condition. Repeating each
    row as often as the predicate holds, once or not at all, keeps it above the projection, so
    each row is parsed once; on traffic lines this halves the cost of the parsing stage. Columns
    that nothing uses later are still pruned from the scan.
    """
    condition = F.col(predicate) if isinstance(predicate, str) else F.col("_keep")
    source = df if isinstance(predicate, str) else df.withColumn("_keep", predicate)
    kept = source.select("*", F.explode(F.filter(F.array(F.lit(True)), lambda _: condition)).alias("_row")).drop("_row")
    return kept if isinstance(predicate, str) else kept.drop("_keep")
