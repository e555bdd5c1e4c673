"""Address lines: routing by a needle and counting by host."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHOP_NEEDLE = "shop"
OTHER_ROUTE = "other"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def route(lines: DataFrame, needle: str = SHOP_NEEDLE, other: str = OTHER_ROUTE) -> DataFrame:
    """``route, line``: ``needle`` when the untrimmed line contains it (case-sensitive), else ``other``."""
    return lines.select(
        F.when(F.col("line").contains(needle), F.lit(needle)).otherwise(F.lit(other)).alias("route"), "line"
    )


def host_counts(lines: DataFrame) -> DataFrame:
    """``host, lines``: lines per host, the host being what follows the first ``://`` up to
    ``/``, ``?``, ``:`` or the end, with ASCII letters lower-cased."""
    t = F.trim(F.col("line"))
    host = F.translate(F.regexp_extract(t, r"://([^/?:]*)", 1), _UPPER, _LOWER)
    return lines.filter(t.contains("://")).groupBy(host.alias("host")).agg(F.count(F.lit(1)).alias("lines"))
