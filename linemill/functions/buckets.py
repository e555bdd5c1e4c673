"""Placement of phones into buckets by their first three characters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Phone prefix to bucket number; every other prefix, including phones shorter than three
# characters, goes to OTHER_BUCKET.
PHONE_PREFIX_BUCKETS = {"136": 0, "137": 1, "138": 2, "139": 3}
OTHER_BUCKET = 4


def prefix_bucket(phone: Column, mapping: dict[str, int] | None = None, default: int = OTHER_BUCKET) -> Column:
    """INT bucket of ``phone`` from its leading characters (all keys of ``mapping`` share one length)."""
    mapping = PHONE_PREFIX_BUCKETS if mapping is None else mapping
    width = len(next(iter(mapping)))
    prefix = F.substring(phone, 1, width)
    expr = None
    for key, bucket in mapping.items():
        expr = (F.when if expr is None else expr.when)(prefix == F.lit(key), F.lit(bucket))
    return expr.otherwise(F.lit(default)).cast("int")
