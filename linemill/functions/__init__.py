"""Column expressions shared by the operators: field splitting, strict number parsing,
prefix buckets, access-log and address parsing."""

from linemill.functions.fields import field, split_fields
from linemill.functions.numbers import decimal_or_null, digits_or_null, int_or_null
from linemill.functions.buckets import PHONE_PREFIX_BUCKETS, OTHER_BUCKET, prefix_bucket

__all__ = [
    "field",
    "split_fields",
    "decimal_or_null",
    "digits_or_null",
    "int_or_null",
    "PHONE_PREFIX_BUCKETS",
    "OTHER_BUCKET",
    "prefix_bucket",
]
