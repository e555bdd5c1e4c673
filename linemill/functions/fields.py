"""Splitting a line into positional fields the way the original record formats were read.

The records were produced and consumed by code that split on a one-character literal and
dropped trailing empty fields, kept leading and inner ones, read an empty line as a single
empty field and a line of only separators as no field at all. Spark's ``split`` keeps trailing
empties, so the trailing separators are trimmed first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_REGEX_SPECIAL = set(".^$|?*+()[]{}\\")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _pattern(sep: str) -> str:
    if len(sep) != 1:
        raise ValueError("separator must be a single character")
    return "\\" + sep if sep in _REGEX_SPECIAL else sep


def split_fields(line: str | Column, sep: str) -> Column:
    """ARRAY<STRING> of the fields of ``line``, trailing empty fields dropped."""
    c = _col(line)
    trimmed = F.rtrim(c, F.lit(sep))
    return (
        F.when(c == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, _pattern(sep), -1))
    )


def field(fields: str | Column, position: int) -> Column:
    """Field at 0-based ``position`` (negative counts from the end), NULL when absent."""
    index = position + 1 if position >= 0 else position
    return F.try_element_at(_col(fields), F.lit(index))
