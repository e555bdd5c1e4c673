"""Strict text-to-number parsing: a field is either exactly a number of the expected form or NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits only: no sign, space, point, comma or exponent. \z anchors at the very end, so a
# trailing line terminator is not accepted.
DIGITS = r"^[0-9]+\z"
# Optionally signed integer.
SIGNED_INT = r"^[+-]?[0-9]+\z"
# Optionally signed decimal with optional fraction and exponent: 25, 3.64, -1.5, 1.0E7.
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def digits_or_null(c: Column) -> Column:
    """BIGINT of a digit-only string that fits, else NULL."""
    return F.when(c.rlike(DIGITS), c.try_cast("bigint"))


def int_or_null(c: Column) -> Column:
    """INT of an optionally signed integer string that fits, else NULL."""
    return F.when(c.rlike(SIGNED_INT), c.try_cast("int"))


def decimal_or_null(c: Column) -> Column:
    """Finite DOUBLE of a decimal string after trimming surrounding spaces, else NULL.

    NaN, Infinity, words and comma decimals are rejected; values that overflow to infinity too.
    """
    t = F.trim(c)
    d = t.try_cast("double")
    return F.when(t.rlike(DECIMAL) & (F.abs(d) < F.lit(float("inf"))), d)
