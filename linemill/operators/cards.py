"""Card deals: each token is a two-character suit followed by a rank (``黑桃10``, ``红桃joker``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.operators.text import tokenize

SUIT_CHARS = 2


def _counted(lines: DataFrame, longer_than: int, keep: tuple[str, ...] = ()) -> DataFrame:
    return tokenize(lines, keep).filter(F.length("word") > longer_than)


def suit_counts(lines: DataFrame, longer_than: int = 3, prefix_len: int = SUIT_CHARS) -> DataFrame:
    """``prefix, n``: tokens longer than ``longer_than`` characters counted by their first characters.

    With ``longer_than=3`` only ranks written with two or more characters (``10``, ``joker``)
    qualify; ``longer_than=2`` counts every card.
    """
    return (
        _counted(lines, longer_than)
        .groupBy(F.substring("word", 1, prefix_len).alias("prefix"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def suit_counts_per_file(lines: DataFrame, longer_than: int = 2, prefix_len: int = SUIT_CHARS) -> DataFrame:
    """``file_name, prefix, n``: the same count inside each deal file."""
    return (
        _counted(lines, longer_than, ("file_name",))
        .groupBy("file_name", F.substring("word", 1, prefix_len).alias("prefix"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def rank_counts(lines: DataFrame, suit_len: int = SUIT_CHARS) -> DataFrame:
    """``rank, n``: cards counted by what follows the suit, case kept."""
    return (
        _counted(lines, suit_len)
        .groupBy(F.expr(f"substring(word, {suit_len + 1})").alias("rank"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
