"""Exact de-duplication by a tree merge of digest runs.

Each input partition gives one run of text digests. Runs meet in rounds, ``FAN_IN`` at a time,
and equal digests merge into one row that keeps the smallest id and the number of copies. The
rows of a merged run stay spread over tasks by digest, so no task ever holds a whole run, and
a text with millions of copies shrinks to one row per run before it travels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.session import checkpoint_dir

# Runs that merge into one in each round.
FAN_IN = 16


def normalized(text: Column) -> Column:
    """``text`` with each run of white space replaced by one space; a missing text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def digest_runs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, digest, check, run``: written once, so that later rounds need not read the texts."""
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("doc_id"), normalized(F.col(text_col)).alias("_text"))
    digest = F.unhex(F.sha2("_text", 256)).alias("digest")
    return texts.select("doc_id", digest, F.xxhash64("_text").alias("check"), F.spark_partition_id().alias("run")).checkpoint()


def tree_merge(runs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """``digest, check, keep_id, group_size``: one row per distinct text.

    Digests count as equal only if a second, independent hash of the text agrees, which is
    verified again in every round.
    """
    left = (runs.agg(F.max("run")).first()[0] or 0) + 1
    merged = runs.select("run", "digest", "check", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"))
    while True:
        left = -(-left // fan_in)
        merged = (
            merged.groupBy(F.floor(F.col("run") / fan_in).cast("int").alias("run"), "digest", "check")
            .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        )
        if left == 1:
            return merged.drop("run")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, digest``.

    Texts are equal when they are identical after each run of white space became one space; a
    missing text is an empty one. ``keep_id`` is the smallest id of the equal texts. Repeated
    rows count as copies of each other and share one answer; rows without an id are never the
    ones to stay unless all their copies lack one.
    """
    runs = digest_runs(docs, id_col, text_col)
    joined = runs.join(tree_merge(runs), ["digest", "check"])
    return joined.select("doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), "digest")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each distinct text, its columns unchanged.

    The row with the smallest id stays; of repeated rows with that id, one stays.
    """
    stay = tree_merge(digest_runs(docs, id_col, text_col)).select("digest", F.col("keep_id"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("_id"), F.unhex(F.sha2(normalized(F.col(text_col)), 256)).alias("_digest"))
    found = rows.join(stay, F.expr("_id <=> keep_id AND _digest = digest"))
    return found.dropDuplicates(["_id", "_digest"]).select("row.*")
