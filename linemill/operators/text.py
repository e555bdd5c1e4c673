"""Token statistics over lines of text: counts, per-file counts, inverted index, weights.

Tokens are the fields of a line split on a single space with trailing empty fields dropped:
leading and double spaces give empty tokens, an empty line gives one empty token and a line
of only spaces gives none. Tokens compare exactly; there is no case folding or punctuation
stripping.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.functions.fields import split_fields
from linemill.operators.distinct import approx_distinct
from linemill.operators.ordering import top_k
from linemill.session import checkpoint_dir

SPACE = " "


def tokenize(lines: DataFrame, keep: tuple[str, ...] = (), sep: str = SPACE, line_col: str = "line") -> DataFrame:
    """One row per token occurrence: ``(*keep, word)``."""
    return lines.select(*keep, F.explode(split_fields(F.col(line_col), sep)).alias("word"))


def nonempty_tokens(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``tokenize`` without the empty token."""
    return tokenize(lines, keep).filter(F.col("word") != F.lit(""))


def word_count(lines: DataFrame) -> DataFrame:
    """``word, n``: occurrences of every token, the empty token included."""
    return tokenize(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def term_file_counts(lines: DataFrame) -> DataFrame:
    """``word, file_name, n``: occurrences of each token in each file (word and file kept apart)."""
    return tokenize(lines, ("file_name",)).groupBy("word", "file_name").agg(F.count(F.lit(1)).alias("n"))


def inverted_index(counts: DataFrame) -> DataFrame:
    """``word, postings``: each word's ``(file_name, n)`` entries sorted by file name.

    The per-file counts are already one row per (word, file), so the list holds every file
    once; its length is bounded by the number of files, not by the number of occurrences.
    """
    return counts.groupBy("word").agg(
        F.sort_array(F.collect_list(F.struct("file_name", "n"))).alias("postings")
    )


def postings_text(index: DataFrame) -> DataFrame:
    """The index as text lines: word, then ``file-->n`` entries, tab-separated."""
    entries = F.transform("postings", lambda p: F.concat(p["file_name"], F.lit("-->"), p["n"].cast("string")))
    return index.select(F.concat_ws("\t", F.col("word"), F.array_join(entries, "\t")).alias("value"))


def top_words(lines: DataFrame, n: int = 20) -> DataFrame:
    """``rank, word, n``: the ``n`` most frequent non-empty tokens, ties by word."""
    counts = nonempty_tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, [F.desc("n"), F.asc("word")], n).select("rank", "word", "n")


def document_frequency(lines: DataFrame) -> DataFrame:
    """``word, files``: number of files containing each non-empty token."""
    pairs = nonempty_tokens(lines, ("file_name",)).distinct()
    return pairs.groupBy("word").agg(F.count(F.lit(1)).alias("files"))


def tf_idf(lines: DataFrame) -> DataFrame:
    """``word, file_name, n, tf, idf, tf_idf`` for every non-empty token of every file.

    ``tf`` is the in-file share of the file's non-empty tokens and ``idf = ln(D / df)`` with
    ``D`` the number of files in the input (files without tokens included).
    """
    files = lines.select(F.count_distinct("file_name")).scalar()
    counts = nonempty_tokens(lines, ("file_name",)).groupBy("word", "file_name").agg(F.count(F.lit(1)).alias("n"))
    per_file = counts.groupBy("file_name").agg(F.sum("n").alias("_tokens"))
    per_word = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_df"))
    joined = counts.join(per_file, "file_name").join(per_word, "word")
    return joined.select(
        "word",
        "file_name",
        "n",
        (F.col("n") / F.col("_tokens")).alias("tf"),
        F.ln(files / F.col("_df")).alias("idf"),
    ).withColumn("tf_idf", F.col("tf") * F.col("idf"))


def _summaries(counters: int):
    """Per-partition Misra-Gries summaries of the ``word`` column, built batch by batch."""

    def summarize(batches):
        summary = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            counts = pdf["word"].value_counts()
            total += int(counts.sum())
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame(
            {
                "word": list(summary.index) + [None],
                "n": list(summary.astype("int64").values) + [total],
                "is_total": [False] * len(summary) + [True],
            }
        )

    return summarize


def frequent_words(lines: DataFrame, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """``word, n`` for every non-empty token with at least ``support`` of all tokens.

    One pass with bounded memory: every task keeps a Misra-Gries summary of at most
    ``k = 2 / error`` counters over its tokens (updated with each Arrow batch's value counts),
    so no task holds more than ``k`` words whatever the vocabulary. The summaries, at most
    ``k`` rows per task, are merged by adding counters and subtracting the (k+1)-th largest.
    Each kept counter undercounts its word by at most ``d = (N - kept total) / (k + 1)``, so
    ``n = counter + ceil(d)`` satisfies ``true <= n <= true + error * N``; every word with
    ``support * N`` occurrences is kept, and none under ``(support - error) * N`` reaches
    the threshold.
    """
    counters = int(2 / error)
    words = nonempty_tokens(lines).select("word")
    parts = words.mapInPandas(_summaries(counters), "word string, n bigint, is_total boolean").persist()
    try:
        total = parts.filter("is_total").agg(F.sum("n")).first()[0] or 0
        checkpoint_dir(lines.sparkSession)
        merged = parts.filter(~F.col("is_total")).groupBy("word").agg(F.sum("n").alias("n")).checkpoint(eager=True)
    finally:
        parts.unpersist()
    top = merged.orderBy(F.desc("n")).limit(counters + 1).agg(F.count(F.lit(1)).alias("k"), F.min("n").alias("m")).first()
    cut = top["m"] if top["k"] > counters else 0
    kept = merged.select("word", (F.col("n") - F.lit(cut)).alias("n")).filter(F.col("n") > 0)
    kept_total = kept.agg(F.sum("n")).first()[0] or 0
    slack = -(-(total - kept_total) // (counters + 1))
    return kept.select("word", (F.col("n") + F.lit(slack)).alias("n")).filter(F.col("n") >= F.lit(support * total))


def approx_distinct_words_per_file(lines: DataFrame) -> DataFrame:
    """``file_name, words``: estimated distinct non-empty tokens per file (small files exact)."""
    return approx_distinct(nonempty_tokens(lines, ("file_name",)), ["file_name"], "word", "words")
