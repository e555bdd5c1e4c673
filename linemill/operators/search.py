"""Searching documents by words: an index stored on disk, and lookups that read only the searched words.

The index holds one row per word and document with the word's share of the document. Its rows
lie in ``BUCKETS`` folders by a hash of the word, sorted by word, so a search opens the folders of
its own words and skips most of what they hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.operators.text import nonempty_tokens

# Part of the stored format: an index is searched with the number it was written with.
BUCKETS = 64


def _bucket(word: str) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int").alias("bucket")


def write_index(lines: DataFrame, folder: str) -> None:
    """Index the documents of ``lines`` (``file_name, line``) in the new folder ``folder``.

    Frequent words are spread over several files of their bucket.
    """
    counts = nonempty_tokens(lines, ("file_name",)).groupBy("word", "file_name").agg(F.count(F.lit(1)).alias("n"))
    sizes = counts.groupBy("file_name").agg(F.sum("n").alias("tokens"))
    shares = counts.join(sizes, "file_name").select(_bucket("word"), "word", "file_name", (F.col("n") / F.col("tokens")).alias("tf"))
    order = ("bucket", "word", "file_name")
    shares.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("bucket").parquet(f"{folder}/postings")
    lines.select("file_name").distinct().write.parquet(f"{folder}/documents")


def search(spark: SparkSession, folder: str, searches: list[str]) -> DataFrame:
    """``search, file_name, score``: the indexed documents that hold all words of each search.

    The score adds up each word's share of the document times the logarithm of how rare the word
    is among all documents. Words are separated by spaces and compared exactly; their order and
    repetition do not matter. A search without words finds nothing.
    """
    terms = [(text, word) for text in dict.fromkeys(searches) for word in dict.fromkeys(text.split(" ")) if word]
    wanted = spark.createDataFrame(terms, "search string, word string")
    buckets = [row.bucket for row in wanted.select(_bucket("word")).distinct().collect()]
    documents = spark.read.parquet(f"{folder}/documents").count()
    postings = spark.read.parquet(f"{folder}/postings")
    postings = postings.filter(F.col("bucket").isin(buckets) & F.col("word").isin([word for _, word in terms]))
    # as many rows as the searches have words
    rarity = postings.groupBy("word").agg(F.ln(F.lit(documents) / F.count(F.lit(1))).alias("idf"))
    wanted = wanted.join(rarity, "word").join(wanted.groupBy("search").agg(F.count(F.lit(1)).alias("words")), "search")
    found = postings.join(F.broadcast(wanted), "word").groupBy("search", "words", "file_name")
    scored = found.agg(F.sum(F.col("tf") * F.col("idf")).alias("score"), F.count(F.lit(1)).alias("held"))
    return scored.filter("held = words").select("search", "file_name", "score")
