"""Document plans: word counts, per-file counts, inverted index, frequencies and weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.operators import cards as C
from linemill.operators import search as S
from linemill.operators import text as X
from linemill.session import new_folder
from linemill.sources.sinks import sink_delimited
from linemill.sources.tables import line_table
from linemill.sources.text import read_lines

DOCS = "doc_lines"
CARDS = "card_lines"
# Words found in few documents, in two scripts and with accents.
SEARCHES = ["façade", "数据流 сокол", "mañana lo"]


def word_count(spark: SparkSession, root: str) -> DataFrame:
    return X.word_count(line_table(spark, root, DOCS))


def term_file_count(spark: SparkSession, root: str) -> DataFrame:
    return X.term_file_counts(line_table(spark, root, DOCS))


def inverted_index(spark: SparkSession, root: str) -> DataFrame:
    return X.inverted_index(X.term_file_counts(line_table(spark, root, DOCS)))


def top_words(spark: SparkSession, root: str) -> DataFrame:
    return X.top_words(line_table(spark, root, DOCS), 20)


def word_document_frequency(spark: SparkSession, root: str) -> DataFrame:
    return X.document_frequency(line_table(spark, root, DOCS))


def tf_idf_scores(spark: SparkSession, root: str) -> DataFrame:
    return X.tf_idf(line_table(spark, root, DOCS))


def frequent_words(spark: SparkSession, root: str) -> DataFrame:
    return X.frequent_words(line_table(spark, root, DOCS))


def distinct_words_per_file(spark: SparkSession, root: str) -> DataFrame:
    return X.approx_distinct_words_per_file(line_table(spark, root, DOCS))


def document_search(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold all words of each of ``SEARCHES``, from an index written first."""
    folder = new_folder(spark, "search-index")
    S.write_index(line_table(spark, root, DOCS), folder)
    return S.search(spark, folder, SEARCHES)


def card_suit_count(spark: SparkSession, root: str) -> DataFrame:
    return C.suit_counts(line_table(spark, root, CARDS), longer_than=3)


def card_all_suits_count(spark: SparkSession, root: str) -> DataFrame:
    return C.suit_counts(line_table(spark, root, CARDS), longer_than=2)


def card_rank_counts(spark: SparkSession, root: str) -> DataFrame:
    return C.rank_counts(line_table(spark, root, CARDS))


def card_suit_count_per_file(spark: SparkSession, root: str) -> DataFrame:
    return C.suit_counts_per_file(line_table(spark, root, CARDS))


# ---------------------------------------------------------------- file jobs


def run_word_count_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write ``word<TAB>n`` for every token of the text files under ``input_path``."""
    sink_delimited(X.word_count(read_lines(spark, input_path)), output_path, cols=["word", "n"])


def run_term_file_count_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write ``word<TAB>file<TAB>n`` per token and file."""
    counts = X.term_file_counts(read_lines(spark, input_path))
    sink_delimited(counts, output_path, cols=["word", "file_name", "n"])


def read_term_file_counts(spark: SparkSession, path: str) -> DataFrame:
    """Per-file counts written by ``run_term_file_count_job``, as ``word, file_name, n``.

    Words may contain tabs, so the last two fields are the file name and the count and
    everything before them is the word.
    """
    raw = spark.read.text(path)
    parts = F.split(F.col("value"), "\t", -1)
    n = F.size(parts)
    word = F.array_join(F.slice(parts, 1, n - 2), "\t")
    return raw.select(word.alias("word"), F.element_at(parts, -2).alias("file_name"), F.element_at(parts, -1).cast("bigint").alias("n"))


def run_inverted_index_job(spark: SparkSession, counts_path: str, output_path: str) -> None:
    """Second stage: per-file counts folder in, ``word<TAB>file-->n<TAB>...`` lines out."""
    index = X.inverted_index(read_term_file_counts(spark, counts_path))
    X.postings_text(index).write.mode("errorifexists").text(output_path)


def run_index_documents_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Index the text files under ``input_path`` for ``run_document_search_job``."""
    S.write_index(read_lines(spark, input_path), output_path)


def run_document_search_job(spark: SparkSession, index_path: str, output_path: str, searches: list[str]) -> None:
    """Write ``search<TAB>file<TAB>score`` for each search, its highest scores first."""
    found = S.search(spark, index_path, searches)
    sink_delimited(found, output_path, order_by=["search", F.desc("score"), "file_name"])


def run_card_suit_count_job(spark: SparkSession, input_path: str, output_path: str, longer_than: int = 3) -> None:
    """Write ``prefix<TAB>n`` for the deal files under ``input_path``."""
    sink_delimited(C.suit_counts(read_lines(spark, input_path), longer_than), output_path, cols=["prefix", "n"])
