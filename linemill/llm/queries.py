"""The operators applied to whole ``documents`` tables.

Each function takes a session and the folder of the tables and returns one row per document
(or piece of one), with digests in place of texts and ids, so that results are easy to compare.
Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm import bpe, divergence, exact, language, near, packing, passages, quality, repeats, secrets, simhash, token_files, whitening
from linemill.session import checkpoint_dir
from linemill.sources.tables import table

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"


def tokenizer(name: str) -> str:
    """The text of a tokenizer file, read on the driver and sent along with the tasks."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def documents(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "documents")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the group of texts it shares four fifths of its word pairs with."""
    return near.near_duplicates(documents(spark, root), words=2)


def copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which of the equal texts stays."""
    found = exact.duplicate_groups(documents(spark, root))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def packed(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 1024 tokens."""
    pieces = packing.pack(documents(spark, root), tokenizer(BYTE_LEVEL))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def encoded(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every text's token ids and of the text decoded from them."""
    coded = bpe.round_trip(documents(spark, root), tokenizer(WORD_LEVEL))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), sha256(ids).alias("ids_sha256"), sha256(F.col("decoded")).alias("decoded_sha256")
    )


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token ids as read back from Arrow files."""
    parts = token_files.write_tokens(documents(spark, root), tokenizer(WORD_LEVEL), checkpoint_dir(spark))
    stored = token_files.read_tokens(spark, parts)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def judged(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measurements and the verdict of the current policy."""
    return quality.ledger(documents(spark, root)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes("base")).alias("base_failed"),
        quality.passes("1").alias("kept"),
        "failed",
    )


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """The secrets in every document: counts by kind, a digest of the known forms, and all spans."""
    found = secrets.scan(documents(spark, root), tokenizer(BYTE_LEVEL))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counts = [count(kind) for kind in secrets.KINDS]
    joined = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *counts[:3], sha256(F.col("known")).alias("base_sha256"), joined.alias("spans"), counts[3])


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labels of two thirds of them.

    The documents held out of training are those that give 1 when the CRC of their id is
    divided by three.
    """
    docs = documents(spark, root)
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    model = language.train(docs.filter(~held_out))
    found = language.identify(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every paragraph that repeats one of an earlier place, with the document that keeps it."""
    return passages.repeated_passages(documents(spark, root))


def without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    return repeats.remove_repeats(documents(spark, root)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """For every document, its SimHash fingerprint and the group of texts with similar ones."""
    found = simhash.near_duplicates(documents(spark, root))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding on the leading principal components, one row for each of them.

    A squared deviation beyond the range of BIGINT is null.
    """
    found = whitening.whiten(table(spark, root, "embeddings"))
    coordinates = found.select("*", F.posexplode("whitened").alias("place", "coordinate"))
    return coordinates.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        F.col("deviation").try_cast("bigint").alias("deviation"),
        F.col("coordinate").alias("whitened"),
        F.col("explained")[F.col("place")].alias("explained"),
        "identity_error",
    )


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in their words, and each source's most typical words."""
    return divergence.source_divergence(documents(spark, root))
