"""Prepares a corpus for training: from raw documents to packed token sequences.

Each stage is written as Parquet in the folder that ``spark.checkpoint.dir`` names and read
again by the next one, so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm import exact, language, near, packing, secrets
from linemill.llm.queries import BYTE_LEVEL, documents, tokenizer
from linemill.session import checkpoint_dir

# Texts whose likeliest language is less probable than this are in none of the known languages.
# Real texts of a few words score 0.4 and more.
MIN_LANGUAGE_SCORE = 0.35


def recognised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the corpus is labelled with.

    Those without text or letters go, and those that resemble none of the languages. A corpus
    without any label has no known language, so nothing can be told apart and all rows stay.
    """
    model = language.train(docs)
    return language.keep_recognised(docs, model, MIN_LANGUAGE_SCORE) if model.languages else docs


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, white space aside: the one with the smallest id."""
    return exact.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of texts that share four fifths of their five-word runs."""
    dropped = near.near_duplicates(docs).filter("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret and their lengths counted again."""
    return secrets.mask(docs, tokenizer(BYTE_LEVEL)).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 1024 tokens, with their token ids."""
    return packing.pack(docs, tokenizer(BYTE_LEVEL))


STAGES = [
    ("language", recognised),
    ("exact_copies", without_copies),
    ("near_copies", without_near_copies),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
