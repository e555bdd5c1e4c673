from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.conftest import data_root, scratch, spark

__all__ = ["scratch", "spark"]

# Made-up texts with the shapes that trip up text code: none, empty, blank, one word, repeated
# lines, accents and other scripts, separators, special tokens written out, a very long word.
ODD_TEXTS = [
    None,
    "",
    "   \n\t ",
    "word",
    "Two words",
    "two  words",
    "a b c a b c a b c",
    "line one\nline one\n\nline one \n",
    "ΑΣ ΌΣΟΣ İi É é 日本語テキスト 😀😀 don't DON'T 1234",
    "a\x1cb \x1d c\x1e\x0b\x0c d\xa0e f",
    "x<|endoftext|>y <|startoftext|>",
    "z" * 5000 + " " + "# $ % " * 50,
    "word",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The odd texts, with repeated rows, a missing id and extra columns whose names clash."""
    rows = [(i * 3, t, "x", 1) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[4], (None, "no id", "x", 1)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids string, kept int").repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id bigint, text string, ids string, kept int")


@pytest.fixture(scope="session")
def tables() -> str:
    return data_root("0.001")


def spec(name: str) -> str:
    """The text of a tokenizer's JSON file."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
