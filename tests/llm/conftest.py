"""Small documents for the corpus operators, with the odd rows that real tables have.

All texts are made up for the tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

LONG = " ".join(f"word{k % 977}" for k in range(20_000))
ROWS = [
    (1, "The Quick brown fox jumps over the lazy dog by the river.", "en", 10),
    (2, "the quick brown fox jumps over the lazy dog by the river.", "en", 11),
    (3, "Ein Satz über Füchse, die gern über Zäune springen.", "de", 12),
    (4, None, "en", None),
    (5, "", None, 0),
    (6, " \t\n", "fr", 3),
    (7, LONG, "en", len(LONG)),
    (8, LONG + " end", None, None),
    (9, "one two", "en", 7),
    (None, "A text without an id.", "en", 1),
    (9, "one two", "en", 7),
    (10, "ÉTÉ <|end|> é 한글 \x00 nul", "fr", 9),
]
SCHEMA = "doc_id long, text string, lang string, score long"


@pytest.fixture(scope="session")
def docs(spark):
    """Nulls in every column, empty and long texts, ties, a repeated row, and an extra
    column named like one that operators add."""
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")
