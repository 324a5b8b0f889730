"""Rows and settings that the tests of this folder share."""

import os

import pytest

ODD_TEXTS = [None, "", " \n ", "a", "one two three", "the same words here again " * 40, "the same words here again " * 40, "x" * 40_000, "Ünïcode tëxt 漢字 \x1c sep " * 30]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and long texts, a repeated row, and columns whose names operators use themselves."""
    rows = [(i, t, "en" if i % 2 else None, f"h{i % 2}" if i else None, "kept", 1) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, lang string, source string, row string, length int").repartition(3)


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
