"""The tables these tests read, and rows with the odd values that every operator must take."""

from __future__ import annotations

import pytest

LONG = " ".join(f"word{i % 700}" for i in range(60_000))
#: Made up for the tests: NULLs, empty and white texts, a very long one, repeated rows and ties.
ODD_TEXTS = [None, "", " \t\n", "A", "É", "x " * 9, LONG, "same text here.", "same text here.", "tail\x0bof\x0cwords\r\n", "a b c"]


@pytest.fixture(scope="session")
def documents(spark, small_tables):
    return spark.read.parquet(f"{small_tables}/documents.parquet")


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Texts above, with NULL and repeated keys, a repeated row, and columns named like results."""
    rows = [(i, t, None if i % 3 else "en", None if i % 4 == 0 else "s", 0) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[7], (None, "no key", "en", "s", 1), (3, "key of another text", "en", "s", 1)]
    schema = "doc_id long, text string, lang string, source string, n_words int"
    return spark.createDataFrame(rows, schema).selectExpr(
        "*", "1 as fp", "'x' as kept", "2 as row", "'y' as language", "3 as rank", "4 as size", "5 as ids", "6 as key"
    )


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")
