"""Helpers for the corpus tests; all texts are made up."""

import pytest

#: Odd texts that every operator has to take: null, empty, blank, repeated, one long word, and a very long text.
ODD_TEXTS = [None, "", " \t\n", "same words here again", "same words here again", "x" * 5000, "a\n\nb  c \n d", "naïve 日本 😀 .",
             " ".join(f"w{i * i % 977}" for i in range(30000))]


@pytest.fixture
def odd_docs(spark):
    """Odd texts with columns whose names the operators use themselves."""
    rows = [(i, text, "k", 1, 2) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, length int, score int")


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")
