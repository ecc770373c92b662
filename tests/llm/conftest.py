"""The corpus tests use the session and the environment of the library's own tests."""

import os

import pytest

#: Documents that every operator must take: null, empty and blank texts, one long word, repeated rows and ids.
ODD = [
    (1, None, "en", "a", 0), (2, "", None, "a", 0), (3, " \t\n ", "en", None, 3), (4, "x" * 5000, "en", "b", 5000),
    (5, "same text twice", "en", "b", 15), (5, "same text twice", "en", "b", 15), (None, "no id here é", "fr", "b", 12),
    (7, "\x00 odd \x1f signs here 🚀 ²³ <|endoftext|>", "en", "b", 30),
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd(spark):
    """Odd documents, with extra columns whose names clash with those the operators make."""
    from pyspark.sql import functions as F

    docs = spark.createDataFrame(ODD, SCHEMA)
    return docs.withColumns({name: F.lit("mine") for name in ("score", "blob", "spans", "block", "tokens", "quality")})


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
