"""Small corpora for the corpus operators; all texts are made up for the tests."""

import random

import pytest

DDL = "doc_id long, text string, lang string, source string, n_chars long, key string, component string"


@pytest.fixture(scope="session")
def corpus(spark):
    """Makes a documents table from (doc_id, text) pairs, with two extra columns
    whose names the operators also use inside."""
    def make(rows):
        return spark.createDataFrame([(i, t, "en", "a", None if t is None else len(t), "x", "y") for i, t in rows], DDL)
    return make


@pytest.fixture()
def prose():
    """Makes reproducible random prose of some words."""
    chance = random.Random(5)
    words = ["".join(chance.choices("abcdefghijklmnop", k=chance.randint(3, 8))) for _ in range(3000)]
    return lambda n: " ".join(chance.choices(words, k=n))
