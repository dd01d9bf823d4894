"""Corpus rows built by the tests; all texts are made up."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from texts or (doc_id, text) pairs."""

    def build(texts, lang=None):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        full = [(i, t, lang, "made-up", None if t is None else len(t)) for i, t in rows]
        return spark.createDataFrame(full, SCHEMA)

    return build


@pytest.fixture
def sentence():
    """Random sentences of invented words, the same in every run."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(3000)]
    return lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
