import random

import pytest

SCHEMA = "doc_id long, text string, lang string, kept boolean, key string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, with ids counted from 0 and columns whose names operators also use."""

    def make(texts, ids=None):
        ids = range(len(texts)) if ids is None else ids
        return spark.createDataFrame([(i, t, None, None, "k") for i, t in zip(ids, texts)], SCHEMA)

    return make


@pytest.fixture(scope="session")
def prose():
    """Invented sentences from a small vocabulary, the same on every run."""
    rng = random.Random(7)
    words = ["river", "stone", "walks", "slowly", "under", "bright", "morning", "clouds", "and", "the", "of", "with", "über", "señal"]

    def write(n, seed=None):
        r = random.Random(seed) if seed is not None else rng
        return " ".join(r.choice(words) + r.choice(["", "", "", "s", "ed"]) for _ in range(n)).capitalize() + "."

    return write
