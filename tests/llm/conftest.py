"""Small made-up documents with the odd rows that every text operator must take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, source string, key string, size string, part string"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdeghilnorstu") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows():
    """Null and empty texts, a null id, a repeated row, a very long text, near and exact copies."""
    rng = random.Random(7)
    texts = [words(rng, rng.randint(30, 200)) for _ in range(30)]
    rows = [(i, t, "abc"[i % 3]) for i, t in enumerate(texts)]
    rows += [(40, None, "a"), (41, "", None), (42, " \n\t ", "b"), (43, "one", "b"), (44, "Ünï çode wörds ß 🙂 too", "c")]
    rows += [(45, texts[3], "b"), (46, texts[3] + " end", None), (47, words(rng, 20_000), "c"), (48, texts[4].upper(), "a")]
    rows += [(0, texts[0], "a"), (None, texts[5], "a"), (49, "a" * 5000, "c")]
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The rows with further columns whose names operators also use inside."""
    return spark.createDataFrame([(*r, "k", "s", "p") for r in odd_rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
