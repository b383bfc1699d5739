"""Estimated against true Jaccard similarity of word shingles."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from railyard.llm.minhash import BINS, likeness, minhash, to_hex

from .conftest import words


def jaccard(a, b):
    def shingles(t):
        w = t.split()
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))}
    return len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))


def test_likeness_estimates_similarity(spark):
    rng = random.Random(1)
    pairs = []
    for i in range(400):
        a = words(rng, rng.choice([5, 12, 60, 300, 2000])).split()
        keep = rng.randint(0, len(a))
        pairs.append((i, " ".join(a), " ".join(a[:keep] + words(rng, len(a) - keep + 1).split())))
    df = spark.createDataFrame(pairs, "id int, a string, b string").select("id", minhash(F.col("a")).alias("a"), minhash(F.col("b")).alias("b"))
    found = {r["id"]: r["s"] for r in df.select("id", likeness(F.col("a"), F.col("b")).alias("s")).collect()}
    errors = np.array([found[i] - jaccard(a, b) for i, a, b in pairs])
    long = np.array([len(a.split()) >= 300 for _, a, _ in pairs])
    assert abs(errors.mean()) < 0.02 and np.abs(errors[long]).max() < 0.15 and errors[long].std() < 0.045


def test_equal_and_odd_texts(odd_docs, no_docs, odd_rows):
    rows = odd_docs.withColumn("print", to_hex(minhash(F.col("text")))).collect()
    assert len(rows) == len(odd_rows) and all(len(r["print"]) == BINS for r in rows)
    by_text: dict = {}
    for r in rows:
        by_text.setdefault((r["text"] or "").strip(), set()).add(r["print"])
    assert all(len(p) == 1 for p in by_text.values())
    assert len({p for ps in by_text.values() for p in ps}) == len(by_text)
    assert no_docs.withColumn("print", minhash(F.col("text"))).count() == 0
