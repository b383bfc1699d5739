"""Targets against step-by-step resharing, and the mix against its targets."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from railyard.llm.mixing import fair_queue, mixed, word_count


def targets(sizes: dict, weights: dict, passes: int) -> dict:
    """Cap every source above its limit and share the rest again until none is above."""
    done: dict = {}
    while True:
        left = sum(sizes.values()) - sum(done.values())
        open_ = {s: left * weights[s] / sum(w for t, w in weights.items() if t not in done) for s in sizes if s not in done}
        above = [s for s, t in open_.items() if t > passes * sizes[s]]
        if not above:
            return done | open_
        done |= {s: passes * sizes[s] for s in above}


@pytest.mark.parametrize("share", [0.2, 0.9])
def test_sources_meet_their_targets(spark, share):
    n = 6000
    source = F.when(F.rand(1) < share, "big").when(F.rand(2) < 0.5, "a").when(F.rand(3) < 0.1, "tiny").when(F.rand(4) < 0.5, "z")
    df = spark.range(n).select(F.col("id").alias("doc_id"), source.alias("source"), F.floor(F.rand(5) * 400).alias("size"), F.lit(1).alias("copies")).cache()
    queued = fair_queue(df, (1.0, 2.0, 3.0)).collect()
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in queued:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        longest[r["source"]] = max(longest[r["source"]], r["size"])
        assert 0 <= r["copies"] <= 3
    names = sorted(sizes, key=lambda s: (s is None, s))
    wanted = targets(sizes, {s: 1.0 + i % 3 for i, s in enumerate(names)}, 3)
    for r in queued:
        assert r["target"] == pytest.approx(wanted[r["source"]])
    for s in names:
        assert abs(taken[s] - wanted[s]) <= longest[s] / 2 + 1
    again = {r["doc_id"]: r["copies"] for r in fair_queue(df.repartition(7), (1.0, 2.0, 3.0)).collect()}
    assert again == {r["doc_id"]: r["copies"] for r in queued}
    order = [r["finish"] for r in mixed(fair_queue(df, (1.0, 2.0, 3.0))).collect()]
    assert order == sorted(order) and len(order) == sum(again.values())


def test_odd_rows(odd_docs, no_docs, odd_rows):
    sized = odd_docs.withColumn("size", word_count(F.col("text")))
    rows = fair_queue(sized, (1.0, 2.0)).collect()
    assert len(rows) == len(odd_rows)
    ascii_space = str.maketrans(dict.fromkeys("\t\n\x0b\f\r", " "))
    assert sorted(r["size"] for r in rows) == sorted(len((t or "").encode().split()) for _, t, _ in odd_rows)
    assert len((odd_rows[0][1] or "").translate(ascii_space).split()) == len(odd_rows[0][1].split())
    assert fair_queue(no_docs.withColumn("size", F.lit(1)), (1.0, 2.0)).count() == 0
    assert mixed(fair_queue(no_docs.withColumn("size", F.lit(1)), (1.0, 2.0))).count() == 0
