from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from railyard.llm import merkle

COLUMNS = ["doc_id", "source", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def root_of(hashes):
    while len(hashes) > 1:
        hashes = [digest(*hashes[i:i + 3]) for i in range(0, len(hashes), 3)]
    return hashes[0]


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


@pytest.mark.parametrize("depth", [1, 2, 6])
def test_roots_and_paths(odd_docs, odd_rows, monkeypatch, depth):
    monkeypatch.setattr(merkle, "DEPTH", depth)
    monkeypatch.setattr(merkle, "BLOCK", 3**depth)
    found = merkle.manifest(odd_docs, "doc_id", "source", COLUMNS, keep={"size": F.upper("key")})
    found = found.withColumn("folded", merkle.folded_root(F.col("leaf"), F.col("path"))).withColumn("nodes", merkle.siblings(F.col("path")))
    rows = found.collect()
    groups = {}
    for r in odd_rows:
        groups.setdefault(r[2], []).append((r[0] is not None, r[0] or 0, leaf((r[0], r[2], r[1]))))
    subroots = {g: root_of([h for *_, h in sorted(members)]) for g, members in groups.items()}
    root = root_of([subroots[g] for g in sorted(subroots, key=lambda g: (g is not None, g or ""))])
    assert sorted(r["leaf"] for r in rows) == sorted(h for members in groups.values() for *_, h in members)
    assert {r["root"] for r in rows} == {r["folded"] for r in rows} == {root}
    assert {r["subroot"] for r in rows} == set(subroots.values())
    assert {r["size"] for r in rows} == {"K"}
    assert all(len(r["nodes"]) % 64 == 0 for r in rows)


def test_a_changed_row_does_not_fold_to_the_root(odd_docs):
    found = merkle.manifest(odd_docs, "doc_id", "source", COLUMNS)
    changed = merkle.row_hash(F.col("doc_id"), F.lit("changed"))
    assert found.where(merkle.folded_root(changed, F.col("path")) == F.col("root")).count() == 0


def test_few_rows(spark, no_docs):
    assert merkle.manifest(no_docs, "doc_id", "source", COLUMNS).count() == 0
    one = spark.createDataFrame([(None, None, None)], "doc_id long, source string, text string")
    row = merkle.manifest(one, "doc_id", "source", COLUMNS).first()
    assert row["leaf"] == row["subroot"] == row["root"] == digest("---")
    assert row["path"] == []
