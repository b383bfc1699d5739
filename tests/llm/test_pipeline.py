"""Each stage, and all of them, on small made-up documents with odd rows and clashing columns."""

from __future__ import annotations

import pytest

import corpus_pipeline
from railyard.session import new_output_dir

CLASHING = ("size", "target", "copies", "shard", "toxic", "fingerprint", "stack")


@pytest.fixture(scope="module")
def base(spark, odd_docs, odd_rows):
    """A folder with documents, labels and a benchmark item that document 7 holds."""
    path = new_output_dir(spark, "pipeline-test")
    docs = odd_docs.select("doc_id", "text", "source", *[odd_docs["key"].alias(c) for c in CLASHING])
    insult = spark.createDataFrame([(60, "you idiot, such a pathetic loser " + odd_rows[9][1], "a", *["k"] * len(CLASHING))], docs.schema)
    docs.union(insult).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (2, 0, None), (None, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(0, odd_rows[7][1]), (1, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def ids(df):
    return [r["doc_id"] for r in df.collect()]


def test_stages_decide_and_keep_the_columns(spark, base):
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, base)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert out.dtypes == docs.dtypes, name
            assert {r["size"] for r in out.select("size").distinct().collect()} == {"k"}, name
        assert stage(spark, docs.where("false"), base).count() == 0, name
    before = set(ids(docs))
    # The random letters of document 47 may spell an insult by chance.
    assert before - set(ids(corpus_pipeline.drop_toxic(spark, docs, base))) - {47} == {60}
    assert before - set(ids(corpus_pipeline.drop_leaks(spark, docs, base))) == {7}
    kept = ids(corpus_pipeline.drop_near_copies(spark, docs, base))
    assert 3 in kept and 45 not in kept and 48 not in kept and len([i for i in (40, 41, 42) if i in kept]) == 1


def test_rows_with_missing_and_repeated_ids(spark, base, odd_rows):
    """A copy or leak goes whatever its id, and takes no other row along."""
    copied, other, third, leak = (odd_rows[i][1] for i in (10, 11, 12, 7))
    rows = [(1, copied), (1, copied), (None, copied), (2, copied), (2, other), (None, third), (None, third), (3, leak), (3, third), (None, leak)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, base).collect()]
    assert sorted(kept, key=str) == sorted([(1, copied), (2, other), (3, third), (3, leak)], key=str)
    clean = [tuple(r) for r in corpus_pipeline.drop_leaks(spark, docs, base).collect()]
    assert sorted(clean, key=str) == sorted((r for r in rows if r[1] != leak), key=str)


def test_whole_run(spark, base):
    rows = corpus_pipeline.run(spark, base).collect()
    found = {r["doc_id"] for r in rows}
    assert found and not found & {60, 7, 45, 48}
    assert len({(r["shard"], r["slot"]) for r in rows}) == len(rows)
    assert all(0 <= r["shard"] < corpus_pipeline.SHARDS for r in rows)


def test_copies_of_a_document_are_kept_apart(spark):
    """Shards follow the mix, which takes a small source's documents again only after all others."""
    rows = [(i, f"w{i} " * 20, "big") for i in range(3000)] + [(5000 + i, f"v{i} " * 20, "small") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    stages = dict(corpus_pipeline.STAGES)
    dealt = stages["sharding"](spark, stages["mixing"](spark, docs, ""), "").orderBy("shard", "slot").collect()
    assert len(dealt) > len({r["doc_id"] for r in dealt})
    assert not [a["doc_id"] for a, b in zip(dealt, dealt[1:]) if a["doc_id"] == b["doc_id"] and a["shard"] == b["shard"]]
