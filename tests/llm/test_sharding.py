"""Balance, slots and stability of the bounded-load ring."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from railyard.llm.sharding import CELLS, STRETCH_BITS, assign_shards, keep_order, place_cells


def test_shards_are_balanced_and_slots_gapless(spark):
    df = spark.range(20_000).select(F.col("id").alias("doc_id"), (F.pmod(F.xxhash64("id"), F.lit(3000)) + 8).alias("size"), F.lit(1).alias("shard"))
    rows = assign_shards(df, "doc_id", "size", 24).collect()
    held, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        held[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == 20_000 and len(held) == 24
    assert max(held.values()) < 1.002 * min(held.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_odd_rows(odd_docs, no_docs):
    sized = odd_docs.withColumn("size", F.octet_length("text"))
    rows = assign_shards(sized, "doc_id", "size", 5).collect()
    assert len(rows) == odd_docs.count()
    assert {r["shard"] for r in rows} <= set(range(5))
    assert len({(r["shard"], r["slot"]) for r in rows}) == len(rows)
    assert assign_shards(no_docs.withColumn("size", F.lit(1)), "doc_id", "size", 5).count() == 0


def test_another_shard_moves_few_cells():
    loads = {cell: 100 for cell in range(0, CELLS, 16)}
    before, after = place_cells(loads, 24, slack=0.1), place_cells(loads, 25, slack=0.1)
    moved = sum(before[c] != after[c] for c in loads) / len(loads)
    assert moved < 0.2
    assert max(list(before.values()).count(s) for s in range(24)) <= 1.1 * len(loads) / 24


def test_rows_equal_in_key_and_size_take_slots_in_a_fixed_order(spark):
    df = spark.createDataFrame([(1, 9, t) for t in range(50)], "doc_id long, size long, text_sum long")
    slots = [{r["text_sum"]: r["slot"] for r in assign_shards(df.repartition(n), "doc_id", "size", 3, ties=["text_sum"]).collect()} for n in (1, 7)]
    assert slots[0] == slots[1] == {t: t for t in range(50)}


def test_shards_keep_the_order_of_rows(spark):
    numbers = [(n << STRETCH_BITS) // 7 for n in range(200)] + [1 << 40, (1 << 40) + 1]
    df = spark.createDataFrame([(n, i % 3) for i, n in enumerate(numbers)], "row long, shard int").repartition(5)
    for shard in range(3):
        rows = keep_order(df, "row").where(f"shard = {shard}").orderBy("slot").collect()
        assert [(r["row"], r["slot"]) for r in rows] == [(n, i) for i, n in enumerate(numbers[shard::3])]
