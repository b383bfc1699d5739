"""Shards of near-equal size from a consistent-hash ring with bounded loads.

Every shard holds many virtual nodes on a hash ring. A key belongs to the next virtual node
clockwise; if that node's shard is full, the key continues clockwise to the next shard with
room. The ring is cut into a fixed number of cells, and the keys of a cell move together, so
the placement is decided on one total per cell, whatever the size of the data.
"""

from __future__ import annotations

import bisect
import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 1 << 16
# One task numbers a shard's slots over row numbers that differ only in so many last bits.
STRETCH_BITS = 20
VIRTUAL_NODES = 128


def _ring(shards: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise."""
    def cell(shard: int, node: int) -> int:
        return int.from_bytes(hashlib.sha256(f"{shard}:{node}".encode()).digest()[:8], "big") % CELLS
    return sorted((cell(s, v), s) for s in range(shards) for v in range(VIRTUAL_NODES))


def place_cells(loads: dict[int, int], shards: int, slack: float = 0.0) -> dict[int, int]:
    """Shard of every cell, given the cells' loads.

    A shard takes cells up to (1 + slack) times the mean load. The heaviest cells are placed
    first, so that light ones fill what room is left; a cell that fits nowhere goes to the
    shard with the least load.
    """
    ring = _ring(shards)
    starts = [cell for cell, _ in ring]
    capacity = (1 + slack) * sum(loads.values()) / shards
    held = [0] * shards
    placed: dict[int, int] = {}
    for cell, load in sorted(loads.items(), key=lambda x: (-x[1], x[0])):
        at, seen = bisect.bisect_left(starts, cell), set()
        while len(seen) < shards:
            shard = ring[at % len(ring)][1]
            if shard not in seen and held[shard] + load <= capacity:
                break
            seen.add(shard)
            at += 1
        else:
            shard = min(range(shards), key=lambda s: (held[s], s))
        placed[cell] = shard
        held[shard] += load
    return placed


def assign_shards(df: DataFrame, key: str, size: str, shards: int, slack: float = 0.0, ties: Sequence[str] = ()) -> DataFrame:
    """Every row with its ``shard`` (0 to shards - 1) and its ``slot`` in the shard, gapless from 0.

    ``size`` is the row's load (null: 0). Rows are hashed by key and size, so rows that repeat
    a key may be spread; a null key is a key like any other. Equal rows take neighbouring
    slots; rows that agree in key and size follow in the order of the columns ``ties``. Columns of ``df`` named ``shard`` or ``slot`` are replaced. An empty table gives an
    empty result. The totals brought to the driver are at most ``CELLS`` rows.
    """
    spark = df.sparkSession
    cell = F.pmod(F.xxhash64(key, size), F.lit(CELLS)).cast("int")
    rows = df.drop("shard", "slot", "__cell").withColumn("__cell", cell)
    totals = rows.groupBy("__cell").agg(F.sum(F.coalesce(size, F.lit(0))).alias("load"), F.count("*").alias("n")).collect()
    placed = place_cells({r["__cell"]: r["load"] for r in totals}, shards, slack)
    first, slots = [0] * shards, []
    for r in sorted(totals, key=lambda r: r["__cell"]):
        shard = placed[r["__cell"]]
        slots.append((r["__cell"], shard, first[shard]))
        first[shard] += r["n"]
    plan = spark.createDataFrame(slots, "__cell int, shard int, __first long")
    order = Window.partitionBy("__cell").orderBy(key, size, *ties)
    return (
        rows.withColumn("slot", F.row_number().over(order).cast("long") - 1)
        .join(F.broadcast(plan), "__cell")
        .withColumn("slot", F.col("slot") + F.col("__first"))
        .drop("__cell", "__first")
    )


def keep_order(df: DataFrame, row: str) -> DataFrame:
    """Rows that have a ``shard``, with each shard's slots numbered in the order of the whole number ``row``.

    Stretches of row numbers are counted by themselves, so no task sorts a whole shard.
    """
    rows = df.drop("slot").withColumn("__stretch", F.shiftright(row, STRETCH_BITS))
    before = Window.partitionBy("shard").orderBy("__stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "__stretch").agg(F.count("*").alias("n")).select(
        "shard", "__stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__start"))
    order = Window.partitionBy("shard", "__stretch").orderBy(row)
    return (
        rows.withColumn("slot", F.row_number().over(order).cast("long") - 1).join(starts, ["shard", "__stretch"])
        .withColumn("slot", F.col("slot") + F.col("__start")).drop("__stretch", "__start")
    )
