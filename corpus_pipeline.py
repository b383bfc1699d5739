"""From raw documents to training shards, one table per stage.

``run(spark, base_path)`` reads ``documents`` under the base path, applies ``STAGES`` in order
and returns the last stage's table. Every stage but the last returns the columns of
``documents``; its result is written under the shared working folder and read back as the
next stage's input, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm import decontamination, mixing, sharding, simhash, toxicity
from railyard.llm.queries import SHARDS, SOURCE_WEIGHTS, TOXIC_FROM, read, text_bytes
from railyard.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, base_path: str) -> DataFrame:
    """Documents that the toxicity model, fitted on all labels, does not reject."""
    model = toxicity.fit_toxicity(docs, read(spark, base_path, "labels"))
    return docs.where(toxicity.toxicity(model, F.col("text")) < TOXIC_FROM)


def numbered(docs: DataFrame) -> DataFrame:
    """Every row as one ``doc`` column with a ``row`` number of its own, written so that it stays the same.

    Ids may be missing or repeated; rows are told apart by this number.
    """
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "corpus-rows")


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_path: str) -> DataFrame:
    """One row of every group of near copies: of those with the smallest id, the first."""
    rows = numbered(docs)
    order = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("id"), "row")
    groups = simhash.near_duplicates(rows.select(order.alias("key"), "doc.text"), "key", "text", shingle=4, radius=4)
    copies = groups.where("key.row <> component_id.row").select("key.row")
    return rows.join(copies, "row", "left_anti").select("doc.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, base_path: str) -> DataFrame:
    """Rows whose text holds no benchmark item."""
    rows = numbered(docs)
    leaks = decontamination.find_leaks(rows.select("row", "doc.text"), read(spark, base_path, "benchmark"), "row").select("row").distinct()
    return rows.join(leaks, "row", "left_anti").select("doc.*")


def packed(docs: DataFrame, size: Column) -> DataFrame:
    """The columns that mixing and sharding read, with the document as one ``doc`` column.

    So no column of the documents can clash with one that those operators add.
    """
    return docs.select("doc_id", "source", size.alias("size"), F.struct(*docs.columns).alias("doc"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_path: str) -> DataFrame:
    """Documents as often as the mix takes them, in its order; those without words go."""
    return mixing.mixed(mixing.fair_queue(packed(docs, mixing.word_count(F.col("text"))), SOURCE_WEIGHTS)).select("doc.*")


def deal_shards(spark: SparkSession, docs: DataFrame, base_path: str) -> DataFrame:
    """Every document with its ``shard`` and its ``slot`` there, which replace columns of these names.

    Shards keep the order in which the mix is read, so copies of a document stay apart.
    """
    rows = numbered(docs.drop("shard", "slot")).select("row", "doc.doc_id", text_bytes(F.col("doc.text")).alias("size"), "doc")
    placed = sharding.assign_shards(rows, "doc_id", "size", SHARDS)
    return sharding.keep_order(placed, "row").select("doc.*", "shard", "slot")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, base_path: str) -> DataFrame:
    """Apply all stages to the documents under the base path."""
    docs = read(spark, base_path, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_path), f"corpus-{name}")
    return docs
