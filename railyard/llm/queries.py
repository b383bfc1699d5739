"""Text-preparation jobs over the tables under a base path.

Each job takes ``(spark, base_path)``, reads whole tables and returns one row per document,
page or match.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm import (
    bpe, decontamination, filter_audit, mixing, secrets, sharding, simhash, suffix_array, suffix_tree, toxicity, urls,
)

RULES = (
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"),
)
SHARDS = 24
SOURCE_WEIGHTS = (1.0, 2.0, 3.0)
TOXIC_FROM = 0.3
TOKENIZER_DIR = "TOKENIZER_DIR"  # environment variable naming the folder of public vocabularies


def read(spark: SparkSession, base_path: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_path}/{table}.parquet")


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text plus 8 for its record header; a null text has no bytes."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def page_verdicts(spark: SparkSession, base_path: str) -> DataFrame:
    """Allow or block every page by the longest rule that fits its URL."""
    pages = read(spark, base_path, "pages").select("page_id", "url")
    judged = urls.judge_urls(pages, urls.rule_table(spark, RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, base_path: str) -> DataFrame:
    """Every document and benchmark item whose text it holds, with where and how alike."""
    return decontamination.find_leaks(read(spark, base_path, "documents"), read(spark, base_path, "benchmark"))


def held_out(key: Column) -> Column:
    """A fixed quarter of the keys, kept from training."""
    return F.crc32(key.cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, base_path: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out quarter."""
    docs, labels = read(spark, base_path, "documents").select("doc_id", "text"), read(spark, base_path, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_secrets(spark: SparkSession, base_path: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the known forms, and all spans."""
    ranks = os.path.join(os.environ[TOKENIZER_DIR], "byte_bpe_50k.tiktoken")
    found = secrets.find_secrets(read(spark, base_path, "documents"), "doc_id", "text", ranks)
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("known", 256).alias("base_sha256"), "spans", "n_random")


def document_shards(spark: SparkSession, base_path: str) -> DataFrame:
    """Every document's shard of 24 and its place there; shards hold nearly equal bytes."""
    docs = read(spark, base_path, "documents").select(
        "doc_id", text_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.assign_shards(docs, "doc_id", "size", SHARDS, ties=["text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repeated_bytes(spark: SparkSession, base_path: str) -> DataFrame:
    """What is left of every document without 100-byte strings that occurred earlier."""
    found = suffix_array.remove_repeated_bytes(read(spark, base_path, "documents"), "doc_id", "text")
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def repeated_passages(spark: SparkSession, base_path: str) -> DataFrame:
    """What is left of every document without 35-word passages that occur more than once."""
    found = suffix_tree.remove_repeated_passages(read(spark, base_path, "documents"), "doc_id", "text")
    return found.withColumn("kept_sha256", F.sha2(F.col("kept").cast("binary"), 256)).drop("kept")


def near_duplicates(spark: SparkSession, base_path: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near copies."""
    found = simhash.near_duplicates(read(spark, base_path, "documents"), "doc_id", "text", shingle=4, radius=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, base_path: str) -> DataFrame:
    """How many words the mix takes from every document, in the order it takes them."""
    docs = read(spark, base_path, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    queued = mixing.fair_queue(docs, SOURCE_WEIGHTS)
    return queued.orderBy("finish", "doc_id").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "finish")


def filter_interactions(spark: SparkSession, base_path: str) -> DataFrame:
    """What five text filters remove in each source, for every order in which they could run.

    A: under 200 words; B: under half of the words differ; C: over 2 % capital letters; D: holds one
    of #$%&*|; E: the text of an earlier document. Labels tell how many good and toxic texts go.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    checked = read(spark, base_path, "documents").select(
        "doc_id", "source", F.sha2(text, 256).alias("digest"), (F.size(words) < 200).alias("A"),
        (100 * F.size(F.array_distinct(words)) < 50 * F.size(words)).alias("B"),
        (100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text)).alias("C"), text.rlike("[#$%&*|]").alias("D"))
    labels = read(spark, base_path, "labels").groupBy("doc_id").agg(
        *[F.max((F.col(c) == 1).cast("int")).alias(c) for c in ("quality", "toxic")])
    return filter_audit.audit_filters(
        checked.join(labels, "doc_id", "left"), "doc_id", "source", {f: F.col(f) for f in "ABCD"}, F.col("digest"), copies="E",
        marks={"quality": "good_lost", "toxic": "toxic_lost"})


FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (
  SELECT coalesce(source, '') AS part, doc_id, coalesce(text, '') AS t,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), failing AS (
  SELECT part, coalesce(l.quality = 1, false)::INT AS good, coalesce(l.toxic = 1, false)::INT AS toxic,
         CASE WHEN len(words) < 200 THEN 'A' ELSE '' END || CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' ELSE '' END
         || CASE WHEN 100 * len(regexp_extract_all(t, '[A-Z]')) > 2 * length(t) THEN 'C' ELSE '' END
         || CASE WHEN regexp_matches(t, '[#$%&*|]') THEN 'D' ELSE '' END
         || CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY t) THEN 'E' ELSE '' END AS failed
  FROM texts LEFT JOIN labels l USING (doc_id)
), counts AS (SELECT part, failed, count(*) AS n, sum(good) AS good, sum(toxic) AS toxic FROM failing GROUP BY ALL
), f AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f
), orders AS (
  SELECT a.f || b.f || c.f || d.f || e.f AS filter_order FROM f a, f b, f c, f d, f e
  WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5
), steps AS (
  SELECT filter_order, step, filter_order[step] AS own, left(filter_order, step - 1) AS earlier
  FROM orders, (SELECT unnest([1, 2, 3, 4, 5])::INT AS step)
), judged AS (
  SELECT *, contains(failed, own) AS fails, translate(earlier, failed, '') <> earlier AS gone FROM counts, steps
), sums AS (
  SELECT part, filter_order, step, own, coalesce(sum(n) FILTER (NOT gone AND NOT fails), 0)::BIGINT AS kept,
         coalesce(sum(n) FILTER (NOT gone AND fails), 0)::BIGINT AS removed, coalesce(sum(n) FILTER (gone AND fails), 0)::BIGINT AS redundant,
         coalesce(sum(n) FILTER (failed = own), 0)::BIGINT AS unique_fails,
         coalesce(sum(good) FILTER (NOT gone AND fails), 0)::BIGINT AS good_lost,
         coalesce(sum(toxic) FILTER (NOT gone AND fails), 0)::BIGINT AS toxic_lost
  FROM judged GROUP BY ALL
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       (sum(removed) OVER (PARTITION BY part, own))::BIGINT AS shapley FROM sums
"""


def token_round_trip(spark: SparkSession, base_path: str) -> DataFrame:
    """Every document's number of tokens, and digests of its tokens and of the text decoded from them."""
    ranks = bpe.rank_file(spark, os.path.join(os.environ[TOKENIZER_DIR], "byte_bpe_50k.tiktoken"))
    tokens = read(spark, base_path, "documents").select("doc_id", bpe.encoded(ranks, F.col("text")).alias("ids"))
    return tokens.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decoded(ranks, F.col("ids")).cast("binary"), 256).alias("decoded_sha256"))
