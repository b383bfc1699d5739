"""Allow and block rules for URLs, matched by a sort-merge range join.

A rule names a host and the start of a path; it fits that host and all its subdomains.
Writing the host's labels in reverse order turns every rule into a key prefix, so the URLs
it fits form one interval of the sorted keys. Rules and URL keys are range-sorted together
and swept once: each rule carries the stack of rules that enclose it, and a key takes the
innermost rule of the latest stack that still encloses the key.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# Ends the host part of a key; sorts before every character of a host or a path.
HOST_END = "\u0000"


def url_host(url: Column) -> Column:
    """The text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The text between the host and ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (host, path, verdict) rows."""
    return spark.createDataFrame(list(rules), "host string, path string, verdict string")


def _reversed_host(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def _domain_keys(host: Column, path: Column) -> Column:
    """One key per domain that contains the host: ``org``, ``org.example``, ..."""
    labels = F.reverse(F.split(host, r"\."))
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda n: F.concat(F.array_join(F.slice(labels, F.lit(1), n), "."), F.lit(HOST_END), path),
    )


def _rule_stacks(rules: DataFrame) -> DataFrame:
    """Per rule key, the rules that enclose it and itself, outermost first.

    A rule is looked up under every prefix of its own path, so the work is bounded by the
    rules' total length. Of rules with equal host and path, a block wins.
    """
    keyed = (
        rules.select(
            F.translate(F.coalesce("host", F.lit("")), UPPER, LOWER).alias("host"),
            F.coalesce("path", F.lit("")).alias("path"), "verdict",
        )
        .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
        .withColumn("key", F.concat(_reversed_host(F.col("host")), F.lit(HOST_END), F.col("path")))
    )
    enclosing = keyed.select(
        F.col("key").alias("prefix"),
        F.struct(F.length("key").alias("n"), "key", F.concat("host", "path").alias("rule"), "verdict").alias("outer"),
    )
    shortest = F.length("key") - F.length("path")
    prefixes = keyed.select("key", F.explode(F.sequence(shortest, F.length("key"))).alias("n")).select(
        "key", F.substring(F.col("key"), F.lit(1), F.col("n")).alias("prefix")
    )
    return prefixes.join(enclosing, "prefix").groupBy("key").agg(F.sort_array(F.collect_list("outer")).alias("stack"))


def judge_urls(df: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Every row with the ``host`` and ``path`` of its URL, the ``rule`` that decides and its ``verdict``.

    The longest fitting rule (host and path together) decides; without one, ``rule`` is null
    and ``verdict`` is ``default``. A null URL, or one without ``://``, has an empty host and
    path and fits no rule. Repeated rows each keep their own result row; columns of ``df``
    named like a result column are replaced. An empty table gives an empty result.
    """
    rows = df.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))}).drop("rule", "verdict")
    # Each distinct host and path is swept once, however many rows share it.
    keys = (
        rows.select("host", "path").distinct()
        .select("host", "path", F.explode(_domain_keys(F.col("host"), F.col("path"))).alias("key"))
        .withColumn("stack", F.lit(None))
    )
    stacks = _rule_stacks(rules).select(F.lit(None).alias("host"), F.lit(None).alias("path"), "key", "stack")
    # The checkpoint fixes which range each row fell into before the ranges are linked.
    ranged = (
        keys.unionByName(stacks)
        # Home pages of one domain share their key for it; the host and path split them.
        .repartitionByRange("key", F.col("stack").isNull(), "host", "path")
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    sweep = Window.partitionBy("part").orderBy("key", F.col("stack").isNull())
    # The latest stack before each range; one row per partition.
    before = ranged.groupBy("part").agg(F.max_by("stack", F.when(F.col("stack").isNotNull(), F.col("key"))).alias("latest"))
    before = before.select(
        "part",
        F.last("latest", ignorenulls=True)
        .over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"),
    )
    active = (
        ranged.withColumn("stack", F.last("stack", ignorenulls=True).over(sweep))
        .where(F.col("host").isNotNull())
        .join(F.broadcast(before), "part")
        .select("host", "path", F.filter(
            F.coalesce("stack", "carried"), lambda rule: F.startswith(F.col("key"), rule["key"])).alias("fitting"))
        .select("host", "path", F.try_element_at("fitting", F.lit(-1)).alias("fit"))
    )
    decided = active.groupBy("host", "path").agg(
        F.max(F.when(F.col("fit").isNotNull(), F.struct(F.length("fit.rule"), "fit.rule", "fit.verdict"))).alias("fit")
    )
    return rows.join(decided, ["host", "path"]).select(
        *[rows[c] for c in rows.columns], F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.lit(default)).alias("verdict"),
    )
