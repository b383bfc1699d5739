"""A Merkle tree over a table: one root hash that any row can be checked against.

Rows are leaves, ordered within their group. Every ``FANOUT`` consecutive nodes are hashed to
their parent until one is left; the groups' last nodes then form a tree of their own. A leaf's
place is a number in base ``FANOUT``, and its digits are the turns from the root to the leaf. So
grouping by all digits but the last one gathers the children of each node, and leaving out digit
after digit nests whole subtrees. This happens in blocks of ``FANOUT ** DEPTH`` leaves; the
blocks' top nodes are the leaves of the next round. One transform of a nested block gives every
leaf its siblings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.llm.storage import stored

FANOUT, DEPTH = 3, 6
BLOCK = FANOUT**DEPTH
PATH = "array<struct<before: string, after: string>>"


def row_hash(*values: Column) -> Column:
    """SHA-256 of the values, each as its UTF-8 length, a colon and the value; '-' for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's hash and its path of siblings."""
    return F.aggregate(path, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def siblings(path: Column) -> Column:
    """All hashes of a path in one text, from the leaf's level to the root's, left to right."""
    return F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), "")


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``place`` in its ``group``, from 0, and the group's ``size``.

    The rows are range-sorted, so a large group spans many tasks; only the number of rows of each
    group in each range is summed up.
    """
    ranged = stored(rows.repartitionByRange("group", *order).withColumn("range", F.spark_partition_id()), "merkle-leaves")
    earlier = Window.partitionBy("group").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy("group", "range").count()
    starts = stored(counts.select(
        "group", "range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"),
        F.sum("count").over(Window.partitionBy("group")).alias("size")), "merkle-ranges")
    inside = F.row_number().over(Window.partitionBy("group", "range").orderBy(*order)) - 1
    return ranged.withColumn("place", inside).join(starts, ["group", "range"]).withColumn("place", F.col("start") + F.col("place")).drop("range", "start")


def _blocks(nodes: DataFrame) -> DataFrame:
    """(group, size, block, top): the subtree over every ``BLOCK`` nodes, nested.

    ``nodes`` has group, size, place and ``node``, a struct with its ``hash``.
    """
    digits = [f"digit{i}" for i in range(DEPTH)]
    rolled = nodes.select(
        "group", "size", F.floor(F.col("place") / BLOCK).alias("block"), "node",
        *[(F.floor(F.col("place") / FANOUT**i) % FANOUT).cast("int").alias(d) for i, d in enumerate(digits)]
    ).repartition("group", "block")
    for level, digit in enumerate(digits):
        children = F.transform(F.sort_array(F.collect_list(F.struct(digit, "node"))), lambda child: child["node"])
        rolled = rolled.groupBy("group", "size", "block", *digits[level + 1:]).agg(children.alias("children"))
        joined = F.sha2(F.array_join(F.transform("children", lambda child: child["hash"]), ""), 256)
        alone = F.col("size") <= FANOUT**level  # the group's last node is not hashed again
        own = F.when(alone, F.get("children", F.lit(0))["hash"]).otherwise(joined)
        rolled = rolled.withColumn("node", F.struct(own.alias("hash"), "children")).drop("children")
    return rolled.withColumnRenamed("node", "top")


def _leaves(node: Column, level: int, above: Column) -> Column:
    """All (node, path) under a nested node; ``above`` is the path from the node to the root."""
    if level == 0:
        return F.array(F.struct(node.alias("node"), above.alias("path")))

    def below(child: Column, place: Column) -> Column:
        hashes = F.transform(node["children"], lambda c: c["hash"])
        run = F.struct(
            F.array_join(F.slice(hashes, F.lit(1), place), "").alias("before"),
            F.array_join(F.slice(hashes, place + 2, F.lit(FANOUT)), "").alias("after"))
        step = F.when(F.col("size") > FANOUT ** (level - 1), F.array(run)).otherwise(F.array().cast(PATH))
        return _leaves(child, level - 1, F.concat(step, above))

    return F.flatten(F.transform(node["children"], below))


def _tree(nodes: DataFrame, above: str | None = None) -> DataFrame:
    """(node, path, root, subroot) of every leaf; with ``above`` the groups' roots are joined in a further tree."""
    rounds = [stored(_blocks(nodes), "merkle-blocks")]
    while (rounds[-1].agg(F.max("size")).first()[0] or 0) > BLOCK:
        tops = rounds[-1].select(
            "group", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("place"),
            F.struct("top.hash", "block").alias("node"))
        rounds.append(stored(_blocks(tops), "merkle-blocks"))
    found = rounds.pop().withColumn("subroot", F.col("top.hash"))  # one row per group
    if above:
        groups = found.select(F.lit(above).alias("group"), F.col("group").alias("name"), F.col("subroot").alias("hash"))
        upper = _tree(_placed(groups, ["name"]).select("group", "size", "place", F.struct("hash", "name").alias("node")))
        found = found.join(upper.select(F.col("node.name").alias("group"), F.col("path").alias("above"), F.col("subroot").alias("root")), "group")
    else:
        found = found.withColumns({"above": F.array().cast(PATH), "root": F.col("subroot")})
    while True:
        found = found.select("group", "subroot", "root", F.inline(_leaves(F.col("top"), DEPTH, F.col("above"))))
        if not rounds:
            return found
        tops = found.select("group", "subroot", "root", F.col("node.block").alias("block"), F.col("path").alias("above"))
        found = rounds.pop().join(tops, ["group", "block"])


def manifest(df: DataFrame, key: str, group: str, columns: list[str], keep: dict[str, Column] | None = None) -> DataFrame:
    """(key, ``leaf``, ``subroot``, ``root``, ``path``, and what ``keep`` names) of every row.

    ``leaf`` is the row's hash over ``columns``, ``subroot`` its group's and ``root`` the whole
    table's. ``path`` lists the siblings on the way to the root, those before and those after; with
    it ``folded_root`` gives the root again if the row is unchanged. ``keep`` gives further columns
    to carry along, under names of their own.

    Groups are ordered by their UTF-8 bytes, a null group first. Leaves are ordered by key, a null
    key first, and rows that repeat a key by their hash, so the order of the table does not matter.
    Other columns are not looked at; an empty table gives an empty result.
    """
    keep = keep or {}
    rows = df.select(
        F.coalesce(F.concat(F.lit("v"), group), F.lit("n")).alias("group"), F.col(key).alias("key"),
        row_hash(*[F.col(c) for c in columns]).alias("hash"), F.struct(F.lit(0).alias("none"), *[c.alias(k) for k, c in keep.items()]).alias("kept"))
    nodes = _placed(rows, ["key", "hash"]).select("group", "size", "place", F.struct("hash", "key", "kept").alias("node"))
    return _tree(nodes, above="table").select(
        F.col("node.key").alias(key), F.col("node.hash").alias("leaf"), "subroot", "root", "path", *[F.col(f"node.kept.{k}").alias(k) for k in keep])
