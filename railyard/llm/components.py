"""Connected components by repeated local contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The ``component`` of every ``node`` that has a link in rows of (src, dst).

    In each round a node moves to the node with the smallest hash among its neighbours and
    their neighbours, and the graph shrinks to the nodes moved to; the number of rounds grows
    with the logarithm of the number of nodes. Everything is a join or a minimum with partial
    sums, so no task gathers the neighbours of a busy node. Links to oneself and null ends are
    ignored; an empty table gives an empty result.
    """
    def linked(df: DataFrame) -> DataFrame:
        return df.where("src <> dst").distinct()

    edges = stored(linked(links.select("src", "dst").union(links.select("dst", "src"))), "component-links")
    nodes = edges.select(F.col("src").alias("node"), F.col("src").alias("component")).distinct()
    turn = 0
    while not edges.isEmpty():
        def rank(node: str) -> Column:
            return F.struct(F.xxhash64(F.lit(turn), node).alias("hash"), F.col(node).alias("node"))

        # Written first, so that the join can split a node with very many links.
        nearest = stored(edges.groupBy(F.col("src").alias("dst")).agg(F.least(F.min(rank("dst")), F.min(rank("src"))).alias("least")), "component-nearest")
        moves = edges.join(nearest, "dst").groupBy("src").agg(F.min("least").alias("least"))
        moves = stored(moves.select(F.col("src").alias("old"), F.col("least.node").alias("new")), "component-moves")
        nodes = stored(
            nodes.join(moves, nodes["component"] == moves["old"], "left")
            .select("node", F.coalesce("new", "component").alias("component")), "components")
        edges = stored(linked(
            edges.join(moves.toDF("src", "to_src"), "src").join(moves.toDF("dst", "to_dst"), "dst")
            .select(F.col("to_src").alias("src"), F.col("to_dst").alias("dst"))), "component-links")
        turn += 1
    return nodes
