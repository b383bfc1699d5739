"""How filters that run one after another interact: what each removes, in every order.

Removing rows is a game: a coalition of filters is worth the rows that fail any of them. The
coalitions' worths settle everything. What a filter removes at its place in an order is the
difference between two coalitions, and its share over all orders, the Shapley value, follows from
the potential of Hart and Mas-Colell: a coalition's potential is its worth plus the potentials of
the coalitions that lack one member, divided by its number of members. A filter's Shapley value is
the potential of all filters minus the potential of the others.
"""

from __future__ import annotations

import json
import math
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.llm.storage import stored


def failure_counts(df: DataFrame, key: str, part: str, failures: dict[str, Column], copies: str | None, value: Column,
                   marks: list[str]) -> DataFrame:
    """Rows and marked rows per (``part``, ``failed``), where bit i of ``failed`` is the i-th filter.

    ``copies`` names a further last filter, which fails rows whose ``value`` a smaller key has too.
    Of equal values only the rows with the smallest key pass it, so they are counted once as they
    are and once as failing, and no row has to look for its copies.
    """
    bit = F.lit(0)
    for i, fails in enumerate(failures.values()):
        bit = bit + F.when(fails, 1 << i).otherwise(0)
    counted = ["rows", *marks]
    rows = stored(df.select(
        F.coalesce(part, F.lit("")).alias("part"), bit.alias("failed"), F.lit(1).cast("long").alias("rows"),
        *[F.coalesce(F.col(m).cast("long"), F.lit(0)).alias(m) for m in marks],
        F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key")).alias("key"),
        F.unhex(F.sha2(value, 256)).alias("digest")), "filter-failures")
    if copies is None:
        return rows.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in counted])
    named = rows.groupBy("key", "digest", "part", "failed").agg(*[F.sum(c).alias(c) for c in counted])
    first = named.groupBy("digest").agg(F.min(F.struct("key", "part", "failed", *counted)).alias("first")).select("first.*")
    as_copies = F.col("failed") + (1 << len(failures))
    counts = rows.select("part", as_copies.alias("failed"), *counted).unionByName(
        first.select("part", as_copies.alias("failed"), *[(-F.col(c)).alias(c) for c in counted])).unionByName(
        first.select("part", "failed", *counted))
    return counts.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in counted])


def potentials(worth: Column, filters: int) -> Column:
    """The potential of every coalition, times the number of orders, so that all are whole numbers.

    A coalition's number has one bit per member; those it builds on have smaller numbers.
    """
    orders = math.factorial(filters)

    def with_next(found: Column, coalition: Column) -> Column:
        smaller = F.lit(0).cast("long")
        for i in range(filters):
            member = coalition.bitwiseAND(F.lit(1 << i)) > 0
            smaller = smaller + F.when(member, F.get(found, coalition.bitwiseXOR(F.lit(1 << i)))).otherwise(0)
        total = F.get(worth, coalition) * orders + smaller
        return F.concat(found, F.array(F.call_function("div", total, F.bit_count(coalition))))

    return F.aggregate(F.sequence(F.lit(1), F.lit((1 << filters) - 1)), F.array(F.lit(0).cast("long")), with_next)


def order_steps(names: list[str]) -> Column:
    """(filter_order, step, own, before) of every step of every order; coalitions as bits."""
    steps = []
    for order in permutations(range(len(names))):
        before = 0
        for step, own in enumerate(order, 1):
            steps.append({"filter_order": "".join(names[i] for i in order), "step": step, "own": 1 << own, "before": before})
            before |= 1 << own
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, own: int, before: int>>")


def audit_filters(df: DataFrame, key: str, part: str, failures: dict[str, Column], value: Column, copies: str | None = None,
                  marks: dict[str, str] | None = None) -> DataFrame:
    """One row per part, order of the filters and step, zeros included.

    ``failures`` gives each filter's name and the condition under which it removes a row;
    ``copies`` names a last filter that removes rows whose ``value`` a row with a smaller key has.
    Columns: ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter, but
    removed before), ``unique_fails`` (failing no other filter), for each of ``marks`` (0/1 column:
    result name) the marked rows removed, and ``shapley``, the rows the filter removes summed over
    all orders.

    A null part is the part ''. A condition that is null does not remove. A null key is larger than
    all others; rows that repeat key and value pass or fail together. At most 2 ** filters counts
    per part are brought together. An empty table gives an empty result.
    """
    marks = marks or {}
    names = [*failures, *([copies] if copies else [])]
    everyone = (1 << len(names)) - 1
    counts = failure_counts(df, key, part, failures, copies, value, list(marks))
    worths = counts.groupBy("part").agg(*[
        F.array(*[F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.lit(c)) > 0, F.col(m))), F.lit(0)) for c in range(everyone + 1)]).alias(m)
        for m in ["rows", *marks]
    ], F.sum("rows").alias("all"))
    steps = worths.withColumn("potential", potentials(F.col("rows"), len(names))).select("*", F.inline(order_steps(names)))
    own, before = F.col("own"), F.col("before")
    after, others = before.bitwiseOR(own), F.lit(everyone).bitwiseXOR(own)

    def gained(measure: str) -> Column:
        return F.get(F.col(measure), after) - F.get(F.col(measure), before)

    return steps.select(
        "part", "filter_order", "step", (F.col("all") - F.get("rows", after)).alias("kept"), gained("rows").alias("removed"),
        (F.get("rows", own) - gained("rows")).alias("redundant"),
        (F.get("rows", F.lit(everyone)) - F.get("rows", others)).alias("unique_fails"),
        *[gained(m).alias(name) for m, name in marks.items()],
        (F.get("potential", F.lit(everyone)) - F.get("potential", others)).alias("shapley"))
