from __future__ import annotations

import os
from itertools import permutations

import duckdb
from pyspark.sql import functions as F

from railyard.llm import queries
from railyard.llm.filter_audit import audit_filters

FILTERS = {"S": lambda t: len(t) < 40, "V": lambda t: t[:1] in "aeiou"}


def audit(docs):
    text = F.coalesce("text", F.lit(""))
    failures = {"S": F.length(text) < 40, "V": F.substring(text, 1, 1).isin(*"aeiou", "")}
    return audit_filters(docs, "doc_id", "source", failures, text, copies="C", marks={"size": "marked_lost"})


def brute_force(rows):
    """Runs the filters in every order, row by row."""
    smallest = {}
    for key, text, _ in rows:
        rank = (key is None, key or 0)
        smallest[text or ""] = min(smallest.get(text or "", rank), rank)
    tests = {name: lambda r, f=f: f(r[1] or "") for name, f in FILTERS.items()}
    tests["C"] = lambda r: (r[0] is None, r[0] or 0) > smallest[r[1] or ""]
    found, totals = {}, {}
    for part in {r[2] or "" for r in rows}:
        own = [r for r in rows if (r[2] or "") == part]
        for order in permutations(tests):
            left = own
            for step, name in enumerate(order, 1):
                kept = [r for r in left if not tests[name](r)]
                fails = [r for r in own if tests[name](r)]
                alone = [r for r in fails if sum(t(r) for t in tests.values()) == 1]
                removed = len(left) - len(kept)
                found[part, "".join(order), step] = [len(kept), removed, len(fails) - removed, len(alone), 0]
                totals[part, name] = totals.get((part, name), 0) + removed
                left = kept
    return {k: (*v, totals[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def test_equals_running_the_filters_in_every_order(odd_docs, odd_rows):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in audit(odd_docs.withColumn("size", F.lit(0))).collect()}
    assert got == brute_force(odd_rows)


def test_no_rows(no_docs):
    assert audit(no_docs.withColumn("size", F.lit(0))).count() == 0


def test_documents_match_reference_sql(spark, small):
    con = duckdb.connect()
    for table in ("documents", "labels"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(small, table)}.parquet')")
    want = con.sql(queries.FILTER_INTERACTIONS_SQL)
    got = queries.filter_interactions(spark, small)
    assert got.columns == want.columns
    assert sorted(map(tuple, got.collect())) == sorted(want.fetchall())
