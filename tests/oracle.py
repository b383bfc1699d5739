"""Compare a Spark job with its reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

STORE_TABLES = [
    "trajet", "gare", "localisation", "operateur", "ligne", "historique_import", "model_artifact",
    "airports", "offers", "substitution_features", "predict_requests", "prediction_log",
]


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in STORE_TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, dict):
        # Structs keep field order; maps are compared as sorted entries on both sides.
        return tuple(sorted(((k, _norm(x, places)) for k, x in v.items()), key=repr))
    if hasattr(v, "asDict"):
        return tuple(sorted(((k, _norm(x, places)) for k, x in v.asDict().items()), key=repr))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None) - v.utcoffset()
    return v


def normalized(rows, places: int = 6, ordered: bool = False) -> list:
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return out if ordered else sorted(out, key=repr)


def assert_same(spark_df, base: str, sql: str, places: int = 6, ordered: bool = False) -> None:
    cols, expected = duckdb_rows(base, sql)
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    got = normalized([tuple(r) for r in spark_df.collect()], places, ordered)
    want = normalized(expected, places, ordered)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
