"""Shared expressions: half-to-even rounding, search patterns, ISO rendering, day/night."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from railyard.functions.expr import day_night, iso_utc, like_pattern, parse_instant_utc, round_half_even


def test_like_pattern_escapes():
    assert like_pattern("hbf") == "%hbf%"
    assert like_pattern("\\Berlin") == "%Berlin%"  # backslash before an ordinary letter is dropped
    assert like_pattern("50\\%") == "%50\\%%"  # escaped percent stays a literal
    assert like_pattern("a\\\\b") == "%a\\\\b%"  # escaped backslash stays
    assert like_pattern("x\\") == "%x%"  # trailing backslash is dropped


def test_round_half_even(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (202.5,), (0.125,), (1.45 * 10 / 10,), (-2.5,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 0)).collect()]
    assert got == [2.0, 4.0, 202.0, 0.0, 1.0, -2.0]
    assert df.select(round_half_even("x", 2)).collect()[3][0] == 0.12


def test_iso_and_parse(spark):
    df = spark.createDataFrame(
        [(datetime(2026, 3, 1, 0, 0, 0),), (datetime(2026, 3, 1, 0, 0, 0, 120000),)], "t timestamp_ntz"
    )
    assert [r[0] for r in df.select(iso_utc("t")).collect()] == ["2026-03-01T00:00:00Z", "2026-03-01T00:00:00.120000Z"]
    assert parse_instant_utc("2026-03-01T01:00:00+01:00") == datetime(2026, 3, 1, 0, 0, 0)
    assert parse_instant_utc("2024-01-01T00:00:00Z") == datetime(2024, 1, 1)


def test_day_night_boundaries(spark):
    df = spark.createDataFrame([("17:59:59",), ("18:00:00",), ("02:00:00",), ("23:59:59",)], "h string")
    assert [r[0] for r in df.select(day_night(F.col("h"))).collect()] == ["jour", "nuit", "jour", "nuit"]


def test_unreadable_value_fails_the_load(spark):
    import pytest
    from pyspark.errors import PySparkException

    from railyard.sources import schemas as S
    from railyard.sources.tables import RailTables, cast_columns, conform, load_report

    # A trip table sent as text, one duration not a number (made up for the test).
    raw = spark.createDataFrame(
        [("t1", "s", None, "08:00:00", "09:00:00", "60", None, None, "A", "B", "O1"),
         ("t2", "s", None, "08:00:00", "09:00:00", "abc", None, None, "A", "B", "O1")],
        ",".join(f"{f.name} string" for f in S.TRAJET.fields),
    )
    frames = {name: spark.createDataFrame([], schema) for name, schema in S.RAIL_TABLES.items()}
    frames["trajet"] = conform(raw, S.TRAJET, "trajet")
    casts = {name: [] for name in S.RAIL_TABLES}
    casts["trajet"] = cast_columns(raw, S.TRAJET)
    assert "duree_minutes" in casts["trajet"]
    with pytest.raises(PySparkException):
        load_report(RailTables(**frames, cast_columns=casts)).collect()
    ok = raw.filter("id_trajet = 't1'")
    frames["trajet"] = conform(ok, S.TRAJET, "trajet")
    row = load_report(RailTables(**frames, cast_columns=casts)).filter("table_name = 'trajet'").first()
    assert (row.n_rows, row.n_columns, row.n_null_first) == (1, 11, 0)
