"""Reading stored tables with their declared schemas.

Tables are read by column name: extra source columns are ignored, a missing column fails
the job, and every column is cast to its declared type with ANSI casts, so a value that
cannot be read as that type fails the job instead of turning into null. The casts are
no-ops when the files already carry the declared types, and the projection lets the
Parquet reader prune every column a job does not use.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railyard.sources.schemas import OTHER_TABLES, RAIL_TABLES


class MissingColumnError(ValueError):
    """A source lacks a declared column."""


def conform(df: DataFrame, schema: T.StructType, source: str = "input") -> DataFrame:
    """Select the declared columns by name, cast to their declared types."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{source}: missing column(s) {', '.join(missing)}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def _raw(spark: SparkSession, base: str, name: str, fmt: str, options: dict | None = None) -> DataFrame:
    if fmt == "jdbc":
        # ``base`` is the JDBC URL; ``options`` carries user, password, driver, and
        # partitioning (partitionColumn, lowerBound, upperBound, numPartitions).
        return spark.read.format("jdbc").option("url", base).option("dbtable", name).options(**(options or {})).load()
    if fmt == "parquet":
        return spark.read.parquet(table_path(base, name))
    if fmt == "csv":
        return spark.read.option("header", True).csv(os.path.join(base, f"{name}.csv"))
    if fmt == "json":
        return spark.read.json(os.path.join(base, f"{name}.json"))
    raise ValueError(f"unsupported format {fmt}")


def _schema_of(name: str) -> T.StructType:
    schema = RAIL_TABLES.get(name) or OTHER_TABLES.get(name)
    if schema is None:
        raise KeyError(f"unknown table {name}")
    return schema


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """One stored table from ``base``: a folder of Parquet, CSV (with header) or JSON-lines
    files, or a JDBC URL (``fmt='jdbc'``) with connection ``options``."""
    return conform(_raw(spark, base, name, fmt, options), _schema_of(name), name)


def cast_columns(raw: DataFrame, schema: T.StructType) -> list[str]:
    """Declared columns whose stored type differs from the declared one (a cast runs)."""
    stored = {f.name: f.dataType for f in raw.schema.fields}
    return [f.name for f in schema.fields if f.name in stored and stored[f.name] != f.dataType]


@dataclass(frozen=True)
class RailTables:
    """The seven tables of the rail store, read lazily.

    ``cast_columns`` names, per table, the columns whose stored type differs from the
    declared one, so a load check only has to read those.
    """

    trajet: DataFrame
    gare: DataFrame
    localisation: DataFrame
    operateur: DataFrame
    ligne: DataFrame
    historique_import: DataFrame
    model_artifact: DataFrame
    cast_columns: dict = field(default_factory=dict)

    def items(self):
        return [(name, getattr(self, name)) for name in RAIL_TABLES]


def load_tables(spark: SparkSession, base: str, fmt: str = "parquet", options: dict | None = None) -> RailTables:
    """Read the seven rail tables from ``base`` with their declared schemas (files, or a
    database through JDBC with ``fmt='jdbc'``)."""
    frames, casts = {}, {}
    for name, schema in RAIL_TABLES.items():
        raw = _raw(spark, base, name, fmt, options)
        frames[name] = conform(raw, schema, name)
        casts[name] = cast_columns(raw, schema)
    return RailTables(**frames, cast_columns=casts)


def load_report(tables: RailTables) -> DataFrame:
    """One row per table: rows read, declared columns, rows with a null first column.

    Each table is scanned once (a single global aggregate). Columns stored with another
    type than the declared one are read in full so their ANSI casts run on every value
    and a bad value fails here; the other columns are pruned from the scan.
    """
    rows = []
    for name, df in tables.items():
        first = df.columns[0]
        casted = tables.cast_columns.get(name) if tables.cast_columns else list(df.columns)
        checks = [F.count(F.col(c)).alias(f"_cast_{i}") for i, c in enumerate(casted or [])]
        agg = df.agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col(first).isNull()).alias("n_null_first"),
            *checks,
        )
        # Referencing the checks keeps Catalyst from pruning them (and their casts).
        for i in range(len(checks)):
            agg = agg.filter(F.col(f"_cast_{i}") >= 0)
        rows.append(
            agg.select(
                F.lit(name).alias("table_name"),
                F.col("n_rows").cast("long"),
                F.lit(len(df.columns)).cast("int").alias("n_columns"),
                F.col("n_null_first").cast("long"),
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
