"""Writing job outputs under the shared working folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from railyard.session import new_output_dir


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    df.write.mode(mode).parquet(path)
    return path


def persist_as_table(spark: SparkSession, df: DataFrame, job: str, name: str = "result") -> DataFrame:
    """Write ``df`` as a Parquet table of a fresh run folder and return the table read back.

    Reading the written table back cuts the lineage: later steps and the caller start
    from the files, not from a recomputation.
    """
    path = os.path.join(new_output_dir(spark, job), name)
    write_parquet(df, path)
    return spark.read.parquet(path)
