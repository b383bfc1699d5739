"""Intermediate tables that cut a long job's lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from railyard.session import new_output_dir

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table under the shared working folder and read it back.

    Later steps then read the table instead of repeating the work, and a lost executor
    costs only the tasks it was running. Shuffle files of the work are freed once it is written.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
