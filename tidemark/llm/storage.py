"""Intermediate tables in the shared folder, which outlive any executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(rows: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``rows`` to the folder ``path``, a new one unless ``mode`` says so, and return them as read from there.

    The shuffle files behind ``rows`` are not needed afterwards, so they are given up at once.
    """
    spark = rows.sparkSession
    before = spark.conf.get(CLEAN_SHUFFLES)
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        rows.write.mode(mode).parquet(path)
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)
    return spark.read.schema(rows.schema).parquet(path)
