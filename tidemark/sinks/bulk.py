"""Bulk table loads in fixed-size batches, verified by reading the target back.

A load copies each source table to a target table of the same columns, in batches of a
fixed number of rows (the last batch may be partial), creating the table when absent.
The check compares row counts and an order-independent checksum of every column, so it
needs one scan per side and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ParquetTarget:
    """Tables as Parquet folders under ``root``; each file holds at most one batch.

    A table folder that already exists is never replaced: the load fails instead.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, table: str, batch_rows: int) -> None:
        (df.write.mode("errorifexists").option("maxRecordsPerFile", batch_rows)
         .parquet(f"{self.root}/{table}"))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{table}")


class JdbcTarget:
    """Tables in a database reached over JDBC; inserts are sent ``batch_rows`` at a time."""

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str]):
        self.spark = spark
        self.url = url
        self.properties = properties

    def write(self, df: DataFrame, table: str, batch_rows: int) -> None:
        (df.write.mode("append").option("batchsize", batch_rows)
         .jdbc(self.url, table, properties=self.properties))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, table, properties=self.properties)


def checksum(df: DataFrame) -> tuple[int, int]:
    """(row count, sum of a 64-bit hash of every row) — equal for equal row multisets."""
    h = F.xxhash64(*[F.col(c) for c in sorted(df.columns)]).cast("decimal(38,0)")
    row = df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(h), F.lit(0)).alias("h")).first()
    return int(row["n"]), int(row["h"])


def bulk_load(spark: SparkSession, tables: dict[str, DataFrame], target,
              batch_rows: dict[str, int], default_batch: int = 100_000) -> DataFrame:
    """Load every table, check the target equals the source, and report (table_name, rows)."""
    report = []
    for name, df in tables.items():
        target.write(df, name, batch_rows.get(name, default_batch))
        loaded = target.read(name).select(*df.columns)
        src, dst = checksum(df), checksum(loaded)
        if src != dst:
            raise RuntimeError(f"target table {name} differs from its source: {src} != {dst}")
        report.append((name, dst[0]))
    return spark.createDataFrame(report, "table_name string, rows bigint")
