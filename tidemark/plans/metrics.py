"""Batch jobs over a metric topic landed as Parquet in Kafka's record layout.

Each function takes ``(spark, root)`` where ``root`` holds ``metric_messages.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tidemark.operators import metrics as M
from tidemark.session import run_folder
from tidemark.sources.shop import read_topic

TOPIC_NAME = "metric_messages"


def topic(spark: SparkSession, root: str) -> DataFrame:
    return read_topic(spark, f"{root.rstrip('/')}/{TOPIC_NAME}.parquet")


def json_ingest_lenient(spark: SparkSession, root: str) -> DataFrame:
    return M.lenient_ingest(topic(spark, root))


def json_ingest_policy_report(spark: SparkSession, root: str) -> DataFrame:
    return M.policy_outcomes(topic(spark, root))


def json_ingest_timestamp_format(spark: SparkSession, root: str) -> DataFrame:
    return M.timestamp_formats(topic(spark, root))


def json_dynamic_fields(spark: SparkSession, root: str) -> DataFrame:
    return M.dynamic_fields(topic(spark, root))


def document_ids(spark: SparkSession, root: str) -> DataFrame:
    return M.document_ids(topic(spark, root))


def metric_latest(spark: SparkSession, root: str) -> DataFrame:
    return M.latest_reading(M.readings(topic(spark, root)), ["resource_id"])


def metric_latest_group_start(spark: SparkSession, root: str) -> DataFrame:
    """Per consumer group, the latest readings among the records it has not read yet."""
    starts = M.group_starts(spark.read.parquet(f"{root.rstrip('/')}/topic_commits.parquet"))
    left = M.read_by_groups(M.readings(topic(spark, root)), starts)
    return M.latest_reading(left, ["group_id", "resource_id"])


def metric_latest_per_metric(spark: SparkSession, root: str) -> DataFrame:
    return M.latest_reading(M.readings(topic(spark, root)), ["resource_id", "metric"])


def metric_tumbling_window(spark: SparkSession, root: str) -> DataFrame:
    return M.tumbling_windows(M.readings(topic(spark, root)))


def metric_window_fold(spark: SparkSession, root: str) -> DataFrame:
    return M.window_fold(M.readings(topic(spark, root)))


def metric_zero_steps(spark: SparkSession, root: str) -> DataFrame:
    return M.zero_steps(M.readings(topic(spark, root)))


def metric_window_fold_on_arrival(spark: SparkSession, root: str) -> DataFrame:
    return M.window_fold_on_arrival(M.readings(topic(spark, root)))


def metric_window_documents(spark: SparkSession, root: str,
                            write_time: Column | None = None) -> DataFrame:
    return M.window_documents(M.window_summary(M.readings(topic(spark, root))), write_time)


def land_topic_once(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the topic with every record exactly once to a new folder ``out``; return the
    table read back."""
    out = out or run_folder(spark, "metric_ingest_dedup")
    M.records_once(topic(spark, root)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
