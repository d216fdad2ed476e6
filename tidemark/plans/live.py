"""The six continuous jobs wired to live systems: a MySQL-style database over JDBC for
snapshots, change and metric topics over Kafka, and a search cluster's bulk endpoint.

Each entry point takes the database (or topic), the index host and a checkpoint root; the
job keeps its checkpoint in ``<checkpoint_root>/<job name>`` and returns the running
query. These functions only compose the operators and jobs tested elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.sinks.index import BulkIndex, BulkWriter
from tidemark.sources.shop import JdbcShop, changes_from_kafka, topic_from_kafka
from tidemark.streaming import jobs
from tidemark.streaming.views import ViewSpec, ViewStream

# Index and document type of each job.
INDEXES = {
    "users_mirror": ("users_sink", "users"),
    "order_items_mirror": ("order_items_view", "order_items"),
    "orders_mirror": ("orders_sink", "orders"),
    "products_mirror": ("products_sink", "products"),
    "user_spend": ("user_prices_sink", "user_prices"),
    "product_sales": ("products_sale_sink", "products_sale"),
    "metric_latest": ("test_sink", "test"),
    "metric_window_fold": ("test_index", "test_type"),
}

# Parallel writers of the jobs that fix their number.
WRITERS = {"order_items_mirror": 5}


def _index(host: str, job: str) -> BulkIndex:
    return BulkIndex(BulkWriter(host, INDEXES[job][1], writers=WRITERS.get(job)))


def run_mirror(spark: SparkSession, database: JdbcShop, kafka: str, changes_topic: str,
               table: str, index_host: str, checkpoint_root: str,
               index_name: str | None = None) -> StreamingQuery:
    """Mirror ``table``: load its snapshot, then follow its changes."""
    job = f"{table}_mirror"
    name = index_name or INDEXES[job][0]
    index, folders = _index(index_host, job), jobs.JobFolders(checkpoint_root, job)
    jobs.load_mirror_snapshot(spark, database.snapshot, table, index, name, folders)
    changes = changes_from_kafka(spark, kafka, changes_topic)
    return jobs.mirror_stream(changes, table, index, name, folders)


def run_view(spark: SparkSession, database: JdbcShop, kafka: str, changes_topic: str,
             spec: ViewSpec, index_host: str, checkpoint_root: str) -> StreamingQuery:
    """Maintain ``spec`` (views.USER_SPEND or views.PRODUCT_SALES) from the shop's current rows on."""
    view = ViewStream(spark, spec, _index(index_host, spec.name), jobs.JobFolders(checkpoint_root, spec.name))
    view.load(database.snapshot)
    return view.start(changes_from_kafka(spark, kafka, changes_topic))


def group_records(spark: SparkSession, kafka: str, topic: str, partitions: int, group_id: str,
                  commits: DataFrame, folders: jobs.JobFolders) -> DataFrame:
    """The records of ``topic`` from where ``group_id`` had committed when the job first started."""
    offsets = jobs.committed_offsets(spark, commits, group_id, topic, partitions, folders)
    return topic_from_kafka(spark, kafka, topic, offsets, group_id)


def run_metric_latest(spark: SparkSession, kafka: str, topic: str, partitions: int, group_id: str,
                      commits: DataFrame, index_host: str, checkpoint_root: str) -> StreamingQuery:
    """Latest reading per resource into index test_sink, from the group's committed offsets on."""
    folders = jobs.JobFolders(checkpoint_root, "metric_latest")
    records = group_records(spark, kafka, topic, partitions, group_id, commits, folders)
    return jobs.metric_latest_stream(records, _index(index_host, "metric_latest"), folders)


def run_metric_window_fold(spark: SparkSession, kafka: str, topic: str, partitions: int, group_id: str,
                           commits: DataFrame, index_host: str, checkpoint_root: str) -> StreamingQuery:
    """Folded 5-minute windows appended to index test_index, from the group's committed offsets on."""
    folders = jobs.JobFolders(checkpoint_root, "metric_window_fold")
    records = group_records(spark, kafka, topic, partitions, group_id, commits, folders)
    return jobs.window_fold_stream(records, _index(index_host, "metric_window_fold"), folders)
