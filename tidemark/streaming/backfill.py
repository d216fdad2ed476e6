"""Run the continuous jobs over landed tables: a backfill that replays the change log (or
the metric topic) through the very same streaming query a live source would feed.

Each function takes ``(spark, root)`` with the landed tables under ``root``, keeps its
checkpoint, stored state, replay folder and index in a fresh folder under the shared root,
and returns the documents the index holds once the whole log has been processed.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import metrics as M
from tidemark.plans.metrics import topic
from tidemark.schemas import MIRROR_COLUMNS, ORDER_DOCUMENT, SHOP_TABLES, TABLE_SCHEMAS
from tidemark.session import run_folder
from tidemark.sinks.index import ParquetIndex
from tidemark.sources.shop import ParquetShop
from tidemark.streaming import jobs
from tidemark.streaming.order_documents import OrderDocuments
from tidemark.streaming.replay import FileFeed
from tidemark.streaming.views import PRODUCT_SALES, USER_SPEND, ViewSpec, ViewStream

DAY = 86_400


def drive(start: Callable[[], StreamingQuery], feed: FileFeed, stop_every: int | None = None) -> None:
    """Push the feed bucket by bucket and let the query catch up after each push.

    With ``stop_every``, the query is stopped after that many pushes and started again from
    its checkpoint, as an operator restarting the job would.
    """
    query = start()
    pushes = 0
    try:
        while not feed.done:
            feed.push()
            query.processAllAvailable()
            pushes += 1
            if stop_every and pushes % stop_every == 0 and not feed.done:
                query.stop()
                query = start()
        query.processAllAvailable()
    finally:
        query.stop()


def _mirror_schema(table: str) -> T.StructType:
    fields = {f.name: f for f in TABLE_SCHEMAS[table].fields}
    return T.StructType([fields[c] for c in MIRROR_COLUMNS[table]])


def mirror_backfill(spark: SparkSession, root: str, table: str, index_name: str,
                    every_seconds: int = DAY) -> DataFrame:
    shop = ParquetShop(spark, root)
    run = run_folder(spark, f"{table}_mirror_stream")
    folders = jobs.JobFolders(run, f"{table}_mirror")
    index = ParquetIndex(spark, f"{run}/index")
    changes = shop.changes().where(F.col("source_table") == table)
    feed = FileFeed(spark, changes, "arrived_at", every_seconds, f"{run}/changes")
    jobs.load_mirror_snapshot(spark, shop.snapshot, table, index, index_name, folders)
    drive(lambda: jobs.mirror_stream(feed.stream(), table, index, index_name, folders), feed)
    return index.rows(index_name, _mirror_schema(table))


def users_mirror_stream(spark: SparkSession, root: str) -> DataFrame:
    """The users mirror as a continuous job; the users_sink documents after the whole log."""
    return mirror_backfill(spark, root, "users", "users_sink")


def order_items_mirror_stream(spark: SparkSession, root: str) -> DataFrame:
    """The order-lines mirror as a continuous job; the order_items_view documents."""
    return mirror_backfill(spark, root, "order_items", "order_items_view")


VIEW_BUCKET = 2 * DAY  # views replay two days of changes per micro-batch


def view_backfill(spark: SparkSession, root: str, spec: ViewSpec, every_seconds: int = VIEW_BUCKET,
                  stop_every: int | None = None, name: str | None = None) -> DataFrame:
    shop = ParquetShop(spark, root)
    return run_view(spark, spec, shop.snapshot, shop.changes(), name or f"{spec.name}_stream",
                    every_seconds, stop_every)


def run_view(spark: SparkSession, spec: ViewSpec, read: Callable[[str], DataFrame], changes: DataFrame,
             name: str, every_seconds: int = VIEW_BUCKET, stop_every: int | None = None) -> DataFrame:
    """Start a view from the rows that ``read`` gives, replay ``changes`` and return its documents.

    Changes with log positions go with rows that have them.
    """
    run = run_folder(spark, name)
    index = ParquetIndex(spark, f"{run}/index")
    feed = FileFeed(spark, changes.where(F.col("source_table").isin("order_items", "orders")),
                    "arrived_at", every_seconds, f"{run}/changes")

    def start() -> StreamingQuery:
        view = ViewStream(spark, spec, index, jobs.JobFolders(run, spec.name), "log_pos" in changes.columns)
        view.load(read)
        return view.start(feed.stream())

    drive(start, feed, stop_every)
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField(spec.value, T.LongType())])
    return index.rows(spec.index, schema)


def user_spend_stream(spark: SparkSession, root: str) -> DataFrame:
    """Spend per user maintained continuously; the user_prices_sink documents at the end."""
    return view_backfill(spark, root, USER_SPEND)


def product_sales_stream(spark: SparkSession, root: str) -> DataFrame:
    """Sold lines per product maintained continuously; the products_sale_sink documents."""
    return view_backfill(spark, root, PRODUCT_SALES)


def user_spend_stream_with_restarts(spark: SparkSession, root: str, stop_every: int = 3) -> DataFrame:
    """The spend view stopped after every ``stop_every`` batches and resumed from its
    checkpoint each time; ends with the same documents as an uninterrupted run."""
    return view_backfill(spark, root, USER_SPEND, stop_every=stop_every, name="stream_restart")


def user_spend_live_start(spark: SparkSession, root: str, every_seconds: int = VIEW_BUCKET,
                          stop_every: int | None = 4) -> DataFrame:
    """Spend per user from a shop that was read once while it kept changing.

    Every row read carries the position in the database's log up to which it holds all changes.
    The stream starts with the log's first change, and the view leaves out those a row had seen.
    """
    reads = {"orders": "shop_order_reads", "order_items": "shop_item_reads"}
    positions = spark.read.parquet(f"{root}/shop_change_positions.parquet").select("seq", "log_file", "log_pos")
    return run_view(spark, USER_SPEND, lambda table: spark.read.parquet(f"{root}/{reads[table]}.parquet"),
                    ParquetShop(spark, root).changes().join(positions, "seq", "left"),
                    "user_spend_live_start", every_seconds, stop_every)


def order_documents_stream(spark: SparkSession, root: str, every_seconds: int = VIEW_BUCKET,
                           stop_every: int | None = None) -> DataFrame:
    """Nested order documents maintained continuously; the order_documents_sink documents."""
    shop = ParquetShop(spark, root)
    run = run_folder(spark, "order_documents_stream")
    index = ParquetIndex(spark, f"{run}/index")
    feed = FileFeed(spark, shop.changes(), "arrived_at", every_seconds, f"{run}/changes")

    def start() -> StreamingQuery:
        documents = OrderDocuments(spark, index, jobs.JobFolders(run, "order_documents"))
        documents.load(shop.snapshot)
        return documents.start(feed.stream())

    drive(start, feed, stop_every)
    return index.rows("order_documents_sink", ORDER_DOCUMENT)


def metric_latest_stream(spark: SparkSession, root: str, every_seconds: int = DAY,
                         keys: tuple[str, ...] = ("resource_id",)) -> DataFrame:
    """Latest reading per resource as records stream in; the test_sink documents."""
    run = run_folder(spark, "metric_latest_stream")
    index = ParquetIndex(spark, f"{run}/index")
    feed = FileFeed(spark, topic(spark, root), "kafka_ts", every_seconds, f"{run}/topic")
    folders = jobs.JobFolders(run, "metric_latest")
    drive(lambda: jobs.metric_latest_stream(feed.stream(), index, folders, keys=list(keys)), feed)
    schema = T.StructType([T.StructField(n, t) for n, t in
                           [("resource", T.StringType()), ("resource_id", T.StringType()),
                            ("metric", T.StringType()), ("value", T.LongType()),
                            ("parent_id", T.StringType())]])
    return index.rows("test_sink", schema)


def metric_latest_per_metric_stream(spark: SparkSession, root: str) -> DataFrame:
    """Latest reading per (resource_id, metric) as records stream in; document ids are
    'resource_id$metric' with null parts written 'n/a'."""
    return metric_latest_stream(spark, root, keys=("resource_id", "metric"))


def metric_window_fold_stream(spark: SparkSession, root: str, every_seconds: int = DAY) -> DataFrame:
    """Windows folded as the topic streams in, closed by event time with a 1-hour delay."""
    run = run_folder(spark, "metric_window_fold_stream")
    index = ParquetIndex(spark, f"{run}/index")
    feed = FileFeed(spark, topic(spark, root), "kafka_ts", every_seconds, f"{run}/topic")
    folders = jobs.JobFolders(run, "metric_window_fold")
    drive(lambda: jobs.window_fold_stream(feed.stream(), index, folders), feed)
    return jobs.emitted_windows(spark, folders).select(*M.WINDOW_KEY, "resource", "parent_id", "value", "readings")


def cdc_ingest_stream(spark: SparkSession, root: str, every_seconds: int = DAY) -> DataFrame:
    """Snapshot plus change stream into one typed, de-duplicated log of all four tables."""
    shop = ParquetShop(spark, root)
    run = run_folder(spark, "cdc_ingest_stream")
    log_root = f"{run}/changelog"
    feed = FileFeed(spark, shop.changes(), "arrived_at", every_seconds, f"{run}/changes")
    position = json.dumps({"source": "changes", "starting_bucket": 0, "buckets": len(feed.buckets)})
    jobs.load_log_snapshot(spark, {t: shop.snapshot(t) for t in SHOP_TABLES}, log_root, position)
    folders = jobs.JobFolders(run, "cdc_ingest")
    drive(lambda: jobs.cdc_ingest_stream(feed.stream(), log_root, folders), feed)
    return jobs.read_log(spark, log_root)


def orders_mirror_stream(spark: SparkSession, root: str) -> DataFrame:
    """The orders mirror as a continuous job; the orders_sink documents after the whole log."""
    return mirror_backfill(spark, root, "orders", "orders_sink")


def products_mirror_stream(spark: SparkSession, root: str) -> DataFrame:
    """The products mirror as a continuous job; the products_sink documents."""
    return mirror_backfill(spark, root, "products", "products_sink")
