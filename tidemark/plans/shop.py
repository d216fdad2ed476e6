"""Batch jobs over a shop database landed as Parquet under one folder.

Each function takes ``(spark, root)`` where ``root`` holds ``shop_<table>.parquet`` and
``shop_changes.parquet``, and returns the job's result as a DataFrame (lazy; nothing runs
until an action). Streaming forms of the same jobs live in :mod:`tidemark.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import changelog as cl
from tidemark.operators import refresh, views
from tidemark.schemas import MIRROR_COLUMNS, ORDER_DOCUMENT, SHOP_TABLES, VIEW_ORDER_ITEMS
from tidemark.session import run_folder
from tidemark.sinks.bulk import checksum
from tidemark.sinks.documents import keyed_actions
from tidemark.sinks.index import ParquetIndex
from tidemark.sources.ranges import read_in_ranges, table_ranges
from tidemark.sources.shop import ParquetShop, conform

ORDER_INDEX = "order_documents_sink"


def shop(spark: SparkSession, root: str) -> ParquetShop:
    return ParquetShop(spark, root)


def written(spark: SparkSession, rows: DataFrame, job: str) -> DataFrame:
    """Write ``rows`` as a table of their own under the shared folder and return it."""
    folder = run_folder(spark, job)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


# ---- change logs -------------------------------------------------------------------------

def cdc_changelog(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Typed change log of one shop table: snapshot rows, then each valid change once."""
    s = shop(spark, root)
    return cl.changelog(s.snapshot(table), s.changes(), table)


def cdc_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine table: change rows no job may apply, one per seq, with the reason."""
    return written(spark, cl.quarantine(shop(spark, root).changes()), "quarantine")


def orders_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every order with the time it was valid, written as a table.

    A version ends with the next change of its order, deletes included. ``valid_from`` is null
    for rows that are older than the change log, ``valid_to`` for current ones.
    """
    log = cdc_changelog(spark, root, "orders")
    valid_to = F.lead("ts").over(Window.partitionBy("id").orderBy("seq"))
    versions = log.withColumn("valid_to", valid_to).where("op <> 'd'").select(
        "id", "seq", "amount", "user_id", "ctime", "utime",
        F.when(F.col("op") != "r", F.col("ts")).alias("valid_from"), "valid_to")
    return written(spark, versions, "orders_history")


def changelog_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Last change per (source_table, id) with delete tombstones kept."""
    s = shop(spark, root)
    return cl.compaction({t: s.snapshot(t) for t in SHOP_TABLES}, s.changes())


def conform_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Order lines in the column order and types the view jobs declare."""
    return conform(spark.read.parquet(shop(spark, root).path("order_items")), VIEW_ORDER_ITEMS)


# ---- mirrors ---------------------------------------------------------------------------------

def table_mirror(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Current rows of ``table``, in the columns its index keeps."""
    s = shop(spark, root)
    return cl.mirror(s.snapshot(table), s.changes(), table, MIRROR_COLUMNS[table])


def users_mirror(spark: SparkSession, root: str) -> DataFrame:
    return table_mirror(spark, root, "users")


def orders_mirror(spark: SparkSession, root: str) -> DataFrame:
    return table_mirror(spark, root, "orders")


def order_items_mirror(spark: SparkSession, root: str) -> DataFrame:
    return table_mirror(spark, root, "order_items")


def products_mirror(spark: SparkSession, root: str) -> DataFrame:
    return table_mirror(spark, root, "products")


# ---- views -------------------------------------------------------------------------------------

def current_matched(spark: SparkSession, root: str) -> DataFrame:
    """Current order lines joined to their current orders."""
    s = shop(spark, root)
    changes = s.changes()
    items = cl.mirror(s.snapshot("order_items"), changes, "order_items", ["id", "product_id", "order_id", "price"])
    orders = cl.mirror(s.snapshot("orders"), changes, "orders", ["id", "user_id"])
    return views.items_join_orders(items, orders)


def broken_references(spark: SparkSession, root: str) -> DataFrame:
    """Current order lines whose order or product does not exist, one row per broken key.

    Views leave such lines out or show them without a title. ``state`` tells a deleted row
    from one that was never there.
    """
    s = shop(spark, root)
    changes = s.changes()
    lines = cl.mirror(s.snapshot("order_items"), changes, "order_items", ["id", "product_id", "order_id"])
    found = []
    for column, table in (("order_id", "orders"), ("product_id", "products")):
        last = cl.compaction({table: s.snapshot(table)}, changes).select(
            F.col("id").alias("missing_id"), "op")
        keys = lines.select("id", F.lit(column).alias("column_name"), F.col(column).alias("missing_id"))
        found.append(keys.where("missing_id IS NOT NULL").join(last, "missing_id", "left")
                     .where("op IS NULL OR op = 'd'")
                     .select("id", "column_name", "missing_id",
                             F.when(F.col("op") == "d", "deleted").otherwise("unknown").alias("state")))
    return found[0].unionByName(found[1])


def order_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write one nested document per current order to a new index, and return its documents.

    Deleted orders send a delete, so an index that already holds their documents loses them.
    """
    s = shop(spark, root)
    changes = s.changes()
    columns = {"orders": ["id", "amount", "user_id", "ctime", "utime"], "users": ["id", "name"],
               "order_items": ["id", "product_id", "order_id", "price", "quantity"], "products": ["id", "title"]}
    state = cl.latest_state(s.snapshot("orders"), cl.decode_changes(changes, "orders"), columns["orders"])
    lines, users, products = (cl.mirror(s.snapshot(t), changes, t, columns[t])
                              for t in ("order_items", "users", "products"))
    documents = views.order_documents(state.where("op <> 'd'"), lines, users, products)
    index = ParquetIndex(spark, run_folder(spark, "order_documents"))
    index.write(keyed_actions(documents, ORDER_INDEX, ["id"], documents.columns).unionByName(
        keyed_actions(state.where("op = 'd'"), ORDER_INDEX, ["id"], ["id"], op=F.lit("d"))), ORDER_INDEX, 0)
    return index.rows(ORDER_INDEX, ORDER_DOCUMENT)


def snapshot_matched(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot order lines joined to snapshot orders, no change applied."""
    s = shop(spark, root)
    return views.items_join_orders(s.snapshot("order_items"), s.snapshot("orders"))


def user_spend(spark: SparkSession, root: str) -> DataFrame:
    return views.user_spend(current_matched(spark, root))


def product_sales(spark: SparkSession, root: str) -> DataFrame:
    return views.product_sales(current_matched(spark, root))


def user_spend_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return views.user_spend(snapshot_matched(spark, root))


def product_sales_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return views.product_sales(snapshot_matched(spark, root))


def user_spend_buckets(spark: SparkSession, root: str) -> DataFrame:
    return views.user_spend_buckets(current_matched(spark, root))


def product_sales_buckets(spark: SparkSession, root: str) -> DataFrame:
    return views.product_sales_buckets(current_matched(spark, root))


def salted_product_sales(spark: SparkSession, root: str) -> DataFrame:
    return views.salted_product_sales(current_matched(spark, root))


def user_spend_published(spark: SparkSession, root: str) -> DataFrame:
    return views.user_spend_published(current_matched(spark, root))


def product_sales_cross(spark: SparkSession, root: str) -> DataFrame:
    s = shop(spark, root)
    changes = s.changes()
    items = cl.mirror(s.snapshot("order_items"), changes, "order_items", ["id", "product_id", "order_id"])
    orders = cl.mirror(s.snapshot("orders"), changes, "orders", ["id"])
    return views.product_sales_cross(items, orders)


def order_line_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot order line with its salt bucket."""
    items = shop(spark, root).snapshot("order_items").select("id")
    return views.with_salt(items, "id").select("id", "bucket")


def users_changelog(spark: SparkSession, root: str) -> DataFrame:
    return cdc_changelog(spark, root, "users")


def orders_changelog(spark: SparkSession, root: str) -> DataFrame:
    return cdc_changelog(spark, root, "orders")


def order_items_changelog(spark: SparkSession, root: str) -> DataFrame:
    return cdc_changelog(spark, root, "order_items")


def products_changelog(spark: SparkSession, root: str) -> DataFrame:
    return cdc_changelog(spark, root, "products")


# ---- day-by-day refresh ------------------------------------------------------------------------

def _refresh_intervals(spark: SparkSession, root: str) -> DataFrame:
    s = shop(spark, root)
    changes = s.changes()
    item_cols = ["id", "product_id", "order_id", "price"]
    order_cols = ["id", "user_id"]
    items = refresh.versions(s.snapshot("order_items").select(*item_cols),
                             cl.decode_changes(changes, "order_items", ("arrived_at",)), item_cols)
    orders = refresh.versions(s.snapshot("orders").select(*order_cols),
                              cl.decode_changes(changes, "orders", ("arrived_at",)), order_cols)
    return refresh.matched_intervals(items, orders)


def user_spend_daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day, the stored upserts and deletes that move the user spend index forward."""
    out = refresh.daily_changes(_refresh_intervals(spark, root), "user_id", "price")
    return written(spark, out.withColumnRenamed("amount", "price1"), "user_spend_refresh")


def product_sales_daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day, the stored upserts and deletes that move the product sales index forward."""
    out = refresh.daily_changes(_refresh_intervals(spark, root), "product_id", None)
    return written(spark, out.withColumnRenamed("amount", "quantity"), "product_sales_refresh")


def parallel_read_ranges(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Even ranges of each table's text id, with the rows that reading each range gives.

    All ranges are read in parallel; the job fails if together they are not exactly the table.
    """
    found = []
    for table in SHOP_TABLES:
        ids = shop(spark, root).snapshot(table).select("id")
        ranges = table_ranges(ids, "id", n)
        bounds = spark.createDataFrame([(table, i, *r) for i, r in enumerate(ranges, 1)],
                                       "table_name string, range_no int, from_id string, to_id string")
        read = read_in_ranges(ids, "id", ranges)
        if checksum(read.select("id")) != checksum(ids):
            raise RuntimeError(f"the ranges of {table} do not hold each of its rows once")
        rows = read.groupBy("range_no").agg(F.count("*").alias("rows"))
        found.append(bounds.join(rows, "range_no", "left").select(
            "table_name", "range_no", "from_id", "to_id", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))
    return found[0].union(found[1]).union(found[2]).union(found[3])


def write_compacted_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the compacted log (with row images) partitioned by table to a new folder
    ``out``; return (source_table, id, op, seq) read back. Later runs start from it."""
    out = out or run_folder(spark, "changelog_compaction")
    s = shop(spark, root)
    changes = s.changes()
    parts = [cl.compacted_with_images(s.snapshot(t), changes, t) for t in SHOP_TABLES]
    table = parts[0]
    for p in parts[1:]:
        table = table.unionByName(p)
    table.write.mode("errorifexists").partitionBy("source_table").parquet(out)
    return spark.read.parquet(out).select("source_table", "id", "op", "seq")


def user_spend_resumed(spark: SparkSession, root: str, cut: str = "2026-03-08 00:00:00 UTC") -> DataFrame:
    """Per-user spend in two runs, so that a later run need not start over.

    The first run stores the last state of every order and line from the snapshot and the
    changes that arrived before ``cut``; the second reads only that and the changes since.
    """
    s = shop(spark, root)
    before = F.col("arrived_at") < F.lit(cut).cast("timestamp")
    tables = ("order_items", "orders")
    first = [cl.compacted_with_images(s.snapshot(t), s.changes().where(before), t) for t in tables]
    stored = written(spark, first[0].unionByName(first[1]), "user_spend_resumed")
    later = s.changes().where(~before)
    lines, orders = (cl.resume_state(stored, cl.decode_changes(later, t), t) for t in tables)
    return views.user_spend(views.items_join_orders(lines, orders))


def change_lag_report(spark: SparkSession, root: str) -> DataFrame:
    """Per table and arrival day, the valid changes and those that arrived too late to apply."""
    return cl.lag_report(shop(spark, root).changes())
