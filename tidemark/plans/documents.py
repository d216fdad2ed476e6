"""Jobs that turn mirrored rows into index documents and actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import changelog as cl
from tidemark.plans.shop import order_items_mirror, shop
from tidemark.schemas import MIRROR_COLUMNS
from tidemark.sinks.documents import json_document, keyed_actions

# Index each mirror job writes to, and its document type.
MIRROR_INDEXES = {
    "users": ("users_sink", "users"),
    "orders": ("orders_sink", "orders"),
    "order_items": ("order_items_view", "order_items"),
    "products": ("products_sink", "products"),
}


def mirror_actions(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One action per id ever seen in ``table``: 'index' with the mirrored row as JSON when
    the row is current, 'delete' when its last change removed it. Version = deciding seq."""
    s = shop(spark, root)
    cols = MIRROR_COLUMNS[table]
    state = cl.latest_state(s.snapshot(table), cl.decode_changes(s.changes(), table), cols)
    index, _ = MIRROR_INDEXES[table]
    return keyed_actions(state, index, ["id"], cols, version=F.col("seq"), op=F.col("op"))


def users_upsert_documents(spark: SparkSession, root: str) -> DataFrame:
    """Bulk actions that bring the users index to the mirrored state: index, doc_id, action, doc."""
    return mirror_actions(spark, root, "users").select("index", "doc_id", "action", "doc")


def order_item_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each current order line as the JSON document the index receives (nulls kept)."""
    rows = order_items_mirror(spark, root)
    return rows.select(F.col("id").alias("doc_id"), json_document(*MIRROR_COLUMNS["order_items"]).alias("doc"))
