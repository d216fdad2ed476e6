"""Load-test jobs: synthetic shop tables sized like an existing shop, and bulk loads.

Sizing from the existing tables keeps a load test proportional to production: the user,
order and order-line generators produce as many rows as the landed tables hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import generate as G
from tidemark.session import run_folder
from tidemark.sinks.bulk import ParquetTarget, bulk_load
from tidemark.sources.shop import ParquetShop

# Rows per insert batch: users 10,000, the other tables 100,000.
BATCH_ROWS = {"users": 10_000, "products": 100_000, "orders": 100_000, "order_items": 100_000}


def _count(spark: SparkSession, root: str, table: str) -> int:
    return spark.read.parquet(ParquetShop(spark, root).path(table)).count()


def users_like(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """As many generated users as the landed users table holds."""
    return G.users(spark, n=_count(spark, root, "users"), seed=seed)


def orders_like(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Generated orders 1..N for the N landed orders, bought by users sized as in users_like."""
    n = _count(spark, root, "orders")
    return G.orders(spark, 1, n + 1, seed=seed, user_count=_count(spark, root, "users"))


def order_items_like(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Generated order lines 1..N for the N landed order lines."""
    n = _count(spark, root, "order_items")
    return G.order_items(spark, 1, n + 1, seed=seed)


def bulk_load_shop_tables(spark: SparkSession, root: str, target=None) -> DataFrame:
    """Copy the four shop tables to ``target`` (default: Parquet under the shared root)."""
    shop = ParquetShop(spark, root)
    target = target or ParquetTarget(spark, run_folder(spark, "bulk_load"))
    tables = {t: spark.read.parquet(shop.path(t)) for t in ("products", "users", "orders", "order_items")}
    return bulk_load(spark, tables, target, BATCH_ROWS)


def load_generated_shop(spark: SparkSession, root: str, target=None, seed: int = 0) -> DataFrame:
    """Generate users, the catalogue, orders and order lines sized like the landed shop and
    load them into tables users, products, orders and order_items in fixed-size batches;
    report (table_name, rows) after checking each target against its source."""
    target = target or ParquetTarget(spark, run_folder(spark, "generated_shop"))
    tables = {
        "users": users_like(spark, root, seed),
        "products": G.products(spark),
        "orders": orders_like(spark, root, seed),
        "order_items": order_items_like(spark, root, seed),
    }
    return bulk_load(spark, tables, target, BATCH_ROWS)
