"""Generators are exact in size and ranges and do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.operators import generate as G
from tidemark.plans import generate
from tidemark.sinks.bulk import ParquetTarget, bulk_load, checksum
from tidemark.session import run_folder


def test_users(spark):
    df = G.users(spark, n=1001, start=1_000_000_001)
    rows = {r["id"]: r for r in df.collect()}
    assert len(rows) == 1001
    assert rows["1000000001"]["gender"] == "female" and rows["1000000001"]["name"] == "女性用户1"
    assert rows["1000000002"]["name"] == "男性用户1" and rows["1000000004"]["name"] == "男性用户2"
    assert rows["1000000003"]["name"] == "女性用户2"
    assert all(15 <= r["age"] <= 45 for r in rows.values())
    assert {r["gender"] for r in rows.values()} == {"male", "female"}


def test_partition_independent(spark):
    a = G.orders(spark, 5, 2005, seed=7)
    b = G.orders(spark, 5, 2005, seed=7).repartition(13)
    assert checksum(a) == checksum(b)
    assert a.count() == 2000
    stats = a.agg(F.min("amount"), F.max("amount"), F.min(F.col("user_id").cast("long")),
                  F.max(F.col("user_id").cast("long"))).first()
    assert (stats[0], stats[1]) == (1, 50)
    assert stats[2] >= 1_000_000_000 and stats[3] <= 1_000_009_999


def test_order_items(spark):
    df = G.order_items(spark, 0, 3000, seed=3)
    rows = df.collect()
    assert len(rows) == 3000
    prices = {"1": 99, "2": 288, "3": 1888}
    assert {r["product_id"] for r in rows} == {"1", "2", "3"}
    assert all(r["price"] == prices[r["product_id"]] and r["order_id"] == r["id"] for r in rows)
    assert all(1 <= r["quantity"] <= 30 and 10 <= r["discount"] <= 100 for r in rows)


def test_sized_like_landed_tables(spark, sf_small):
    assert generate.users_like(spark, sf_small).count() == spark.read.parquet(f"{sf_small}/shop_users.parquet").count()


def test_bulk_load_round_trip(spark, sf_small):
    report = {r["table_name"]: r["rows"] for r in generate.bulk_load_shop_tables(spark, sf_small).collect()}
    for t in ("products", "users", "orders", "order_items"):
        assert report[t] == spark.read.parquet(f"{sf_small}/shop_{t}.parquet").count()


def test_bulk_load_batches(spark):
    root = run_folder(spark, "bulk-test")
    df = G.users(spark, n=25_001)
    bulk_load(spark, {"users": df}, ParquetTarget(spark, root), {"users": 10_000})
    files = spark.read.parquet(f"{root}/users").select(F.input_file_name().alias("f")).groupBy("f").count()
    assert max(r["count"] for r in files.collect()) <= 10_000


def test_generated_shop_loads_every_table(spark, sf_small):
    report = {r["table_name"]: r["rows"] for r in generate.load_generated_shop(spark, sf_small).collect()}
    assert report["products"] == 4
    assert report["users"] == spark.read.parquet(f"{sf_small}/shop_users.parquet").count()
    assert report["order_items"] == spark.read.parquet(f"{sf_small}/shop_order_items.parquet").count()
    assert set(report) == {"users", "products", "orders", "order_items"}
