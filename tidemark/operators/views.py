"""Join-and-aggregate views over current orders and order lines.

``user_spend``: per buying user, the sum of the unit price of their matched order lines.
``product_sales``: per product, the number of matched order lines (not the sum of the
quantity column). A line is *matched* when a current order's id equals its order_id.

The aggregates are plain ``groupBy`` sums and counts: Spark's partial aggregation combines
rows map-side before the shuffle, so hot users and hot products never pile up in one task.
Salted variants exist to expose, and check, the two-stage shape the views are published in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.keys import java_double_hash_bucket, salt_bucket

SALT_BUCKETS = 256


def items_join_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Matched order lines with their order's buyer: item_id, order_id, product_id, price, user_id.

    Both sides are large and keyed by order id, so this is a shuffle join on order id;
    order ids are unique, so a hot product or user cannot skew it.
    """
    o = orders.select(F.col("id").alias("_oid"), "user_id")
    i = items.select(F.col("id").alias("item_id"), "order_id", "product_id", "price")
    return (i.join(o, i["order_id"] == o["_oid"], "inner")
            .select("item_id", "order_id", "product_id", "price", "user_id"))


def user_spend(matched: DataFrame) -> DataFrame:
    """(id, price1): per user_id text exactly, the sum of matched line prices."""
    return (matched.groupBy("user_id").agg(F.sum("price").alias("price1"))
            .select(F.col("user_id").alias("id"), "price1"))


def product_sales(matched: DataFrame) -> DataFrame:
    """(id, quantity): per product_id, the number of matched lines."""
    return (matched.groupBy("product_id").agg(F.count(F.lit(1)).alias("quantity"))
            .select(F.col("product_id").alias("id"), "quantity"))


def with_salt(df: DataFrame, key: str = "item_id", buckets: int = SALT_BUCKETS) -> DataFrame:
    """Add ``bucket``: the reproducible salt of each row's ``key``."""
    return df.withColumn("bucket", salt_bucket(F.col(key), buckets))


def user_spend_buckets(matched: DataFrame, buckets: int = SALT_BUCKETS) -> DataFrame:
    """(id, bucket, price1): per user the partial spend in each salt bucket of its lines."""
    return (with_salt(matched, "item_id", buckets)
            .groupBy("user_id", "bucket").agg(F.sum("price").alias("price1"))
            .select(F.col("user_id").alias("id"), "bucket", "price1"))


def product_sales_buckets(matched: DataFrame, buckets: int = SALT_BUCKETS) -> DataFrame:
    """(id, bucket, quantity): per product the matched lines in each salt bucket, the
    partial counts the two-stage job merges."""
    return (with_salt(matched, "item_id", buckets)
            .groupBy("product_id", "bucket").agg(F.count(F.lit(1)).alias("quantity"))
            .select(F.col("product_id").alias("id"), "bucket", "quantity"))


def salted_product_sales(matched: DataFrame, buckets: int = SALT_BUCKETS) -> DataFrame:
    """Product sales in two stages: counts per (product, bucket), then merged per product.

    Equals :func:`product_sales` exactly; the salt only spreads a hot product's first
    stage over ``buckets`` groups.
    """
    partial = product_sales_buckets(matched, buckets)
    return partial.groupBy("id").agg(F.sum("quantity").alias("quantity"))


def product_sales_cross(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Product sales as a join whose condition compares a line's order_id with itself.

    Such a condition holds for every line with a non-null order_id, so each line pairs
    with every order: per product, (its lines) x (all orders). Computed in closed form,
    per-product line counts times the order count taken as a scalar subquery, so no pair
    is ever produced. No orders, no rows.
    """
    n_orders = orders.select(F.count(F.lit(1))).scalar()
    counts = (items.where(F.col("order_id").isNotNull())
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("lines")))
    return (counts.where(n_orders > 0)
            .select(F.col("product_id").alias("id"),
                    (F.col("lines") * n_orders).cast("bigint").alias("quantity")))


def user_spend_published(matched: DataFrame, seed: int = 1) -> DataFrame:
    """Per-user spend as the salted upsert job publishes it.

    The job groups by (user, mod(hash_code(FLOOR(RAND(seed) * 1000)), 256)) and writes each
    group's partial sum to the one document of the user, so the partials overwrite one
    another and the document holds whichever was written last. The hash of a whole double
    below 1000 is a multiple of 2**11 (its low word is zero), so every row falls in bucket 0
    and the surviving partial is the user's whole spend. Among several buckets, the one
    holding the user's latest line (highest item id text) is taken as the last written.
    """
    # the draw gets its own column: referenced from several branches of one expression,
    # a random function would be drawn separately in each.
    salted = (matched.withColumn("_draw", F.rand(seed))
              .withColumn("bucket", java_double_hash_bucket(F.col("_draw"))))
    partials = (salted.groupBy("user_id", "bucket")
                .agg(F.sum("price").alias("price1"), F.max("item_id").alias("_last_item")))
    return (partials.groupBy("user_id")
            .agg(F.max_by(F.col("price1"), F.col("_last_item")).alias("price1"))
            .select(F.col("user_id").alias("id"), "price1"))


def order_documents(orders: DataFrame, lines: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order with its buyer's name and its lines nested inside, in order of line id.

    Names and titles are null if no such user or product exists; an order without lines has an
    empty list. Lines gather by order, so a hot product or user never gathers in one group.
    """
    titled = lines.where("order_id IS NOT NULL").join(
        products.select(F.col("id").alias("product_id"), "title"), "product_id", "left")
    line = F.struct("id", "product_id", "title", "price", "quantity")
    nested = titled.groupBy("order_id").agg(F.array_sort(F.collect_list(line)).alias("lines"))
    bought = orders.join(users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name")), "user_id", "left")
    return (bought.join(nested.withColumnRenamed("order_id", "id"), "id", "left")
            .select("id", "amount", "user_id", "user_name", "ctime", "utime",
                    F.coalesce("lines", F.array().cast(nested.schema["lines"].dataType)).alias("lines")))
