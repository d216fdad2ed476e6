"""Synthetic shop tables for load tests, generated in parallel with ``spark.range``.

Every random draw is a hash of (seed, column, id), so the same parameters give the same rows
on any number of partitions, on any run. Id ranges exclude ``end``; value ranges include
both bounds. Every requested row is produced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

USER_START = 1_000_000_000
USER_COUNT = 10_000
ROWS_PER_PARTITION = 1_000_000

# Name prefixes of generated users: "male user" and "female user", followed by a counter.
MALE_NAME_PREFIX = "男性用户"
FEMALE_NAME_PREFIX = "女性用户"

# The four-row product catalogue (id, title, price): test hat, socks, top and coat.
# Generated order lines sell products 1 to 3 only; product 4 never sells.
CATALOGUE = [
    ("1", "测试帽子", 99),
    ("2", "测试袜子", 288),
    ("3", "测试上衣", 1888),
    ("4", "测试外套", 599),
]
SOLD_PRODUCTS = 3


def draw(seed: int, column: str, key: Column, low: int, high: int) -> Column:
    """A uniform integer in [low, high] that depends only on (seed, column, key)."""
    h = F.xxhash64(F.lit(seed).cast("bigint"), F.lit(column), key)
    return (F.pmod(h, F.lit(high - low + 1)) + F.lit(low)).cast("bigint")


def _ids(spark: SparkSession, start: int, end: int) -> DataFrame:
    parts = max(1, -(-(end - start) // ROWS_PER_PARTITION))
    return spark.range(start, end, 1, parts)


def users(spark: SparkSession, n: int = USER_COUNT, start: int = USER_START, seed: int = 0) -> DataFrame:
    """n users from ``start``: even ids male, odd female; names number each gender from 1."""
    ids = _ids(spark, start, start + n)
    male = F.col("id") % 2 == 0
    first_male = start + (start % 2)
    first_female = start + 1 - (start % 2)
    k = F.when(male, (F.col("id") - first_male) / 2 + 1).otherwise((F.col("id") - first_female) / 2 + 1)
    name = F.concat(F.when(male, F.lit(MALE_NAME_PREFIX)).otherwise(F.lit(FEMALE_NAME_PREFIX)),
                    k.cast("bigint").cast("string"))
    return ids.select(F.col("id").cast("string").alias("id"), name.alias("name"),
                      draw(seed, "age", F.col("id"), 15, 45).cast("int").alias("age"),
                      F.when(male, "male").otherwise("female").alias("gender"))


def products(spark: SparkSession) -> DataFrame:
    """The four-row catalogue."""
    return spark.createDataFrame(CATALOGUE, "id string, title string, price bigint")


def orders(spark: SparkSession, start: int, end: int, seed: int = 0,
           user_count: int = USER_COUNT, user_start: int = USER_START) -> DataFrame:
    """Orders start..end-1: amount 1..50, buyer drawn from the generated users."""
    ids = _ids(spark, start, end)
    buyer = draw(seed, "user_id", F.col("id"), 0, user_count - 1) + F.lit(user_start)
    return ids.select(F.col("id").cast("string").alias("id"),
                      draw(seed, "amount", F.col("id"), 1, 50).alias("amount"),
                      buyer.cast("string").alias("user_id"))


def order_items(spark: SparkSession, start: int, end: int, seed: int = 0) -> DataFrame:
    """One line per order id start..end-1, selling product 1..3 at its catalogue price."""
    ids = _ids(spark, start, end)
    price_of = F.create_map(*[x for pid, _, price in CATALOGUE for x in (F.lit(pid), F.lit(price))])
    product = draw(seed, "product_id", F.col("id"), 1, SOLD_PRODUCTS).cast("string")
    return (ids.select(F.col("id"), product.alias("product_id"))
            .select(F.col("id").cast("string").alias("id"), "product_id",
                    F.col("id").cast("string").alias("order_id"),
                    price_of[F.col("product_id")].cast("bigint").alias("price"),
                    draw(seed, "quantity", F.col("id"), 1, 30).cast("int").alias("quantity"),
                    draw(seed, "discount", F.col("id"), 10, 100).alias("discount")))
