"""Declared layouts of the shop tables, the change envelope and the metric topic.

Jobs read tables through these declarations, not through whatever the storage holds, so a
column added upstream never changes a result. Ids are strings even when numeric.
"""

from __future__ import annotations

from pyspark.sql import types as T

NTZ = T.TimestampNTZType()

# Full row layout of each shop table, as the change images carry it.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "products": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("price", T.LongType()),
        T.StructField("ctime", NTZ),
        T.StructField("utime", NTZ),
    ]),
    "users": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("ctime", NTZ),
        T.StructField("utime", NTZ),
    ]),
    "orders": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("amount", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("ctime", NTZ),
        T.StructField("utime", NTZ),
    ]),
    "order_items": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("price", T.LongType()),
        T.StructField("quantity", T.DecimalType(10, 0)),
        T.StructField("discount", T.LongType()),
        T.StructField("ctime", NTZ),
        T.StructField("utime", NTZ),
    ]),
}

SHOP_TABLES = ("products", "users", "orders", "order_items")

# Columns each mirror index keeps (users drops gender; order lines drop quantity and discount).
MIRROR_COLUMNS: dict[str, list[str]] = {
    "products": ["id", "title", "price", "ctime", "utime"],
    "users": ["id", "name", "age", "ctime", "utime"],
    "orders": ["id", "amount", "user_id", "ctime", "utime"],
    "order_items": ["id", "product_id", "order_id", "price", "ctime", "utime"],
}

# Order-line layout the view jobs declare, in their column order.
VIEW_ORDER_ITEMS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("price", T.LongType()),
    T.StructField("discount", T.LongType()),
    T.StructField("quantity", T.DecimalType(10, 0)),
    T.StructField("ctime", NTZ),
    T.StructField("utime", NTZ),
])

# One search document per order, with its lines nested inside.
ORDER_DOCUMENT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("amount", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("ctime", NTZ),
    T.StructField("utime", NTZ),
    T.StructField("lines", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("price", T.LongType()),
        T.StructField("quantity", T.DecimalType(10, 0)),
    ]))),
])

# Change envelope: one committed change of one row.
CHANGE_ENVELOPE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("source_table", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("before", T.StringType()),
    T.StructField("after", T.StringType()),
])

# Raw topic record in the layout a Kafka reader delivers (key and value as text).
TOPIC_RECORD = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
])

# The five declared fields of a metric message.
METRIC_FIELDS: list[tuple[str, T.DataType]] = [
    ("resource", T.StringType()),
    ("resource_id", T.StringType()),
    ("metric", T.StringType()),
    ("value", T.LongType()),
    ("parent_id", T.StringType()),
]
