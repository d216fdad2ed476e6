"""Views and retractions on a tiny made-up shop, step by step, in batch and as a stream."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import types as T

from tidemark.plans import shop
from tidemark.schemas import CHANGE_ENVELOPE
from tidemark.session import run_folder
from tidemark.sinks.index import ParquetIndex
from tidemark.streaming import jobs
from tidemark.streaming.views import PRODUCT_SALES, USER_SPEND, ViewStream

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
CT = dt.datetime(2026, 1, 1)

# made-up orders (id, user_id) and lines (id, product_id, order_id, price); order o9 arrives later
ORDERS = [("o1", "u1"), ("o2", "u1"), ("o3", "u2"), ("o4", "u3")]
ITEMS = [("i1", "p1", "o1", 99), ("i2", "p2", "o1", 288), ("i3", "p1", "o2", 99),
         ("i4", "p3", "o3", 1888), ("i5", "p1", "o9", 99)]


def _order(oid, uid):
    return {"id": oid, "amount": 1, "user_id": uid, "ctime": "2026-01-01T00:00:00Z", "utime": "2026-01-01T00:00:00Z"}


def _item(iid, pid, oid, price):
    return {"id": iid, "product_id": pid, "order_id": oid, "price": price, "quantity": 1, "discount": 10,
            "ctime": "2026-01-01T00:00:00Z", "utime": "2026-01-01T00:00:00Z"}


# one step per day: (seq, table, op, before, after)
STEPS = [
    [(1, "order_items", "u", _item("i2", "p2", "o1", 288), _item("i2", "p2", "o1", 300))],
    [(2, "orders", "u", _order("o2", "u1"), _order("o2", "u2"))],
    [(3, "order_items", "d", _item("i4", "p3", "o3", 1888), None)],
    [(4, "orders", "c", None, _order("o9", "u3"))],
    [(5, "orders", "d", _order("o1", "u1"), None)],
]

SPEND = [{"u1": 486, "u2": 1888}, {"u1": 498, "u2": 1888}, {"u1": 399, "u2": 1987}, {"u1": 399, "u2": 99},
         {"u1": 399, "u2": 99, "u3": 99}, {"u2": 99, "u3": 99}]
SALES = [{"p1": 2, "p2": 1, "p3": 1}, {"p1": 2, "p2": 1, "p3": 1}, {"p1": 2, "p2": 1, "p3": 1},
         {"p1": 2, "p2": 1}, {"p1": 3, "p2": 1}, {"p1": 2}]
CROSS = [{"p1": 12, "p2": 4, "p3": 4}, {"p1": 12, "p2": 4, "p3": 4}, {"p1": 12, "p2": 4, "p3": 4},
         {"p1": 12, "p2": 4}, {"p1": 15, "p2": 5}, {"p1": 12, "p2": 4}]


def _envelopes(upto):
    rows = []
    for day, step in enumerate(STEPS[:upto], start=1):
        for seq, table, op, before, after in step:
            at = T0 + dt.timedelta(days=day, hours=1)
            rows.append((seq, table, op, at, at, json.dumps(before) if before else None,
                         json.dumps(after) if after else None))
    return rows


@pytest.fixture(scope="module")
def tiny_shop(spark):
    root = run_folder(spark, "tiny-shop")
    spark.createDataFrame([(o, 1, u, CT, CT) for o, u in ORDERS],
                          "id string, amount bigint, user_id string, ctime timestamp_ntz, utime timestamp_ntz"
                          ).write.parquet(f"{root}/shop_orders.parquet")
    spark.createDataFrame([(i, p, o, pr, 1, 10, CT, CT) for i, p, o, pr in ITEMS],
                          "id string, product_id string, order_id string, price bigint, quantity int, "
                          "discount bigint, ctime timestamp_ntz, utime timestamp_ntz"
                          ).write.parquet(f"{root}/shop_order_items.parquet")
    return root


def _with_changes(spark, root, upto):
    out = run_folder(spark, f"tiny-shop-{upto}")
    for t in ("orders", "order_items"):
        spark.read.parquet(f"{root}/shop_{t}.parquet").write.parquet(f"{out}/shop_{t}.parquet")
    spark.createDataFrame(_envelopes(upto), CHANGE_ENVELOPE).write.parquet(f"{out}/shop_changes.parquet")
    return out


@pytest.mark.parametrize("step", range(len(STEPS) + 1))
def test_batch_views_after_each_step(spark, tiny_shop, step):
    root = _with_changes(spark, tiny_shop, step)
    assert {r["id"]: r["price1"] for r in shop.user_spend(spark, root).collect()} == SPEND[step]
    assert {r["id"]: r["quantity"] for r in shop.product_sales(spark, root).collect()} == SALES[step]
    assert {r["id"]: r["quantity"] for r in shop.product_sales_cross(spark, root).collect()} == CROSS[step]
