"""Day-by-day refresh against a brute-force recompute per day."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.operators import changelog as cl
from tidemark.operators import views
from tidemark.operators.refresh import utc_day
from tidemark.plans import shop


def _view_on(spark, root, last_day, kind):
    s = shop.shop(spark, root)
    changes = s.changes()
    if last_day is not None:
        changes = changes.where(utc_day(F.col("arrived_at")) <= F.lit(last_day))
    else:
        changes = changes.where(F.lit(False))
    items = cl.mirror(s.snapshot("order_items"), changes, "order_items", ["id", "product_id", "order_id", "price"])
    orders = cl.mirror(s.snapshot("orders"), changes, "orders", ["id", "user_id"])
    m = views.items_join_orders(items, orders)
    df = views.user_spend(m) if kind == "user" else views.product_sales(m)
    return {r[0]: r[1] for r in df.collect()}


@pytest.mark.parametrize("kind", ["user", "product"])
def test_daily_refresh_equals_recompute_per_day(spark, sf_odd, kind):
    job = shop.user_spend_daily_refresh if kind == "user" else shop.product_sales_daily_refresh
    rows = job(spark, sf_odd).collect()
    amount = "price1" if kind == "user" else "quantity"
    by_day = {}
    for r in rows:
        by_day.setdefault(r["batch_day"], {})[r["id"]] = (r["action"], r[amount])
    days = sorted({r[0] for r in shop.shop(spark, sf_odd).changes()
                   .select(utc_day(F.col("arrived_at"))).distinct().collect()})
    prev = _view_on(spark, sf_odd, None, kind)
    state = dict(prev)
    for day in days:
        cur = _view_on(spark, sf_odd, day, kind)
        want = {}
        for k in set(prev) | set(cur):
            if k in cur and (k not in prev or prev[k] != cur[k]):
                want[k] = ("upsert", cur[k])
            elif k not in cur:
                want[k] = ("delete", None)
        assert by_day.get(day, {}) == want, day
        for k, (action, v) in by_day.get(day, {}).items():
            if action == "upsert":
                state[k] = v
            else:
                state.pop(k)
        prev = cur
    assert state == prev
