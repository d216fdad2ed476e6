"""Mirrors, change logs and views against independent DuckDB statements."""

from __future__ import annotations

import pytest

from tidemark.plans import shop, shop_sql
from tests.conftest import duck
from tests.helpers import assert_same_rows

CASES = [
    ("users_mirror", shop.users_mirror, shop_sql.USERS_MIRROR_SQL),
    ("orders_mirror", shop.orders_mirror, shop_sql.ORDERS_MIRROR_SQL),
    ("order_items_mirror", shop.order_items_mirror, shop_sql.ORDER_ITEMS_MIRROR_SQL),
    ("products_mirror", shop.products_mirror, shop_sql.PRODUCTS_MIRROR_SQL),
    ("items_join_orders", shop.current_matched, shop_sql.ITEMS_JOIN_ORDERS_SQL),
    ("user_spend", shop.user_spend, shop_sql.USER_SPEND_SQL),
    ("product_sales", shop.product_sales, shop_sql.PRODUCT_SALES_SQL),
    ("user_spend_buckets", shop.user_spend_buckets, shop_sql.USER_SPEND_BUCKETS_SQL),
    ("salted_product_sales", shop.salted_product_sales, shop_sql.SALTED_PRODUCT_SALES_SQL),
    ("product_sales_cross", shop.product_sales_cross, shop_sql.PRODUCT_SALES_CROSS_SQL),
    ("user_spend_snapshot", shop.user_spend_snapshot, shop_sql.USER_SPEND_SNAPSHOT_SQL),
    ("product_sales_snapshot", shop.product_sales_snapshot, shop_sql.PRODUCT_SALES_SNAPSHOT_SQL),
    ("order_line_buckets", shop.order_line_buckets, shop_sql.ORDER_LINE_BUCKETS_SQL),
    ("conform_order_items", shop.conform_order_items, shop_sql.CONFORM_ORDER_ITEMS_SQL),
    ("quarantine", shop.cdc_quarantine, shop_sql.QUARANTINE_SQL),
    ("changelog_compaction", shop.changelog_compaction, shop_sql.CHANGELOG_COMPACTION_SQL),
    ("changelog_users", lambda s, r: shop.cdc_changelog(s, r, "users"), shop_sql.CDC_CHANGELOG_USERS_SQL),
    ("changelog_orders", lambda s, r: shop.cdc_changelog(s, r, "orders"), shop_sql.CDC_CHANGELOG_ORDERS_SQL),
    ("changelog_order_items", lambda s, r: shop.cdc_changelog(s, r, "order_items"),
     shop_sql.CDC_CHANGELOG_ORDER_ITEMS_SQL),
    ("changelog_products", lambda s, r: shop.cdc_changelog(s, r, "products"),
     shop_sql.CDC_CHANGELOG_PRODUCTS_SQL),
    ("change_lag_report", shop.change_lag_report, shop_sql.CHANGE_LAG_REPORT_SQL),
    ("user_spend_resumed", shop.user_spend_resumed, shop_sql.USER_SPEND_SQL),
    ("user_spend_resumed_late", lambda s, r: shop.user_spend_resumed(s, r, "2027-01-01 00:00:00 UTC"),
     shop_sql.USER_SPEND_SQL),
    ("orders_history", shop.orders_history, shop_sql.ORDERS_HISTORY_SQL),
    ("broken_references", shop.broken_references, shop_sql.BROKEN_REFERENCES_SQL),
    ("product_sales_buckets", shop.product_sales_buckets, shop_sql.PRODUCT_SALES_BUCKETS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), duck(root, sql))
