"""Physical plans: no Python in batch jobs, no pairing of whole tables, pruned scans."""

from __future__ import annotations

import re

import pytest

from tidemark.plans import documents, metrics, shop

BATCH_JOBS = [
    shop.users_mirror, shop.orders_mirror, shop.order_items_mirror, shop.products_mirror,
    shop.current_matched, shop.user_spend, shop.product_sales, shop.product_sales_cross,
    shop.user_spend_buckets, shop.salted_product_sales, shop.user_spend_published,
    shop.cdc_quarantine, shop.users_changelog, shop.changelog_compaction,
    shop.user_spend_daily_refresh, shop.product_sales_daily_refresh, shop.change_lag_report,
    documents.users_upsert_documents, documents.order_item_documents,
    metrics.json_ingest_lenient, metrics.json_ingest_policy_report, metrics.json_dynamic_fields,
    metrics.metric_latest, metrics.metric_window_fold, metrics.metric_zero_steps,
    metrics.metric_tumbling_window, metrics.metric_window_documents, metrics.document_ids,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_and_no_pairing(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(shop.user_spend(spark, sf_small))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    items = [s for s in schemas if "order_id" in s and "price" in s]
    assert items and all("quantity" not in s and "discount" not in s for s in items)
    assert all("arrived_at" not in s for s in schemas)


def test_change_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(shop.orders_mirror(spark, sf_small))
    assert "EqualTo(source_table,orders)" in plan


def test_window_fold_shuffles_once(spark, sf_small):
    plan = _plan(metrics.metric_window_fold(spark, sf_small))
    assert plan.count("Exchange hashpartitioning") == 1
