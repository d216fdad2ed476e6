"""Continuous jobs end with the same result as the batch jobs."""

from __future__ import annotations

from tidemark.plans import metrics, shop
from tidemark.streaming import backfill, jobs, views
from tests.helpers import spark_rows


def _same(a, b, cols):
    ra, rb = sorted(spark_rows(a, cols), key=repr), sorted(spark_rows(b, cols), key=repr)
    assert ra == rb


def test_users_mirror_stream(spark, sf_odd):
    cols = ["id", "name", "age", "ctime", "utime"]
    _same(backfill.users_mirror_stream(spark, sf_odd), shop.users_mirror(spark, sf_odd), cols)


def test_order_items_mirror_stream(spark, sf_small):
    cols = ["id", "product_id", "order_id", "price", "ctime", "utime"]
    _same(backfill.order_items_mirror_stream(spark, sf_small), shop.order_items_mirror(spark, sf_small), cols)


def test_user_spend_stream(spark, sf_odd):
    got = backfill.view_backfill(spark, sf_odd, views.USER_SPEND, every_seconds=2 * backfill.DAY)
    _same(got, shop.user_spend(spark, sf_odd), ["id", "price1"])


def test_product_sales_stream(spark, sf_odd):
    got = backfill.view_backfill(spark, sf_odd, views.PRODUCT_SALES, every_seconds=3 * backfill.DAY)
    _same(got, shop.product_sales(spark, sf_odd), ["id", "quantity"])


def test_stream_restart(spark, sf_small):
    got = backfill.view_backfill(spark, sf_small, views.USER_SPEND, every_seconds=2 * backfill.DAY,
                                 stop_every=2, name="restart-test")
    _same(got, shop.user_spend(spark, sf_small), ["id", "price1"])


def test_replayed_batch_changes_nothing(spark, sf_small):
    from pyspark.sql import functions as F

    from tidemark.session import run_folder
    from tidemark.sinks.index import ParquetIndex
    from tidemark.sources.shop import ParquetShop
    s = ParquetShop(spark, sf_small)
    run = run_folder(spark, "replay-test")
    index = ParquetIndex(spark, f"{run}/index")
    view = views.ViewStream(spark, views.USER_SPEND, index, jobs.JobFolders(run, "v"), merge_every=2)
    view.load(s.snapshot)
    changes = s.changes()
    cut = changes.agg(F.percentile_approx("seq", 0.5)).first()[0]
    first, second = changes.where(F.col("seq") <= cut), changes.where(F.col("seq") > cut)
    view.apply(first, 0)
    view.apply(second, 1)
    before = sorted(spark_rows(index.documents("user_prices_sink"), ["doc_id", "doc"]))
    view.apply(second, 1)
    assert sorted(spark_rows(index.documents("user_prices_sink"), ["doc_id", "doc"])) == before
    want = sorted(spark_rows(shop.user_spend(spark, sf_small), ["id", "price1"]))
    got = index.rows("user_prices_sink", _spend_schema())
    assert sorted(spark_rows(got, ["id", "price1"])) == want


def _spend_schema():
    from pyspark.sql import types as T
    return T.StructType([T.StructField("id", T.StringType()), T.StructField("price1", T.LongType())])


def test_metric_latest_stream(spark, sf_odd):
    cols = ["resource", "resource_id", "metric", "value", "parent_id"]
    _same(backfill.metric_latest_stream(spark, sf_odd), metrics.metric_latest(spark, sf_odd), cols)


def test_metric_window_fold_stream(spark, sf_odd):
    from pyspark.sql import functions as F
    got = backfill.metric_window_fold_stream(spark, sf_odd)
    topic = metrics.topic(spark, sf_odd)
    horizon = topic.agg(F.max("kafka_ts")).first()[0]
    want = metrics.metric_window_fold(spark, sf_odd).where(
        F.col("window_start") + F.expr("INTERVAL 5 MINUTES") <= F.lit(horizon) - F.expr("INTERVAL 1 HOUR"))
    cols = ["resource_id", "metric", "window_start", "resource", "parent_id", "value", "readings"]
    _same(got, want, cols)


def test_cdc_ingest_stream(spark, sf_odd):
    got = backfill.cdc_ingest_stream(spark, sf_odd)
    want = None
    for t in ("users", "orders", "order_items", "products"):
        part = shop.cdc_changelog(spark, sf_odd, t).selectExpr(f"'{t}' AS source_table", "id", "seq", "op", "ts")
        want = part if want is None else want.unionByName(part)
    _same(got, want, ["source_table", "id", "seq", "op", "ts"])
