"""A run started from the compacted log equals one started from the snapshot."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.operators import changelog as cl
from tidemark.plans import shop
from tidemark.session import run_folder
from tests.helpers import spark_rows


def test_resume_from_compacted_log(spark, sf_odd):
    s = shop.shop(spark, sf_odd)
    changes = s.changes()
    cut = changes.agg(F.percentile_approx("seq", 0.5)).first()[0]
    early, late = changes.where(F.col("seq") <= cut), changes.where(F.col("seq") > cut)
    out = run_folder(spark, "compaction-test")
    cl.compacted_with_images(s.snapshot("orders"), early, "orders").write.parquet(out)
    resumed = cl.resume_state(spark.read.parquet(out), cl.decode_changes(late, "orders"), "orders")
    cols = ["id", "amount", "user_id", "ctime", "utime"]
    assert sorted(spark_rows(resumed, cols)) == sorted(spark_rows(shop.orders_mirror(spark, sf_odd), cols))


def test_written_compaction_matches_mirrors(spark, sf_small):
    log = shop.write_compacted_log(spark, sf_small)
    live = {(r["source_table"], r["id"]) for r in log.where("op != 'd'").collect()}
    want = set()
    for t, job in [("users", shop.users_mirror), ("orders", shop.orders_mirror),
                   ("order_items", shop.order_items_mirror), ("products", shop.products_mirror)]:
        want |= {(t, r["id"]) for r in job(spark, sf_small).select("id").collect()}
    assert live == want
