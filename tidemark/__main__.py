"""Command line: run one job over landed tables and write its result as Parquet.

    python -m tidemark list
    python -m tidemark run user_spend --tables /data/shop --out /data/out/user_spend
"""

from __future__ import annotations

import argparse

from tidemark.plans import documents, generate, metrics, shop
from tidemark.session import build_session
from tidemark.streaming import backfill

JOBS = {
    "users_mirror": shop.users_mirror,
    "orders_mirror": shop.orders_mirror,
    "order_items_mirror": shop.order_items_mirror,
    "products_mirror": shop.products_mirror,
    "items_join_orders": shop.current_matched,
    "user_spend": shop.user_spend,
    "product_sales": shop.product_sales,
    "user_spend_buckets": shop.user_spend_buckets,
    "user_spend_daily_refresh": shop.user_spend_daily_refresh,
    "product_sales_daily_refresh": shop.product_sales_daily_refresh,
    "change_quarantine": shop.cdc_quarantine,
    "orders_history": shop.orders_history,
    "broken_references": shop.broken_references,
    "change_lag_report": shop.change_lag_report,
    "compacted_log": shop.write_compacted_log,
    "users_documents": documents.users_upsert_documents,
    "metric_latest": metrics.metric_latest,
    "metric_window_fold": metrics.metric_window_fold,
    "metric_window_documents": metrics.metric_window_documents,
    "metric_records_once": metrics.land_topic_once,
    "json_ingest_lenient": metrics.json_ingest_lenient,
    "bulk_load": generate.bulk_load_shop_tables,
    "user_spend_stream": backfill.user_spend_stream,
    "product_sales_stream": backfill.product_sales_stream,
    "users_mirror_stream": backfill.users_mirror_stream,
    "metric_window_fold_stream": backfill.metric_window_fold_stream,
}


def main() -> None:
    parser = argparse.ArgumentParser(prog="tidemark")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding the landed tables")
    run.add_argument("--out", required=True, help="new folder to write the result to, as Parquet")
    run.add_argument("--master", default=None)
    args = parser.parse_args()
    if args.cmd == "list":
        print("\n".join(sorted(JOBS)))
        return
    spark = build_session(args.master)
    JOBS[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
