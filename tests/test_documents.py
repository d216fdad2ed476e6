"""Index documents and actions."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tidemark.plans import documents, shop
from tidemark.sinks.documents import keyed_actions, latest_documents
from tidemark.sinks.index import ParquetIndex
from tidemark.session import run_folder


def _iso(v):
    return None if v is None else v.isoformat()


def test_upsert_documents_parse_to_mirror(spark, sf_odd):
    acts = documents.users_upsert_documents(spark, sf_odd).collect()
    mirror = {r["id"]: r for r in shop.users_mirror(spark, sf_odd).collect()}
    assert len({a["doc_id"] for a in acts}) == len(acts)
    indexed = [a for a in acts if a["action"] == "index"]
    assert len(indexed) == len(mirror)
    for a in indexed:
        doc = json.loads(a["doc"])
        m = mirror[a["doc_id"]]
        assert set(doc) == {"id", "name", "age", "ctime", "utime"}
        assert (doc["id"], doc["name"], doc["age"]) == (m["id"], m["name"], m["age"])
        assert doc["ctime"].startswith(_iso(m["ctime"]))
    deletes = [a for a in acts if a["action"] == "delete"]
    assert deletes and all(a["doc"] is None and a["doc_id"] not in mirror for a in deletes)
    assert {a["index"] for a in acts} == {"users_sink"}


def test_row_documents_keep_nulls(spark, sf_odd):
    docs = documents.order_item_documents(spark, sf_odd)
    rows = docs.collect()
    assert len(rows) == shop.order_items_mirror(spark, sf_odd).count()
    for r in rows[:500]:
        d = json.loads(r["doc"])
        assert set(d) == {"id", "product_id", "order_id", "price", "ctime", "utime"}
        assert d["id"] == r["doc_id"]


def test_external_versions_ignore_stale_and_replayed_writes(spark):
    rows = spark.createDataFrame(
        [("a", "x", 3, "u"), ("a", "y", 2, "u"), ("b", None, 5, "d"), ("b", "z", 4, "c"), ("c", None, 1, "u")],
        "id string, v string, seq long, op string")
    acts = keyed_actions(rows, "t", ["id"], ["id", "v"], version=F.col("seq"), op=F.col("op"))
    docs = {r["doc_id"]: json.loads(r["doc"]) for r in latest_documents(acts).collect()}
    assert docs == {"a": {"id": "a", "v": "x"}, "c": {"id": "c", "v": None}}

    index = ParquetIndex(spark, run_folder(spark, "index-test"))
    index.write(acts, "t", 0)
    index.write(acts, "t", 0)
    assert index.documents("t").count() == 2
    assert index.documents("never_written").count() == 0
