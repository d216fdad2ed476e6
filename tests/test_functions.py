"""Column expressions on small made-up rows, odd values included."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.functions.keys import document_id, java_double_hash_bucket, salt_bucket


def test_bigint_field_rules(spark):
    cases = {
        '{"value":12}': 12, '{"value":"12"}': 12, '{"value":12.7}': 12, '{"value":-12.7}': -12,
        '{"value":"12.7"}': None, '{"value":"n/a"}': None, '{"value":null}': None, '{}': None,
        '{"value":100000000000000000000}': None, '{"value":true}': None, '{"value":1.5e3}': 1500,
        '{"value":3000000147}': 3000000147, '{"value":{"a":1}}': None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "p string")
    got = {r["p"]: r["v"] for r in
           df.select("p", J.bigint_field(J.parse_object(F.col("p")), "value").alias("v")).collect()}
    assert got == cases


def test_object_detection(spark):
    texts = ['{"a":1}', ' \n{"a":1}', '[1]', '"x"', "", None, '{"a":', "not json", "12"]
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = [r[0] for r in df.select(J.is_object(F.col("p"))).collect()]
    assert got == [True, True, False, False, False, False, False, False, False]


def test_text_fields_exact(spark):
    df = spark.createDataFrame([('{"m":" CPU ","n":null,"i":7,"s":"日本"}',)], "p string")
    o = J.parse_object(F.col("p"))
    r = df.select(J.text_field(o, "m"), J.text_field(o, "n"), J.text_field(o, "i"),
                  J.string_field(o, "i"), J.text_field(o, "s"), J.text_field(o, "missing")).first()
    assert tuple(r) == (" CPU ", None, "7", None, "日本", None)


def test_wallclock_layouts(spark):
    rows = ["2026-03-05 11:31:04", "2026-03-07T05:35:01Z", "2026-02-30 10:00:00", "2026-03-05 11:31",
            "junk", "2026-03-05T11:31:04", " 2026-03-05 11:31:04"]
    df = spark.createDataFrame([(t,) for t in rows], "t string")
    got = [(r[0], r[1]) for r in df.select(J.wallclock(F.col("t"), "sql"), J.wallclock(F.col("t"), "iso")).collect()]
    assert got[0] == (dt.datetime(2026, 3, 5, 11, 31, 4), None)
    assert got[1] == (None, dt.datetime(2026, 3, 7, 5, 35, 1))
    assert all(g == (None, None) for g in got[2:])


def test_document_id(spark):
    df = spark.createDataFrame([("a", "cpu"), ("a", None), (None, None), ("x$y", "z")], "a string, b string")
    got = [r[0] for r in df.select(document_id("a", "b")).collect()]
    assert got == ["a$cpu", "a$n/a", "n/a$n/a", "x$y$z"]
    assert spark.createDataFrame([("a",)], "a string").select(document_id("a")).first()[0] == "a"


def test_salt_bucket_is_md5_prefix(spark):
    ids = ["1", "42", "14634", "日本", ""]
    got = [r[0] for r in spark.createDataFrame([(i,) for i in ids], "id string").select(salt_bucket("id")).collect()]
    want = [int(hashlib.md5(i.encode("utf-8")).hexdigest()[:8], 16) % 256 for i in ids]
    assert got == want


def test_whole_double_hash_bucket(spark):
    # The hash of a whole double below 1000 is a multiple of 2048, so mod 256 is 0.
    df = spark.range(0, 1000).select((F.col("id") / 1000.0).alias("r"))
    buckets = {r[0] for r in df.select(java_double_hash_bucket(F.col("r"))).collect()}
    assert buckets == {0}
