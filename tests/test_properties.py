"""Many random cases per Spark job, checked against plain Python models."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators import changelog as cl
from tidemark.operators import metrics as M
from tidemark.operators import views
from tidemark.schemas import CHANGE_ENVELOPE, TABLE_SCHEMAS

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _fold(values):
    acc, zeros = None, 0
    for i, v in enumerate(values):
        if i == 0:
            acc = v
        else:
            if v is not None and acc is not None and v == acc:
                zeros += 1
            acc = None if v is None or acc is None else v - acc
    return acc, zeros


def test_fold_on_random_windows(spark):
    rng = random.Random(7)
    rows, want = [], {}
    offset = 0
    for case in range(400):
        n = rng.randint(1, 12)
        base = T0 + dt.timedelta(minutes=5 * case)
        stamps = sorted(base + dt.timedelta(milliseconds=rng.randint(0, 299_999)) for _ in range(n))
        values = [None if rng.random() < 0.05 else rng.randint(-4, 4) for _ in range(n)]
        want[str(case)] = (*_fold(values), n)
        for ts, v in zip(stamps, values):
            offset += 1
            # made-up readings; some records are stored twice
            row = (rng.randint(0, 3), offset, ts, json.dumps({"resource_id": str(case), "metric": "m", "value": v}))
            rows.append(row)
            if rng.random() < 0.1:
                rows.append(row)
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, kafka_ts timestamp, payload string")
    got = {r["resource_id"]: (r["value"], r["zero_steps"], r["readings"])
           for r in M.window_summary(M.readings(df.repartition(7))).collect()}
    assert got == want


def _envelope(seq, table, op, image, arrived):
    before = json.dumps(image) if op == "d" else None
    after = None if op == "d" else json.dumps(image)
    return (seq, table, op, T0 + dt.timedelta(seconds=seq), arrived, before, after)


def test_mirror_on_random_change_logs(spark):
    rng = random.Random(11)
    snapshot, envelopes, model = [], [], {}
    for i in range(300):
        key = f"k{i}"
        if rng.random() < 0.7:
            row = {"id": key, "amount": rng.randint(1, 9), "user_id": f"u{rng.randint(0, 5)}"}
            snapshot.append((key, row["amount"], row["user_id"], None, None))
            model[key] = (0, "r", row)
    seq = 0
    for _ in range(1500):
        seq += 1
        key = f"k{rng.randint(0, 299)}"
        op = rng.choice("cud")
        image = {"id": key, "amount": rng.randint(1, 9), "user_id": f"u{rng.randint(0, 5)}", "extra": 1}
        arrived = T0 + dt.timedelta(seconds=seq + rng.choice([0, 0, 0, 5000]))
        bad = rng.random() < 0.03
        env = _envelope(seq, "orders", op, image, arrived)
        if bad:
            env = (seq, "orders", op, env[3], arrived, '{"id":', '{"id":') if op != "d" else \
                  (seq, "orders", op, env[3], arrived, None, None)
        envelopes.append(env)
        if rng.random() < 0.05:
            envelopes.append(env[:4] + (arrived + dt.timedelta(hours=1),) + env[5:])
        if not bad and (key not in model or model[key][0] < seq):
            model[key] = (seq, op, {k: image[k] for k in ("id", "amount", "user_id")})
    envelopes.append((seq + 1, "user1", "c", T0, T0, None, '{"id":"k1"}'))
    rng.shuffle(envelopes)
    snap = spark.createDataFrame(snapshot, "id string, amount bigint, user_id string, ctime timestamp_ntz, utime timestamp_ntz")
    changes = spark.createDataFrame(envelopes, CHANGE_ENVELOPE)
    got = {r["id"]: (r["amount"], r["user_id"])
           for r in cl.mirror(snap, changes, "orders", ["id", "amount", "user_id"]).collect()}
    want = {k: (row["amount"], row["user_id"]) for k, (_, op, row) in model.items() if op != "d"}
    assert got == want
    reasons = {r["seq"]: r["reason"] for r in cl.quarantine(changes).collect()}
    assert reasons[seq + 1] == "unknown_table"
    assert set(reasons.values()) <= {"unknown_table", "bad_image"}


def test_salt_and_partitioning_never_change_views(spark, sf_odd):
    from tidemark.plans import shop
    matched = shop.current_matched(spark, sf_odd)
    plain = sorted(views.product_sales(matched).collect())
    assert sorted(views.salted_product_sales(matched.repartition(5)).collect()) == plain
    spend = sorted(views.user_spend(matched).collect())
    by_bucket = (views.user_spend_buckets(matched.repartition(3))
                 .groupBy("id").agg(F.sum("price1").alias("price1")))
    assert sorted(by_bucket.collect()) == spend
    assert sorted(views.user_spend_published(matched).collect()) == spend


@pytest.mark.parametrize("flags,expect", [
    ({}, "error"), ({"ignore_errors": True}, 3), ({"fail_on_missing": True}, "error")])
def test_ingest_policies(spark, flags, expect):
    # made-up records: a good one, one missing a field, one with an unconvertible value, a broken one
    rows = [(0, 1, T0, "k", '{"resource":"user","resource_id":"a","metric":"m","value":"12","parent_id":null}'),
            (0, 2, T0, "k", '{"resource_id":"a","metric":"m","value":3,"parent_id":null}'),
            (0, 3, T0, "k", '{"resource":"user","resource_id":"a","metric":"m","value":"n/a","parent_id":null}'),
            (0, 4, T0, "k", '{"resource_id":')]
    df = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, kafka_ts timestamp, msg_key string, payload string")
    out = M.ingest_with_policy(df, **flags)
    if expect == "error":
        with pytest.raises(Exception):
            out.collect()
    else:
        got = {r["kafka_offset"]: r["value"] for r in out.collect()}
        assert got == {1: 12, 2: 3, 3: None}
    clean = df.where("kafka_offset = 1")
    assert M.ingest_with_policy(clean, fail_on_missing=True).count() == 1


def test_declared_layouts_cover_mirror_columns():
    from tidemark.schemas import MIRROR_COLUMNS
    for table, cols in MIRROR_COLUMNS.items():
        assert set(cols) <= {f.name for f in TABLE_SCHEMAS[table].fields}
