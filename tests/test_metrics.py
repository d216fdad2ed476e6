"""Metric topic jobs against DuckDB statements and a brute-force fold."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators import metrics as M
from tidemark.plans import metrics, metrics_sql
from tests.conftest import duck
from tests.helpers import assert_same_rows

CASES = [
    ("json_ingest_lenient", metrics.json_ingest_lenient, metrics_sql.JSON_INGEST_LENIENT_SQL),
    ("metric_latest", metrics.metric_latest, metrics_sql.METRIC_LATEST_SQL),
    ("metric_latest_group_start", metrics.metric_latest_group_start, metrics_sql.METRIC_LATEST_GROUP_START_SQL),
    ("metric_latest_per_metric", metrics.metric_latest_per_metric, metrics_sql.METRIC_LATEST_PER_METRIC_SQL),
    ("document_ids", metrics.document_ids, metrics_sql.DOCUMENT_IDS_SQL),
    ("metric_tumbling_window", metrics.metric_tumbling_window, metrics_sql.METRIC_TUMBLING_WINDOW_SQL),
    ("metric_window_fold", metrics.metric_window_fold, metrics_sql.METRIC_WINDOW_FOLD_SQL),
    ("metric_zero_steps", metrics.metric_zero_steps, metrics_sql.METRIC_ZERO_STEPS_SQL),
    ("json_ingest_timestamp_format", metrics.json_ingest_timestamp_format,
     metrics_sql.JSON_INGEST_TIMESTAMP_FORMAT_SQL),
    ("json_dynamic_fields", metrics.json_dynamic_fields, metrics_sql.JSON_DYNAMIC_FIELDS_SQL),
    ("json_ingest_policy_report", metrics.json_ingest_policy_report,
     metrics_sql.JSON_INGEST_POLICY_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), duck(root, sql))


def _fold(values):
    acc, zeros = None, 0
    for i, v in enumerate(values):
        if i == 0:
            acc = v
            continue
        if v is not None and acc is not None and v == acc:
            zeros += 1
        acc = None if (v is None or acc is None) else v - acc
    return acc, zeros


FOLD_CASES = [
    ([10], 10, 0), ([0], 0, 0), ([10, 15], 5, 0), ([15, 10], -5, 0), ([10, 15, 27], 22, 0),
    ([10, 15, 27, 30], 8, 0), ([7, 7], 0, 1), ([10, 15, 5], 0, 1),
    ([-1, 2147483647], 2147483648, 0), ([10, None], None, 0), ([None, 3, 3], None, 0),
    ([5, 5, 0, 0], 0, 3),
]


def test_fold_hand_cases(spark):
    rows = []
    for case, (values, _, _) in enumerate(FOLD_CASES):
        for i, v in enumerate(values):
            # made-up readings, 10 seconds apart inside one window per case
            rows.append((0, case * 100 + i, f"2026-03-01 00:00:{i * 10:02d}",
                         json.dumps({"resource_id": str(case), "metric": "m", "value": v})))
    rows.append(rows[0])  # a record stored twice counts once
    rows.append(rows[-2])
    df = (spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, ts string, payload string")
          .withColumn("kafka_ts", F.to_timestamp("ts")).drop("ts"))
    got = {r["resource_id"]: (r["value"], r["zero_steps"], r["readings"])
           for r in M.window_summary(M.readings(df)).collect()}
    for case, (values, want_value, want_zero) in enumerate(FOLD_CASES):
        assert got[str(case)] == (want_value, want_zero, len(values)), (values, got[str(case)])
    assert _fold([10, 15, 27]) == (22, 0)


def test_half_open_windows(spark):
    rows = [(0, 1, "2026-03-01 00:04:59.999", '{"resource_id":"a","metric":"m","value":1}'),
            (0, 2, "2026-03-01 00:05:00", '{"resource_id":"a","metric":"m","value":2}')]
    df = (spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, ts string, payload string")
          .withColumn("kafka_ts", F.to_timestamp("ts")).drop("ts"))
    starts = sorted(str(r["window_start"]) for r in M.tumbling_windows(M.readings(df)).collect())
    assert starts == ["2026-03-01 00:00:00", "2026-03-01 00:05:00"]


@pytest.mark.parametrize("part_offsets", [1, 3, 7, 1000])
def test_arrival_fold_is_the_same_however_it_is_split(spark, part_offsets):
    draw = random.Random(part_offsets)
    rows, want = [], {}
    for key in range(30):
        places = sorted({(draw.randrange(3), draw.randrange(25)) for _ in range(draw.randint(1, 30))})
        values = [None if key % 10 == 0 and draw.random() < 0.1 else draw.randint(-9, 9) for _ in places]
        rows += [(f"r{key}", "m", f"first {place}", None, place[0], place[1], v) for place, v in zip(places, values)]
        rows.append(rows[-1])  # stored twice
        want[f"r{key}"] = (_fold(values)[0], len(values), f"first {places[0]}")
    draw.shuffle(rows)
    read = spark.createDataFrame(rows, "resource_id string, metric string, resource string, parent_id string, "
                                       "kafka_partition int, kafka_offset long, value long")
    got = M.window_fold_on_arrival(read, part_offsets).collect()
    assert {r.resource_id: (r.value, r.readings, r.resource) for r in got} == want and len(got) == len(want)


def test_fold_matches_brute_force_on_odd_rows(spark, sf_odd):
    read = M.readings(metrics.topic(spark, sf_odd))
    pdf = M.records_once(read).toPandas()
    pdf["window_start"] = pdf["kafka_ts"].dt.floor("5min")
    pdf = pdf.sort_values(["kafka_ts", "kafka_partition", "kafka_offset"])
    want = {}
    for key, g in pdf.groupby(["resource_id", "metric", "window_start"], dropna=False, sort=False):
        vals = [None if v != v else int(v) for v in g["value"].tolist()]
        want[(key[0] if key[0] == key[0] else None, key[1] if key[1] == key[1] else None,
              key[2].to_pydatetime().replace(tzinfo=None))] = _fold(vals)
    got = {(r["resource_id"], r["metric"], r["window_start"]): (r["value"], r["zero_steps"])
           for r in M.window_summary(read).collect()}
    assert len(got) == len(want)
    for k, v in want.items():
        assert got[k] == v, k


def test_window_documents_replace_value_and_keep_fields(spark, sf_small):
    docs = metrics.metric_window_documents(spark, sf_small, write_time=F.lit(1700000000))
    folded = {(r["resource_id"], r["metric"], r["window_start"]): r
              for r in metrics.metric_window_fold(spark, sf_small).collect()}
    rows = docs.collect()
    assert len(rows) == len(folded)
    payloads = {(r["resource_id"], r["metric"], r["window_start"]): json.loads(r["first_payload"])
                for r in M.window_summary(M.readings(metrics.topic(spark, sf_small))).collect()}
    for r in rows[:200]:
        doc = json.loads(r["doc"])
        assert doc["time"] == 1700000000
        assert doc["window_start"] == r["doc_id"].rsplit("$", 1)[1]
        payload = next(v for (rid, m, ws), v in payloads.items() if ws == r["window_start"]
                       and f"{rid or 'n/a'}${m or 'n/a'}${doc['window_start']}" == r["doc_id"])
        changed = {"value", "window_start", "time"}
        assert {k: v for k, v in doc.items() if k not in changed} == {
            k: v for k, v in payload.items() if k not in changed}
        match = [v for (rid, m, ws), v in folded.items()
                 if ws == r["window_start"] and (rid or "n/a") + "$" + (m or "n/a") + "$" + doc["window_start"] == r["doc_id"]]
        assert len(match) == 1
        assert doc["value"] == match[0]["value"]


def test_policy_flags_are_exclusive(spark, sf_small):
    with pytest.raises(ValueError):
        M.ingest_with_policy(metrics.topic(spark, sf_small), fail_on_missing=True, ignore_errors=True)
