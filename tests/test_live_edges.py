"""Writes that fail, values at the edge of 64 bits, odd JSON and views that start from a live table."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.operators import metrics
from tidemark.plans import live, shop
from tidemark.session import run_folder
from tidemark.sinks import index
from tidemark.sources import ranges
from tidemark.sources.shop import range_predicates
from tidemark.streaming import jobs
from tidemark.streaming.jobs import JobFolders, _fold_sorted, load_mirror_snapshot


def sent(rows, answer, **policy):
    """Ids of each request; ``answer`` gives the status of an action, or of the request if it is None."""
    requests = []

    def target(body):
        actions = [json.loads(line) for line in body.decode().splitlines() if '"_id"' in line]
        requests.append([next(iter(a.values()))["_id"] for a in actions])
        status = answer(len(requests), None)
        return status or 200, {"items": [{k: {"status": answer(len(requests), v["_id"])}}
                                         for a in actions for k, v in a.items()]}

    for _ in index.BulkSession(target, None, index.FlushPolicy(backoff_s=0, **policy)).requests(rows):
        pass
    return requests


def row(i, action="index"):
    return {"index": "x", "doc_id": str(i), "action": action, "version": 1, "doc": "{}"}


def test_only_rejected_actions_are_sent_again():
    requests = sent(map(row, range(43)), lambda n, i: 429 if n == 1 and i in ("3", "41") else i and 200)
    assert requests == [[str(i) for i in range(42)], ["3", "41", "42"]]
    requests = sent(map(row, range(2)), lambda n, i: 429 if n == 1 and i is None else i and 200)
    assert requests == [["0", "1"]] * 2


def test_actions_rejected_for_good_raise():
    with pytest.raises(RuntimeError):
        sent([row(1)], lambda n, i: i and 429, max_retries=2)


@pytest.mark.parametrize("action, status, lost", [
    ("index", 404, True), ("delete", 404, False), ("index", 409, False), ("index", 400, True)])
def test_lost_writes_raise(action, status, lost):
    if lost:
        with pytest.raises(RuntimeError):
            sent([row(1, action)], lambda n, i: i and status)
    else:
        assert sent([row(1, action)], lambda n, i: i and status) == [["1"]]


@pytest.mark.parametrize("text, value", [
    ('{"value":1} trailing', None), ('{"value":1}}', None), ('{"value":1},{"value":2}', None),
    ('{"value":1}],["x"', None), ('{"value":1,"value":2}', 2), (' {"value":3}\n', 3),
    ('{"value":"12\\n"}', None), ('{"value":"12"}', 12)])
def test_only_whole_objects_parse(spark, text, value):
    rows = J.with_parsed_object(spark.createDataFrame([(text,)], "t string"), F.col("t"))
    assert rows.select(J.bigint_field(F.col("_obj"), "value")).first()[0] == value


def test_clock_text_must_match_exactly(spark):
    texts = ["2026-03-01 11:31:59", "2026-03-01 11:31:60", "2026-03-01 11:31:59\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] is not None for r in rows.select(J.wallclock(F.col("t"), "sql")).collect()] == [
        True, False, False]


@pytest.mark.parametrize("values, want", [
    ([-2**63], -2**63), ([2**63 - 1, -5], None), ([-2**63, None], None), ([10, 15, 27], 22),
    ([2**63 - 1, 2**63 - 1, 1], 1)])
def test_fold_of_extreme_values(spark, values, want):
    rows = spark.createDataFrame(
        [("r", "m", v, 0, i) for i, v in enumerate(values)],
        "resource_id string, metric string, value long, kafka_partition int, kafka_offset long")
    rows = rows.selectExpr("*", "'a' resource", "'b' parent_id", "'{}' payload",
                           "timestamp_seconds(1000000 + kafka_offset) kafka_ts")
    assert [r.value for r in metrics.window_fold(rows).collect()] == [want]
    readings = F.array_sort(F.collect_list(F.struct("kafka_offset", "value")))
    part = rows.agg(readings.alias("r")).selectExpr("r", "'1' resource_id", "'m' metric", "now() window_start", "0 part",
                                                    "1L readings", "struct('user' resource) first")
    merged = metrics.merge_folds(part.withColumn("value", _fold_sorted(F.col("r"))), ["part"])
    assert merged.first()["value"] == want


class LiveTable:
    """A table that changes while jobs read it; made up for the test."""

    def __init__(self, spark):
        self.spark, self.price, self.reads = spark, 288, 0

    def snapshot(self, table):
        self.reads += 1
        return self.spark.sql(f"SELECT '{table}' id, 'x' title, {self.price} price, NULL ctime, NULL utime")


def test_mirrors_load_their_table_once(spark):
    run = run_folder(spark, "test-live")
    folders, table, found = JobFolders(run, "mirror"), LiveTable(spark), index.ParquetIndex(spark, f"{run}/index")
    for price in (288, 300):
        table.price = price
        load_mirror_snapshot(spark, table.snapshot, "products", found, "products_sink", folders)
    assert table.reads == 1 and '"price":288' in found.documents("products_sink").first().doc


def test_ranges_hold_every_key_once(spark, sf_small):
    rows = shop.parallel_read_ranges(spark, sf_small).collect()
    for table in ("products", "users", "orders", "order_items"):
        ranges = sorted((r for r in rows if r.table_name == table), key=lambda r: r.range_no)
        ids = sorted(r.id for r in spark.read.parquet(f"{sf_small}/shop_{table}.parquet").select("id").collect())
        assert [r.to_id for r in ranges[:-1]] == [r.from_id for r in ranges[1:]]
        assert ranges[0].from_id is None and ranges[-1].to_id is None and len(ranges) == 5
        for r in ranges:
            assert r.rows == sum((r.from_id or "") <= i and (r.to_id is None or i < r.to_id) for i in ids)
            assert abs(r.rows - len(ids) / 5) <= len(ids) / 50 + 1


def test_ranges_of_a_sample_are_even(spark):
    keys = spark.range(40_000).selectExpr("cast(id * 7 AS string) id")
    found = ranges.table_ranges(keys, "id", 4, sample_keys=8_000)
    sizes = [keys.where(ranges.in_range("id", r)).count() for r in found]
    assert sum(sizes) == 40_000 and all(abs(size - 10_000) < 1_000 for size in sizes)
    assert ranges.even_ranges([], 3) == [(None, None)] and ranges.even_ranges(["a", "a", "b"], 3) == [(None, "b"), ("b", None)]
    assert range_predicates([(None, "o'b"), ("o'b", None)]) == ["(id < 'o''b') OR id IS NULL", "id >= 'o''b'"]


@pytest.mark.parametrize("run, job", [(live.run_metric_latest, "metric_latest_stream"),
                                      (live.run_metric_window_fold, "window_fold_stream")])
def test_metric_jobs_start_where_their_group_committed(spark, monkeypatch, run, job):
    """Commits made up for the test; the Kafka reader and the job only record what they are given."""
    def commits(*rows):
        return spark.createDataFrame(rows, "group_id string, kafka_partition int, at int, committed_offset long").selectExpr(
            "group_id", "kafka_partition", "timestamp_seconds(at) committed_at", "committed_offset")

    given = []
    monkeypatch.setattr(live, "topic_from_kafka", lambda spark, servers, topic, offsets, group: given.append(
        (json.loads(offsets), group)))
    monkeypatch.setattr(live.jobs, job, lambda records, index, folders: None)
    root = run_folder(spark, "test-offsets")
    for table in (commits(("g", 0, 1, 50), ("g", 0, 2, 40), ("g", 2, 1, 7), ("other", 1, 1, 9)), commits(("g", 0, 3, 99))):
        run(spark, "nowhere", "metrics", 3, "g", table, "http://nowhere", root)
    assert given == [({"metrics": {"0": 40, "1": -2, "2": 7}}, "g")] * 2


def test_seen_changes_are_kept_as_ranges(spark, monkeypatch):
    monkeypatch.setattr(jobs, "SEQ_BLOCK", 50)
    draw = random.Random(4)
    seen, known = spark.createDataFrame([], jobs.SEEN_SCHEMA), set()
    arrivals = [*range(1, 121), *draw.sample(range(1, 121), 20)]  # some come twice, out of order
    arrivals.sort(key=lambda seq: seq + draw.randrange(40))
    for first in range(0, len(arrivals), 35):
        batch = arrivals[first:first + 35]
        changes = spark.createDataFrame([(seq, f"row {seq}") for seq in [*batch, None]], "seq long, after string")
        fresh = jobs.unseen(changes, seen).collect()
        assert sorted(r.seq for r in fresh if r.seq) == sorted({*batch} - known)
        assert [r.after for r in fresh if r.seq is None] == ["row None"]
        known |= {*batch}
        kept = jobs.with_seen(changes, seen).collect()
        assert sorted(x for r in kept for x in range(r.low, r.high + 1)) == sorted(known)
        seen = spark.createDataFrame(kept, jobs.SEEN_SCHEMA)
    assert sorted((r.low, r.high) for r in kept) == [(1, 49), (50, 99), (100, 120)]
