"""State that is read in part, and the jobs that live on it, through merges and cut-short batches."""

from __future__ import annotations

from pyspark.sql.readwriter import DataFrameWriter

from tests.conftest import duck
from tests.helpers import assert_same_rows, spark_rows
from tidemark.plans import shop, shop_sql
from tidemark.schemas import ORDER_DOCUMENT
from tidemark.session import run_folder
from tidemark.sinks import index as index_sink
from tidemark.sinks.index import ParquetIndex
from tidemark.sources.shop import ParquetShop
from tidemark.streaming import backfill, state
from tidemark.streaming.jobs import JobFolders
from tidemark.streaming.order_documents import OrderDocuments
from tidemark.streaming.state import KeyedState


def test_stored_rows_stay_where_they_are_for_few_keys(spark, monkeypatch):
    table = KeyedState(spark, run_folder(spark, "test-state"), "k string, v long", ["k"], buckets=2)
    table.load(spark.range(1000).selectExpr("cast(id AS string) k", "id v"))
    keys = spark.createDataFrame([("17",), ("18",), ("18",)], "k string")

    def found(sent_keys):
        monkeypatch.setattr(state, "SENT_KEYS", sent_keys)
        rows = table.lookup(keys, 1)
        return "BroadcastHashJoin" in rows._jdf.queryExecution().sparkPlan().toString(), sorted(r.v for r in rows.collect())

    assert found(3) == (True, [17, 18])
    assert found(2) == (False, [17, 18])


def test_documents_are_put_in_order_by_as_many_tasks_as_their_size_asks_for(spark, monkeypatch):
    index = ParquetIndex(spark, run_folder(spark, "test-index"))
    actions = spark.range(5000).selectExpr("'x' index", "cast(id AS string) doc_id", "'index' action", "0L version", "'{}' doc")
    for batch in (0, 1):
        index.write(actions, "x", batch)
    monkeypatch.setattr(index_sink, "TASK_BYTES", 1000)
    found = index.documents("x")
    assert found.count() == 5000 and found.rdd.getNumPartitions() > 20


def test_lookups_see_the_batches_before_them(spark):
    state = KeyedState(spark, run_folder(spark, "test-state"), "k string, part string, v long", ["k", "part"],
                       buckets=4, merge_every=2)
    want = {(f"k{i}", p): 0 for i in range(12) for p in ("a", None)}
    rows = "k string, part string, v long"
    state.load(spark.createDataFrame([(*key, v) for key, v in want.items()], rows))
    keys = spark.createDataFrame([("k1",), ("k2",), ("new",)], "k string")
    for batch in range(1, 5):
        state.merge(batch)
        changed = {("k1", "a"): batch, (f"k{batch}", None): -batch, ("new", "a"): batch}
        state.write(spark.createDataFrame([("k1", "a", 99)], rows), batch)  # an attempt that was cut short
        before = {tuple(r[:2]): r.v for r in state.lookup(keys, batch).collect()}
        assert before == {key: v for key, v in want.items() if key[0] in ("k1", "k2", "new")}
        state.write(spark.createDataFrame([(*key, v) for key, v in changed.items()], rows), batch)
        want |= changed
    pair = spark.createDataFrame([("k4", None)], "k string, part string")
    assert [tuple(r) for r in state.lookup(pair, 4, after=True).collect()] == [("k4", None, -4)]


def test_a_lookup_reads_only_the_folders_of_its_keys(spark):
    state = KeyedState(spark, run_folder(spark, "test-state"), "k string, v long", ["k"], buckets=8)
    state.load(spark.range(1000).selectExpr("cast(id AS string) k", "id v"))
    found = state.lookup(spark.createDataFrame([("17",)], "k string"), 1)
    plan = found._jdf.queryExecution().executedPlan().toString()
    filters = [line.split("PartitionFilters: ")[1].split("PushedFilters")[0] for line in plan.splitlines()
               if "PartitionFilters: " in line]
    assert [r.v for r in found.collect()] == [17] and filters and all("bucket" in f for f in filters)


def test_order_documents(spark, sf_odd):
    assert_same_rows(shop.order_documents(spark, sf_odd), duck(sf_odd, shop_sql.ORDER_DOCUMENTS_SQL))


def test_view_starts_from_rows_read_while_they_changed(spark, sf_small):
    want = duck(sf_small, shop_sql.USER_SPEND_LIVE_START_SQL)
    assert_same_rows(backfill.user_spend_live_start(spark, sf_small, 7 * backfill.DAY, 1), want)


def test_a_batch_cut_short_after_any_write_changes_nothing(spark, tmp_path, monkeypatch):
    """A made-up shop: prices, names, titles and orders change; every write fails once."""
    tables = {
        "orders": "SELECT * FROM VALUES ('o1', 1L, 'u1'), ('o2', 2L, 'u1'), ('o3', 3L, 'none') AS t(id, amount, user_id)",
        "order_items": "SELECT * FROM VALUES ('i1', 'p1', 'o1', 5L, 1), ('i2', 'p2', 'o1', 6L, 2), ('i3', 'p1', 'late', 7L, 3)"
                       " AS t(id, product_id, order_id, price, quantity)",
        "users": "SELECT 'u1' id, 'Ann' name", "products": "SELECT 'p1' id, 'Pen' title"}
    changes = [
        (1, "products", "u", '{"id":"p1","title":"Pencil"}'), (2, "orders", "c", '{"id":"late","user_id":"u1"}'),
        (3, "order_items", "u", '{"id":"i2","product_id":"p2","order_id":"o2","price":6,"quantity":2}'),
        (4, "orders", "d", '{"id":"o3"}'), (5, "users", "u", '{"id":"u1","name":"Anne"}')]
    for table, sql in tables.items():
        times = "CAST(NULL AS timestamp_ntz) ctime, CAST(NULL AS timestamp_ntz) utime"
        spark.sql(f"SELECT *, {times} FROM ({sql})").write.parquet(f"{tmp_path}/shop_{table}.parquet")
    spark.createDataFrame(changes, "seq long, source_table string, op string, image string").selectExpr(
        "seq", "source_table", "op", "now() ts", "now() arrived_at", "if(op = 'd', image, NULL) before",
        "if(op = 'd', NULL, image) after").write.parquet(f"{tmp_path}/shop_changes.parquet")

    source = ParquetShop(spark, str(tmp_path))
    run = run_folder(spark, "test-faults")
    index = ParquetIndex(spark, f"{run}/index")
    documents = OrderDocuments(spark, index, JobFolders(run, "documents"), buckets=2)
    documents.load(source.snapshot)
    write, left = DataFrameWriter.parquet, 0

    def failing(self, *args, **kwargs):
        nonlocal left
        write(self, *args, **kwargs)
        left -= 1
        if left == 0:
            raise ConnectionError("lost after a write")

    monkeypatch.setattr(DataFrameWriter, "parquet", failing)
    for faults in range(4, 40, 11):
        left = faults
        try:
            documents.apply(source.changes(), 0)
        except ConnectionError:
            continue
        break
    left = 0
    documents.apply(source.changes(), 0)
    written = {r.doc_id for r in index.actions("order_documents_sink").where("batch = 1").collect()}
    assert written == {"o1", "o2", "late", "o3"}
    got = index.rows("order_documents_sink", ORDER_DOCUMENT)
    assert sorted(spark_rows(got), key=repr) == sorted(
        spark_rows(shop.order_documents(spark, str(tmp_path))), key=repr)
    assert {r.id: [(x.id, x.title) for x in r.lines] for r in got.collect()} == {
        "o1": [("i1", "Pencil")], "o2": [("i2", None)], "late": [("i3", "Pencil")]}


def test_a_new_title_leads_to_its_documents_in_one_step(spark, monkeypatch):
    day = "timestamp_ntz '2026-03-01 00:00:00'"
    rows = {"orders": f"'o' id, 1L amount, 'u' user_id, {day} ctime, {day} utime",
            "order_items": "'l' id, 'o' order_id, 'p' product_id, 5L price, cast(1 AS decimal(10,0)) quantity",
            "users": "'u' id, 'ann' name", "products": "'p' id, 'old' title"}
    run = run_folder(spark, "test-documents")
    index = ParquetIndex(spark, f"{run}/index")
    documents = OrderDocuments(spark, index, JobFolders(run, "documents"), buckets=2)
    documents.load(lambda table: spark.range(1).selectExpr(*rows[table].split(", ") if table in ("users", "products")
                                                           else [f"inline(array(struct({rows[table]})))"]))
    lookups = []
    lookup = KeyedState.lookup
    monkeypatch.setattr(KeyedState, "lookup", lambda table, *args, **kw: lookups.append(
        table.folder.rsplit("/", 1)[1]) or lookup(table, *args, **kw))
    documents.apply(spark.range(1).selectExpr(
        "1L seq", "'products' source_table", "'u' op", "current_timestamp() ts", "current_timestamp() arrived_at",
        "cast(null AS string) before", """'{"id":"p","title":"new"}' after"""), 0)
    assert [r.lines[0].title for r in index.rows("order_documents_sink", ORDER_DOCUMENT).collect()] == ["new"]
    assert lookups.count("order_items") == lookups.count("shown") == 1
