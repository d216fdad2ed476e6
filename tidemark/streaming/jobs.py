"""Continuous jobs: mirrors, latest metrics, windowed folds, change-log ingest.

Every job is a Structured Streaming query whose micro-batches write *batch-scoped* output:
a batch's index actions and stored changes land in folders named for the batch id, written
with overwrite, so a batch that is redone after a failure or restart replaces its own output
and changes nothing else. Index writes carry versions (the change seq for mirrors, the
batch number for views), so a late or repeated write never replaces a newer document. Each
job keeps its checkpoint in its own folder under a caller-given root; checkpoints are kept
when a job stops, and a restart resumes after the last committed batch. The only folders a
job ever replaces are these batch folders inside its own state and index folders.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import changelog as cl
from tidemark.operators import metrics as M
from tidemark.schemas import MIRROR_COLUMNS, SHOP_TABLES, TABLE_SCHEMAS
from tidemark.sinks.documents import keyed_actions
from tidemark.sinks.fs import path_exists, read_text, write_text
from tidemark.sinks.index import ParquetIndex


@dataclass
class JobFolders:
    """Where one job keeps its checkpoint and stored state: ``<root>/<name>/...``."""
    root: str
    name: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root.rstrip('/')}/{self.name}/checkpoint"

    @property
    def state(self) -> str:
        return f"{self.root.rstrip('/')}/{self.name}/state"


SNAPSHOT_BATCH = 0  # index batch holding the snapshot load; stream batch b writes b + 1


# ---- mirrors -----------------------------------------------------------------------------------

def load_mirror_snapshot(spark: SparkSession, read: Callable[[str], DataFrame], table: str, index: ParquetIndex,
                         index_name: str, folders: JobFolders) -> None:
    """Index every row that ``read`` gives at version 0, before the change stream is followed.

    A restarted job that had loaded them does not read the table again.
    """
    loaded = f"{folders.state}/snapshot-loaded"
    if path_exists(spark, loaded):
        return
    cols = MIRROR_COLUMNS[table]
    index.write(keyed_actions(read(table).select(*cols), index_name, ["id"], cols), index_name, SNAPSHOT_BATCH)
    write_text(spark, loaded, "")


def mirror_stream(changes: DataFrame, table: str, index: ParquetIndex, index_name: str,
                  folders: JobFolders) -> StreamingQuery:
    """Follow the change stream of ``table``: per batch, the highest-seq change of each id
    becomes an upsert or a delete versioned by its seq."""
    cols = MIRROR_COLUMNS[table]

    def apply(batch: DataFrame, batch_id: int) -> None:
        decoded = cl.decode_changes(batch, table).select("id", "op", "seq", *cols[1:])
        latest = cl.latest_changes(decoded)
        actions = keyed_actions(latest, index_name, ["id"], cols, version=F.col("seq"), op=F.col("op"))
        index.write(actions, index_name, batch_id + 1)

    return (changes.writeStream.foreachBatch(apply)
            .option("checkpointLocation", folders.checkpoint).start())


# ---- topics read from where a consumer group stopped ---------------------------------------------

EARLIEST = -2  # what the Kafka source calls the first record of a partition


def committed_offsets(spark: SparkSession, commits: DataFrame, group_id: str, topic: str, partitions: int,
                      folders: JobFolders) -> str:
    """Where a job on ``topic`` starts: the offsets that ``group_id`` committed last, for the Kafka source.

    ``commits`` has group_id, kafka_partition, committed_at and committed_offset. A partition without
    a commit starts at its first record. The offsets are found when the job first starts and kept with
    its state; a restart gets the same ones, and goes on from its checkpoint whatever was committed since.
    """
    path = f"{folders.state}/starting-offsets.json"
    stored = read_text(spark, path)
    if stored:
        return stored
    starts = M.group_starts(commits.where(F.col("group_id") == group_id)).get(group_id, {})
    found = json.dumps({topic: {str(p): starts.get(p, EARLIEST) for p in range(partitions)}})
    write_text(spark, path, found)
    return found


# ---- metric topic ---------------------------------------------------------------------------------

def metric_latest_stream(records: DataFrame, index: ParquetIndex, folders: JobFolders,
                         index_name: str = "test_sink", keys: list[str] | None = None) -> StreamingQuery:
    """Latest reading per key, kept in the state store; each batch upserts changed keys.

    The streaming aggregate holds the greatest (kafka_ts, partition, offset) reading per
    key, so a late, older record never replaces a newer one and copies change nothing.
    """
    keys = keys or ["resource_id"]
    order = F.struct(*M.READING_ORDER)
    latest = (M.readings(records).groupBy(*keys)
              .agg(F.max_by(F.struct(*M.FIELD_NAMES), order).alias("_r"))
              .select(*[F.col(f"_r.{n}").alias(n) for n in M.FIELD_NAMES]))

    def apply(batch: DataFrame, batch_id: int) -> None:
        actions = keyed_actions(batch, index_name, keys, M.FIELD_NAMES, version=F.lit(batch_id + 1))
        index.write(actions, index_name, batch_id + 1)

    return (latest.writeStream.outputMode("update").foreachBatch(apply)
            .option("checkpointLocation", folders.checkpoint).start())


def _fold_sorted(readings_col: F.Column) -> F.Column:
    """Alternating sum of an ordered array of (…, value) structs, last value positive.

    A wide decimal, null if a value is null.
    """
    n = F.size(readings_col)
    wide = F.transform(readings_col, lambda x: x["value"].cast("decimal(20,0)"))
    signed = F.transform(wide, lambda v, i: F.when((n - 1 - i) % 2 == 0, v).otherwise(-v))
    return F.aggregate(signed, F.lit(0).cast("decimal(38,0)"), lambda acc, v: (acc + v).cast("decimal(38,0)"))


def window_fold_stream(records: DataFrame, index: ParquetIndex, folders: JobFolders,
                       delay: str = "1 hour", index_name: str = "test_index",
                       write_time: F.Column | None = None, part_seconds: int = 10) -> StreamingQuery:
    """Fold each 5-minute window per (resource_id, metric) once the watermark passes it.

    The readings of each ``part_seconds`` of a window are kept as a set of (kafka_ts, partition,
    offset, value) in the state store (a set, so a record stored twice counts once) until the
    window closes. Its parts are then folded in reading order and merged, so no row holds a whole
    hot window. A window is emitted once and appended to the index with an id from key and
    window, so a replayed batch replaces its own documents.
    """
    read = M.readings(records).withWatermark("kafka_ts", delay)
    order = F.struct(*M.READING_ORDER)
    part = F.floor(F.unix_seconds("kafka_ts") / part_seconds).alias("_part")
    windows = (read.groupBy("resource_id", "metric", F.window("kafka_ts", M.WINDOW).alias("w"), part)
               .agg(F.collect_set(F.struct(*M.READING_ORDER, "value")).alias("_rs"),
                    F.min_by(F.struct("resource", "parent_id", "payload"), order).alias("_first")))

    def apply(batch: DataFrame, batch_id: int) -> None:
        sorted_rs = F.array_sort(F.col("_rs"))
        parts = batch.select(
            "resource_id", "metric", F.col("w.start").alias("window_start"), "_part",
            _fold_sorted(sorted_rs).alias("value"), F.size("_rs").cast("bigint").alias("readings"),
            F.col("_first").alias("first"))
        folded = M.merge_folds(parts, ["_part"]).withColumnRenamed("payload", "first_payload").persist(
            StorageLevel.MEMORY_AND_DISK)
        folded.drop("first_payload").write.mode("overwrite").parquet(f"{folders.state}/windows/batch={batch_id}")
        docs = M.window_documents(folded, write_time)
        actions = docs.select(F.lit(index_name).alias("index"), "doc_id", F.lit("index").alias("action"),
                              F.lit(batch_id + 1).cast("bigint").alias("version"), "doc")
        index.write(actions, index_name, batch_id + 1)
        folded.unpersist()

    return (windows.writeStream.outputMode("append").foreachBatch(apply)
            .option("checkpointLocation", folders.checkpoint).start())


def emitted_windows(spark: SparkSession, folders: JobFolders) -> DataFrame:
    """Every window a fold stream has emitted: (resource_id, metric, window_start, resource,
    parent_id, value, readings)."""
    return spark.read.parquet(f"{folders.state}/windows").drop("batch")


# ---- change-log ingest ---------------------------------------------------------------------------

LOG_COLUMNS = ["source_table", "id", "seq", "op", "ts"]
SEQ_BLOCK = 100_000
SEEN_SCHEMA = "block long, low long, high long"


def load_log_snapshot(spark: SparkSession, snapshots: dict[str, DataFrame], log_root: str,
                      position: str) -> None:
    """Record the change position, then write every snapshot row as op 'r', seq 0."""
    write_text(spark, f"{log_root}/_snapshot_position.json", position)
    parts = [snapshots[t].select(F.lit(t).alias("source_table"), "id", F.lit(0).cast("bigint").alias("seq"),
                                 F.lit("r").alias("op"), F.lit(None).cast("timestamp").alias("ts"))
             for t in SHOP_TABLES]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    rows.write.mode("overwrite").partitionBy("source_table").parquet(f"{log_root}/log/batch=0")


def _block() -> F.Column:
    return F.floor(F.col("seq") / SEQ_BLOCK).alias("block")


def unseen(changes: DataFrame, seen: DataFrame) -> DataFrame:
    """One row per seq of ``changes`` that lies in no range of ``seen``; a null seq is never seen."""
    once = changes.where("seq is not null").dropDuplicates(["seq"])
    marks = once.select(_block(), "seq", F.lit(None).cast("long").alias("high")).union(
        seen.select("block", "low", "high"))
    so_far = Window.partitionBy("block").orderBy("seq", F.col("high").isNull())
    fresh = marks.withColumn("reach", F.last("high", ignorenulls=True).over(so_far)).where(
        "high is null and (reach is null or reach < seq)").select("seq")
    return once.join(fresh, "seq", "left_semi").select(*changes.columns).union(changes.where("seq is null"))


def with_seen(changes: DataFrame, seen: DataFrame) -> DataFrame:
    """``seen`` with the seqs of ``changes``: block, low, high; neighbouring ranges become one."""
    points = seen.union(changes.where("seq is not null").select(_block(), "seq", "seq"))
    sorted_ = Window.partitionBy("block").orderBy("low")
    reach = F.max("high").over(sorted_.rowsBetween(Window.unboundedPreceding, -1))
    starts = points.withColumn("start", F.coalesce(F.col("low") > reach + 1, F.lit(True)))
    number = F.count_if("start").over(sorted_.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return starts.withColumn("number", number).groupBy("block", "number").agg(
        F.min("low").alias("low"), F.max("high").alias("high")).drop("number")


def cdc_ingest_stream(changes: DataFrame, log_root: str, folders: JobFolders) -> StreamingQuery:
    """Decode each table's changes with its declared schema into one log partitioned by
    table; rejected envelopes go to a quarantine table. A seq counts at its first delivery,
    however late others come: the job keeps the ranges of all seqs it has seen, one for each
    gap and each ``SEQ_BLOCK`` seqs. Every batch writes them anew and reads those of the batch
    before, so a batch that was cut short is simply done again."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark, ranges = batch.sparkSession, f"{folders.state}/seen"
        seen = (spark.read.schema(SEEN_SCHEMA).parquet(f"{ranges}/batch={batch_id}") if batch_id
                else spark.createDataFrame([], SEEN_SCHEMA))
        with_seen(batch, seen).write.mode("overwrite").parquet(f"{ranges}/batch={batch_id + 1}")
        batch = unseen(batch, seen).persist(StorageLevel.MEMORY_AND_DISK)
        cl.quarantine(batch).write.mode("overwrite").parquet(f"{log_root}/quarantine/batch={batch_id + 1}")
        parts = []
        for t in SHOP_TABLES:
            d = cl.decode_changes(batch, t)
            image = F.to_json(F.struct(*[f.name for f in TABLE_SCHEMAS[t].fields]), {"ignoreNullFields": "false"})
            parts.append(d.select(F.lit(t).alias("source_table"), "id", "seq", "op", "ts", image.alias("image")))
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        (rows.write.mode("overwrite").partitionBy("source_table")
         .parquet(f"{log_root}/log/batch={batch_id + 1}"))
        batch.unpersist()

    return (changes.writeStream.foreachBatch(apply)
            .option("checkpointLocation", folders.checkpoint).start())


def read_log(spark: SparkSession, log_root: str) -> DataFrame:
    """The ingested change log: (source_table, id, seq, op, ts), one row per change."""
    return spark.read.parquet(f"{log_root}/log").select(*LOG_COLUMNS)
