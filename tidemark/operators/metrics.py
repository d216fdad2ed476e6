"""Metric topic jobs: ingest JSON records, keep latest readings, fold 5-minute windows.

A *record* is one topic message: (kafka_partition, kafka_offset, kafka_ts, msg_key,
payload). A record may be stored twice; copies share (kafka_partition, kafka_offset) and are
identical, so every job counts a record once. A *reading* is a record whose payload is a
JSON object; its key is (resource_id, metric) text exactly as given, null included.
Readings are ordered by (kafka_ts, kafka_partition, kafka_offset).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import json as J
from tidemark.functions.keys import document_id
from tidemark.schemas import METRIC_FIELDS

RECORD_KEY = ["kafka_partition", "kafka_offset"]
READING_ORDER = ["kafka_ts", "kafka_partition", "kafka_offset"]
WINDOW_KEY = ["resource_id", "metric", "window_start"]
FIELD_NAMES = [name for name, _ in METRIC_FIELDS]


def records_once(topic: DataFrame) -> DataFrame:
    """Every record exactly once (one shuffle on the record's place).

    Copies of a record are identical, so jobs parse first and de-duplicate the narrow
    parsed rows: only the columns a job keeps cross the shuffle.
    """
    return topic.dropDuplicates(RECORD_KEY)


def readings(topic: DataFrame) -> DataFrame:
    """Records with a JSON-object payload and the five declared fields read by name.

    Text fields are copied exactly; ``value`` follows the lenient 64-bit rules of
    :func:`tidemark.functions.json.bigint_field`. Copies are not removed here.
    """
    staged = J.with_parsed_object(topic, F.col("payload")).where(F.col("_obj").isNotNull())
    obj = F.col("_obj")
    fields = [(J.bigint_field(obj, n) if n == "value" else J.text_field(obj, n)).alias(n)
              for n in FIELD_NAMES]
    return staged.select("kafka_partition", "kafka_offset", "kafka_ts", "payload", *fields)


def lenient_ingest(topic: DataFrame) -> DataFrame:
    """One row per record with an object payload: its place and the five declared fields."""
    return records_once(readings(topic)).select(*RECORD_KEY, *FIELD_NAMES)


# ---- ingest policies ------------------------------------------------------------------------

IGNORE_ERRORS = "ignore_errors"
FAIL_ON_MISSING = "fail_on_missing"


def check_policy(fail_on_missing: bool, ignore_errors: bool) -> None:
    """Reject contradictory options before any record is read."""
    if fail_on_missing and ignore_errors:
        raise ValueError("fail_on_missing and ignore_errors cannot both be set")


def _judged(topic: DataFrame) -> DataFrame:
    """Records once, parsed, with the five fields and the outcome under each policy."""
    staged = J.with_parsed_object(topic, F.col("payload"))
    obj = F.col("_obj")
    bad_value = (J.field(obj, "value").isNotNull() & (J.field_type(obj, "value") != "VOID")
                 & J.bigint_field(obj, "value").isNull())
    missing = F.lit(False)
    for name in FIELD_NAMES:
        missing = missing | ~J.has_field(obj, name)
    not_object = obj.isNull()
    fields = [(J.bigint_field(obj, n) if n == "value" else J.text_field(obj, n)).alias(n)
              for n in FIELD_NAMES]
    judged = staged.select(
        *RECORD_KEY, *fields,
        F.when(not_object, "skipped").otherwise("ok").alias("outcome_ignore_errors"),
        F.when(not_object | bad_value, "error").otherwise("ok").alias("outcome_default"),
        F.when(not_object | bad_value | missing, "error").otherwise("ok").alias("outcome_fail_on_missing"))
    return records_once(judged)


def policy_outcomes(topic: DataFrame) -> DataFrame:
    """Per record, its outcome under each ingest policy.

    Not an object: skipped / error / error. A value that cannot convert: ok / error / error.
    A declared field absent (JSON null counts as present): ok / ok / error. Else ok x3.
    """
    return _judged(topic).select(*RECORD_KEY, "outcome_ignore_errors", "outcome_default",
                                 "outcome_fail_on_missing")


def ingest_with_policy(topic: DataFrame, fail_on_missing: bool = False,
                       ignore_errors: bool = False) -> DataFrame:
    """Read records under one policy; any record whose outcome is 'error' stops the job.

    The options are checked before anything is read; a contradictory pair is rejected.
    """
    check_policy(fail_on_missing, ignore_errors)
    column = ("outcome_ignore_errors" if ignore_errors else
              "outcome_fail_on_missing" if fail_on_missing else "outcome_default")
    outcome = F.col(column)
    stop = F.raise_error(F.concat(F.lit(f"record rejected under the {column[8:]} policy: "),
                                  F.col("kafka_partition").cast("string"), F.lit("/"),
                                  F.col("kafka_offset").cast("string")))
    keep = F.when(outcome == "error", stop).otherwise(outcome == "ok")
    return _judged(topic).where(keep).select(*RECORD_KEY, *FIELD_NAMES)


def timestamp_formats(topic: DataFrame) -> DataFrame:
    """reported_at text read in both accepted layouts (SQL and ISO-8601) as wall-clock time."""
    staged = J.with_parsed_object(topic, F.col("payload"))
    text = J.string_field(F.col("_obj"), "reported_at")
    texts = records_once(staged.select(*RECORD_KEY, text.alias("_text")).where(F.col("_text").isNotNull()))
    return texts.select(*RECORD_KEY, J.wallclock(F.col("_text"), "sql").alias("as_sql"),
                        J.wallclock(F.col("_text"), "iso").alias("as_iso"))


def dynamic_fields(topic: DataFrame) -> DataFrame:
    """Schemaless read: key fields and value by name plus the sorted top-level field names."""
    staged = J.with_parsed_object(topic, F.col("payload")).where(F.col("_obj").isNotNull())
    obj = F.col("_obj")
    return records_once(staged.select(*RECORD_KEY, "kafka_ts",
                                      J.text_field(obj, "resource_id").alias("resource_id"),
                                      J.text_field(obj, "metric").alias("metric"),
                                      J.bigint_field(obj, "value").alias("value"),
                                      F.array_sort(F.json_object_keys(F.col("payload"))).alias("field_names")))


def document_ids(topic: DataFrame) -> DataFrame:
    """Every distinct (resource_id, metric) pair with its keyed-sink document id."""
    pairs = readings(topic).select("resource_id", "metric").distinct()
    return pairs.withColumn("doc_id", document_id("resource_id", "metric"))


# ---- latest reading -------------------------------------------------------------------------

def latest_reading(read: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per key, the five fields of the reading with the greatest (kafka_ts, partition, offset).

    ``max_by`` is a partial aggregate, so a hot resource is combined map-side first.
    """
    keys = keys or ["resource_id"]
    order = F.struct(*READING_ORDER)
    payload = F.struct(*FIELD_NAMES)
    return (read.groupBy(*keys).agg(F.max_by(payload, order).alias("_r"))
            .select(*[k for k in keys if k not in FIELD_NAMES],
                    *[F.col(f"_r.{n}").alias(n) for n in FIELD_NAMES]))


GroupStarts = dict[str, dict[int, int]]


def group_starts(commits: DataFrame) -> GroupStarts:
    """Per consumer group and partition, the offset of the next record that it would read.

    The latest commit counts, also where it set the group back. The result has a number per
    group and partition, so it is small enough for the driver.
    """
    last = F.max_by("committed_offset", F.struct("committed_at", "committed_offset"))
    found: GroupStarts = {}
    for row in commits.groupBy("group_id", "kafka_partition").agg(last.alias("start")).collect():
        found.setdefault(row["group_id"], {})[row["kafka_partition"]] = row["start"]
    return found


def read_by_groups(read: DataFrame, starts: GroupStarts) -> DataFrame:
    """Each record once per group that has it still to read; partitions without a commit whole."""
    if not starts:
        return read.withColumn("group_id", F.lit("")).where("false")
    first = F.create_map(*[F.lit(x) for group, places in starts.items()
                           for partition, start in places.items()
                           for x in (f"{partition} {group}", start)])
    place = F.concat(F.col("kafka_partition").cast("string"), F.lit(" "), F.col("group_id"))
    groups = read.withColumn("group_id", F.explode(F.array(*[F.lit(g) for g in starts])))
    return groups.where(F.col("kafka_offset") >= F.coalesce(first[place], F.lit(0)))


# ---- tumbling windows -------------------------------------------------------------------------

WINDOW = "5 minutes"


def with_window(read: DataFrame, time_col: str = "kafka_ts", length: str = WINDOW) -> DataFrame:
    """Add ``window_start``/``window_end``: epoch-aligned half-open tumbling windows."""
    w = F.window(F.col(time_col), length)
    return read.withColumn("window_start", w.start).withColumn("window_end", w.end)


def window_summary(read: DataFrame, time_col: str = "kafka_ts",
                   order: list[str] | None = None, length: str = WINDOW) -> DataFrame:
    """Per (resource_id, metric, window_start): count, bounds, first reading and the fold.

    The fold sets acc = v1, then acc = v_next - acc, giving an alternating sum that is not
    associative. With s_i = (-1)^i * v_i and running sums P_k = s_1 + ... + s_k, the result
    after k readings is (-1)^k * P_k, and reading k (k >= 2) is a *zero step* exactly when
    P_k = 0. So one sort per window group and running sums replace any per-window list:
    nothing is collected, and a window of any size streams through a spillable sort. Copies
    of a record sort next to each other and are dropped with ``lag``. A null value makes
    the result null and no later step zero, and so does a result beyond 64 bits.
    """
    order = order or READING_ORDER
    staged = with_window(read, time_col, length)
    w = Window.partitionBy(*WINDOW_KEY).orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    copy = ((F.lag("kafka_partition").over(w) == F.col("kafka_partition"))
            & (F.lag("kafka_offset").over(w) == F.col("kafka_offset")))
    once = staged.withColumn("_copy", F.coalesce(copy, F.lit(False))).where(~F.col("_copy"))
    k = F.row_number().over(w)
    wide = F.col("value").cast("decimal(20,0)")  # sums and signs may pass 64 bits on the way
    signed = F.when(k % 2 == 0, wide).otherwise(-wide)
    ranked = (once.withColumn("_k", k)
              .withColumn("_s", signed)
              .withColumn("_p", F.sum("_s").over(running))
              .withColumn("_nulls", F.sum(F.col("value").isNull().cast("int")).over(running)))
    zero = (F.col("_k") >= 2) & (F.col("_nulls") == 0) & (F.col("_p") == 0)
    first = F.struct("resource", "parent_id", "payload")
    agg = ranked.groupBy(*WINDOW_KEY).agg(
        F.first("window_end").alias("window_end"),
        F.count(F.lit(1)).alias("readings"),
        F.count("value").alias("_valued"),
        F.sum("_s").alias("_total"),
        F.sum(zero.cast("int")).cast("bigint").alias("zero_steps"),
        F.min(time_col).alias("first_ts"),
        F.max(time_col).alias("last_ts"),
        F.min_by(first, F.col("_k")).alias("_first"))
    value = F.when(F.col("_valued") == F.col("readings"),
                   F.when(F.col("readings") % 2 == 0, F.col("_total")).otherwise(-F.col("_total")))
    return agg.select(*WINDOW_KEY, "window_end", "readings", "first_ts", "last_ts",
                      F.col("_first.resource").alias("resource"),
                      F.col("_first.parent_id").alias("parent_id"),
                      F.col("_first.payload").alias("first_payload"),
                      value.try_cast("bigint").alias("value"), "zero_steps")


def window_fold(read: DataFrame) -> DataFrame:
    """(resource_id, metric, window_start, resource, parent_id, value, readings)."""
    return window_summary(read).select(*WINDOW_KEY, "resource", "parent_id", "value", "readings")


def merge_folds(parts: DataFrame, order: list[str]) -> DataFrame:
    """The fold of whole windows from the folds of their parts.

    ``parts`` has, per (resource_id, metric, window_start) and ``order``, the parts' place in
    the window: readings, value (a wide decimal, null if a reading is null) and first, a struct
    of the part's first reading. In the fold of a window the last reading counts positive and
    signs alternate before it, so a part keeps its sign if an even number of readings follows it.
    """
    later = (Window.partitionBy(*WINDOW_KEY).orderBy(*[F.desc(c) for c in order])
             .rowsBetween(Window.unboundedPreceding, -1))
    even = F.coalesce(F.sum("readings").over(later), F.lit(0)) % 2 == 0
    merged = parts.withColumn("_signed", F.when(even, F.col("value")).otherwise(-F.col("value"))).groupBy(
        *WINDOW_KEY).agg(F.sum("readings").alias("readings"), F.sum("_signed").alias("_total"),
                         F.bool_or(F.col("value").isNull()).alias("_unknown"),
                         F.min_by("first", F.struct(*order)).alias("_first"))
    value = F.when(~F.col("_unknown"), F.col("_total")).try_cast("bigint")
    return merged.select(*WINDOW_KEY, "_first.*", value.alias("value"), "readings")


def window_fold_on_arrival(read: DataFrame, part_offsets: int = 100_000) -> DataFrame:
    """The fold with windows from the reader's clock at arrival, as a processing-time job.

    Every record of one read arrives at the same reader time, and readings are taken in
    arrival order: offset order within a partition, partitions in turn. So a key's window may
    hold its whole history; each ``part_offsets`` offsets of a partition are folded on their own.
    """
    place = ["kafka_partition", "_part"]
    arrived = with_window(read.withColumn("_arrival", F.current_timestamp()), "_arrival").withColumn(
        "_part", F.floor(F.col("kafka_offset") / part_offsets))
    w = Window.partitionBy(*WINDOW_KEY, *place).orderBy("kafka_offset")
    copy = F.coalesce(F.lag("kafka_offset").over(w) == F.col("kafka_offset"), F.lit(False))
    once = arrived.withColumn("_copy", copy).where(~F.col("_copy")).withColumn("_k", F.row_number().over(w))
    wide = F.col("value").cast("decimal(20,0)")
    parts = once.groupBy(*WINDOW_KEY, *place).agg(
        F.count(F.lit(1)).alias("readings"), F.count("value").alias("_valued"),
        F.sum(F.when(F.col("_k") % 2 == 0, wide).otherwise(-wide)).alias("_total"),
        F.min_by(F.struct("resource", "parent_id"), "_k").alias("first"))
    value = F.when(F.col("_valued") == F.col("readings"),
                   F.when(F.col("readings") % 2 == 0, F.col("_total")).otherwise(-F.col("_total")))
    return merge_folds(parts.withColumn("value", value), place)


def tumbling_windows(read: DataFrame) -> DataFrame:
    """Per key-window: readings, first_ts and last_ts."""
    return window_summary(read).select(*WINDOW_KEY, "window_end", "readings", "first_ts", "last_ts")


def zero_steps(read: DataFrame) -> DataFrame:
    return window_summary(read).select(*WINDOW_KEY, "zero_steps")


# ---- window documents ---------------------------------------------------------------------

def utc_text(ts: Column) -> Column:
    """An instant as UTC wall-clock text 'yyyy-MM-ddTHH:mm:ss', whatever the session zone."""
    utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss")


def window_documents(summary: DataFrame, write_time: Column | None = None) -> DataFrame:
    """Appended index documents, one per folded window.

    doc is the window's first payload object with every other field kept (nested objects
    whole), ``value`` set to the folded value, plus ``window_start`` text and ``time``, the
    write time in epoch seconds. doc_id comes from key and window, so writing the same
    windows again replaces documents instead of adding more.
    """
    write_time = write_time if write_time is not None else F.unix_seconds(F.current_timestamp())
    start_text = utc_text(F.col("window_start"))
    summary = J.with_parsed_object(summary, F.col("first_payload"), "_payload")
    as_map = F.try_variant_get(F.col("_payload"), "$", "map<string,variant>")
    kept = F.map_filter(as_map, lambda k, v: ~k.isin("value", "window_start", "time"))
    added = F.create_map(
        F.lit("value"), F.col("value").cast("variant"),
        F.lit("window_start"), start_text.cast("variant"),
        F.lit("time"), write_time.cast("bigint").cast("variant"))
    doc = F.to_json(F.map_concat(kept, added))
    return summary.select(document_id(F.col("resource_id"), F.col("metric"), start_text).alias("doc_id"),
                          "window_start", doc.alias("doc"))
