"""Change logs: validate envelopes, decode row images, and fold changes into current state.

A change is applied to exactly one table and one key. Its *image* is the row after the
change (``after`` for inserts 'c' and updates 'u') or the row it removes (``before`` for
deletes 'd'). Per key the change with the highest ``seq`` decides; repeats of a seq are
copies, so they never change a result and need no separate de-duplication pass there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.json import string_field, typed_field, with_parsed_object
from tidemark.schemas import MIRROR_COLUMNS, SHOP_TABLES, TABLE_SCHEMAS

CHANGE_OPS = ("c", "u", "d")
SNAPSHOT_OP = "r"


def _image_text() -> F.Column:
    return F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))


def with_verdict(changes: DataFrame) -> DataFrame:
    """Add ``_image`` (the parsed image) and ``reason`` (null when the change may be applied).

    Reasons, first that applies: 'unknown_table' (not exactly one of the four shop tables),
    'bad_op' (not 'c', 'u' or 'd'), 'bad_image' (the needed image is null, is not a JSON
    object, or has no non-null string id).
    """
    known = F.coalesce(F.col("source_table").isin(*SHOP_TABLES), F.lit(False))
    good_op = F.coalesce(F.col("op").isin(*CHANGE_OPS), F.lit(False))
    staged = with_parsed_object(changes, _image_text(), "_image")
    has_id = F.coalesce(string_field(F.col("_image"), "id").isNotNull(), F.lit(False))
    reason = (F.when(~known, F.lit("unknown_table"))
               .when(~good_op, F.lit("bad_op"))
               .when(~has_id, F.lit("bad_image")))
    return staged.withColumn("reason", reason)


def quarantine(changes: DataFrame) -> DataFrame:
    """Rejected changes, one row per seq: seq, source_table, op, reason, after."""
    rejected = with_verdict(changes).where(F.col("reason").isNotNull())
    return (rejected.select("seq", "source_table", "op", "reason", "after")
            .dropDuplicates(["seq"]))


def decode_changes(changes: DataFrame, table: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid changes of ``table`` with their image decoded by field name.

    Missing fields are null, extra fields ignored, numbers keep their value, text is copied
    exactly and 'YYYY-MM-DDTHH:MM:SSZ' text becomes that wall-clock time. Repeated
    deliveries stay (they are identical); columns: id, op, seq, ts, then the table's fields,
    then any envelope columns named in ``keep`` (such as arrived_at).
    """
    schema = TABLE_SCHEMAS[table]
    valid = (with_verdict(changes.where(F.col("source_table") == table))
             .where(F.col("reason").isNull()))
    image = F.col("_image")
    fields = [string_field(image, "id").alias("id"), "op", "seq", "ts"]
    fields += [typed_field(image, f.name, f.dataType).alias(f.name)
               for f in schema.fields if f.name != "id"]
    return valid.select(*fields, *keep)


def changelog(snapshot: DataFrame, changes: DataFrame, table: str) -> DataFrame:
    """The typed change log of ``table``: snapshot rows (op 'r', seq 0, ts null) first,
    then every valid change once per seq."""
    decoded = decode_changes(changes, table).dropDuplicates(["seq"])
    cols = [f.name for f in TABLE_SCHEMAS[table].fields if f.name != "id"]
    snap = snapshot.select("id", F.lit(SNAPSHOT_OP).alias("op"), F.lit(0).cast("bigint").alias("seq"),
                           F.lit(None).cast("timestamp").alias("ts"), *cols)
    return snap.unionByName(decoded)


def latest_changes(decoded: DataFrame) -> DataFrame:
    """Per id, the change with the highest seq (a partial aggregate before the shuffle)."""
    rest = [c for c in decoded.columns if c != "id"]
    return (decoded.groupBy("id")
            .agg(F.max_by(F.struct(*rest), F.col("seq")).alias("_last"))
            .select("id", "_last.*"))


def latest_state(snapshot: DataFrame, decoded: DataFrame, columns: list[str]) -> DataFrame:
    """Per id the deciding row: its latest change, or its snapshot row if no change touched it.

    Deletes stay as tombstones (op 'd'). Only the changes are shuffled by id; the snapshot
    meets the changed ids in an anti join that adaptive execution broadcasts when the set of
    changed ids is measured small, so the big table is then read once and never shuffled.
    """
    latest = latest_changes(decoded.select("id", "op", "seq", *[c for c in columns if c != "id"]))
    untouched = snapshot.join(latest.select("id"), "id", "left_anti")
    snap = untouched.select(*columns, F.lit(SNAPSHOT_OP).alias("op"), F.lit(0).cast("bigint").alias("seq"))
    return snap.unionByName(latest.select(*columns, "op", "seq"))


def mirror(snapshot: DataFrame, changes: DataFrame, table: str,
           columns: list[str] | None = None) -> DataFrame:
    """Current rows of ``table``: the snapshot with every valid change applied by highest seq."""
    columns = columns or MIRROR_COLUMNS[table]
    state = latest_state(snapshot, decode_changes(changes, table), columns)
    return state.where(F.col("op") != "d").select(*columns)


def compaction(snapshots: dict[str, DataFrame], changes: DataFrame) -> DataFrame:
    """The change log compacted to one row per (source_table, id): op and seq of the change
    with the highest seq, deletes kept as tombstones, untouched snapshot ids as ('r', 0).
    ``snapshots`` names the tables to cover."""
    parts = []
    for table in snapshots:
        state = latest_state(snapshots[table].select("id"), decode_changes(changes, table), ["id"])
        parts.append(state.select(F.lit(table).alias("source_table"), "id", "op", "seq"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compacted_with_images(snapshot: DataFrame, changes: DataFrame, table: str) -> DataFrame:
    """Compacted state of one table with the row image kept as JSON text (null for tombstones),
    so a later run can start from it instead of from the snapshot and the whole log."""
    cols = [f.name for f in TABLE_SCHEMAS[table].fields]
    state = latest_state(snapshot, decode_changes(changes, table), cols)
    image = F.when(F.col("op") != "d", F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}))
    return state.select(F.lit(table).alias("source_table"), "id", "op", "seq", image.alias("image"))


def resume_state(compacted: DataFrame, decoded: DataFrame, table: str) -> DataFrame:
    """Current rows of ``table`` from a compacted log plus changes decoded since.

    Each compacted row competes by seq with the new changes of its id, so a change that
    arrives late with a lower seq than a stored tombstone cannot bring the row back.
    """
    schema = TABLE_SCHEMAS[table]
    base = (compacted.where(F.col("source_table") == table)
            .select("id", "op", "seq", F.from_json("image", schema).alias("_row")))
    rest = [f.name for f in schema.fields if f.name != "id"]
    base = base.select("id", "op", "seq", F.lit(None).cast("timestamp").alias("ts"),
                       *[F.col(f"_row.{c}").alias(c) for c in rest])
    latest = latest_changes(base.unionByName(decoded.select(*base.columns)))
    return latest.where(F.col("op") != "d").select("id", *rest)


def lag_report(changes: DataFrame) -> DataFrame:
    """Per table and UTC arrival day: valid changes arrived (each seq at its first delivery)
    and how many of them arrived after a change with a higher seq for the same id, so that
    applying changes by highest seq ignored them.

    Columns: source_table, batch_day, changes, late. Windows are per (table, id), so a hot
    table never lands in one task.
    """
    parts = []
    for table in SHOP_TABLES:
        d = decode_changes(changes, table, ("arrived_at",))
        parts.append(d.select(F.lit(table).alias("source_table"), "id", "seq", "arrived_at"))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    first = rows.groupBy("source_table", "id", "seq").agg(F.min("arrived_at").alias("arrived_at"))
    w = Window.partitionBy("source_table", "id").orderBy("arrived_at", "seq")
    prior = F.max("seq").over(w.rowsBetween(Window.unboundedPreceding, -1))
    judged = first.withColumn("_late", F.coalesce(F.col("seq") < prior, F.lit(False)))
    day = F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"),
                                       F.col("arrived_at").cast("timestamp_ntz")))
    return (judged.groupBy("source_table", day.alias("batch_day"))
            .agg(F.count(F.lit(1)).alias("changes"), F.sum(F.col("_late").cast("bigint")).alias("late")))
