"""Day-by-day refresh of the aggregate views: the upserts and deletes per arrival day.

Changes are batched by the UTC day they arrived. Rather than recomputing a view once per
day, each row's history is turned into *versions*, each valid over a half-open range of
days [valid_from, valid_to). A line version and an order version that match and overlap
contribute to their group from the later start to the earlier end; these contributions
become +/- deltas per (group, day), and running sums per group give the view's value after
every day. Everything is joins, partial aggregates and small per-key windows: the work
grows with the data, never with the number of days, and hot groups are pre-aggregated per
day before their running sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _before_all() -> Column:
    """The day snapshot versions start on: before every batch day."""
    return F.lit("0001-01-01").cast("date")


def _after_all() -> Column:
    """The end of versions never replaced: after every batch day."""
    return F.lit("9999-12-31").cast("date")


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.to_date(utc)


def versions(snapshot: DataFrame, decoded: DataFrame, columns: list[str]) -> DataFrame:
    """Row versions per id: ``columns`` plus valid_from, valid_to (dates) for live versions.

    ``decoded`` holds valid changes with id, op, seq, arrived_at and the columns. On each
    arrival day the day's highest seq is a candidate; it replaces the state only when its
    seq beats every earlier day's (a late change with a lower seq changes nothing).
    Deletes end a version and start none. Untouched snapshot rows skip the per-id window:
    only ids that some change touched are shuffled.
    """
    rest = [c for c in columns if c != "id"]
    daily = (decoded.withColumn("_day", utc_day(F.col("arrived_at")))
             .groupBy("id", "_day")
             .agg(F.max_by(F.struct("op", "seq", *rest), F.col("seq")).alias("_c"))
             .select("id", "_day", "_c.*"))
    touched = daily.select("id").distinct()
    start = _before_all()
    base = snapshot.select("id", *rest, F.lit("r").alias("op"), F.lit(0).cast("bigint").alias("seq"))
    untouched = base.join(touched, "id", "left_anti")
    history = (base.join(touched, "id", "left_semi").withColumn("_day", start)
               .unionByName(daily))
    w = Window.partitionBy("id").orderBy("_day")
    prior_best = F.max("seq").over(w.rowsBetween(Window.unboundedPreceding, -1))
    steps = (history.withColumn("_prior", prior_best)
             .where(F.col("_prior").isNull() | (F.col("seq") > F.col("_prior"))))
    ends = steps.withColumn("valid_to", F.coalesce(F.lead("_day").over(w), _after_all()))
    live = (ends.where(F.col("op") != "d")
            .select("id", *rest, F.col("_day").alias("valid_from"), "valid_to"))
    return live.unionByName(untouched.select("id", *rest, start.alias("valid_from"),
                                             _after_all().alias("valid_to")))


def matched_intervals(item_versions: DataFrame, order_versions: DataFrame) -> DataFrame:
    """Line versions joined to the order versions they overlap: the group columns of both
    plus the overlap [valid_from, valid_to)."""
    i = item_versions.select(F.col("id").alias("item_id"), "order_id", "product_id", "price",
                             F.col("valid_from").alias("_if"), F.col("valid_to").alias("_it"))
    o = order_versions.select(F.col("id").alias("_oid"), "user_id",
                              F.col("valid_from").alias("_of"), F.col("valid_to").alias("_ot"))
    start = F.greatest("_if", "_of")
    end = F.least("_it", "_ot")
    joined = i.join(o, (i["order_id"] == o["_oid"]) & (start < end))
    return joined.select("item_id", "order_id", "product_id", "price", "user_id",
                         start.alias("valid_from"), end.alias("valid_to"))


def daily_changes(intervals: DataFrame, key: str, value: str | None) -> DataFrame:
    """(batch_day, id, action, amount) rows where a group's view row differs after a day.

    ``value`` names the summed column (sum semantics: null when every summed value is null),
    or None to count lines. 'upsert' carries the new amount; 'delete' a null amount.
    """
    amount = (F.coalesce(F.col(value), F.lit(0)) if value else F.lit(1)).cast("bigint")
    valued = F.col(value).isNotNull().cast("bigint") if value else F.lit(1).cast("bigint")
    # each interval is one pass: +contribution on its first day, -contribution on its end
    events = F.array(
        F.struct(F.col("valid_from").alias("_day"), F.lit(1).cast("bigint").alias("_n"),
                 amount.alias("_a"), valued.alias("_v")),
        F.struct(F.col("valid_to").alias("_day"), F.lit(-1).cast("bigint").alias("_n"),
                 (-amount).alias("_a"), (-valued).alias("_v")))
    moves = (intervals.select(F.col(key).alias("_key"), F.explode(events).alias("_e"))
             .select("_key", "_e.*").where(F.col("_day") < _after_all()))
    per_day = (moves.groupBy("_key", "_day")
               .agg(F.sum("_n").alias("_dn"), F.sum("_a").alias("_da"), F.sum("_v").alias("_dv")))
    w = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = (per_day.withColumn("_n", F.sum("_dn").over(w))
           .withColumn("_a", F.sum("_da").over(w))
           .withColumn("_v", F.sum("_dv").over(w)))
    before_n = F.col("_n") - F.col("_dn")
    before_a = F.when(F.col("_v") - F.col("_dv") > 0, F.col("_a") - F.col("_da"))
    after_a = F.when(F.col("_v") > 0, F.col("_a"))
    if not value:
        before_a, after_a = before_n, F.col("_n")
    changed = (F.col("_n") > 0) & ((before_n == 0) | ~before_a.eqNullSafe(after_a))
    removed = (F.col("_n") == 0) & (before_n > 0)
    out = (run.withColumn("_changed", changed).withColumn("_removed", removed)
           .where((F.col("_day") > _before_all()) & (F.col("_changed") | F.col("_removed"))))
    changed = F.col("_changed")
    return out.select(F.col("_day").alias("batch_day"), F.col("_key").alias("id"),
                      F.when(changed, "upsert").otherwise("delete").alias("action"),
                      F.when(changed, after_a).cast("bigint").alias("amount"))
