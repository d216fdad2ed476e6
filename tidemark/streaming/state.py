"""Tables that a continuous job keeps from batch to batch and reads only in part.

The bulk of the rows lies in folders by a hash of their key, and every batch adds only the rows it
changes. A lookup names its keys, so the scan is pruned to the folders those keys can be in. From
time to time all latest rows are written to new folders, so that a lookup never reads more than a
bounded number of batches. Lookups only see batches before their own: one that was cut short and is
done again finds the state as it was, and replaces what it had written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sinks.fs import path_exists

# So many keys are sent to where the stored rows lie; of more, both sides are dealt by key.
SENT_KEYS = 500_000
START = 0  # the batch that holds the starting rows; stream batch b writes b + 1


class KeyedState:
    """The latest row per ``keys`` of a table with ``columns`` (DDL), stored below ``folder``.

    ``buckets`` must not change while the state lives; a bucket should be small enough to be read
    by one task. After ``merge_every`` batches a new generation starts with all latest rows; older
    generations are no longer read and may be deleted.
    """

    def __init__(self, spark: SparkSession, folder: str, columns: str, keys: list[str],
                 buckets: int = 16, merge_every: int = 30):
        self.spark, self.folder, self.columns, self.keys = spark, folder, columns, keys
        self.buckets, self.merge_every = buckets, merge_every
        self.schema = T.StructType.fromDDL(columns)
        self.values = [name for name in self.schema.names if name not in keys]

    def _bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def _generation(self, batch: int) -> str:
        return f"{self.folder}/generation-{batch // self.merge_every}"

    def load(self, rows: DataFrame, generation: str | None = None) -> None:
        """Store ``rows`` by key; a generation begins with them, the first one unless named."""
        (rows.select(*self.schema.names).withColumn("bucket", self._bucket(self.keys[0]))
         .hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket")
         .parquet(f"{generation or self._generation(START)}/rows"))

    def loaded(self) -> DataFrame | None:
        """The rows that the first generation began with, if they were stored in full."""
        folder = f"{self._generation(START)}/rows"
        if path_exists(self.spark, f"{folder}/_SUCCESS"):
            return self.spark.read.schema(self.schema).parquet(folder)

    def write(self, rows: DataFrame, batch: int) -> DataFrame:
        """Store the rows that ``batch`` changes and return them; done again, it replaces them."""
        folder = f"{self._generation(batch)}/changes/batch={batch}"
        rows.select(*self.schema.names).hint("rebalance").write.mode("overwrite").parquet(folder)
        return self.spark.read.schema(self.schema).parquet(folder)

    def merge(self, batch: int) -> None:
        """Before the first batch of a generation: store all latest rows for it."""
        if batch % self.merge_every == 0:
            self.load(self._latest(*self._stored(batch - 1, batch)), self._generation(batch))

    def _stored(self, generation_of: int, before: int) -> tuple[DataFrame, DataFrame | None]:
        """The rows a generation began with (and their bucket), and what batches changed since."""
        folder = self._generation(generation_of)
        rows = self.spark.read.schema(f"{self.columns}, bucket int").parquet(f"{folder}/rows")
        if not path_exists(self.spark, f"{folder}/changes"):
            return rows, None
        changes = self.spark.read.schema(f"{self.columns}, batch long").parquet(f"{folder}/changes")
        return rows, changes.where(F.col("batch") < before)

    def _latest(self, rows: DataFrame, changes: DataFrame | None) -> DataFrame:
        rows = rows.select(*self.schema.names, F.lit(-1).cast("long").alias("batch"))
        both = rows if changes is None else rows.unionByName(changes)
        return (both.groupBy(*self.keys).agg(F.max_by(F.struct(*self.values), "batch").alias("_row"))
                .select(*self.keys, "_row.*"))

    def lookup(self, keys: DataFrame, batch: int, after: bool = False) -> DataFrame:
        """The rows of ``keys`` as they stood before ``batch``, or ``after`` it.

        ``keys`` has the first key column, or more in order. Only the numbers of the buckets they
        are in come to the driver, at most ``buckets`` of them, and how many keys each has.
        """
        sizes = dict(keys.groupBy(self._bucket(keys.columns[0])).count().collect())
        buckets = list(sizes)
        wanted = keys.toDF(*(f"_key{i}" for i in range(len(keys.columns))))
        if sum(sizes.values()) <= SENT_KEYS:
            wanted = F.broadcast(wanted)

        def chosen(stored: DataFrame) -> DataFrame:
            same = (stored[own].eqNullSafe(wanted[other]) for own, other in zip(self.keys, wanted.columns))
            return stored.join(wanted, reduce(Column.__and__, same), "left_semi")

        rows, changes = self._stored(batch, batch + after)
        return self._latest(chosen(rows.where(F.col("bucket").isin(buckets))), None if changes is None else chosen(changes))


def kept(rows: DataFrame, folder: str) -> DataFrame:
    """``rows`` stored for the later steps of one batch; a batch replaces what the one before left.

    Later steps then start from a plain scan, and a lost executor costs none of the earlier ones.
    """
    rows.hint("rebalance").write.mode("overwrite").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def newest(state: KeyedState, changes: DataFrame, batch: int, ids: DataFrame | None = None) -> DataFrame:
    """Rows by id before and after ``changes``: id, old and new (structs, null if there is none).

    Covers the ids of ``changes`` and ``ids``. The highest seq decides, so a late change does not
    replace a newer one and a repeated one alters nothing. If the state keeps log positions, changes
    that a row contains by its position are left out first; one without a position is newer.
    """
    wanted = changes.select("id") if ids is None else changes.select("id").union(ids)
    old = state.lookup(wanted.distinct(), batch)
    if "log_pos" in state.values:
        read = old.select("id", F.struct("log_file", "log_pos").alias("_read"))
        place = F.struct("log_file", "log_pos")
        unseen = F.col("log_file").isNull() | F.col("_read.log_file").isNull() | (place > F.col("_read"))
        changes = changes.join(read, "id", "left").where(unseen).withColumns(
            {name: F.coalesce(name, f"_read.{name}") for name in ("log_file", "log_pos")})
    row = F.struct(*state.values)
    both = old.select("id", row.alias("row"), F.lit(True).alias("stored")).union(
        changes.select("id", row.alias("row"), F.lit(False).alias("stored")))
    return both.groupBy("id").agg(
        F.max_by("row", F.when(F.col("stored"), F.col("row.seq"))).alias("old"),
        F.max_by("row", F.struct("row.seq", "stored")).alias("new"))


def altered() -> Column:
    """Whether ``new`` replaces ``old`` in the rows of :func:`newest`."""
    return F.col("old").isNull() | (F.col("new.seq") > F.col("old.seq"))


def live(row: str) -> Column:
    """Whether the struct column ``row`` is a row that exists."""
    return F.col(row).isNotNull() & (F.col(f"{row}.op") != "d")


def summed(state: KeyedState, deltas: DataFrame, keys: DataFrame, batch: int) -> DataFrame:
    """Sums before and after ``deltas``: the keys, old and new (structs of sums), and ``moved``.

    Covers the groups of ``deltas`` and all groups under ``keys``.
    """
    old = state.lookup(keys, batch).withColumn("moved", F.lit(False))
    both = old.union(deltas.select(*state.keys, *state.values, F.lit(True)))

    def sums(rows: Column) -> Column:
        return F.struct(*(F.sum(F.when(rows, F.col(v)).otherwise(0)).alias(v) for v in state.values))

    return both.groupBy(*state.keys).agg(
        sums(~F.col("moved")).alias("old"), sums(F.lit(True)).alias("new"), F.max("moved").alias("moved"))
