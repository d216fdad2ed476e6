"""Readers for the shop database: snapshot tables and the committed change log.

A *snapshot* is the table as of the moment the change log starts; the *change log* holds one
envelope per committed change (seq, source_table, op, ts, arrived_at, before, after), where
``before``/``after`` are JSON texts of the whole row. Readers conform both to the declared
layouts in :mod:`tidemark.schemas` by column name, so extra physical columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.schemas import CHANGE_ENVELOPE, TABLE_SCHEMAS, TOPIC_RECORD
from tidemark.sources.ranges import SAMPLE_KEYS, Range, even_ranges


def conform(df: DataFrame, schema) -> DataFrame:
    """Select ``schema``'s columns by name and cast them to its types; missing ones are null."""
    present = set(df.columns)
    return df.select([
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def range_predicates(ranges: list[Range], key: str = "id") -> list[str]:
    """The ranges as SQL conditions on the raw key; rows without a key are in the first one."""
    def quoted(value: str) -> str:
        return "'" + value.replace("'", "''") + "'"

    found = []
    for first, beyond in ranges:
        sides = ([f"{key} >= {quoted(first)}"] if first is not None else []) + (
            [f"{key} < {quoted(beyond)}"] if beyond is not None else [])
        inside = " AND ".join(sides) or "1 = 1"
        found.append(f"({inside}) OR {key} IS NULL" if first is None else inside)
    return found


class ParquetShop:
    """A shop database landed as Parquet: ``<root>/<prefix><table>.parquet`` per table.

    Parquet scans split by row group, so every table is read in parallel key-independent
    ranges; filters and column pruning reach the scan.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "shop_",
                 changes_name: str = "changes"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self.changes_name = changes_name

    def path(self, name: str) -> str:
        return f"{self.root}/{self.prefix}{name}.parquet"

    def snapshot(self, table: str) -> DataFrame:
        """The snapshot rows of ``table`` in its declared layout."""
        return conform(self.spark.read.parquet(self.path(table)), TABLE_SCHEMAS[table])

    def changes(self) -> DataFrame:
        """Every delivered change envelope, repeats included."""
        return conform(self.spark.read.parquet(self.path(self.changes_name)), CHANGE_ENVELOPE)


class JdbcShop:
    """A shop database read over JDBC, each snapshot in parallel ranges of its key.

    Ranges are cut from a sample of the ids and ask for the raw id, so the database answers each
    from its primary index; one task reads one range. ``hash_expr`` is a whole number that chooses the
    sample. Changes come from the change topic (:func:`changes_from_kafka`), not from the database.
    """

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str],
                 partitions: int = 64, hash_expr: str = "CRC32(id)"):
        self.spark = spark
        self.url = url
        self.properties = properties
        self.partitions = partitions
        self.hash_expr = hash_expr

    def _query(self, sql: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, f"({sql}) q", properties=self.properties)

    def key_ranges(self, table: str) -> list[str]:
        """Predicates that together hold every row once, in the database's own order of ids."""
        rows = self._query(f"SELECT COUNT(*) n FROM {table}").first()["n"]
        every = max(1, int(rows) // SAMPLE_KEYS)
        sample = self._query(f"SELECT id FROM {table} WHERE MOD({self.hash_expr}, {every}) = 0 ORDER BY id LIMIT {4 * SAMPLE_KEYS}")
        return range_predicates(even_ranges([row["id"] for row in sample.collect()], self.partitions))

    def snapshot(self, table: str) -> DataFrame:
        df = self.spark.read.jdbc(self.url, table, predicates=self.key_ranges(table),
                                  properties=self.properties)
        return conform(df, TABLE_SCHEMAS[table])


def changes_from_kafka(spark: SparkSession, servers: str, topic: str,
                       starting_offsets: str = "earliest") -> DataFrame:
    """Stream change envelopes from a topic whose values are envelope JSON."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    env = F.from_json(F.col("value").cast("string"), CHANGE_ENVELOPE)
    return raw.select(env.alias("e"), F.col("timestamp").alias("_arrived")).select(
        *[F.col(f"e.{f.name}").alias(f.name) for f in CHANGE_ENVELOPE.fields
          if f.name != "arrived_at"],
        F.coalesce(F.col("e.arrived_at"), F.col("_arrived")).alias("arrived_at"))


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """A topic landed as Parquet in Kafka's record layout (partition, offset, ts, key, value)."""
    return conform(spark.read.parquet(path), TOPIC_RECORD)


def topic_from_kafka(spark: SparkSession, servers: str, topic: str,
                     starting_offsets: str = "earliest",
                     group_id: str | None = None) -> DataFrame:
    """Stream a topic in the same record layout; ``group_id`` names the consumer group."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    return reader.load().select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"))
