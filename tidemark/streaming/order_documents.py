"""Nested order documents kept up to date while orders, lines, users and products change.

A document shows rows of four tables. An index from each user and product to the orders that show it
leads from a changed row to the documents to write again; all others stay as they are. Lines are also
kept by order, so a document finds its own at once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import changelog as cl
from tidemark.operators import views
from tidemark.schemas import ORDER_DOCUMENT
from tidemark.sinks.documents import keyed_actions
from tidemark.sinks.fs import path_exists, write_text
from tidemark.streaming.jobs import JobFolders
from tidemark.streaming.state import START, KeyedState, altered, kept, live, newest

LINE = "product_id string, price long, quantity decimal(10,0)"
COLUMNS = {
    "orders": "amount long, user_id string, ctime timestamp_ntz, utime timestamp_ntz",
    "order_items": f"order_id string, {LINE}",
    "users": "name string",
    "products": "title string",
}


def _owner(kind: str, column: str) -> Column:
    return F.concat(F.lit(f"{kind} "), column).alias("owner")


def _versions(found: DataFrame) -> DataFrame:
    """Rows before a change, not live any more, and after it."""
    old = found.where("old IS NOT NULL").select("id", "old.*", F.lit(False).alias("live"))
    return old.union(found.select("id", "new.*", live("new").alias("live")))


def _in_force(rows: DataFrame, state: KeyedState) -> DataFrame:
    """One row per key of ``state``, a live one if there is any."""
    values = F.struct("live", *(name for name in state.values if name != "live"))
    return rows.groupBy(*state.keys).agg(F.max(values).alias("_row")).select(*state.keys, "_row.*")


class OrderDocuments:
    """Keeps the index ``name`` equal to the nested documents over the starting rows plus changes."""

    def __init__(self, spark: SparkSession, index, folders: JobFolders,
                 name: str = "order_documents_sink", **sizes: int):
        self.spark, self.index, self.folders, self.name = spark, index, folders, name
        self.rows = {table: KeyedState(spark, f"{folders.state}/{table}", f"id string, seq long, op string, {columns}",
                                       ["id"], **sizes) for table, columns in COLUMNS.items()}
        # Lines by their order, with all that its document shows of them.
        self.lines = KeyedState(spark, f"{folders.state}/lines", f"order_id string, id string, live boolean, {LINE}",
                                ["order_id", "id"], **sizes)
        # Which order shows a product or user, by the line or order that leads there.
        self.shown = KeyedState(spark, f"{folders.state}/shown", "owner string, member string, live boolean, order_id string",
                                ["owner", "member"], **sizes)

    @staticmethod
    def _entries(lines: DataFrame, orders: DataFrame) -> DataFrame:
        """What leads from the products of ``lines`` and the users of ``orders`` to documents."""
        def entries(rows: DataFrame, owner: str, order: str) -> DataFrame:
            return rows.select(_owner(owner, owner), F.col("id").alias("member"), "live", F.col(order).alias("order_id"))

        return entries(lines, "product_id", "order_id").union(entries(orders, "user_id", "id")).where("owner IS NOT NULL")

    def load(self, read: Callable[[str], DataFrame]) -> None:
        """Store the starting rows and write all documents, unless an earlier start did."""
        loaded = f"{self.folders.state}/start-loaded"
        if path_exists(self.spark, loaded):
            return
        for table, state in self.rows.items():
            if state.loaded() is None:
                state.load(read(table).select("id", F.lit(0).alias("seq"), F.lit(cl.SNAPSHOT_OP).alias("op"),
                                              *state.values[2:]))
        rows = {table: state.loaded() for table, state in self.rows.items()}
        lines, orders = (rows[table].withColumn("live", F.lit(True)) for table in ("order_items", "orders"))
        self.lines.load(lines.where("order_id IS NOT NULL"))
        self.shown.load(self._entries(lines, orders))
        documents = views.order_documents(*(rows[table] for table in ("orders", "order_items", "users", "products")))
        self.index.write(keyed_actions(documents, self.name, ["id"], ORDER_DOCUMENT.names), self.name, START)
        write_text(self.spark, loaded, "")

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Write the documents that one batch of change envelopes affects."""
        batch, step = batch_id + 1, f"{self.folders.state}/step"
        for state in (*self.rows.values(), self.lines, self.shown):
            state.merge(batch)
        found = {}
        for table, state in self.rows.items():
            decoded = kept(cl.decode_changes(changes, table).select(*state.schema.names), f"{step}/changes")
            found[table] = kept(newest(state, decoded, batch).where(altered()), f"{step}/{table}")
            state.write(found[table].select("id", "new.*"), batch)
        lines, orders = (_versions(found[table]) for table in ("order_items", "orders"))
        self.lines.write(_in_force(lines.where("order_id IS NOT NULL"), self.lines), batch)
        self.shown.write(_in_force(self._entries(lines, orders), self.shown), batch)

        affected = kept(self._affected(found, batch), f"{step}/affected")
        actions = keyed_actions(self._documents(affected, batch, step), self.name, ["id"], ORDER_DOCUMENT.names,
                                version=F.lit(batch))
        gone = keyed_actions(found["orders"].where(~live("new")), self.name, ["id"], ["id"],
                             version=F.lit(batch), op=F.lit("d"))
        self.index.write(actions.unionByName(gone), self.name, batch)

    def _affected(self, found: dict[str, DataFrame], batch: int) -> DataFrame:
        """Orders whose documents show a row that the batch altered: id."""
        def seen(row: str, column: str) -> Column:
            return F.when(live(row), F.col(f"{row}.{column}"))

        users, products = (found[table].where(~seen("old", column).eqNullSafe(seen("new", column))).select("id")
                           for table, column in (("users", "name"), ("products", "title")))
        owners = users.select(_owner("user_id", "id")).union(products.select(_owner("product_id", "id")))
        showing = self.shown.lookup(owners.distinct(), batch, after=True).where("live")
        moved = found["order_items"].select(F.explode(F.array("old.order_id", "new.order_id")).alias("id"))
        return (found["orders"].select("id").union(moved).union(showing.select("order_id"))
                .where("id IS NOT NULL").distinct())

    def _documents(self, orders: DataFrame, batch: int, step: str) -> DataFrame:
        """The documents of ``orders`` (id) as they are after ``batch``."""
        def current(table: str, ids: DataFrame) -> DataFrame:
            rows = self.rows[table].lookup(ids.toDF("id").where("id IS NOT NULL").distinct(), batch, after=True)
            return kept(rows.where("op <> 'd'"), f"{step}/shown-{table}")

        shown = current("orders", orders)
        lines = kept(self.lines.lookup(shown.select("id"), batch, after=True).where("live"), f"{step}/shown-lines")
        return views.order_documents(shown, lines, current("users", shown.select("user_id")),
                                     current("products", lines.select("product_id")))

    def start(self, changes: DataFrame) -> StreamingQuery:
        return (changes.writeStream.foreachBatch(self.apply)
                .option("checkpointLocation", self.folders.checkpoint).start())
