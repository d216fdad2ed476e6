"""Join-and-aggregate views kept up to date while orders and order lines change.

A batch costs what it touches. Changed lines move the sums that their orders hold; changed orders
and moved sums then move the totals of users or products. A hot group is never counted again from
its lines, and no table is read beyond the folders of the keys in question.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import changelog as cl
from tidemark.sinks.documents import keyed_actions
from tidemark.sinks.fs import path_exists, write_text
from tidemark.streaming.jobs import JobFolders
from tidemark.streaming.state import START, KeyedState, altered, kept, live, newest, summed


@dataclass(frozen=True)
class ViewSpec:
    """A view over matched lines: per ``key`` group, n lines, total of ``summed`` (or None).

    ``value`` names the published column: the line count when ``summed`` is None, else the
    sum of ``summed`` (null when every summed value is null). ``of_order`` tells whether the group
    is a column of the order; else it is one of the line.
    """
    name: str
    index: str
    key: str
    value: str
    summed: str | None
    of_order: bool


USER_SPEND = ViewSpec("user_spend", "user_prices_sink", "user_id", "price1", "price", True)
PRODUCT_SALES = ViewSpec("product_sales", "products_sale_sink", "product_id", "quantity", None, False)

SUMS = ("n", "total", "valued")
COLUMNS = {"order_items": ["order_id", "product_id", "price"], "orders": ["user_id"]}
POSITION = ("log_file", "log_pos")


class ViewStream:
    """Keeps a view's index equal to the view over its starting rows plus the changes so far.

    The starting rows may have been read while the shop kept changing. Then each carries the log
    position of the last change it contains (log_file, log_pos), the changes carry theirs, and a
    change that its row contains already is left out. One without a position is newer than any row.
    """

    def __init__(self, spark: SparkSession, spec: ViewSpec, index, folders: JobFolders,
                 positioned: bool = False, **sizes: int):
        self.spark, self.spec, self.index, self.folders = spark, spec, index, folders

        def state(name: str, columns: str, *keys: str) -> KeyedState:
            return KeyedState(spark, f"{folders.state}/{name}", columns, list(keys), **sizes)

        sums = ", ".join(f"{name} long" for name in SUMS)
        self.position = list(POSITION) if positioned else []
        version = "id string, seq long, op string" + "".join(f", {name} long" for name in self.position)
        self.rows = {
            "order_items": state("lines", f"{version}, order_id string, product_id string, price long", "id"),
            "orders": state("orders", f"{version}, user_id string", "id")}
        # What the lines of an order come to, by product if that is what the view groups by.
        self.held = state("held", f"order_id string, part string, {sums}", "order_id", "part")
        self.totals = state("totals", f"g string, {sums}", "g")

    def _sums(self, lines: DataFrame, sign: Column) -> DataFrame:
        """What ``lines`` add to their orders, by part."""
        spec = self.spec
        part = F.lit(None).cast("string") if spec.of_order else F.col(spec.key)
        total = F.coalesce(F.col(spec.summed), F.lit(0)) if spec.summed else F.lit(0)
        valued = F.col(spec.summed).isNotNull().cast("long") if spec.summed else F.lit(1)
        return (lines.where("order_id IS NOT NULL").groupBy("order_id", part.alias("part"))
                .agg(F.sum(sign).alias("n"), F.sum(total * sign).alias("total"), F.sum(valued * sign).alias("valued")))

    def _group(self, order: str) -> Column:
        return F.col(f"{order}.{self.spec.key}" if self.spec.of_order else "part")

    def _actions(self, totals: DataFrame, batch: int) -> DataFrame:
        spec = self.spec
        value = F.when(F.col("valued") > 0, F.col("total")) if spec.summed else F.col("n")
        rows = totals.select(F.col("g").alias("id"), value.cast("long").alias(spec.value),
                             F.when(F.col("n") > 0, "u").otherwise("d").alias("_op"))
        return keyed_actions(rows, spec.index, ["id"], ["id", spec.value], version=F.lit(batch), op=F.col("_op"))

    def load(self, read: Callable[[str], DataFrame]) -> None:
        """Store the starting rows and publish their totals, unless an earlier start did.

        ``read`` gives the rows of a table. Each table is read once; a restart goes on with the
        stored rows, whatever the shop holds by then.
        """
        loaded = f"{self.folders.state}/start-loaded"
        if path_exists(self.spark, loaded):
            return
        for table, state in self.rows.items():
            if state.loaded() is None:
                state.load(read(table).select("id", F.lit(0).alias("seq"), F.lit(cl.SNAPSHOT_OP).alias("op"),
                                              *self.position, *COLUMNS[table]))
        lines, orders = (state.loaded() for state in self.rows.values())
        self.held.load(self._sums(lines, F.lit(1)))
        order = orders.select(F.col("id").alias("order_id"), F.struct("user_id").alias("order"))
        self.totals.load(self.held.loaded().join(order, "order_id").groupBy(self._group("order").alias("g")).agg(
            *(F.sum(name).alias(name) for name in SUMS)))
        self.index.write(self._actions(self.totals.loaded(), START), self.spec.index, START)
        write_text(self.spark, loaded, "")

    def _kept(self, rows: DataFrame, step: str) -> DataFrame:
        return kept(rows, f"{self.folders.state}/step/{step}")

    def _newest(self, decoded: DataFrame, table: str, batch: int, ids: DataFrame | None = None) -> DataFrame:
        """The rows of ``table`` before and after the batch, which is stored."""
        state = self.rows[table]
        changes = decoded.where(F.col("source_table") == table).select(*state.schema.names)
        found = self._kept(newest(state, changes, batch, ids), table)
        state.write(found.where(altered()).select("id", "new.*"), batch)
        return found

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Bring the state and the index up to date with one batch of change envelopes."""
        batch = batch_id + 1
        for state in (*self.rows.values(), self.held, self.totals):
            state.merge(batch)
        lines, orders = (cl.decode_changes(changes, table, tuple(self.position)).select(
            F.lit(table).alias("source_table"), *state.schema.names) for table, state in self.rows.items())
        decoded = self._kept(lines.unionByName(orders, allowMissingColumns=True), "changes")

        lines = self._newest(decoded, "order_items", batch)
        versions = F.array(*(F.struct(F.lit(sign).alias("sign"), live(row).alias("live"), F.col(row).alias("row"))
                             for row, sign in (("old", -1), ("new", 1))))
        moves = self._sums(lines.where(altered()).select(F.inline(versions)).where("live").select("sign", "row.*"),
                           F.col("sign"))
        orders = self._newest(decoded, "orders", batch, moves.select(F.col("order_id").alias("id")))

        touched = orders.select(F.col("id").alias("order_id")).union(moves.select("order_id")).distinct()
        held = self._kept(summed(self.held, moves, touched, batch), "held")
        self.held.write(held.where("moved").select("order_id", "part", "new.*"), batch)
        shares = F.array(*(F.struct(
            live(f"{when}_order").alias("live"), self._group(f"{when}_order").alias("g"),
            *((F.col(f"{when}.{name}") * sign).alias(name) for name in SUMS))
            for when, sign in (("old", -1), ("new", 1))))
        order = orders.select(F.col("id").alias("order_id"), F.col("old").alias("old_order"), F.col("new").alias("new_order"))
        deltas = self._kept(held.join(order, "order_id").select(F.inline(shares)).where("live").groupBy("g")
                            .agg(*(F.sum(name).alias(name) for name in SUMS))
                            .where(" OR ".join(f"{name} <> 0" for name in SUMS)), "deltas")
        totals = self.totals.write(
            summed(self.totals, deltas, deltas.select("g"), batch).select("g", "new.*"), batch)
        self.index.write(self._actions(totals, batch), self.spec.index, batch)

    def start(self, changes: DataFrame) -> StreamingQuery:
        return (changes.writeStream.foreachBatch(self.apply)
                .option("checkpointLocation", self.folders.checkpoint).start())
