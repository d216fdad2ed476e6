"""Exact search for the largest inner products with a paged metric tree.

The tree has three levels: pivots, nodes of rows around one pivot, and pages of a node. Rows
lie in order of their distance to the pivot, which every row stores, so nodes and pages are
rings with an inner and an outer (covering) radius. With d(q, x) >= |d(q, p) - d(x, p)| and
2 q.x = |q|^2 + |x|^2 - d(q, x)^2, these distances bound a score before it is computed. A query
first searches the node it lies in, then visits the nodes, pages and rows that can still beat
its best scores so far, most promising pages first.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import store
from tidemark.llm.vectors import (FOUND_SCHEMA, Nearest, answers, at_least_kth, distinct_vectors,
                                  finite, matrix)
from tidemark.session import run_folder

PIVOTS = 16
NODE_ROWS = 4096
PAGE_ROWS = 256
# Share of a bound by which rounding may understate it.
ROUNDING = 1e-9

BLOBS = ("names", "distances", "vectors", "asked_names", "asked_vectors")
NODE_SCHEMA = ("node long, pivot int, inner double, outer double, length double, "
               + ", ".join(f"{x} binary" for x in BLOBS))
VISIT_SCHEMA = "node long, asked_names binary, asked_vectors binary, reached binary"


class Node(NamedTuple):
    """What the search needs to know of a node before it opens it: 40 bytes each."""

    node: np.ndarray
    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    length: np.ndarray


def bounds(asked_squares, asked_distances, squares, inner, outer) -> np.ndarray:
    """Largest inner product each asked vector can have with rows of a ring (asked x rings)."""
    gap = np.maximum(0, np.maximum(asked_distances - outer, inner - asked_distances))
    bound = (asked_squares + squares - gap * gap) / 2
    return bound + ROUNDING * (asked_squares + squares)


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(0, squares))


def search_node(asked: np.ndarray, reached: np.ndarray, pivot: np.ndarray, distances: np.ndarray,
                vectors: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Asked rows, node rows and scores that may belong to the ``k`` best; raises ``reached``.

    ``reached`` holds the k-th best score of each asked vector so far.
    """
    squares, asked_squares = (vectors ** 2).sum(1), (asked ** 2).sum(1)[:, None]
    own = _distances(asked, pivot[None])
    firsts = np.arange(0, len(vectors), PAGE_ROWS)
    lasts = np.minimum(firsts + PAGE_ROWS, len(vectors)) - 1
    promise = bounds(asked_squares, own, np.maximum.reduceat(squares, firsts),
                     distances[firsts], distances[lasts])
    best = np.repeat(reached[:, None], k, axis=1)
    # Scores below the first ``reached`` are no use, equal ones are.
    for page in np.argsort(-promise.max(0)):
        open_ = np.flatnonzero(promise[:, page] >= reached)
        if len(open_):
            rows = np.arange(firsts[page], lasts[page] + 1)
            close = bounds(asked_squares[open_], own[open_], squares[rows], distances[rows],
                           distances[rows]) >= reached[open_, None]
            rows = rows[close.any(0)]
            if not len(rows):
                continue
            scores = asked[open_] @ vectors[rows].T
            i, j = at_least_kth(scores, k)
            useful = scores[i, j] >= reached[open_[i]]
            i, j = i[useful], j[useful]
            yield open_[i], rows[j], scores[i, j]
            both = np.concatenate([best[open_], scores], axis=1)
            best[open_] = np.partition(both, -k, axis=1)[:, -k:]
            reached[open_] = np.maximum(reached[open_], best[open_].min(1))


def _build(pivots: np.ndarray):
    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                far = _distances(matrix(batch["vector"]).astype(np.float64), pivots)
                pivot = far.argmin(1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pivot.astype(np.int32)), pa.array(far[np.arange(len(far)), pivot]),
                     batch["name"], batch["asked"], batch["vector"]],
                    ["pivot", "distance", "name", "asked", "vector"])
    return nearest


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the sorted rows of a partition into nodes of one pivot each."""
    node = TaskContext.get().partitionId() << 32
    for batch in batches:
        pivots = batch["pivot"].to_numpy()
        ends = [*np.flatnonzero(np.diff(pivots)) + 1, len(batch)] if len(batch) else []
        first = 0
        for end in ends:
            for start in range(first, end, NODE_ROWS):
                rows = batch.slice(start, min(NODE_ROWS, end - start))
                names, distances = rows["name"].to_numpy(), rows["distance"].to_numpy()
                vectors = matrix(rows["vector"])
                asked = rows["asked"].to_numpy(zero_copy_only=False)
                blobs = (names, distances, vectors, names[asked], vectors[asked])
                length = np.linalg.norm(vectors.astype(np.float64), axis=1).max()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([node]), pa.array([pivots[start]], pa.int32()),
                     pa.array([distances[0]]), pa.array([distances[-1]]), pa.array([length]),
                     *[pa.array([x.tobytes()], pa.binary()) for x in blobs]],
                    ["node", "pivot", "inner", "outer", "length", *BLOBS])
                node += 1
            first = end


def _read(batch: pa.RecordBatch, row: int, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(batch[column][row].as_buffer(), kind)


def _vectors(batch: pa.RecordBatch, row: int, column: str, size: int) -> np.ndarray:
    return _read(batch, row, column, np.int64).reshape(-1, size).astype(np.float64)


def _descend(pivots: np.ndarray, nodes: Node, k: int):
    """Search each query's own node and name the nodes that can still improve on it."""
    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                asked = _vectors(batch, row, "asked_vectors", pivots.shape[1])
                names = _read(batch, row, "asked_names", np.int64)
                reached = np.full(len(asked), -np.inf)
                for _ in search_node(asked, reached, pivots[batch["pivot"][row].as_py()],
                                     _read(batch, row, "distances", np.float64),
                                     _vectors(batch, row, "vectors", pivots.shape[1]), k):
                    pass
                promise = bounds((asked ** 2).sum(1)[:, None],
                                 _distances(asked, pivots)[:, nodes.pivot], nodes.length ** 2,
                                 nodes.inner, nodes.outer) >= reached[:, None]
                for node in np.flatnonzero(promise.any(0)):
                    going = promise[:, node]
                    blobs = (names[going], asked[going].astype(np.int64), reached[going])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(nodes.node[node])]),
                         *[pa.array([x.tobytes()], pa.binary()) for x in blobs]],
                        ["node", "asked_names", "asked_vectors", "reached"])
    return descend


def _visit(pivots: np.ndarray, k: int):
    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = Nearest(k)
        for batch in batches:
            for row in range(len(batch)):
                asked_names, names = (_read(batch, row, x, np.int64)
                                      for x in ("asked_names", "names"))
                for i, j, scores in search_node(
                        _vectors(batch, row, "asked_vectors", pivots.shape[1]),
                        _read(batch, row, "reached", np.float64).copy(),
                        pivots[batch["pivot"][row].as_py()],
                        _read(batch, row, "distances", np.float64),
                        _vectors(batch, row, "vectors", pivots.shape[1]), k):
                    nearest.add(asked_names[i], names[j], scores)
        yield from nearest.batches()
    return visit


def search(rows: DataFrame, every: int, k: int) -> DataFrame:
    """The ``k`` largest inner products of every row whose vec_id ``every`` divides.

    ``rows`` holds vec_id (long) and vector (array of whole numbers, one length). Returns query_id, rank,
    vec_id and score (long), ties to the smaller vec_id. Rows without a vec_id or vector take
    no part. Exact while scores stay below 2**53. The pivots are a fixed number of rows; the
    driver also holds five numbers for every node of up to 4096 distinct vectors.
    """
    spark = rows.sparkSession
    folder = run_folder(spark, "metric-tree")
    known = rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).select(
        "vec_id", F.col("vector").cast("array<long>").alias("vector"))
    distinct = store(distinct_vectors(known, every, k + 1), f"{folder}/distinct")
    chosen = distinct.orderBy(F.xxhash64("vector"), "name").limit(PIVOTS).select("vector").collect()
    pivots = np.array([r["vector"] for r in chosen] or np.empty((0, 0)), np.float64)

    order = ["pivot", "distance", "name"]
    nodes = store(
        distinct.mapInArrow(_build(pivots), "pivot int, distance double, name long, "
                                            "asked boolean, vector array<long>")
        .repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_nodes, NODE_SCHEMA),
        f"{folder}/nodes")
    table = nodes.select(*Node._fields).toPandas()
    known_nodes = Node(*[table[x].to_numpy() for x in Node._fields])
    visits = nodes.where(F.length("asked_names") > 0).mapInArrow(
        _descend(pivots, known_nodes, k + 1), VISIT_SCHEMA)
    found = visits.join(nodes.drop("asked_names", "asked_vectors"), "node").mapInArrow(
        _visit(pivots, k + 1), FOUND_SCHEMA)
    return answers(known, distinct, found, every, k).withColumn("score", F.col("score").cast("long"))


def largest_products(spark: SparkSession, tables: str) -> DataFrame:
    """The 5 best embeddings for every fiftieth one, on components scaled to whole numbers."""
    scaled = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").where(finite(F.col("embedding")))
    return search(rows.select("vec_id", scaled.alias("vector")), every=50, k=5)
