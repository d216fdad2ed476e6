"""Approximate nearest neighbours by several shifted Hilbert curves.

Each curve projects the vectors on a few random directions, shifts them and orders them along
a Hilbert curve, so rows that are near in space tend to be near in order. Spark sorts every
curve by ranges and cuts it into pages. The queries of a page are compared with the pages
around it; the best rows over all curves, by exact score, are the answer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import store
from tidemark.llm.vectors import (FOUND_SCHEMA, Nearest, answers, at_least_kth, distinct_vectors,
                                  finite, matrix)
from tidemark.session import run_folder

DIRECTIONS = 6
BITS = 10
PAGE_ROWS = 1024
PAGE_SCHEMA = ("curve int, part int, page int, names binary, vectors binary, "
               "asked_names binary, asked_vectors binary")


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of cell numbers (below 2**bits, per direction)."""
    axes = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        half, below = 1 << level, (1 << level) - 1
        for axis in axes:  # undo the turn that the curve takes in each upper half
            upper = (axis & half) != 0
            swapped = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, swapped)
            axis ^= swapped
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turn = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> level) & 1, (1 << level) - 1, 0)
    axes ^= turn
    keys = np.zeros_like(turn)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((axis >> level) & 1)
    return keys


def curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Keys of ``vectors`` on one curve, whose directions and shift follow from its number."""
    draw = np.random.default_rng(curve)
    size = vectors.shape[1]
    directions = draw.normal(size=(size, min(DIRECTIONS, size)))
    directions /= np.linalg.norm(directions, axis=0)
    # Unit vectors spread by about 1 / sqrt(size) along any direction.
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    places = unit @ directions * math.sqrt(size) / 4 + 0.5 + draw.uniform(
        -0.1, 0.1, directions.shape[1])
    cells = (np.clip(places, 0, 1 - 1e-9) * (1 << BITS)).astype(np.int64)
    return hilbert_keys(cells, BITS)


def _on_curves(curves: int):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                vectors = matrix(batch["vector"]).astype(np.float64)
                for curve in range(curves):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(batch), curve, np.int32)),
                         pa.array(curve_keys(vectors, curve)),
                         batch["name"], batch["asked"], batch["vector"]],
                        ["curve", "key", "name", "asked", "vector"])
    return place


def _page_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the sorted rows of a partition into pages; a page stays on one curve."""
    from pyspark import TaskContext

    part, page = TaskContext.get().partitionId(), 0
    for batch in batches:
        curves = batch["curve"].to_numpy()
        ends = [*np.flatnonzero(np.diff(curves)) + 1, len(batch)] if len(batch) else []
        first = 0
        for end in ends:
            for start in range(first, end, PAGE_ROWS):
                rows = batch.slice(start, min(PAGE_ROWS, end - start))
                names, vectors = rows["name"].to_numpy(), matrix(rows["vector"])
                asked = rows["asked"].to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_pylist([{
                    "curve": int(curves[start]), "part": part, "page": page,
                    "names": names.tobytes(), "vectors": vectors.tobytes(),
                    "asked_names": names[asked].tobytes(),
                    "asked_vectors": vectors[asked].tobytes()}],
                    pa.schema([("curve", pa.int32()), ("part", pa.int32()), ("page", pa.int32()),
                               *[(x, pa.binary()) for x in (
                                   "names", "vectors", "asked_names", "asked_vectors")]]))
                page += 1
            first = end


def _compare(kept: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = Nearest(kept)
        for batch in batches:
            for row in range(len(batch)):
                asked, names = (np.frombuffer(batch[x][row].as_buffer(), np.int64)
                                for x in ("asked_names", "names"))
                ours, theirs = (np.frombuffer(batch[x][row].as_buffer(), np.float32)
                                .astype(np.float64).reshape(len(n), -1)
                                for x, n in (("asked_vectors", asked), ("vectors", names)))
                i, j = at_least_kth(ours @ theirs.T, kept)
                nearest.add(asked[i], names[j], np.einsum("ij,ij->i", ours[i], theirs[j]))
        yield from nearest.batches()
    return compare


def search(rows: DataFrame, every: int, k: int, curves: int = 16, share: float = 0.06,
           least_rows: int = 2048) -> DataFrame:
    """The ``k`` nearest rows by inner product of every row whose vec_id ``every`` divides.

    ``rows`` holds vec_id (long) and embedding (array of floats). Returns query_id, rank,
    vec_id and score, ties to the smaller vec_id. Null, empty and zero vectors, vectors with a
    null or non-finite component and rows without a vec_id take no part; vectors have one
    length. Each curve compares a query with about ``share`` of all rows, ``least_rows`` at
    least, so a small table is searched whole. How much is needed depends on the data: rows
    spread evenly in many dimensions need the default, rows in tight groups far less.
    """
    spark = rows.sparkSession
    folder = run_folder(spark, "curve-search")
    known = rows.where(F.col("vec_id").isNotNull() & finite(F.col("embedding")) & F.exists(
        "embedding", lambda x: x != 0)).select(
        "vec_id", F.col("embedding").cast("array<float>").alias("vector"))
    distinct = store(distinct_vectors(known, every, k + 1), f"{folder}/distinct")
    around = math.ceil(max(share * distinct.count(), least_rows) / PAGE_ROWS / 2)

    order = ["curve", "key", "name"]
    pages = (distinct.mapInArrow(
        _on_curves(curves), "curve int, key long, name long, asked boolean, vector array<float>")
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(_page_rows, PAGE_SCHEMA))
    pages = store(pages, f"{folder}/pages")
    # One short row per page.
    numbers = pages.select("curve", "part", "page", F.row_number().over(
        Window.partitionBy("curve").orderBy("part", "page")).alias("number"))
    pages = pages.join(numbers, ["curve", "part", "page"])
    asking = pages.where(F.length("asked_names") > 0).select(
        "curve", "asked_names", "asked_vectors",
        F.explode(F.sequence(F.col("number") - around, F.col("number") + around)).alias("number"))
    found = asking.join(pages.select("curve", "number", "names", "vectors"),
                        ["curve", "number"]).select(
        "asked_names", "asked_vectors", "names", "vectors").mapInArrow(
        _compare(k + 1), FOUND_SCHEMA)
    return answers(known, distinct, found, every, k)


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return search(spark.read.parquet(f"{tables}/embeddings.parquet"), every=20, k=20)
