"""What the vector searches share: distinct vectors, pages of them, and merged answers.

Rows with equal vectors score alike, so a search runs over distinct vectors. Each is named by
its smallest vec_id and keeps as many of its smallest vec_ids as one answer can hold; that is
exact, since ties go to smaller vec_ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOUND_SCHEMA = "asked long, near array<struct<far: double, name: long>>"
HELD_ROWS = 1_000_000


def finite(vector: Column) -> Column:
    """Whether a vector exists, has components and all of them are finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))


def distinct_vectors(rows: DataFrame, every: int, kept: int) -> DataFrame:
    """``rows`` (vec_id, vector) by distinct vector: name, ids, asked, vector.

    ``ids`` holds the ``kept`` smallest vec_ids, ``asked`` whether any vec_id of this vector is
    divisible by ``every``. The limit applies before the shuffle, so a vector that very many
    rows share costs no more than another.
    """
    is_query = F.col("vec_id") % every == 0
    smallest = Window.partitionBy("vector", "is_query").orderBy("vec_id")
    few = rows.select("vec_id", "vector", is_query.alias("is_query")).withColumn(
        "rank", F.row_number().over(smallest)).where(F.col("rank") <= kept)
    ids = F.slice(F.array_sort(F.collect_list("vec_id")), 1, kept)
    return few.groupBy("vector").agg(ids.alias("ids"), F.max("is_query").alias("asked")).select(
        F.element_at("ids", 1).alias("name"), "ids", "asked", "vector")


def matrix(column: pa.Array) -> np.ndarray:
    """Equally long lists of numbers as the rows of a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


class Nearest:
    """The best ``kept`` names per asked vector among all scores added."""

    def __init__(self, kept: int):
        self.kept = kept
        self.parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, asked: np.ndarray, names: np.ndarray, scores: np.ndarray) -> None:
        """Equally long arrays; a pair may come again, with the same score."""
        self.parts.append((asked, names, scores))
        self.size += len(asked)
        if self.size > HELD_ROWS:
            self.parts = [self.best()]
            self.size = len(self.parts[0][0])

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        asked, names, scores = (np.concatenate(x) for x in zip(*self.parts))
        order = np.lexsort((names, -scores, asked))
        asked, names, scores = asked[order], names[order], scores[order]
        fresh = np.ones(len(asked), bool)
        fresh[1:] = (asked[1:] != asked[:-1]) | (names[1:] != names[:-1])
        asked, names, scores = asked[fresh], names[fresh], scores[fresh]
        first = np.searchsorted(asked, asked)
        best = np.arange(len(asked)) - first < self.kept
        return asked[best], names[best], scores[best]

    def batches(self) -> Iterator[pa.RecordBatch]:
        """A row per asked vector with its list of negated scores and names."""
        if self.parts:
            asked, names, scores = self.best()
            firsts = np.flatnonzero(np.diff(asked, prepend=asked[:1] - 1))
            near = pa.StructArray.from_arrays([pa.array(-scores), pa.array(names)], ["far", "name"])
            ends = pa.array(np.append(firsts, len(asked)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(asked[firsts]), pa.ListArray.from_arrays(ends, near)], ["asked", "near"])


def at_least_kth(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the scores that reach the ``k``-th largest of their row."""
    if scores.shape[1] > k:
        least = np.partition(scores, -k, axis=1)[:, -k]
        return np.nonzero(scores >= least[:, None])
    return np.nonzero(np.isfinite(scores))


def answers(rows: DataFrame, distinct: DataFrame, found: DataFrame, every: int,
            k: int) -> DataFrame:
    """The ``k`` nearest rows of every asked row: query_id, rank, vec_id, score.

    ``found`` lists the best names per asked vector, ``k`` + 1 at least, itself included; every
    task of a search adds one list. All copies of a vector share one answer, from which each
    drops itself.
    """
    lists = found.groupBy("asked").agg(
        F.array_sort(F.flatten(F.collect_list("near"))).alias("near"))
    # A pair that several lists hold stands there several times in a row.
    once = F.filter("near", lambda x, i: (i == 0) | (
        x["name"] != F.col("near")[F.greatest(i - 1, F.lit(0))]["name"]))
    names = lists.select("asked", F.explode(F.slice(once, 1, k + 1)).alias("x")).select(
        "asked", "x.name", (-F.col("x.far")).alias("score"))
    nearest = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id")))
    lists = (names.join(distinct.select("name", "ids"), "name")
             .select("asked", "score", F.explode("ids").alias("vec_id"))
             .groupBy("asked").agg(F.slice(nearest, 1, k + 1).alias("nearest")))
    queries = rows.where(F.col("vec_id") % every == 0).join(
        distinct.where("asked").select("vector", F.col("name").alias("asked")), "vector")
    own = queries.join(lists, "asked").select(
        F.col("vec_id").alias("query_id"),
        F.slice(F.filter("nearest", lambda x: x["vec_id"] != F.col("vec_id")), 1, k).alias("near"))
    return own.select("query_id", F.posexplode("near")).select(
        "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id",
        (-F.col("col.far")).alias("score"))
