"""How text filters interact: what each removes at every place of every order they can run in.

Documents are counted once by source and by which filters they fail. The counts of a source form
a tensor with one axis of length two per filter, and each figure is a contraction of it: along
each axis it takes the documents that pass, those that fail, or all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
COUNTS = ("n", "n_good", "n_toxic")
MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
REPORT = "part string, filter_order string, step int, " + ", ".join(f"{m} long" for m in MEASURES)
# Sources whose reports are made at a time.
PARTS_AT_ONCE = 64


def text_filters(text: Column) -> dict[str, Column]:
    """By letter, whether a text (not null) fails the filter; words stand between ASCII white space."""
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_counts(documents: DataFrame, labels: DataFrame, filters: dict[str, Column],
                   copies: str) -> DataFrame:
    """Documents by part and set of failed filters: part, failed (letters), n, n_good, n_toxic.

    ``filters`` are conditions on the column text; the filter named ``copies`` is added, which a
    document fails if a smaller doc_id has the same text. Rows of one text are summed before they
    meet, so thousands of copies weigh no more than a few.
    """
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.expr("quality = 1")).alias("good"), F.max(F.expr("toxic = 1")).alias("toxic"))
    texts = documents.select(
        F.col("doc_id").alias("id"), F.coalesce("source", F.lit("")).alias("part"),
        F.coalesce("text", F.lit("")).alias("text"))
    failed = F.concat(*(F.when(fails, letter).otherwise("") for letter, fails in filters.items()))
    rows = texts.select("id", "part", F.unhex(F.sha2("text", 256)).alias("content"), failed.alias("failed"))
    kinds = ["content", "part", "failed", "good", "toxic"]
    same = (rows.join(marks, "id", "left").fillna(False, ["good", "toxic"])
            .groupBy("id", *kinds).agg(F.count("*").alias("n"))
            .groupBy(*kinds).agg(F.sum("n").alias("n"), F.min(F.struct(F.col("id").isNull(), "id", "n")).alias("first"),
                                 F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).alias("unnamed")))
    first = same.groupBy("content").agg(F.min("first.id").alias("first_id"))
    # Rows with the smallest id of their text, and those without an id, are no later copies.
    originals = F.when(F.col("first.id") == F.col("first_id"), F.col("first.n")).otherwise(0) + F.col("unnamed")
    split = same.join(first, "content").select(
        "part", "good", "toxic", F.inline(F.array(
            F.struct(F.col("failed"), originals.alias("n")),
            F.struct(F.concat("failed", F.lit(copies)).alias("failed"), (F.col("n") - originals).alias("n")))))
    return split.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("n_good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("n_toxic"))


def contract(tensor: np.ndarray, selected: list[list[tuple[int, int]]]) -> np.ndarray:
    """For each selection, the tensor (part, count, one axis per filter) summed over what it takes."""
    axes = tensor.ndim - 2
    taken = np.array(selected, np.int64)
    operands = [x for axis in range(axes) for x in (taken[:, axis], [axes + 2, axis + 2])]
    return np.einsum(tensor, [0, 1, *range(2, axes + 2)], *operands, [0, axes + 2, 1], optimize=True)


def audit(tensor: np.ndarray, letters: str) -> tuple[list[tuple[str, int]], np.ndarray]:
    """All (order, step) and their measures for each part: parts x steps x MEASURES."""
    steps, gone, kept, failing, only = [], [], [], [], []
    for order in permutations(range(len(letters))):
        name = "".join(letters[axis] for axis in order)
        for step, axis in enumerate(order):
            before = set(order[:step])
            steps.append((name, step + 1))
            others = range(len(letters))
            gone.append([FAIL if i == axis else PASS if i in before else ALL for i in others])
            kept.append([PASS if i == axis or i in before else ALL for i in others])
            failing.append([FAIL if i == axis else ALL for i in others])
            only.append([FAIL if i == axis else PASS for i in others])
    removed = contract(tensor, gone)
    found = np.stack([
        contract(tensor, kept)[..., 0], removed[..., 0],
        contract(tensor, failing)[..., 0] - removed[..., 0], contract(tensor, only)[..., 0],
        removed[..., 1], removed[..., 2], np.zeros_like(removed[..., 0])], axis=2)
    for letter in letters:
        mine = np.array([name[step - 1] == letter for name, step in steps])
        found[:, mine, -1] = removed[:, mine, 0].sum(axis=1, keepdims=True)
    return steps, found


def _reports(letters: str):
    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), PARTS_AT_ONCE):
                rows = batch.slice(first, PARTS_AT_ONCE).to_pylist()
                tensor = np.zeros((len(rows), len(COUNTS)) + (2,) * len(letters), np.int64)
                for i, row in enumerate(rows):
                    for cell in row["cells"]:
                        place = tuple(int(letter in cell["failed"]) for letter in letters)
                        tensor[(i, slice(None), *place)] = [cell[count] for count in COUNTS]
                steps, found = audit(tensor, letters)
                names, numbers = zip(*steps)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([row["part"] for row in rows], len(steps)), pa.string()),
                     pa.array(names * len(rows)), pa.array(numbers * len(rows), pa.int32()),
                     *(pa.array(found[..., i].reshape(-1)) for i in range(len(MEASURES)))],
                    ["part", "filter_order", "step", *MEASURES])
    return reports


def filter_interactions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per source, order of the five filters and step in it, zeros included.

    The filters: A few words, B few distinct words, C many capitals, D symbols, E the text of a
    smaller doc_id. Counts of the source's documents: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (fail this filter but went earlier), ``unique_fails`` (fail no other),
    ``good_lost`` and ``toxic_lost`` (removed here, with that label), and ``shapley``: what the
    filter removes in all orders together. A null source counts as the empty string and a null text
    as an empty one. Repeated rows with one doc_id are no copies of each other, and a row without a
    doc_id is nobody's later copy. Repeated labels of a document count if one of them says so. An
    empty table gives no rows. Other columns are ignored.
    """
    filters = text_filters(F.col("text"))
    letters = "".join(filters) + "E"
    cells = failure_counts(documents, labels, filters, "E").groupBy("part").agg(
        F.collect_list(F.struct("failed", *COUNTS)).alias("cells"))
    return cells.mapInArrow(_reports(letters), REPORT)


def document_filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """The report over all documents and their labels."""
    return filter_interactions(spark.read.parquet(f"{tables}/documents.parquet"),
                               spark.read.parquet(f"{tables}/labels.parquet"))
