"""Packs documents into fixed-length token sequences.

The plan needs only how many pieces have each length, which is at most ``capacity`` numbers
whatever the size of the corpus. Pieces over a third of a sequence are matched first, each
with the longest that fits beside it; no third one ever does. Shorter pieces then go, longest
first, to the tightest gap. The plan gives runs of equal pieces to runs of equal sequences,
and every piece finds its own place by its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import tokens
from tidemark.session import run_folder

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
# Rows of one length that a single task ranks.
RANKED_TOGETHER = 200_000


class Run(NamedTuple):
    """Pieces ``first_rank``... of one length, ``each`` per sequence from ``sequence`` on."""

    length: int
    first_rank: int
    count: int
    each: int
    sequence: int
    offset: int


class _Packer:
    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = {length: n for length, n in counts.items() if n}
        self.ranked: dict[int, int] = defaultdict(int)
        self.gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.sequences = 0
        self.runs: list[Run] = []

    def put(self, length: int, each: int, sequence: int, n: int, offset: int) -> None:
        """``each`` pieces of ``length`` into every one of ``n`` sequences, from ``offset``."""
        count = each * n
        self.runs.append(Run(length, self.ranked[length], count, each, sequence, offset))
        self.ranked[length] += count
        self.left[length] -= count
        self.gaps[self.capacity - offset - each * length].append((sequence, n))

    def open(self, n: int) -> int:
        self.sequences += n
        return self.sequences - n

    def match_large(self) -> None:
        large = sorted((x for x in self.left if 3 * x > self.capacity), reverse=True)
        for length in large:
            for partner in large:
                n = min(self.left[length], self.left[partner])
                if partner == length:
                    n //= 2
                if n and partner <= length and partner + length <= self.capacity:
                    first = self.open(n)
                    self.put(length, 1, first, n, 0)
                    self.gaps[self.capacity - length].pop()
                    self.put(partner, 1, first, n, length)
            if self.left[length]:
                n = self.left[length]
                self.put(length, 1, self.open(n), n, 0)

    def fill_small(self) -> None:
        for length in sorted((x for x in self.left if 3 * x <= self.capacity), reverse=True):
            for gap in range(length, self.capacity):
                while self.left[length] and self.gaps[gap]:
                    self.fill(length, gap, *self.gaps[gap].pop())
            if self.left[length]:
                each = self.capacity // length
                n = -(-self.left[length] // each)
                self.fill(length, self.capacity, self.open(n), n)

    def fill(self, length: int, gap: int, sequence: int, n: int) -> None:
        """Fill ``n`` sequences with this gap one after the other while pieces last."""
        each = gap // length
        full = min(n, self.left[length] // each)
        if full:
            self.put(length, each, sequence, full, self.capacity - gap)
        if full < n and self.left[length]:
            self.put(length, self.left[length], sequence + full, 1, self.capacity - gap)
            full += 1
        if full < n:
            self.gaps[gap].append((sequence + full, n - full))


def plan_packing(counts: dict[int, int], capacity: int) -> list[Run]:
    """Where ``counts[length]`` pieces of each length (1 to ``capacity``) go."""
    packer = _Packer(counts, capacity)
    packer.match_large()
    packer.fill_small()
    return packer.runs


def cut_documents(documents: DataFrame, vocabulary_path: str, end_id: int, capacity: int,
                  keep_ids: bool = False) -> DataFrame:
    """Token pieces of at most ``capacity``: doc_id, piece, start, length, ids_crc32 [, ids].

    Every document ends with ``end_id``; only one with more than ``capacity`` ids is cut, and
    only its last piece may be shorter. A null text is empty and so has the end id alone.
    ``ids`` holds little-endian unsigned 32-bit integers. Other columns are ignored.
    """
    vocabulary = tokens.read_vocabulary(vocabulary_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"])):
                ids = np.append(ids, end_id).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    content = ids[start:start + capacity].tobytes()
                    rows.append((doc_id, piece, start, len(content) // 4, zlib.crc32(content),
                                 *[content] * keep_ids))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                    names=names)

    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:5 + keep_ids]
    return documents.select("doc_id", "text").mapInArrow(
        cut, PIECE_SCHEMA + ", ids binary" * keep_ids)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, which hold a ``length`` of 1 to ``capacity``.

    ``pieces`` must give the same rows each time it is read, as a stored table does. Pieces of
    one length are interchangeable and are taken in order of their columns. Sequences are filled from 0 without
    gaps. A length that many pieces share is ranked in groups of bounded size.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = plan_packing(counts, capacity)
    if not runs:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"),
                                   "offset": F.lit(0).cast("long")})
    table = np.array(sorted(runs), np.int64)
    keys = (table[:, 0] << 48) + table[:, 1]

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        lengths, ranks = lengths.to_numpy(), ranks.to_numpy()
        run = table[np.searchsorted(keys, (lengths << 48) + ranks, "right") - 1]
        sequence, within = np.divmod(ranks - run[:, 1], run[:, 3])
        return pa.StructArray.from_arrays(
            [pa.array(run[:, 4] + sequence), pa.array(run[:, 5] + within * lengths)],
            ["sequence_id", "offset"])

    groups = F.create_map(*[F.lit(x) for length, n in counts.items() if n > RANKED_TOGETHER
                            for x in (length, -(-n // RANKED_TOGETHER))] or [F.lit(0), F.lit(1)])
    dealt = pieces.withColumn("_group", F.pmod(
        F.xxhash64(*pieces.columns), F.coalesce(groups[F.col("length")], F.lit(1))))
    sizes = dealt.groupBy("length", "_group").count()
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(
        Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "_group",
                          F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    # A fixed order gives a piece the same rank if a part of the ranking is done again.
    within = Window.partitionBy("length", "_group").orderBy(*pieces.columns)
    ranked = dealt.withColumn("_rank", F.row_number().over(within) - 1).join(
        firsts, ["length", "_group"])
    return ranked.withColumn("_place", place("length", F.col("_first") + F.col("_rank"))).select(
        *pieces.columns, "_place.sequence_id", "_place.offset")


def join_sequences(packed: DataFrame) -> DataFrame:
    """The token sequences of packed pieces that kept their ids: sequence_id, doc_ids, ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.col("parts.doc_id").alias("doc_ids"),
        F.aggregate("parts.ids", F.lit(b""), lambda done, ids: F.concat(done, ids)).alias("ids"))


def pack_table(documents: DataFrame, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Cut and pack ``documents`` with the word vocabulary; pieces are stored in between."""
    spark = documents.sparkSession
    stored = f"{run_folder(spark, 'packing')}/pieces"
    cut_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
                  end_id, capacity).write.parquet(stored)
    return pack(spark.read.parquet(stored), capacity)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_table(spark.read.parquet(f"{tables}/documents.parquet"))
