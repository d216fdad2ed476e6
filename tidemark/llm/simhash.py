"""Near-duplicate documents by 64-bit fingerprints of their word shingles.

Two fingerprints that differ in at most 2r bits have one in the middle, at most r bits from both.
So every fingerprint gives all its variants with up to r bits flipped, and two that give the same
variant are neighbours: a group is linked through its smallest member, never pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.storage import store
from tidemark.llm.tokens import slabs
from tidemark.session import run_folder

BITS = 64
SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
PARTS = 3


def fingerprint(text: str, size: int = SHINGLE_WORDS) -> int:
    """Each bit as most shingles of the text have it; 0 for a text without words.

    Words stand between ASCII white space, with A-Z in lower case. A shingle is hashed as often as
    it occurs; fewer than ``size`` words are one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    size = min(size, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(
        starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())], ">u8")
    ones = np.zeros(BITS, np.int64)
    for first in range(0, len(hashes), 1 << 20):
        some = hashes[first:first + (1 << 20)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [fingerprint(text) for texts in slabs(batch["text"]) for text in texts.to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(np.array(found, np.uint64).view(np.int64))],
            ["doc_id", "fingerprint"])


def flips(bits: list[int], most: int) -> list[int]:
    """Masks that flip up to ``most`` of ``bits``."""
    return [sum(1 << bit for bit in chosen)
            for n in range(most + 1) for chosen in combinations(bits, n)]


def _longs(values: list[int]) -> Column:
    """Unsigned 64-bit numbers as an array of the longs with the same bits."""
    return F.lit(np.array(values, np.uint64).view(np.int64))


def possible_neighbours(prints: DataFrame, radius: int) -> DataFrame:
    """The distinct fingerprints that another one may lie near; all that have a neighbour are kept.

    Of ``radius`` differing bits a third or more fall into one of three parts. Without that part,
    the rest differs little enough to meet in the middle with few variants. Most fingerprints have
    no neighbour and leave here, before they give the many variants of all their bits.
    """
    kept, flipped = [], []
    for part in range(PARTS):
        bits = [bit for bit in range(BITS) if bit * PARTS // BITS != part]
        masks = flips(bits, (radius - -(-radius // PARTS) + 1) // 2)
        kept += [sum(1 << bit for bit in bits)] * len(masks)
        flipped += masks
    group = Window.partitionBy("variant")
    least, most = F.min("fingerprint").over(group), F.max("fingerprint").over(group)
    return (prints.select("fingerprint", F.inline(F.arrays_zip(
                _longs(kept).alias("kept"), _longs(flipped).alias("flipped"))))
            .select("fingerprint", F.col("fingerprint").bitwiseAND(F.col("kept"))
                    .bitwiseXOR(F.col("flipped")).alias("variant"))
            .select("fingerprint", least.alias("least"), most.alias("most"), F.count("*").over(group).alias("n"))
            .where("least != most")
            .where((F.col("n") > 2) | (F.bit_count(F.col("least").bitwiseXOR(F.col("most"))) <= radius))
            .select("fingerprint").distinct())


def neighbour_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links a, b that join all distinct fingerprints with up to ``radius`` differing bits.

    Every two neighbours share a variant and so a link to the smallest fingerprint that gives it.
    At most ``BITS ** (radius / 2)`` fingerprints can give one variant, however many copies there are.
    """
    masks = _longs(flips(list(range(BITS)), radius // 2))
    return (prints.select("fingerprint", F.explode(masks).alias("flipped"))
            .select(F.col("fingerprint").alias("a"),
                    F.col("fingerprint").bitwiseXOR(F.col("flipped")).alias("variant"))
            .withColumn("b", F.min("a").over(Window.partitionBy("variant")))
            .where((F.col("a") != F.col("b"))
                   & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius))
            .select("a", "b").distinct())


def fingerprint_components(documents: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Per row of ``documents``: doc_id, fingerprint (long) and component_id.

    Documents whose fingerprints differ in at most ``radius`` bits (an even number) are linked;
    ``component_id`` is the smallest doc_id that links lead to, the document's own included. A null
    text counts as an empty one; texts without words have fingerprint 0 and are linked like any
    other. Repeated rows each keep their row. A null doc_id never names a component, unless no
    member has another. Other columns are ignored.
    """
    if radius % 2:
        raise ValueError(f"no fingerprint is in the middle of an odd number of bits: {radius}")
    folder = run_folder(documents.sparkSession, "fingerprints")
    rows = store(documents.select("doc_id", "text").mapInArrow(
        _fingerprints, "doc_id long, fingerprint long"), f"{folder}/rows")
    prints = store(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), f"{folder}/distinct")
    near = store(possible_neighbours(prints, radius), f"{folder}/near")
    roots = components(neighbour_links(near, radius), f"{folder}/links")
    rooted = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = store(rooted.join(least, "root").select("fingerprint", "component_id"), f"{folder}/named")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with their fingerprint in hexadecimal digits and their component."""
    found = fingerprint_components(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0")))
