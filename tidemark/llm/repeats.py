"""Removes passages that stand in an earlier document already.

Each run of ``least`` words has a seed: the smallest hash among its runs of four words. Equal
runs have equal seeds, and neighbouring runs mostly share one, so few seeds stand for a text.
Documents first meet by seed alone. Around the seeds that several documents have, the runs on
both sides are compared; overlapping runs that match make up one repeat of any length.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import free_name
from tidemark.llm.storage import store
from tidemark.llm.tokens import slabs
from tidemark.llm.words import hashed, mixed, shingles, word_lists
from tidemark.session import run_folder

SEED_WORDS = 4
BLANKS = " \t\n\v\f\r"
SPACED_WORD = re.compile(f"[{BLANKS}]*[^{BLANKS}]+")
RESULT_SCHEMA = "struct<kept: string, n_words: long, n_removed: long>"


def over_runs(values: np.ndarray, size: int, join: Callable) -> np.ndarray:
    """``join`` over every ``size`` neighbours, from doubled runs of which the last two overlap."""
    done = 1
    while 2 * done <= size:
        values = join(values[:-done], values[done:]) if len(values) > done else values[:0]
        done *= 2
    rest = size - done
    if rest:
        values = join(values[:-rest], values[rest:]) if len(values) > rest else values[:0]
    return values


class Runs:
    """All runs of ``least`` words of some texts: text number, first word, seed and content."""

    def __init__(self, lists: pa.Array, least: int):
        words = hashed(lists)
        self.first = words.first
        n = max(0, len(words.hashes) - least + 1)
        text = words.text[:n]
        inside = np.arange(n) + least <= words.first[text + 1]
        self.text, self.start = text[inside], np.flatnonzero(inside)
        seeds = over_runs(shingles(words.hashes, SEED_WORDS), least - SEED_WORDS + 1, np.minimum)
        content = over_runs(words.hashes, least, lambda a, b: mixed(mixed(a) + b))
        self.seed, self.content = seeds[inside].view(np.int64), content[inside].view(np.int64)

    def among(self, values: np.ndarray, wanted: pa.Array) -> np.ndarray:
        """Whether each run's value is in the list that ``wanted`` has for its text."""
        counts = pc.fill_null(pc.list_value_length(wanted), 0).to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(len(counts)), counts).astype(np.uint64)
        known = wanted.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        return np.isin(mixed(values.view(np.uint64)) + mixed(self.text.astype(np.uint64)),
                       mixed(known) + mixed(owner))


def _pairs(doc_ids: pa.Array, text: np.ndarray, values: np.ndarray, name: str) -> pa.RecordBatch:
    """A row per text and value, neighbours that are equal once."""
    fresh = np.append(True, (values[1:] != values[:-1]) | (text[1:] != text[:-1]))[:len(values)]
    return pa.RecordBatch.from_arrays(
        [pa.array(values[fresh]), doc_ids.take(pa.array(text[fresh]))], [name, "doc_id"])


def _seeds(least: int):
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in slabs(batch["text"]):
                runs = Runs(word_lists(texts), least)
                yield _pairs(batch["doc_id"].slice(done, len(texts)), runs.text, runs.seed, "seed")
                done += len(texts)
    return seeds


def _contents(least: int):
    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in slabs(batch["text"]):
                runs = Runs(word_lists(texts), least)
                near = runs.among(runs.seed, batch["seeds"].slice(done, len(texts)))
                yield _pairs(batch["doc_id"].slice(done, len(texts)), runs.text[near],
                             runs.content[near], "content")
                done += len(texts)
    return contents


def without(texts: pa.Array, repeated: pa.Array, least: int, spaced: bool = False) -> pa.Array:
    """Each text without the words of its ``repeated`` runs: kept, n_words, n_removed.

    If ``spaced``, kept words of a text that loses some keep the white space before them.
    """
    found, done = [], 0
    for slab in slabs(texts):
        lists = word_lists(slab)
        runs = Runs(lists, least)
        hit = runs.start[runs.among(runs.content, repeated.slice(done, len(slab)))]
        edge = np.zeros(runs.first[-1] + 1, np.int64)
        np.add.at(edge, hit, 1)
        np.add.at(edge, hit + least, -1)
        keep = np.cumsum(edge)[:-1] == 0
        ends = np.append(0, np.cumsum(keep))[runs.first]
        kept = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)),
                                        lists.flatten().filter(pa.array(keep)))
        n_words = np.diff(runs.first)
        joined = pc.binary_join(kept, " ")
        cut = n_words > np.diff(ends)
        if spaced and cut.any():
            joined = pc.replace_with_mask(joined, pa.array(cut), pa.array(
                ["".join(compress(SPACED_WORD.findall(slab[int(i)].as_py()),
                                  keep[runs.first[i]:runs.first[i + 1]])).strip(BLANKS)
                 for i in np.flatnonzero(cut)], joined.type))
        found.append(pa.StructArray.from_arrays(
            [joined, pa.array(n_words), pa.array(n_words - np.diff(ends))],
            ["kept", "n_words", "n_removed"]))
        done += len(slab)
    return pa.concat_arrays(found) if found else pa.array([], pa.struct(
        [("kept", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]))


def remove_repeats(documents: DataFrame, least: int, spaced: bool = False) -> DataFrame:
    """Add ``repeats``, a struct of kept (words joined by blanks), n_words and n_removed.

    If ``spaced``, texts that lose words keep the white space between all others.

    A word goes if ``least`` words in a row around it also stand in a document with a smaller
    doc_id. Words are what ASCII white space separates. Null texts have no words; rows without
    a doc_id lose nothing and take nothing from others; rows with one doc_id do not affect
    each other. Runs are compared by 64-bit hashes after their seeds have matched. ``least``
    is 4 or more.
    """
    folder = run_folder(documents.sparkSession, "repeats")
    found = free_name(documents, "repeated")
    texts = documents.select("doc_id", "text").where("doc_id is not null")

    def shared(rows: DataFrame, value: str) -> DataFrame:
        """Values that several documents have, with the smallest doc_id."""
        first = rows.groupBy(value).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        return first.where("first < last").select(value, "first")

    seeds = texts.mapInArrow(_seeds(least), "seed long, doc_id long")
    common = store(shared(seeds, "seed"), f"{folder}/seeds")
    spots = store(seeds.join(common, "seed").groupBy("doc_id").agg(
        F.collect_set("seed").alias("seeds")), f"{folder}/spots")
    runs = store(texts.join(spots, "doc_id").mapInArrow(
        _contents(least), "content long, doc_id long"), f"{folder}/runs")
    earlier = store(shared(runs, "content"), f"{folder}/earlier")
    repeated = store(runs.join(earlier, "content").where("doc_id > first").groupBy("doc_id").agg(
        F.collect_set("content").alias(found)), f"{folder}/repeated")

    @F.arrow_udf(RESULT_SCHEMA)
    def cut(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        return without(texts, repeated, least, spaced)

    return documents.join(repeated, "doc_id", "left").withColumn(
        "repeats", cut("text", found)).select(*[c for c in documents.columns if c != "repeats"], "repeats")


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without runs of 13 words from earlier documents."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return remove_repeats(documents, 13).select(
        "doc_id", "repeats.n_words", "repeats.n_removed",
        F.sha2("repeats.kept", 256).alias("kept_sha256"))
