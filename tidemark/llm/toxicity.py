"""Toxicity scores from character n-grams, which unseen spellings share with known words.

A word is the bag of its character n-grams. Every n-gram has a small vector; the mean over a
passage goes through a linear softmax. Vectors and softmax are trained together in numpy. A text
is as toxic as its worst passage, so one insult in a long text counts, and training works on
the passage of each text that looks worst so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tokens import ragged, slabs

BUCKETS = 1 << 17
GRAM_SIZES = (3, 4, 5)
PASSAGE_WORDS = 8
DIMENSIONS = 4
# Training steps on so many texts each; the first ones take any passage of a text, later ones the
# worst, which is sought again from time to time.
STEPS = 200
STEP_TEXTS = 1024
RANDOM_STEPS = 60
LOOK_EVERY = 20
RATE = 0.5
# Labelled rows to learn from at most, a quarter of them toxic.
SAMPLE_ROWS = 6000


class Model(NamedTuple):
    """A weight per n-gram bucket and the bias of the difference between the softmax inputs."""

    weights: np.ndarray
    bias: float


def word_grams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of distinct words as (word number, bucket); a word's ends count as letters."""
    end = ord("\n")
    text = "\n" + "\n".join(words.to_pylist()) + "\n"
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    is_end = codes == end
    owner = np.cumsum(is_end) - 1
    owners, buckets = [np.empty(0, np.int32)], [np.empty(0, np.int32)]
    for size in GRAM_SIZES:
        n = len(codes) - size + 1
        if n <= 0:
            continue
        mixed = np.full(n, size, np.uint64)
        inside = np.ones(n, bool)
        for i in range(size):
            mixed = (mixed ^ codes[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
            if 0 < i < size - 1:
                inside &= ~is_end[i:i + n]
        owners.append(owner[:n][inside].astype(np.int32))
        buckets.append((mixed[inside] % np.uint64(BUCKETS)).astype(np.int32))
    return np.concatenate(owners), np.concatenate(buckets)


class Passages:
    """The passages of some texts and the words in them."""

    def __init__(self, texts: pa.Array):
        parts = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
        words = parts.flatten().dictionary_encode()
        self.words = words.indices.to_numpy(zero_copy_only=False)
        self.owner, self.bucket = word_grams(words.dictionary)
        self.sizes = np.bincount(self.owner, minlength=len(words.dictionary))
        counts = pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int64)
        n = np.maximum(1, -(-counts // PASSAGE_WORDS))
        self.text = np.repeat(np.arange(len(counts)), n)
        self.counts = n
        self.firsts = np.cumsum(n) - n
        within = np.arange(len(self.text)) - self.firsts[self.text]
        before = (np.cumsum(counts) - counts)[self.text]
        self.start = before + within * PASSAGE_WORDS
        self.end = np.minimum(self.start + PASSAGE_WORDS, before + counts[self.text])

    def means(self, values: np.ndarray) -> np.ndarray:
        """Mean of the buckets' ``values`` over the n-grams of each passage; 0 without any."""
        sums = np.bincount(self.owner, values[self.bucket], len(self.sizes))
        total, size = (np.concatenate([[0], np.cumsum(x[self.words])]) for x in (sums, self.sizes))
        return (total[self.end] - total[self.start]) / np.maximum(1, size[self.end] - size[self.start])


def worst(passages: Passages, looks: np.ndarray) -> np.ndarray:
    """The passage of each text with the highest value in ``looks``."""
    order = np.lexsort((looks, passages.text))
    return order[np.append(passages.firsts[1:], len(order)) - 1]


def train(texts: pa.Array, labels: np.ndarray, seed: int = 0) -> Model:
    """Fit vectors and softmax on texts labelled 0 or 1; returns the fitted model.

    The weights are what scoring needs of the model: each n-gram vector's share in the
    difference of the two softmax inputs.
    """
    if len(set(labels.tolist())) < 2:  # nothing to tell apart
        return Model(np.zeros(BUCKETS, np.float32), 4.0 if labels.any() else -4.0)
    draw = np.random.default_rng(seed)
    passages = Passages(texts)
    vectors = draw.normal(0, 0.1, (DIMENSIONS, BUCKETS))
    output = draw.normal(0, 0.1, (DIMENSIONS, 2))
    bias = np.zeros(2)
    seen = [np.full(x.shape, 1e-8) for x in (vectors, output, bias)]
    by_word = np.argsort(passages.owner, kind="stable")
    starts = np.cumsum(passages.sizes) - passages.sizes
    target = np.eye(2)[labels]
    # Both labels weigh the same in a step, however rare one is.
    odds = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum()))
    odds /= odds.sum()
    for turn in range(STEPS):
        texts_now = draw.choice(len(labels), STEP_TEXTS, p=odds)
        if turn < RANDOM_STEPS:
            now = passages.firsts[texts_now] + draw.integers(0, passages.counts[texts_now])
        else:
            if (turn - RANDOM_STEPS) % LOOK_EVERY == 0:
                chosen = worst(passages, passages.means((output[:, 1] - output[:, 0]) @ vectors))
            now = chosen[texts_now]
        lengths = passages.end[now] - passages.start[now]
        words = passages.words[ragged(passages.start[now], lengths)]
        grams = passages.bucket[by_word[ragged(starts[words], passages.sizes[words])]]
        text = np.repeat(np.repeat(np.arange(STEP_TEXTS), lengths), passages.sizes[words])
        share = 1 / np.maximum(1, np.bincount(text, minlength=STEP_TEXTS))
        means = np.stack([np.bincount(text, vectors[i][grams], STEP_TEXTS) * share
                          for i in range(DIMENSIONS)], 1)
        inputs = means @ output + bias
        guess = np.exp(inputs - inputs.max(1, keepdims=True))
        error = (guess / guess.sum(1, keepdims=True) - target[texts_now]) / STEP_TEXTS
        back = (output @ error.T) * share
        slopes = (np.stack([np.bincount(grams, row[text], BUCKETS) for row in back]),
                  means.T @ error, error.sum(0))
        for values, slope, squares in zip((vectors, output, bias), slopes, seen):
            squares += slope ** 2
            values -= RATE * slope / np.sqrt(squares)
    weights = (output[:, 1] - output[:, 0]) @ vectors
    return Model(weights.astype(np.float32), float(bias[1] - bias[0]))


def score_texts(texts: pa.Array, model: Model) -> np.ndarray:
    """The probability of label 1 for every text."""
    found = []
    for slab in slabs(texts):
        passages = Passages(slab)
        inputs = np.maximum.reduceat(passages.means(model.weights), passages.firsts) + model.bias
        found.append(1 / (1 + np.exp(-inputs)))
    return np.concatenate(found) if found else np.empty(0)


def held_out(doc_id: Column) -> Column:
    """One fifth of all documents, by doc_id, whose labels are kept for measuring accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Model:
    """Learn ``toxic`` (0 or 1) of ``labels`` from the texts of at most ``rows`` documents.

    Rows are picked by a hash of doc_id, never held-out ones. One task trains on them. Rows
    with a null label or doc_id are skipped; without both labels every text gets one score.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()
                         & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    order = F.xxhash64("doc_id")
    toxic = known.where("toxic = 1").orderBy(order, "doc_id").limit(rows // 4)
    clean = known.where("toxic = 0").orderBy(order, "doc_id").limit(rows - rows // 4)
    sample = documents.select("doc_id", "text").join(F.broadcast(toxic.union(clean)), "doc_id")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([
            ("doc_id", pa.int64()), ("text", pa.string()), ("toxic", pa.int32())]))
        table = table.sort_by("doc_id").combine_chunks()
        model = train(table["text"].combine_chunks(), table["toxic"].to_numpy().astype(np.int64))
        yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()],
                                          "bias": [model.bias]})

    fitted = (sample.select("doc_id", "text", F.col("toxic").cast("int")).repartition(1)
              .mapInArrow(learn, "weights binary, bias double").first())
    if fitted is None:  # no labelled rows
        return train(pa.array([], pa.string()), np.empty(0, np.int64))
    return Model(np.frombuffer(fitted["weights"], np.float32), fitted["bias"])


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Add ``toxicity``, the probability (0 to 1) that a text is toxic, from its text alone.

    Whole texts are scored. Null and empty texts get the score of a text without evidence.
    """
    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(texts, model))

    return documents.withColumn("toxicity", toxicity("text"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of all documents, learned from labels outside the held-out fifth."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    model = fit(documents, spark.read.parquet(f"{tables}/labels.parquet"))
    return score(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
