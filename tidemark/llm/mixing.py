"""Samples documents so that their tokens match target shares by source, language and topic.

Iterative proportional fitting scales the corpus to one set of target shares after the other
until all hold at once. It works on token sums per combination of categories. Every category has
a target of its own, however many there are. Every document then gets the probability of its
combination.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import tokens
from tidemark.llm.storage import store
from tidemark.session import run_folder

CATEGORIES = ["source", "lang", "topic"]
TURNS = 1000
CLOSE = 1e-7
# Combinations of categories that fit the driver's memory with room to spare, 100 bytes each or so.
DRIVER_CELLS = 500_000


def coarse_topic(text: Column) -> Column:
    """A topic from the characters of a text, for corpora that come without one."""
    rest = F.regexp_count(text, F.lit(r"[0-9#$%&*{}<>|=]"))
    return (F.when(F.coalesce(F.length(text), F.lit(0)) == 0, "empty")
            .when(rest * 50 > F.length(text), "figures and markup").otherwise("prose"))


def with_tokens(rows: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add ``tokens``: the ids of the text in the vocabulary, and one that ends it."""
    vocabulary = tokens.read_vocabulary(vocabulary_path)

    @F.arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(tokens.encoder(vocabulary).count(texts) + 1)

    return rows.withColumn("tokens", n_tokens(F.coalesce("text", F.lit(""))))


def tempered_targets(sums: DataFrame, power: float) -> dict[str, DataFrame]:
    """Targets per column: what each category has, to ``power``, so below 1 the small ones gain."""
    return {column: sums.groupBy(column).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("target"))
            for column in CATEGORIES}


def fit_weights(tokens: np.ndarray, codes: list[np.ndarray], wanted: list[np.ndarray],
                share: float) -> np.ndarray:
    """Probabilities of cells, of which ``codes`` name the category and ``wanted`` its tokens, per column."""
    weights = np.full(len(tokens), float(share))
    for _ in range(TURNS):
        before = weights
        for code, want in zip(codes, wanted):
            has = np.bincount(code, tokens * weights)[code]
            weights = np.minimum(1, weights * np.divide(want, has, out=np.zeros(len(tokens)), where=has > 0))
        if np.abs(weights - before).max(initial=0) < CLOSE:
            break
    return weights


def _fit_in_driver(cells: DataFrame, columns: list[str], share: float) -> DataFrame:
    table = cells.toPandas()
    weights = fit_weights(table["tokens"].to_numpy(np.float64),
                          [pd.factorize(table[c], use_na_sentinel=False)[0] for c in columns],
                          [table[f"want_{c}"].to_numpy(np.float64) for c in columns], share)
    fitted = pa.table({"cell": pa.array(table["cell"], pa.int64()), "probability": pa.array(weights, pa.float64())})
    return cells.join(cells.sparkSession.createDataFrame(fitted), "cell")


def _fit_in_spark(cells: DataFrame, columns: list[str], share: float, folder: str) -> DataFrame:
    cells = cells.withColumn("probability", F.lit(float(share)))
    for turn in range(TURNS):
        cells = cells.withColumn("before", F.col("probability"))
        for column in columns:
            has = cells.groupBy(F.col(column).alias("category")).agg(
                F.sum(F.col("tokens") * F.col("probability")).alias("has"))
            factor = F.when(F.col("has") > 0, F.col(f"want_{column}") / F.col("has")).otherwise(0.0)
            cells = cells.join(has, F.col(column).eqNullSafe(F.col("category"))).withColumn(
                "probability", F.least(F.lit(1.0), F.col("probability") * factor)).drop("category", "has")
        # A turn replaces what the one before the last left, so many turns take no more room than two.
        cells = store(cells, f"{folder}/turn-{turn % 2}", mode="overwrite")
        if (cells.agg(F.max(F.abs(F.col("probability") - F.col("before")))).first()[0] or 0) < CLOSE:
            break
    return cells


def rake(sums: DataFrame, targets: dict[str, DataFrame], share: float, folder: str,
         driver_cells: int = DRIVER_CELLS) -> DataFrame:
    """Add ``probability`` to ``sums``, by which a sample of ``share`` of all tokens meets the targets.

    ``sums`` has one row per combination of categories with its ``tokens``; ``targets`` gives for
    each column a table of its categories, null among them, with a ``target`` of any size. One
    without a target is not sampled. No probability passes 1: a category with less than its
    target gives all it has. Up to ``driver_cells`` combinations are fitted in the driver's
    memory, more in Spark, by the same steps until as little moves, so both give the same probabilities;
    tables are stored below ``folder``.
    """
    total = sums.agg(F.sum("tokens")).first()[0] or 0
    cells = sums.withColumn("cell", F.monotonically_increasing_id())
    for column, table in targets.items():
        same = F.col(column).eqNullSafe(F.col("category"))
        wanted = table.select(F.col(column).alias("category"), "target")
        wanted = wanted.join(sums.select(column).distinct(), same, "left_semi")
        whole = wanted.agg(F.sum("target")).first()[0] or 1
        want = F.coalesce(F.col("target") * (share * total / whole), F.lit(0.0))
        cells = cells.join(wanted, same, "left").withColumn(f"want_{column}", want).drop("category", "target")
    cells = store(cells, f"{folder}/cells")
    if cells.count() <= driver_cells:
        fitted = _fit_in_driver(cells, list(targets), share)
    else:
        fitted = _fit_in_spark(cells, list(targets), share, folder)
    return fitted.select(*sums.columns, "probability")


def _labelled(documents: DataFrame, seed: int) -> DataFrame:
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 40)) / (1 << 40)
    topic = F.col("topic") if "topic" in documents.columns else coarse_topic(F.col("text"))
    return documents.withColumns({"topic": topic, "draw": draw})


def _sampled(rows: DataFrame, counted: DataFrame, power: float, share: float) -> DataFrame:
    folder = f"{run_folder(rows.sparkSession, 'mixing')}"
    sums = store(counted.groupBy(*CATEGORIES).agg(F.sum("tokens").alias("tokens")), f"{folder}/sums")
    cells = rake(sums, tempered_targets(sums, power), share, f"{folder}/turns").select(
        *[F.col(c).alias(f"_{c}") for c in CATEGORIES], "probability")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in CATEGORIES]
    return (rows.join(cells, same).drop(*[f"_{c}" for c in CATEGORIES])
            .withColumn("sampled", F.col("draw") < F.col("probability")).drop("draw"))


def mix(documents: DataFrame, vocabulary_path: str, power: float = 0.7, share: float = 0.8,
        seed: int = 0) -> DataFrame:
    """Add topic, probability and sampled, for a sample of ``share`` of all tokens.

    Its shares by source, language and topic are those of the input, tempered by ``power``.
    ``documents`` has doc_id, text, lang and source, and may have a topic; without one,
    ``coarse_topic`` stands in. Null is a category like any other, and a null text is an empty
    one. Whether a row is sampled follows from its doc_id, text and ``seed`` alone, so repeated
    rows share it and a second run agrees. Columns called probability, sampled or draw are replaced.
    """
    rows = _labelled(documents, seed)
    return _sampled(rows, with_tokens(rows, vocabulary_path), power, share)


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its tokens, its probability in the mix and whether it is in the sample."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang", "source")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # Texts are encoded once; the rest works on their counts.
    rows = store(with_tokens(_labelled(documents, 0), vocabulary).drop("text"),
                 f"{run_folder(spark, 'mixing')}/counted")
    return _sampled(rows, rows, power=0.7, share=0.8)
