"""Token counts of documents, kept in a cache by content so that no text is encoded twice."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import tokens
from tidemark.session import run_folder
from tidemark.sinks.fs import path_exists

CACHE_SCHEMA = "tokenizer string, content binary, n_tokens long"


def tokenizer_digest(vocabulary: str) -> str:
    """Names the vocabulary and the library version that turn a text into ids."""
    import tokenizers

    return hashlib.sha256(f"{tokenizers.__version__}\n{vocabulary}".encode()).hexdigest()


def count_tokens(documents: DataFrame, vocabulary_path: str, cache: str,
                 limit: int = 512) -> DataFrame:
    """Per row of ``documents``: doc_id, n_bytes, n_tokens and whether that exceeds ``limit``.

    ``cache`` is a shared folder of counts by (tokenizer digest, content digest). Documents
    meet it by digest alone; only texts it lacks are shuffled, once per distinct text, encoded
    and appended. A null text counts as the empty one, with no bytes and no tokens. Repeated
    rows, also those that share a doc_id, each keep their row. Other columns are ignored.
    An append that two runs make at once leaves equal counts, which reading merges.
    """
    spark = documents.sparkSession
    vocabulary = tokens.read_vocabulary(vocabulary_path)
    version = tokenizer_digest(vocabulary)

    @F.arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(tokens.encoder(vocabulary).count(texts))

    text = F.coalesce("text", F.lit(""))
    content = F.unhex(F.sha2(text, 256))
    # One copy stands for a text; naming it keeps the others from meeting in one task.
    copy = F.xxhash64("doc_id")
    misses = (documents.groupBy(content.alias("content")).agg(F.min(copy).alias("copy"))
              .join(_cached(spark, cache, version), "content", "left_anti"))
    (documents.select(content.alias("content"), copy.alias("copy"), text.alias("text"))
     .join(misses, ["content", "copy"], "left_semi")
     .dropDuplicates(["content", "copy"])
     .select(F.lit(version).alias("tokenizer"), "content", n_tokens("text").alias("n_tokens"))
     .write.mode("append").parquet(cache))

    rows = documents.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                            content.alias("content"))
    return rows.join(_cached(spark, cache, version), "content").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def _cached(spark: SparkSession, cache: str, version: str) -> DataFrame:
    if not path_exists(spark, cache):
        return spark.createDataFrame([], CACHE_SCHEMA).select("content", "n_tokens")
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    return stored.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of all documents with the byte-level vocabulary, from an empty cache."""
    return count_tokens(
        spark.read.parquet(f"{tables}/documents.parquet"),
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        run_folder(spark, "token-counts"))
