"""Index documents: turn rows into keyed index actions and JSON documents.

An *action* row is (index, doc_id, action, version, doc): action 'index' carries the whole
document as JSON text, 'delete' carries none. ``version`` orders writes to one doc_id; a
store applies a write only when its version is at least the stored one (external
versioning), so a late or replayed write can never undo a newer one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.keys import document_id

ACTION_COLUMNS = ["index", "doc_id", "action", "version", "doc"]


def json_document(*columns: str) -> Column:
    """The row's ``columns`` as one JSON object; nulls are written as JSON null, timestamps
    as ISO-8601 text."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def keyed_actions(rows: DataFrame, index: str, key: list[str], columns: list[str],
                  version: Column | None = None, op: Column | None = None) -> DataFrame:
    """Index actions for ``rows``: 'delete' where ``op`` is 'd', else 'index' with the doc.

    ``key`` columns build the document id ('$'-joined, null parts as 'n/a').
    """
    op = op if op is not None else F.lit("u")
    version = version if version is not None else F.lit(0)
    is_delete = op == "d"
    return rows.select(
        F.lit(index).alias("index"),
        document_id(*key).alias("doc_id"),
        F.when(is_delete, "delete").otherwise("index").alias("action"),
        version.cast("bigint").alias("version"),
        F.when(is_delete, F.lit(None).cast("string")).otherwise(json_document(*columns)).alias("doc"))


def latest_documents(actions: DataFrame) -> DataFrame:
    """The documents an index holds after applying ``actions`` with external versioning:
    per (index, doc_id) the action with the highest version wins; deletes leave nothing."""
    last = (actions.groupBy("index", "doc_id")
            .agg(F.max_by(F.struct("action", "doc"), F.col("version")).alias("_w")))
    return (last.where(F.col("_w.action") == "index")
            .select("index", "doc_id", F.col("_w.doc").alias("doc")))
