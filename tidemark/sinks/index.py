"""Document index writers.

:class:`ParquetIndex` is a document store on the shared file system: every write batch
lands in its own folder, so a replayed batch overwrites itself and changes nothing, and
the current documents are read back with external-versioning rules. :class:`BulkWriter`
sends the same actions to a search cluster's bulk endpoint from the executors, flushing
after a number of actions, a number of bytes or an interval, and always before the batch
returns, so a micro-batch commits only after its writes are acknowledged.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sinks.documents import ACTION_COLUMNS, latest_documents
from tidemark.sinks.fs import path_exists, stored_bytes

DOC_SCHEMA = T.StructType([
    T.StructField("index", T.StringType()),
    T.StructField("doc_id", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("doc", T.StringType()),
])


# Stored actions, compressed, that one task brings into order.
TASK_BYTES = 16_000_000


class ParquetIndex:
    """Index actions kept as Parquet under ``root/<index>/batch=<n>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, actions: DataFrame, index: str, batch: int) -> None:
        """Store one batch of actions for ``index``; writing the same batch again replaces it."""
        (actions.select(*ACTION_COLUMNS).write.mode("overwrite")
         .parquet(f"{self.root}/{index}/batch={batch}"))

    def actions(self, index: str) -> DataFrame:
        path = f"{self.root}/{index}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], DOC_SCHEMA)
        schema = T.StructType(DOC_SCHEMA.fields + [T.StructField("batch", T.LongType())])
        return self.spark.read.schema(schema).parquet(path)

    def documents(self, index: str) -> DataFrame:
        """Current documents: (index, doc_id, doc).

        Actions are dealt by document to as many tasks as their size asks for, so none sorts more as the index grows.
        """
        tasks = max(self.spark.sparkContext.defaultParallelism,
                    -(-stored_bytes(self.spark, f"{self.root}/{index}") // TASK_BYTES))
        return latest_documents(self.actions(index).select(*ACTION_COLUMNS).repartition(tasks, "doc_id"))

    def rows(self, index: str, schema: T.StructType) -> DataFrame:
        """Current documents parsed back into columns of ``schema``."""
        return (self.documents(index)
                .select(F.from_json("doc", schema, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSS]"})
                        .alias("d")).select("d.*"))


@dataclass
class FlushPolicy:
    """When a bulk request is sent: after this many actions, bytes or seconds."""
    max_actions: int = 42
    max_bytes: int = 42 * 1024 * 1024
    interval_s: float = 60.0
    max_retries: int = 5
    backoff_s: float = 1.0


REQUEST_LOG = "request string, doc_id string, action string, status int"


class HttpTarget:
    """The bulk endpoint of a search cluster: takes a request body, gives its status and answers."""

    def __init__(self, host: str):
        self.host = host.rstrip("/")

    def __call__(self, body: bytes) -> tuple[int, dict]:
        req = urllib.request.Request(f"{self.host}/_bulk", data=body, method="POST",
                                     headers={"Content-Type": "application/x-ndjson"})
        try:
            with urllib.request.urlopen(req, timeout=300) as resp:
                return resp.status, json.loads(resp.read() or b"{}")
        except urllib.error.HTTPError as err:
            return err.code, {}


class BulkWriter:
    """Send action rows to ``<host>/_bulk`` from each partition, with external versions.

    ``writers`` sets how many partitions send at once. Rejected actions (429, for the request or for
    one action) are sent again in a later request, after a pause if nothing else is waiting;
    accepted ones are not. A version conflict (409) means a newer write is already stored and is not
    an error. Nor is a delete of a document that is not there (404); for any other action a 404 means
    the index itself is missing, so it raises. ``target`` makes what a partition sends its requests to.
    """

    def __init__(self, host: str, doc_type: str | None = None, policy: FlushPolicy | None = None,
                 writers: int | None = None, target: Callable[[str], Callable[[bytes], tuple[int, dict]]] = HttpTarget):
        self.host, self.doc_type, self.writers, self.target = host, doc_type, writers, target
        self.policy = policy or FlushPolicy()

    def _spread(self, actions: DataFrame) -> DataFrame:
        actions = actions.select(*ACTION_COLUMNS)
        return actions.repartition(self.writers, "doc_id") if self.writers else actions

    def write(self, actions: DataFrame) -> None:
        """Return when every action was accepted."""
        host, doc_type, policy, target = self.host, self.doc_type, self.policy, self.target

        def send_partition(rows):
            for _ in BulkSession(target(host), doc_type, policy).requests(rows):
                pass

        self._spread(actions).foreachPartition(send_partition)

    def write_logged(self, actions: DataFrame, folder: str) -> DataFrame:
        """As ``write``, and keep in ``folder`` a log of every request, its actions and their answers."""
        host, doc_type, policy, target = self.host, self.doc_type, self.policy, self.target

        def send_batches(batches):
            rows = (row for batch in batches for row in batch.to_pylist())
            for answers in BulkSession(target(host), doc_type, policy).requests(rows):
                request = uuid.uuid4().hex
                yield pa.RecordBatch.from_pylist(
                    [{"request": request, "doc_id": row["doc_id"], "action": row["action"], "status": status}
                     for row, status in answers],
                    pa.schema([("request", pa.string()), ("doc_id", pa.string()), ("action", pa.string()),
                               ("status", pa.int32())]))

        self._spread(actions).mapInArrow(send_batches, REQUEST_LOG).write.parquet(folder)
        return actions.sparkSession.read.schema(REQUEST_LOG).parquet(folder)


class BulkSession:
    """Requests of one partition to ``target``; actions wait in a queue until they are accepted."""

    def __init__(self, target: Callable[[bytes], tuple[int, dict]], doc_type: str | None, policy: FlushPolicy):
        self.target, self.doc_type, self.policy = target, doc_type, policy
        self.waiting: list[tuple[dict, str, int]] = []  # row, its lines, times it was rejected
        self.size = 0
        self.started = time.monotonic()

    def requests(self, rows: Iterable) -> Iterator[list[tuple[dict, int]]]:
        """Send all ``rows``; gives the actions of each request with their status."""
        for row in rows:
            self._queue(row, 0)
            p = self.policy
            if (len(self.waiting) >= p.max_actions or self.size >= p.max_bytes
                    or time.monotonic() - self.started >= p.interval_s):
                yield self._send()
        while self.waiting:
            rejected = max(times for _, _, times in self.waiting)
            if rejected:
                time.sleep(self.policy.backoff_s * 2 ** (rejected - 1))
            yield self._send()

    def _queue(self, row, rejected: int) -> None:
        meta = {"_index": row["index"], "_id": row["doc_id"],
                "version": row["version"], "version_type": "external_gte"}
        if self.doc_type:
            meta["_type"] = self.doc_type
        lines = json.dumps({row["action"]: meta}) + "\n"
        if row["action"] == "index":
            lines += row["doc"] + "\n"
        self.waiting.append((row, lines, rejected))
        self.size += len(lines)

    def _send(self) -> list[tuple[dict, int]]:
        sent, self.waiting, self.size = self.waiting, [], 0
        self.started = time.monotonic()
        status, result = self.target("".join(lines for _, lines, _ in sent).encode("utf-8"))
        if status >= 400 and status != 429:
            raise RuntimeError(f"bulk request failed: {status}")
        items = [{row["action"]: {"status": status}} for row, _, _ in sent] if status == 429 else result["items"]
        answers = []
        for (row, _, rejected), item in zip(sent, items, strict=True):
            answer = next(iter(item.values())).get("status", 200)
            answers.append((row, answer))
            if answer == 429:
                if rejected == self.policy.max_retries:
                    raise RuntimeError(f"action still rejected after {rejected} retries: {row['doc_id']}")
                self._queue(row, rejected + 1)
            elif _is_lost(item):
                raise RuntimeError(f"write lost: {item}")
        return answers


def _is_lost(item: dict) -> bool:
    """Whether the answer to one action means that its write did not take effect."""
    action, answer = next(iter(item.items()))
    status = answer.get("status", 200)
    return status >= 400 and status != 409 and not (status == 404 and action == "delete")


class BulkIndex:
    """Adapter giving a :class:`BulkWriter` the ``write(actions, index, batch)`` shape the
    streaming jobs use; the versions inside the actions make repeated batches harmless."""

    def __init__(self, writer: BulkWriter):
        self.writer = writer

    def write(self, actions: DataFrame, index: str, batch: int) -> None:
        self.writer.write(actions)
