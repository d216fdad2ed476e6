"""Token ids of documents in seekable zstandard files, one independent frame per document.

A file holds, in order: a frame per document with its ids as little-endian unsigned 32-bit
integers; a skippable frame with the doc_ids (signed 64-bit) and a byte per document that is
1 where the doc_id is null; the seek table of the zstandard seekable format, with the sizes
and the checksum (low half of xxh64 of the content) of every frame. A reader needs the end of
the file and the frames it wants.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import tokens
from tidemark.session import run_folder

# Magic numbers of the public zstandard seekable format.
SKIPPABLE = 0x184D2A50
SEEK_TABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
FOOTER = struct.Struct("<IBI")
HEADER = struct.Struct("<II")
BATCH_BYTES = 8_000_000

FILE_SCHEMA = "part int, path string, n_documents long, n_ids long"


class TokenFileWriter:
    """Appends documents to an open binary file; ``close`` adds the index and seek table."""

    def __init__(self, file):
        self.file = file
        self.packer = zstandard.ZstdCompressor(level=1)
        self.doc_ids: list[int | None] = []
        self.entries: list[tuple[int, int, int]] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        content = ids.astype("<u4").tobytes()
        frame = self.packer.compress(content)
        self.file.write(frame)
        self.doc_ids.append(doc_id)
        self.entries.append((len(frame), len(content),
                             xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))

    def close(self) -> None:
        index = np.array([i or 0 for i in self.doc_ids], "<i8").tobytes() + bytes(
            i is None for i in self.doc_ids)
        self.file.write(HEADER.pack(SKIPPABLE, len(index)) + index)
        table = np.array([*self.entries, (HEADER.size + len(index), 0, 0)], ENTRY)
        self.file.write(HEADER.pack(SEEK_TABLE, table.nbytes + FOOTER.size) + table.tobytes()
                        + FOOTER.pack(len(table), HAS_CHECKSUMS, SEEKABLE))


class TokenFile:
    """Reads single documents of an open, seekable binary file."""

    def __init__(self, file):
        self.file = file
        self.unpacker = zstandard.ZstdDecompressor()
        end = file.seek(0, os.SEEK_END)
        n_frames, flags, magic = FOOTER.unpack(self._read(end - FOOTER.size, FOOTER.size))
        if magic != SEEKABLE or flags != HAS_CHECKSUMS:
            raise ValueError("not a token file: it has no seek table with checksums")
        size = n_frames * ENTRY.itemsize
        self.table = np.frombuffer(self._read(end - FOOTER.size - size, size), ENTRY)
        self.places = np.cumsum(self.table["packed"], dtype=np.int64) - self.table["packed"]
        n = n_frames - 1
        index = self._read(int(self.places[n]) + HEADER.size, 9 * n)
        self.doc_ids = [None if null else int(i) for i, null in zip(
            np.frombuffer(index, "<i8", n), index[8 * n:])]
        self.n_ids = self.table["size"][:n].astype(np.int64) // 4

    def _read(self, place: int, size: int) -> bytes:
        self.file.seek(place)
        return self.file.read(size)

    def content(self, number: int) -> bytes:
        """The ids of the document at ``number`` in the file, as stored; checks them."""
        packed, size, checksum = self.table[number].tolist()
        content = self.unpacker.decompress(self._read(int(self.places[number]), packed),
                                           max_output_size=size)
        if len(content) != size or xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {number} is damaged")
        return content


def write_token_files(documents: DataFrame, vocabulary_path: str, folder: str,
                      end_id: int) -> DataFrame:
    """Encode every text, close it with ``end_id`` and write files in ascending doc_id order.

    Returns the list of files (part, path, n_documents, n_ids), stored in ``folder``/files. A
    file counts only if it is listed there: what a lost or repeated task left behind is not.
    Documents are dealt out by ranges of (doc_id, content), so repeated doc_ids have a fixed
    order and null doc_ids come first. A null text is empty: just the end id. Other columns
    are ignored. ``folder`` must be new and on a file system that pyarrow and Spark both reach.
    """
    vocabulary = tokens.read_vocabulary(vocabulary_path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(vocabulary)
        system, root = FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex}.zst"
        file = None
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"])):
                if file is None:
                    system.create_dir(root, recursive=True)
                    file = system.open_output_stream(f"{root}/{name}", compression=None)
                    writer = TokenFileWriter(file)
                writer.add(doc_id, np.append(ids, np.uint32(end_id)))
        if file is not None:
            writer.close()
            file.close()
            n_ids = sum(size for _, size, _ in writer.entries) // 4
            yield pa.RecordBatch.from_pylist([{
                "part": part, "path": f"{folder}/{name}",
                "n_documents": len(writer.doc_ids), "n_ids": n_ids}],
                pa.schema([("part", pa.int32()), ("path", pa.string()),
                           ("n_documents", pa.int64()), ("n_ids", pa.int64())]))

    ordered = documents.select("doc_id", "text", F.xxhash64("text").alias("content"))
    order = [F.asc("doc_id"), F.asc("content")]
    (ordered.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
     .mapInArrow(write, FILE_SCHEMA).write.parquet(f"{folder}/files"))
    return documents.sparkSession.read.parquet(f"{folder}/files")


def read_token_files(files: DataFrame, doc_ids: list[int] | None = None) -> DataFrame:
    """The documents of listed files: doc_id, start, n_tokens and ids (as stored, binary).

    ``start`` counts the ids of all documents before this one. With ``doc_ids``, only the
    frames of those documents are read and decompressed.
    """
    wanted = None if doc_ids is None else set(doc_ids)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                system, place = FileSystem.from_uri(path)
                with system.open_input_file(place) as file:
                    yield from _documents(TokenFile(file), start, wanted)

    # One row per file, so a single task can number them.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    return placed.repartition(max(1, files.count()), "path").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary")


def _documents(file: TokenFile, start: int, wanted: set[int] | None) -> Iterator[pa.RecordBatch]:
    starts = start + np.cumsum(file.n_ids) - file.n_ids
    rows: list[tuple] = []
    size = 0
    for number, doc_id in enumerate(file.doc_ids):
        if wanted is None or doc_id in wanted:
            content = file.content(number)
            rows.append((doc_id, int(starts[number]), len(content) // 4, content))
            size += len(content) + 100
        if rows and (size > BATCH_BYTES or number == len(file.doc_ids) - 1):
            yield _batch(rows)
            rows, size = [], 0


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids": pa.binary()}
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds.values())],
        names=list(kinds))


def document_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files and return place, size and checksum as read back."""
    files = write_token_files(
        spark.read.parquet(f"{tables}/documents.parquet"),
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        run_folder(spark, "token-files"), end_id=0)
    return read_token_files(files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
