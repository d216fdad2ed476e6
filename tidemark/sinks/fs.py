"""Small file-system helpers over Hadoop's FileSystem API (works for HDFS, S3A, local)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to ``path`` (replacing it) on the cluster file system."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text that :func:`write_text` left at ``path``, or None."""
    if path_exists(spark, path):
        return spark.read.text(path, wholetext=True).first()[0]


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def stored_bytes(spark: SparkSession, path: str) -> int:
    """The size of all files below ``path``, 0 if there is none."""
    fs, p = _fs_path(spark, path)
    return fs.getContentSummary(p).getLength() if fs.exists(p) else 0
