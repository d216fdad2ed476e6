"""Shared fixtures: one local Spark session, the test tables, and a DuckDB runner."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import duckdb
import pytest

from tidemark.session import build_session

# Python-side datetimes are compared as UTC wall clock.
os.environ.setdefault("TZ", "UTC")


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false",
            "spark.default.parallelism": "8"}
    session = build_session("local[4]", "tidemark-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tidemark-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def sf_odd() -> str:
    return str(data_root() / "odd")


def duck(root: str, sql: str):
    """Run ``sql`` in DuckDB over every table in ``root`` registered as a view, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(Path(root).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con.execute(sql).fetch_df()

