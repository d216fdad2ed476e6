"""Keeps the columns of a caller's table apart from those that an operator adds."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with a number behind it if ``rows`` has such a column."""
    taken = {c.lower() for c in rows.columns}
    return next(n for n in (f"{name}{i or ''}" for i in count()) if n.lower() not in taken)


def set_apart(rows: DataFrame, used: list[str]) -> DataFrame:
    """The ``used`` columns of ``rows``, and all others in one struct called others."""
    return rows.select(*used, F.struct(*[f"`{c}`" for c in rows.columns if c not in used]).alias("others"))


def put_back(rows: DataFrame, like: DataFrame, used: list[str]) -> DataFrame:
    """The columns of ``like``, in its order, from ``rows`` that ``set_apart`` made."""
    return rows.select(*[F.col(c) if c in used else F.col("others")[c].alias(c) for c in like.columns])
