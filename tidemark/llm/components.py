"""Connected components of a graph that never leaves the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import store


def components(links: DataFrame, folder: str) -> DataFrame:
    """Every linked node with the smallest node of its component: node, root.

    ``links`` holds a and b of one orderable type, none null. Each turn hangs the neighbours
    of a node on the smallest of them, first the larger neighbours, then the smaller ones,
    until nothing changes; that takes few turns even for long chains. Turns are stored below
    ``folder``. Nodes with very many links only contribute sums before they are joined.
    """
    links = store(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{folder}/0")
    state, turn = None, 0
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        hung = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        least = hung.groupBy("a").agg(F.min("b").alias("root"))
        joined = hung.join(least, "a")
        turn += 1
        links = store(joined.select(F.explode(F.array(
            F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b"))
        )).alias("x")).select("x.a", "x.b").where("a != b").distinct(), f"{folder}/{turn}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
