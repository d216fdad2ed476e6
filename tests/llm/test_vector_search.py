"""Both searches against brute force, with copies, ties and rows that take no part."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from tidemark.llm import curve_search, metric_tree
from tidemark.session import run_folder

NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(3)
    found = draw.normal(size=(700, 8)).astype(np.float32)
    found[100:400] = found[100]  # one vector that many rows share
    return found


def table(spark, vectors):
    odd = [None, [], [0.0] * 8, [NAN] * 8, [None] * 8, [INF] * 8]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(10000 + 20 * i, v, 1) for i, v in enumerate(odd)] + [(None, vectors[0].tolist(), 1)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")


def nearest(vectors, query, k):
    scores = vectors.astype(np.float64) @ vectors[query].astype(np.float64)
    order = [i for i in np.lexsort((np.arange(len(vectors)), -np.round(scores, 9))) if i != query]
    return order[:k]


def test_neighbours_on_the_curve_touch():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    path = cells[np.argsort(curve_search.hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_curve_search_of_a_small_table_is_exact(spark, vectors):
    rows = curve_search.search(table(spark, vectors), every=20, k=5).collect()
    got = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {q: nearest(vectors, q, 5) for q in range(0, 700, 20)}


def test_curve_search_recall(spark, monkeypatch):
    monkeypatch.setattr(curve_search, "PAGE_ROWS", 64)
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(3000, 16)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = curve_search.search(table(spark, np.pad(vectors, ((0, 0), (0, 0)))), 100, 10,
                               least_rows=1).collect()
    hits = sum(r.vec_id in nearest(vectors, r.query_id, 10) for r in rows)
    assert len(rows) == 300 and hits >= 270


def test_metric_tree_is_exact_with_ties(spark, monkeypatch):
    monkeypatch.setattr(metric_tree, "NODE_ROWS", 50)
    monkeypatch.setattr(metric_tree, "PAGE_ROWS", 8)
    vectors = np.random.default_rng(5).integers(-3, 4, size=(900, 4))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, [1] * 4), (50000, None)],
                                 "vec_id long, vector array<int>")
    got = {}
    for r in sorted(metric_tree.search(rows, 50, 5).collect(), key=lambda r: r["rank"]):
        assert r.score == int(vectors[r.query_id] @ vectors[r.vec_id])
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {q: nearest(vectors, q, 5) for q in range(0, 900, 50)}


def test_scaled_products_of_large_components(spark):
    folder = run_folder(spark, "test-embeddings")
    vectors = [[1e7, 0.5], [0.999, -0.001], [-9.0, 2.0], [3.0, 1.0], None, [NAN, 1.0]]
    spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>").write.parquet(
        f"{folder}/embeddings.parquet")
    scaled = {i: [int(np.floor(256 * x)) for x in v] for i, v in enumerate(vectors[:4])}
    scores = sorted((-sum(a * b for a, b in zip(scaled[0], scaled[i])), i) for i in range(1, 4))
    got = metric_tree.largest_products(spark, folder)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(got.collect()) == [(0, n + 1, i, -far) for n, (far, i) in enumerate(scores)]


def test_empty_tables(spark, vectors):
    none = table(spark, vectors[:1]).where("false")
    assert curve_search.search(none, 20, 5).count() == 0
    assert metric_tree.search(none.selectExpr("vec_id", "cast(embedding as array<int>) vector"), 50, 5).count() == 0
