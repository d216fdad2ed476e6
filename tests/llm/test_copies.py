"""Near duplicates and repeated passages against plain versions."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from rows import ODD_IDS, ODD_TEXTS, PASSAGE, documents

from tidemark.llm import repeats
from tidemark.llm.components import components
from tidemark.session import run_folder


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_components_of_a_long_chain(spark):
    links = spark.range(60).selectExpr("id a", "id + 1 b").union(spark.sql("SELECT 100L, 101L"))
    got = {r.node: r.root for r in components(links, run_folder(spark, "test-links")).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {101: 100}


def plain_repeats(rows, least):
    """Kept words of each row, by looking every run up in all documents."""
    first, words = {}, [(i, (t or "").encode().split()) for i, t in rows]
    for i, w in words:
        for s in range(len(w) - least + 1):
            if i is not None:
                run = tuple(w[s:s + least])
                first[run] = min(first.get(run, i), i)
    for i, w in words:
        gone = set()
        for s in range(len(w) - least + 1):
            if i is not None and first[tuple(w[s:s + least])] < i:
                gone |= set(range(s, s + least))
        yield (i is None, i or 0, len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode())


def test_repeats_equal_a_plain_search(spark):
    draw = random.Random(8)
    texts = [" ".join(draw.choices("abc", k=draw.randrange(40))) for _ in range(80)]
    passages = [" ".join(draw.choices("defgh", k=12)) for _ in range(5)]
    texts = [f"{t} {draw.choice(passages)} {t}" for t in texts] + ODD_TEXTS
    ids = [draw.randrange(60) for _ in range(80)] + ODD_IDS
    for least in (4, 6):
        got = repeats.remove_repeats(documents(spark, texts, ids), least).collect()
        assert sorted((r.doc_id is None, r.doc_id or 0, r.repeats.n_words, r.repeats.n_removed, r.repeats.kept)
                      for r in got) == sorted(plain_repeats(zip(ids, texts), least))
    assert repeats.remove_repeats(documents(spark, [PASSAGE]).where("false"), 13).count() == 0
