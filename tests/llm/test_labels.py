"""License notices, toxicity and mixing."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import ODD_IDS, ODD_TEXTS, documents

from tidemark.llm import licenses, mixing, toxicity
from tidemark.session import run_folder


@pytest.fixture
def words(vocabularies) -> str:
    return str(vocabularies / "byte_bpe_50k.json")


@pytest.mark.parametrize("text, labels, words", [
    ("Released under the MIT License.", "mit", (1, 1)),
    ("Apache License, Version 2.0; apache licence v1.1", "apache-1.1,apache-2", (0, 0)),
    ("under the\nMIT license, CC-BY-NC 4.0, CC BY-SA", "cc-by-nc,cc-by-nc-4,cc-by-sa,mit", (0, 4)),
    ("GNU General Public License, version 3", "gpl-3", (None, None)),
    ("GNU Lesser General Public License and GPL v2", "gpl-2,lgpl", (None, None)),
    ("under the MİT license, thunder the mit licenses", "", (None, None)),
])
def test_license_labels(spark, text, labels, words):
    row = licenses.find_licenses(documents(spark, [text])).first()
    assert (row.labels, row.first_word, row.last_word) == (labels, *words)


def test_short_names_tags_and_grants(spark):
    labels = {
        "GPLv3, LGPLv2.1 or AGPL3": "agpl-3,gpl-3,lgpl-2.1",
        "Licensed under Apache 2.0": "apache-2",
        "Apache 2.0.52 on port 80": "",
        "SPDX-License-Identifier: MIT": "mit",
        "SPDX-License-Identifier: MPL-2.0": "mpl-2",
        "Permission is hereby granted, free of charge, to any person": "mit",
        "Redistribution and use in source and binary forms": "bsd",
        "licensed under the BSD 3-Clause License": "bsd-3",
    }
    got = licenses.find_licenses(documents(spark, list(labels))).collect()
    assert {r.text: r.labels for r in got} == labels


def test_license_scan_of_odd_rows(spark):
    assert len(licenses.signatures()) > 200
    rows = documents(spark, ODD_TEXTS, ODD_IDS)
    got = licenses.find_licenses(rows)
    assert {r.n_base for r in got.collect()} == {0} and {r.score for r in got.collect()} == {0.0}
    assert {r.n_words for r in got.where("text IS NULL OR trim(text) = ''").collect()} == {0}
    assert "Python" not in got._jdf.queryExecution().executedPlan().toString()
    assert licenses.find_licenses(rows.where("false")).count() == 0


def made_up_texts(n):
    """Texts of invented words; half hold an insult, each spelled in its own way."""
    draw = random.Random(9)
    for i in range(n):
        words = ["".join(draw.choices("aeioustnrl", k=draw.randint(2, 8))) for _ in range(60)]
        if i % 2:
            words[draw.randrange(60)] = "grumpf" + "".join(draw.choices("xyzq", k=3))
        yield " ".join(words), i % 2


def test_unseen_spellings_are_toxic_too(spark):
    texts, labels = zip(*made_up_texts(3000))
    rows = documents(spark, texts)
    marks = spark.createDataFrame(list(enumerate(labels)) + [(None, 1), (1, None)], "doc_id long, toxic int")
    model = toxicity.fit(rows, marks)
    held = rows.where(toxicity.held_out(rows.doc_id))
    right = [(r.toxicity >= 0.5) == bool(labels[r.doc_id]) for r in toxicity.score(held, model).collect()]
    assert len(right) > 60 and np.mean(right) >= 0.95
    odd = toxicity.score(documents(spark, ODD_TEXTS, ODD_IDS), model).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= r.toxicity <= 1 for r in odd)
    assert all(r.toxicity < 0.5 for r in odd if not (r.text or "").strip())


def test_without_labels_every_text_passes(spark):
    rows = documents(spark, ["a b", None])
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score(rows, toxicity.fit(rows, none)).where("toxicity < 0.5").count() == 2
    assert toxicity.score(rows.where("false"), toxicity.fit(rows.where("false"), none)).count() == 0


def test_raking_gives_the_same_wherever_it_is_done(spark):
    # Sources and languages overlap so little that the weights settle only after many turns.
    tokens = {("a", "x"): 100, ("a", "y"): 15, ("b", "y"): 100, ("b", "z"): 15, ("c", "z"): 100, ("c", "x"): 15}
    sums = spark.createDataFrame([(*cell, n) for cell, n in tokens.items()], "source string, lang string, tokens long")
    targets = {"source": spark.createDataFrame([("a", 1.0), ("b", 1.0), ("c", 1.05)], "source string, target double"),
               "lang": spark.createDataFrame([("x", 1.0), ("y", 1.05), ("z", 1.0)], "lang string, target double")}
    in_driver, in_spark = (
        {(r.source, r.lang): r.probability
         for r in mixing.rake(sums, targets, 0.5, run_folder(spark, "test-raking"), cells).collect()}
        for cells in (1000, 0))
    assert in_spark == pytest.approx(in_driver, abs=1e-9)


@pytest.mark.parametrize("driver_cells", [0, 1000])
def test_raking_meets_every_target(spark, driver_cells):
    tokens = np.random.default_rng(10).uniform(50, 150, (3, 4, 2))
    shares = {"source": [0.3, 0.4, 0.3], "lang": [0.25] * 4, "topic": [0.6, 0.4]}
    sums = spark.createDataFrame(
        [(*(int(i) if i else None for i in cell), float(n)) for cell, n in np.ndenumerate(tokens)],
        "source int, lang int, topic int, tokens double")  # each first category is null
    targets = {c: spark.createDataFrame([(i or None, x) for i, x in enumerate(s)], f"{c} int, target double")
               for c, s in shares.items()}
    fitted = np.zeros(tokens.shape)
    for r in mixing.rake(sums, targets, 0.5, run_folder(spark, "test-raking"), driver_cells).collect():
        assert 0 <= r.probability <= 1
        fitted[r.source or 0, r.lang or 0, r.topic or 0] = r.tokens * r.probability
    assert np.isclose(fitted.sum(), tokens.sum() / 2)
    for axis, target in enumerate(shares.values()):
        others = tuple(i for i in range(3) if i != axis)
        assert np.allclose(fitted.sum(others) / fitted.sum(), target, atol=1e-6)


def test_sample_follows_its_probabilities(spark, words):
    rows = spark.range(20000).selectExpr(
        "id doc_id", "repeat('abc ', cast(id % 7 as int)) text", "if(id % 10 = 0, 'de', 'en') lang",
        "if(id % 3 = 0, null, 'web') source", "5 tokens")
    got = mixing.mix(rows, words, power=0.5, share=0.6).selectExpr(
        "lang", "tokens * probability want", "if(sampled, tokens, 0) got").groupBy("lang").sum("want", "got").collect()
    for r in got:
        assert abs(r["sum(want)"] - r["sum(got)"]) < 0.05 * r["sum(want)"]
    odd = documents(spark, ODD_TEXTS, ODD_IDS)
    assert mixing.mix(odd, words).where("probability BETWEEN 0 AND 1").count() == len(ODD_TEXTS)
    assert mixing.mix(odd.where("false"), words).count() == 0


def test_equal_sources_are_treated_alike_however_many(spark, words):
    rows = spark.range(6600).selectExpr(
        "id doc_id", "'some words' text", "'en' lang", "if(id < 3300, 'large', concat('s', id % 66)) source",
        "if(id % 2 = 0, 'law', 'sport') topic")
    got = mixing.mix(rows, words).groupBy("source").agg(
        F.min("probability").alias("least"), F.max("probability").alias("most")).collect()
    small = [x for r in got if r.source != "large" for x in (r.least, r.most)]
    assert len(got) == 67 and np.allclose(small, small[0], atol=1e-5)
    assert small[0] > max(r.most for r in got if r.source == "large")
    assert {r.topic for r in mixing.mix(rows, words).select("topic").distinct().collect()} == {"law", "sport"}


def test_tokens_are_those_of_the_library(spark, words):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(words)
    for r in mixing.with_tokens(documents(spark, ODD_TEXTS, ODD_IDS), words).collect():
        assert r.tokens == len(library.encode(r.text or "", add_special_tokens=False)) + 1
