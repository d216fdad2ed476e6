"""Manifest, filter interactions and fingerprint components against plain versions."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256
from itertools import permutations

import pytest
import xxhash
from pyspark.sql import functions as F
from rows import ODD_IDS, ODD_TEXTS, documents

from tidemark.llm import filter_audit, manifest, simhash
from tidemark.session import run_folder

SPACE = " \t\n\v\f\r"


def tables(spark, docs, labels=()):
    folder = run_folder(spark, "test-tables")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    values = (row["doc_id"], row["source"], row["lang"], row["n_chars"], row["text"])
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes, fanout):
    """The root, and for each leaf the siblings on its way as (before, after)."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(places):
            first = place - place % fanout
            proofs[i].append(("".join(nodes[first:place]), "".join(nodes[place + 1:first + fanout])))
            places[i] = place // fanout
        nodes = [digest(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], proofs


def plain_manifest(rows, fanout):
    trees = {}
    for row in rows:
        trees.setdefault((row["lang"] is not None, (row["lang"] or "").encode()), []).append(
            ((row["doc_id"] is not None, row["doc_id"] or 0), leaf(row), row["doc_id"]))
    trees = {lang: sorted(trees[lang], key=lambda x: x[:2]) for lang in sorted(trees)}
    lower = {lang: plain_tree([x[1] for x in leaves], fanout) for lang, leaves in trees.items()}
    root, upper = plain_tree([subroot for subroot, _ in lower.values()], fanout)
    return Counter(
        (doc_id, own, lower[lang][0], root, tuple(proof + upper[i]))
        for i, (lang, leaves) in enumerate(trees.items())
        for (_, own, doc_id), proof in zip(leaves, lower[lang][1]))


@pytest.mark.parametrize("fanout, block_rows", [(2, 4), (3, 3), (2, 1), (2, 4096)])
def test_manifest_equals_a_plain_tree(spark, fanout, block_rows):
    langs = ["de"] * 23 + ["en"] * 9 + [None] * 5 + ["", "fr", "zh", "ü"]
    docs = documents(spark, (ODD_TEXTS * 4)[:len(langs)], ([3, 3] + list(range(10, 60)))[:len(langs)])
    rows = [r.asDict() | {"lang": lang, "source": None if i % 5 == 0 else "web"}
            for i, (r, lang) in enumerate(zip(docs.collect(), langs))]
    rows += [rows[0], rows[0] | {"doc_id": None}]
    docs = spark.createDataFrame(rows, docs.schema)
    got = manifest.manifest(docs, {"n_chars": F.col("n_chars") + F.when(F.col("doc_id") == 12, 1).otherwise(0)},
                            fanout, block_rows)
    got = got.withColumn("folded", manifest.folded(F.col("found_leaf"), F.col("proof"))).collect()
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in got) == plain_manifest(
        rows, fanout)
    assert all((r.folded == r.root) == (r.doc_id != 12) for r in got)


def test_manifest_of_few_rows(spark):
    docs = documents(spark, ["alone"], [1])
    row = manifest.manifest(docs).first()
    assert (row.leaf, row.proof) == (leaf(docs.first().asDict()), []) and row.leaf == row.subroot == row.root
    assert manifest.manifest(docs.where("false")).count() == 0


def plain_failures(text, first):
    words = "".join(" " if c in SPACE else c for c in text).split(" ")
    words = [w for w in words if w]
    return {letter for letter, fails in zip("ABCDE", (
        len(words) < 200, 100 * len(set(words)) < 50 * len(words),
        100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text), any(c in "#$%&*|" for c in text), not first)) if fails}


def plain_interactions(rows, good, toxic):
    first = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    failed = [(source or "", doc_id, plain_failures(text or "", doc_id is None or first[text or ""] == doc_id))
              for doc_id, text, source in rows]
    report = {}
    for part in {f[0] for f in failed}:
        shapley = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = [(i, f) for p, i, f in failed if p == part]
            for step, letter in enumerate(order, 1):
                out = [(i, f) for i, f in left if letter in f]
                failing = [f for p, _, f in failed if p == part and letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                shapley[letter] += len(out)
                report[part, order, step] = [
                    len(left), len(out), len(failing) - len(out), sum(f == {letter} for f in failing),
                    sum(i in good for i, _ in out), sum(i in toxic for i, _ in out)]
        for (p, order, step), measures in report.items():
            if p == part:
                measures.append(shapley[order[step - 1]])
    return report


def test_filter_interactions_equal_running_every_order(spark):
    draw = random.Random(4)
    own = [" ".join(f"w{draw.randrange(400)}" for _ in range(draw.choice([50, 199, 200, 260]))) for _ in range(12)]
    texts = own + [f"{t} #1" for t in own[:4]] + [t.upper() for t in own[2:6]] + own[:6] + [
        "same\v" * 220, "A" + "b" * 49, "A" + "b" * 48, " ", *ODD_TEXTS]
    ids = [draw.randrange(10_000) for _ in texts]
    ids[3], ids[5] = None, ids[6]
    sources = [draw.choice(["web", "books", "", None]) for _ in texts]
    rows = list(zip(ids, texts, sources)) + [(ids[0], texts[0], sources[0])] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns(
        {"part": F.lit("mine"), "content": F.lit(1), "good": F.lit(True)})
    labels = [(i, int(i % 2), int(i % 3 == 0)) for i in sorted({i for i in ids if i is not None})[::2]]
    labels += [(labels[0][0], None, 1), (77_777, 1, 1)]
    got = filter_audit.document_filter_interactions(spark, tables(spark, docs, labels)).collect()
    want = plain_interactions(rows, {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1})
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in got} == want and len(got) == len(want)
    assert got[0].__fields__ == ["part", "filter_order", "step", *filter_audit.MEASURES]


def test_filter_interactions_of_nothing(spark):
    docs = documents(spark, ["x"])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_interactions(docs.where("false"), labels).count() == 0
    assert filter_audit.filter_interactions(docs, labels).count() == 600


def plain_fingerprint(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else " " if c in SPACE else c for c in text or "")
    words = [w for w in lower.split(" ") if w]
    if not words:
        return 0
    runs = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or [" ".join(words)]
    hashes = [xxhash.xxh64(run.encode(), seed=42).intdigest() for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius):
    """The smallest id that each row reaches, by comparing all pairs."""
    root = list(range(len(prints)))
    for i, (_, a) in enumerate(prints):
        for j, (_, b) in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= radius:
                root = [root[j] if r == root[i] else r for r in root]
    least = {}
    for r, (doc_id, _) in zip(root, prints):
        if doc_id is not None:
            least[r] = min(least.get(r, doc_id), doc_id)
    return [(doc_id, print_, least.get(r)) for r, (doc_id, print_) in zip(root, prints)]


def test_components_equal_comparing_all_pairs(spark):
    draw = random.Random(9)
    texts = list(ODD_TEXTS)
    for _ in range(25):
        words = [f"W{draw.randrange(5000)}" for _ in range(draw.choice([3, 4, 60, 300]))]
        for _ in range(6):
            texts.append(" ".join(words))
            words[draw.randrange(len(words))] = "changed"
    ids = ODD_IDS + draw.sample(range(100, 10_000), len(texts) - len(ODD_IDS))
    docs = documents(spark, texts, ids)
    got = simhash.document_components(spark, tables(spark, docs)).collect()
    prints = [(i, plain_fingerprint(t)) for i, t in zip(ids, texts)]
    assert Counter(map(tuple, got)) == Counter((i, f"{p:016x}", c) for i, p, c in plain_components(prints, 4))
    assert len({r.component_id for r in got}) < len(texts) - 40
    assert simhash.fingerprint_components(docs.where("false")).count() == 0


@pytest.mark.parametrize("radius", [2, 4])
def test_links_join_exactly_the_close_fingerprints(spark, radius):
    draw = random.Random(radius)
    prints = set()
    for _ in range(40):
        print_ = draw.getrandbits(64)
        for _ in range(8):
            prints.add(print_)
            for bit in draw.sample(range(64), draw.randrange(1, 7)):
                print_ ^= 1 << bit
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints}
    rows = spark.createDataFrame([(p,) for p in signed.values()], "fingerprint long")
    near = simhash.possible_neighbours(rows, radius)
    links = simhash.neighbour_links(near, radius).collect()
    root = {p: p for p in signed.values()}
    for a, b in links:
        assert ((a ^ b) & (1 << 64) - 1).bit_count() <= radius
        old, new = root[a], root[b]
        root = {p: new if r == old else r for p, r in root.items()}
    ids = sorted(signed)
    want = plain_components([(signed[p], p) for p in ids], radius)
    least = {}
    for p, r in root.items():
        least[r] = min(least.get(r, p), p)
    assert [least[root[signed[p]]] for p in ids] == [c for _, _, c in want]
    with pytest.raises(ValueError):
        simhash.fingerprint_components(documents(spark, ["x"]), 3)
