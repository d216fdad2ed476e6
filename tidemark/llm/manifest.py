"""A Merkle tree over a table: one root for all rows, and for each row a proof that it is in it.

Rows are leaves of one tree per language, and the roots of those are leaves of the top tree. A tree
is cut into aligned blocks. Each block hashes its own rows to one node; then blocks exchange nodes
in rounds, in groups as large as the fanout and each round farther apart. Every block of a group
hashes their common ancestor itself, so after the last round each has the root and its whole upper
proof, and nothing is sent down again.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import store
from tidemark.session import run_folder

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 2
# Leaves of a block are about this many: the largest power of the fanout that is not larger.
BLOCK_ROWS = 4096
PROOF = "array<struct<before: string, after: string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 over the columns; each is ``-`` if null, else its length in bytes, ``:``, its text."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings of ``proof``."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(
        F.concat(level["before"], node, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 over all siblings, level by level upwards, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def numbered(leaves: DataFrame, folder: str) -> DataFrame:
    """``leaves`` (tree, key, leaf, ...) with their place in the tree by key and its number of leaves.

    Rows are sorted in ranges. A range only has to know how many leaves of its trees come before it.
    """
    place = F.monotonically_increasing_id()
    rows = store(leaves.repartitionByRange("tree", "key", "leaf").sortWithinPartitions("tree", "key", "leaf")
                 .withColumn("place", place), f"{folder}/sorted").withColumn("range", F.shiftright("place", 33))
    tree = Window.partitionBy("tree")
    ranges = rows.groupBy("tree", "range").agg(F.count("*").alias("n"), F.min("place").alias("first")).select(
        "tree", "range", F.sum("n").over(tree).alias("size"),
        (F.sum("n").over(tree.orderBy("range")) - F.col("n") - F.col("first")).alias("shift"))
    return rows.join(ranges, ["tree", "range"]).withColumn("place", F.col("place") + F.col("shift")).drop("range", "shift")


def hashed_levels(nodes: list[str], fanout: int, height: int) -> list[list[str]]:
    """The nodes and ``height`` levels above them; every ``fanout`` neighbours share a parent."""
    levels = [nodes]
    for _ in range(height):
        below = levels[-1]
        levels.append([sha256("".join(below[i:i + fanout]).encode()).hexdigest()
                       for i in range(0, len(below), fanout)])
    return levels


def height_of(size: int, fanout: int, most: int) -> int:
    """Levels above ``size`` nodes until one is left, at most ``most``."""
    height = 0
    while size > 1 and height < most:
        size, height = -(-size // fanout), height + 1
    return height


def _block_nodes(fanout: int, most: int):
    def node(leaves: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("place")
        height = height_of(leaves["size"][0].as_py(), fanout, most)
        top = hashed_levels(leaves["leaf"].to_pylist(), fanout, height)[-1]
        return leaves.slice(0, 1).select(["tree", "block", "size"]).append_column("node", pa.array(top))
    return node


def _block_proofs(fanout: int, most: int):
    def proofs(leaves: pa.Table, upper: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("place")
        height = height_of(leaves["size"][0].as_py(), fanout, most)
        levels = hashed_levels(leaves["leaf"].to_pylist(), fanout, height)[:-1]
        above = [(level["before"], level["after"]) for level in upper["proof"][0].as_py()]
        found = []
        for place in range(len(leaves)):
            for level in levels:
                first = place - place % fanout
                found.append(("".join(level[first:place]), "".join(level[place + 1:first + fanout])))
                place //= fanout
            found += above
        before, after = zip(*found) if found else ((), ())
        size = height + len(above)
        proof = pa.ListArray.from_arrays(
            pa.array(range(0, size * len(leaves) + 1, size) if size else [0] * (len(leaves) + 1), pa.int32()),
            pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())],
                                       ["before", "after"]))
        roots = {name: pa.array([upper[name][0].as_py()] * len(leaves)) for name in ("subroot", "root")}
        return pa.table({"key": leaves["key"], "found": leaves["found"], "leaf": leaves["leaf"],
                         **roots, "proof": proof})
    return proofs


def exchanged(blocks: DataFrame, fanout: int, block_rows: int, folder: str) -> DataFrame:
    """``blocks`` (tree, block, size, node) with the root as node and the proof from block to root.

    In round r a group holds the blocks whose numbers differ only in digit r, written to the base
    ``fanout``: each stands for another child of one ancestor. The last child of a tree may have
    fewer blocks than there are groups, so its node reaches all of them by the tree.
    """
    n_blocks = F.ceil(F.col("size") / block_rows)
    state = store(blocks.withColumn("proof", F.array().cast(PROOF)), f"{folder}/0")
    largest = state.agg(F.max(n_blocks)).first()[0] or 1
    width, turn = 1, 0
    while width < largest:
        child, last = F.floor(F.col("block") / width), F.floor((n_blocks - 1) / width)
        group = Window.partitionBy("tree", F.floor(F.col("block") / (width * fanout)), F.col("block") % width)
        edge = state.where(F.col("block") == n_blocks - 1).select("tree", F.col("node").alias("edge"))
        met = state.join(edge, "tree").select(
            *state.columns, child.alias("child"), last.alias("last"), "edge",
            F.collect_list(F.struct(child.alias("child"), "node")).over(group).alias("met"))
        ended = F.struct(F.col("last").alias("child"), F.col("edge").alias("node"))
        same_parent = F.floor(F.col("child") / fanout) == F.floor(F.col("last") / fanout)
        children = F.array_sort(F.when(same_parent, F.array_union("met", F.array(ended))).otherwise(F.col("met")))

        def siblings(chosen) -> Column:
            return F.array_join(F.transform(F.filter("children", chosen), lambda x: x["node"]), "")

        level = F.struct(siblings(lambda x: x["child"] < F.col("child")).alias("before"),
                         siblings(lambda x: x["child"] > F.col("child")).alias("after"))
        parent = F.sha2(F.concat("level.before", "node", "level.after"), 256)
        open_tree = F.col("last") > 0
        turn += 1
        state = store(met.withColumn("children", children).withColumn("level", level).select(
            "tree", "block", "size", F.when(open_tree, parent).otherwise(F.col("node")).alias("node"),
            F.when(open_tree, F.concat("proof", F.array("level"))).otherwise(F.col("proof")).alias("proof")),
            f"{folder}/{turn}")
        width *= fanout
    return state


class Trees:
    """A tree per value of ``tree`` over ``leaves``: tree (not null), key, found, leaf (hex digest).

    Leaves are ordered by key, equal keys by leaf; ``found`` is a digest to carry along.
    """

    def __init__(self, leaves: DataFrame, fanout: int, block_rows: int, folder: str):
        self.fanout, self.height = fanout, 0
        while fanout ** (self.height + 1) <= block_rows:
            self.height += 1
        size = fanout ** self.height
        self.leaves = numbered(leaves, folder).withColumn("block", F.floor(F.col("place") / size))
        nodes = self.leaves.groupBy("tree", "block").applyInArrow(
            _block_nodes(fanout, self.height), "tree string, block long, size long, node string")
        self.blocks = exchanged(nodes, fanout, size, f"{folder}/rounds")

    def proofs(self, blocks: DataFrame) -> DataFrame:
        """Every leaf with its whole proof, given what each of the ``blocks`` knows of the way up."""
        key = self.leaves.schema["key"].dataType.simpleString()
        return self.leaves.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(
            _block_proofs(self.fanout, self.height),
            f"key {key}, found string, leaf string, subroot string, root string, proof {PROOF}")


def manifest(documents: DataFrame, found: dict[str, Column] | None = None,
             fanout: int = FANOUT, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per row of ``documents``: doc_id, leaf, subroot, root, proof and found_leaf.

    A leaf is the digest of doc_id, source, lang, n_chars and text. The leaves of a language ascend
    by doc_id, and every ``fanout`` neighbours become their common digest until one is left, the
    subroot; the subroots in order of language, null first, become the root in the same way. A
    single leaf is its own root. ``proof`` holds the siblings from the leaf to the root, for
    :func:`folded`. ``found`` says which columns another copy of the table holds with which values;
    ``found_leaf`` is the digest of the row as found there.

    Null values have a digest unlike any text's, also an empty one's. Repeated rows are leaves of
    their own; rows that share a doc_id stand in order of their digests. Other columns are ignored.
    An empty table has no rows, and no root.
    """
    folder = run_folder(documents.sparkSession, "manifest")
    as_found = {name: F.col(name) for name in COLUMNS} | (found or {})
    leaves = documents.select(
        F.when(F.col("lang").isNull(), "").otherwise(F.concat(F.lit(" "), "lang")).alias("tree"),
        F.col("doc_id").alias("key"), row_digest(*map(F.col, COLUMNS)).alias("leaf"),
        row_digest(*as_found.values()).alias("found"))
    languages = Trees(leaves, fanout, block_rows, f"{folder}/languages")
    subroots = languages.blocks.where("block = 0").select(
        F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("node").alias("leaf"), F.lit("").alias("found"))
    top = Trees(subroots, fanout, block_rows, f"{folder}/top")
    upper = top.proofs(top.blocks.select("tree", "block", F.col("node").alias("subroot"), F.col("node").alias("root"), "proof"))
    blocks = languages.blocks.withColumnRenamed("proof", "lower").join(
        upper.select(F.col("key").alias("tree"), "root", "proof"), "tree").select(
        "tree", "block", F.col("node").alias("subroot"), "root", F.concat("lower", "proof").alias("proof"))
    return languages.proofs(blocks).select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root", "proof", F.col("found").alias("found_leaf"))
