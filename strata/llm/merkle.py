"""Merkle manifest of a dataset: one root digest, and a proof for every row.

The rows of each language form a binary hash tree in the order of their ids, and the
languages' roots form another one above them. Neighbours are hashed in pairs; a node left
alone is hashed by itself while others remain beside it.

A tree is worked through in blocks of 4,096 neighbouring nodes. First every block is reduced
to its own root; the roots are the nodes of a much smaller tree, which is treated in the
same way. That gives every block the outer nodes that a proof needs above it. Then rows and
outer nodes are cogrouped by block, and one function reduces the block again, joins both
halves of each row's proof and folds it. So a task never holds more than a block, whatever
the size of a language, and no digest of a row passes through the driver.

Null counts as a language of its own, before all others, and as a value that differs from an
empty text. Rows without an id come first; rows that repeat are leaves like any other. A
proof without any siblings is the digest of nothing. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import stage

BLOCK_BITS = 12
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def node_digest(*children: str) -> str:
    """The digest of a node from those of its children."""
    return hashlib.sha256("".join(children).encode()).hexdigest()


def leaf_digest(values: Sequence[Column]) -> Column:
    """The digest of a row: each value with its length in bytes, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
        for t in texts]), 256)


def tree_levels(digests: list[str], size: int, bits: int) -> list[list[str]]:
    """All levels of a block from its nodes up to its root; the tree has ``size`` nodes."""
    levels = [digests]
    for _ in range(min(bits, (size - 1).bit_length())):
        below = levels[-1]
        levels.append([node_digest(*below[k:k + 2]) for k in range(0, len(below), 2)])
    return levels


def siblings(levels: list[list[str]], at: int) -> list[str]:
    """The proof of the node at a place: for each level its sibling after its side, or nothing."""
    path = []
    for level in levels[:-1]:
        other = at ^ 1
        path.append(f"{'<' if other < at else '>'}{level[other]}" if other < len(level) else "")
        at >>= 1
    return path


def fold(digest: str, path: Iterable[str]) -> str:
    """The root that a node and its proof lead to."""
    for step in path:
        digest = node_digest(step[1:], digest) if step[:1] == "<" else node_digest(digest, step[1:])
    return digest


def _placed(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """``nodes`` with ``at``, their place in their ``tree``, and its number of nodes as ``size``.

    ``order`` starts with the tree. Each written part numbers its own rows; what comes
    before them follows from one count for each part and tree.
    """
    def number(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        part, row = TaskContext.get().partitionId(), 0
        for b in batches:
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.array(np.full(b.num_rows, part, dtype=np.int32)),
                 pa.array(row + np.arange(b.num_rows))], [*b.schema.names, "part", "row"])
            row += b.num_rows

    names = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema)
    # The physical row comes last, so that even equal rows are spread over the parts.
    spread = nodes.withColumn("_row", F.monotonically_increasing_id())
    rows = stage(spread.repartitionByRange(*order, "_row").sortWithinPartitions(*order, "_row").drop("_row")
                 .mapInArrow(number, f"{names}, part int, row long"), "ordered")
    runs = rows.groupBy("part", "tree").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = runs.select("part", "tree", F.sum("n").over(tree).alias("size"), (
        F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    return rows.join(before, ["part", "tree"]).select(
        *nodes.columns, (F.col("row") + F.col("shift")).alias("at"), "size")


def _block_roots(nodes: DataFrame, bits: int) -> DataFrame:
    """The root of every block of ``nodes`` as a node of the tree above it."""
    def reduce(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        size = int(block["size"].iloc[0])
        levels = tree_levels(block.sort_values("at")["digest"].tolist(), size, bits)
        return pd.DataFrame({"tree": [key[0]], "at": [key[1]], "digest": levels[-1],
                             "size": [-(-size >> bits)]})

    return nodes.select("tree", "at", "size", "digest").groupBy(
        "tree", F.shiftright("at", bits).alias("block")).applyInPandas(
        reduce, "tree string, at long, digest string, size long")


def _proofs(nodes: DataFrame, bits: int) -> DataFrame:
    """``tree``, ``at``, the tree's ``root`` and the ``path`` to it for every written node."""
    schema = "tree string, at long, root string, path array<string>"
    if nodes.where("size > 1").isEmpty():
        return nodes.select("tree", "at", F.col("digest").alias("root"),
                            F.array().cast("array<string>").alias("path"))

    def join(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("at"), outer.iloc[0]
        levels = tree_levels(block["digest"].tolist(), int(block["size"].iloc[0]), bits)
        return pd.DataFrame({"tree": block["tree"], "at": block["at"], "root": above["root"],
                             "path": [[*siblings(levels, k), *above["path"]] for k in range(len(block))]})

    outer = _proofs(stage(_block_roots(nodes, bits), "roots"), bits)
    return nodes.groupBy("tree", F.shiftright("at", bits)).cogroup(
        outer.groupBy("tree", "at")).applyInPandas(join, schema)


def checked_manifest(docs: DataFrame, found: Mapping[str, Column] | None = None,
                     bits: int = BLOCK_BITS) -> DataFrame:
    """Every document's leaf, roots and proof, and whether its row as found leads to the root.

    ``found`` gives the present values of columns that may have changed since the
    manifest was made, as expressions over ``docs``; a row is ``verified`` if the proof
    leads from its present leaf to the manifest's root. Columns: ``doc_id``, ``leaf``,
    ``subroot``, ``root``, ``proof_sha256``, ``folded_root``, ``verified``. A block has
    two to the power of ``bits`` nodes.
    """
    present = {c: F.col(c) for c in LEAF_COLUMNS} | dict(found or {})
    leaves = stage(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),
        leaf_digest([F.col(c) for c in LEAF_COLUMNS]).alias("digest"),
        leaf_digest([present[c] for c in LEAF_COLUMNS]).alias("found")), "leaves")
    rows = stage(_placed(leaves, ["tree", "doc_id", "digest"]), "leaves")
    inner = stage(_proofs(stage(_block_roots(rows, bits), "roots"), bits), "proofs")
    # The languages' roots, in order, are the nodes of the last tree.
    tops = stage(_placed(inner.where("at = 0").select(
        F.lit("").alias("tree"), F.col("tree").alias("lang"), F.col("root").alias("digest")),
        ["tree", "lang"]), "languages")
    above = tops.join(_proofs(tops, bits), ["tree", "at"]).select(
        F.col("lang").alias("tree"), F.col("root").alias("top"), F.col("path").alias("last"))
    outer = inner.join(above, "tree").select(
        "tree", "at", F.col("root").alias("subroot"), F.col("top").alias("root"),
        F.concat("path", "last").alias("path"))

    def finish(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("at"), outer.iloc[0]
        levels = tree_levels(block["digest"].tolist(), int(block["size"].iloc[0]), bits)
        paths = [[*siblings(levels, k), *above["path"]] for k in range(len(block))]
        folded = [fold(leaf, path) for leaf, path in zip(block["found"], paths)]
        return pd.DataFrame({
            "doc_id": block["doc_id"].astype("Int64"), "leaf": block["digest"],
            "subroot": above["subroot"], "root": above["root"],
            "proof_sha256": [node_digest(*[step[1:] for step in path]) for path in paths],
            "folded_root": folded, "verified": [root == above["root"] for root in folded]})

    return rows.groupBy("tree", F.shiftright("at", bits)).cogroup(outer.groupBy("tree", "at")).applyInPandas(
        finish, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, "
                "folded_root string, verified boolean")
