"""Near-duplicates by SimHash and a Gray-ordered hierarchical index.

A text's fingerprint has bit i set when more than half of its shingle hashes
have it set. Two texts link when their fingerprints differ in at most
``distance`` bits, and near-duplicates are the connected components of links.

Equal fingerprints are first reduced to one row each. The 64 bits are divided
into blocks; fingerprints within the distance agree on enough blocks for at
least one choice of them, so each choice of blocks is an upper node of the index
by which rows are dealt out. More rows only mean finer blocks. Within a task the
fingerprints below an upper node are sorted by Gray rank, which puts similar
patterns side by side. Neighbours form groups that keep the bits all members
share; groups form larger ones in the same way. Two groups are dropped whole
when the bits that both share already differ too much, or when their members are
already known to be linked. What is left is compared fingerprint by fingerprint,
so no link is lost.

A text with fewer words than a shingle is one shingle; one without words (null
and empty too) has fingerprint zero, which links like any other. Rows that
repeat share a component. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import record_batch, small_batches, stage, text_bytes
from strata.llm.components import connected_components, local_components
from strata.sources.tables import read_table

SHINGLE_WORDS = 4
DISTANCE = 4
SEED = 42
_GROUP = 8
_PAIRS = 1 << 20
_BYTE_LANES = np.uint64(0x0101010101010101)


def _shingle_hashes(text: bytes, words: int) -> bytes:
    """The big-endian XXH64 of every shingle, one after the other."""
    found = text.lower().split()
    if not found:
        return b""
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    digest = xxhash.xxh64_digest
    return b"".join([digest(joined[a:z], SEED) for a, z in
                     zip(starts.tolist(), ends[words - 1:].tolist() or [len(joined)])])


def _majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The fingerprint of each text from its ``counts`` consecutive hashes."""
    out = np.zeros(len(counts), dtype=np.uint64)
    full = counts > 0
    n = counts[full]
    if not len(n):
        return out
    # Eight counters share a word, so at most 255 hashes are added up at a time.
    runs = -(-n // 255)
    run_text = np.repeat(np.arange(len(n)), runs)
    first_run = np.cumsum(runs) - runs
    at = (np.cumsum(n) - n)[run_text] + 255 * (np.arange(len(run_text)) - first_run[run_text])
    found = np.zeros(len(n), dtype=np.uint64)
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _BYTE_LANES, at)
        ones = np.add.reduceat(lanes.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64),
                               first_run, axis=0)
        for lane in range(8):
            found |= (2 * ones[:, lane] > n).astype(np.uint64) << np.uint64(8 * lane + bit)
    out[full] = found
    return out


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id``, the text's ``fingerprint`` and a hash of the whole text, ``text_hash``, as longs."""
    schema = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64()), ("text_hash", pa.int64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for b in small_batches(batches):
            found = [_shingle_hashes(t, words) for t in text_bytes(b.column("text"))]
            hashes = np.frombuffer(b"".join(found), dtype=">u8").astype(np.uint64)
            counts = np.fromiter(map(len, found), np.int64, len(found)) // 8
            yield record_batch(schema, doc_id=b.column("doc_id"), text_hash=b.column("text_hash"),
                               fingerprint=_majority(hashes, counts).view(np.int64))

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.xxhash64(text_col).alias("text_hash")) \
        .mapInArrow(run, "doc_id long, fingerprint long, text_hash long")


def upper_masks(rows: int, distance: int) -> list[int]:
    """Choices of bits, one of which any two fingerprints within ``distance`` agree on."""
    agree = 1
    while True:
        blocks = distance + agree
        edges = [64 * k // blocks for k in range(blocks + 1)]
        bits = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
        if rows < 1 << (64 * agree // blocks + 5) or blocks >= min(64, distance + 4):
            return [sum(chosen) for chosen in combinations(bits, agree)]
        agree += 1


def _gray_rank(x: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> np.uint64(shift))
    return x


class GrayIndex:
    """Fingerprints of several upper nodes, grouped by shared bits level by level."""

    def __init__(self, node: np.ndarray, prints: np.ndarray):
        self.order = np.lexsort((_gray_rank(prints), node))
        self.levels = [(prints[self.order], np.full(len(prints), ~np.uint64(0)))]
        self.first: list[np.ndarray] = []  # of each level above: the first child of every group
        tree = node[self.order]
        while True:
            new = np.r_[True, tree[1:] != tree[:-1]]
            starts = np.flatnonzero(new)
            within = np.arange(len(tree)) - starts[np.cumsum(new) - 1]
            if self.first and new.all():
                break
            first = np.flatnonzero(within % _GROUP == 0)
            bits, shared = self.levels[-1]
            ones = np.bitwise_and.reduceat(bits | ~shared, first)
            zeros = np.bitwise_and.reduceat(~bits | ~shared, first)
            agreed = np.bitwise_and.reduceat(shared, first)
            self.levels.append((ones & agreed, (ones | zeros) & agreed))
            self.first.append(np.r_[first, len(tree)])
            tree = tree[first]

    def links(self, distance: int) -> np.ndarray:
        """For every fingerprint the position of one that stands for all it is linked to here."""
        label = np.arange(len(self.order))
        top = len(self.first)
        roots = np.arange(len(self.levels[top][0]))
        todo = [(top, roots[k:k + _PAIRS], roots[k:k + _PAIRS])
                for k in range(0, len(roots), _PAIRS)]
        spans = [np.arange(len(label) + 1)]
        for first in self.first:
            spans.append(spans[-1][first])
        while todo:
            level, a, b = todo.pop()
            bits, shared = self.levels[level]
            near = np.bitwise_count((bits[a] ^ bits[b]) & shared[a] & shared[b]) <= distance
            a, b = a[near], b[near]
            if not level:
                if len(a):
                    label = local_components(label, a, b)
                continue
            if len(a) > _PAIRS // 64:
                span = spans[level][:-1]
                low, high = np.minimum.reduceat(label, span), np.maximum.reduceat(label, span)
                apart = (low[a] != high[a]) | (low[b] != high[b]) | (low[a] != low[b])
                a, b = a[apart], b[apart]
            for k in range(0, len(a), _PAIRS // _GROUP ** 2):
                todo.append((level - 1, *self._children(level, a[k:k + _PAIRS // _GROUP ** 2],
                                                        b[k:k + _PAIRS // _GROUP ** 2])))
        out = np.empty_like(label)
        out[self.order] = self.order[label]
        return out

    def _children(self, level: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = self.first[level - 1]
        i, j = np.indices((_GROUP, _GROUP)).reshape(2, 1, -1)
        left, right = first[a][:, None] + i, first[b][:, None] + j
        real = (left < first[a + 1][:, None]) & (right < first[b + 1][:, None])
        if level > 1:
            real &= left <= right
        else:
            real &= left < right
        return left[real], right[real]


def near_links(prints: DataFrame, rows: int, distance: int = DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` between fingerprints.

    ``prints`` has one row for each ``fingerprint``. The links connect exactly
    those within ``distance``, directly or by others.
    """
    masks = upper_masks(rows, distance)
    keyed = prints.select("fingerprint", F.posexplode(F.array(
        *[F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in masks])).alias("mask", "bits"))
    keyed = keyed.withColumn("node", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(
        F.col("bits")))).select("fingerprint", "node")
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        found, node = table.column("fingerprint").to_numpy(), table.column("node").to_numpy()
        to = GrayIndex(node, found.view(np.uint64)).links(distance)
        linked = to != np.arange(len(to))
        yield record_batch(schema, a=found[linked], b=found[to[linked]])

    return keyed.repartition("node").mapInArrow(run, "a long, b long").distinct()


def _with_components(rows: DataFrame, distance: int) -> DataFrame:
    """Written rows of :func:`fingerprints` with the ``component_id`` of each.

    An id may stand for several texts, so fingerprints are linked and a component gets its
    smallest id afterwards. Both sides of that join are written first, which lets Spark
    split a large component.
    """
    distinct = stage(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct")
    links = near_links(distinct, distinct.count(), distance)
    linked = stage(connected_components(links).withColumnRenamed("node", "fingerprint").join(
        distinct, "fingerprint"), "linked")
    smallest = stage(linked.groupBy("component").agg(F.min("doc_id").alias("component_id")), "smallest")
    component = linked.join(smallest, "component").select("fingerprint", "component_id")
    named = stage(distinct.join(component, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id")), "components")
    return rows.join(named, "fingerprint")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = DISTANCE,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    The component's id is the smallest ``doc_id`` in it. Rows without an id link others like any row.
    """
    rows = stage(fingerprints(docs, words, id_col, text_col), "fingerprints")
    return _with_components(rows, distance).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = DISTANCE,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each component, the one with the smallest id; all columns kept.

    Rows are told apart by id and text, so an id that occurs with several texts loses only
    those that are near-duplicates. Rows without an id, or whose id repeats that of the row
    that stays in their component, stay too.
    """
    rows = stage(fingerprints(docs, words, id_col, text_col), "fingerprints")
    gone = stage(_with_components(rows, distance).where("doc_id <> component_id").select(
        F.col("doc_id").alias("_gone"), F.col("text_hash").alias("_gone_text")), "gone")
    return docs.join(gone, (docs[id_col] == gone["_gone"])
                     & (F.xxhash64(docs[text_col]) == gone["_gone_text"]), "left_anti")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
