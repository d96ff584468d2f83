"""Approximate nearest neighbours from stable projections and a kd-tree.

Vectors are projected to a few dimensions with a random Gaussian matrix. The squared
projected distance of two vectors, over their squared true distance, follows a
chi-square distribution, whatever the data. So a search takes candidates in the order
of their projected distance, verifies them on the original vectors, and stops once
a closer one would, with the wanted confidence, have been met before.

The upper part of the kd-tree is fitted to a bounded sample of projected vectors and
deals all vectors out to cells; a cell with many rows, as when one vector is very
common, is split into chunks of equal size. Each query first searches its own cell.
With the distance found there, the chi-square test tells which other cells it has to
visit. Within a chunk the lower part of the tree orders groups of vectors by
their projected distance.

Vectors that are null, zero, or hold null or non-finite components take no part, nor
do those of another dimension than most. Equal distances go to the smaller id. Rows
that repeat an id are candidates of their own, except for the query of that id. An
empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import record_batch, stage
from strata.sources.tables import read_table

PROJECTED = 8  # even, so the chi-square distribution has a closed form
CONFIDENCE = 0.99
SAMPLE_ROWS = 16_384
CHUNK_ROWS = 8_192
_LEAF = 32
_SEED = 20_140


def chi_square_quantile(p: float, dimensions: int) -> float:
    """The value that a chi-square variable of even ``dimensions`` stays below with probability ``p``."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        x = (low + high) / 4
        above = math.exp(-x) * sum(x ** i / math.factorial(i) for i in range(dimensions // 2))
        low, high = (2 * x, high) if 1 - above < p else (low, 2 * x)
    return high


def projection(dimension: int) -> np.ndarray:
    return np.random.default_rng(_SEED).standard_normal((dimension, PROJECTED))


def reach(point: np.ndarray, bound: float, quantile: float) -> float:
    """The squared projected distance up to which a vector may be as close as ``bound``.

    Equal vectors may be projected with different rounding, so there is a little room.
    """
    return quantile * bound ** 2 * (1 + 1e-9) + 1e-18 * float(point @ point)


def box_distances(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distances of a point to boxes."""
    return (np.maximum(0, np.maximum(low - point, point - high)) ** 2).sum(axis=-1)


class CellTree:
    """The upper kd-tree: halves space at medians of a sample."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth, d = depth, sample.shape[1]
        self.axis = np.zeros(max(1, (1 << depth) - 1), dtype=np.int64)
        self.cut = np.zeros(len(self.axis))
        self.low, self.high = np.full((1, d), -np.inf), np.full((1, d), np.inf)
        rows = [sample]
        for level in range(depth):
            halves, low, high = [], np.repeat(self.low, 2, axis=0), np.repeat(self.high, 2, axis=0)
            for k, part in enumerate(rows):
                node = (1 << level) - 1 + k
                axis = int(np.ptp(part, axis=0).argmax()) if len(part) else 0
                cut = float(np.median(part[:, axis])) if len(part) else 0.0
                self.axis[node], self.cut[node] = axis, cut
                high[2 * k, axis] = low[2 * k + 1, axis] = cut
                right = part[:, axis] > cut
                halves += [part[~right], part[right]]
            rows, self.low, self.high = halves, low, high

    def cells(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), dtype=np.int64)
        for _ in range(self.depth):
            right = points[np.arange(len(points)), self.axis[node]] > self.cut[node]
            node = 2 * node + 1 + right
        return node - ((1 << self.depth) - 1)


class ChunkIndex:
    """The lower kd-tree over one chunk's vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, project: np.ndarray):
        points = vectors @ project
        leaves, todo = [], [np.arange(len(ids))]
        while todo:
            rows = todo.pop()
            if len(rows) <= _LEAF:
                leaves.append(rows)
                continue
            along = points[rows, np.ptp(points[rows], axis=0).argmax()]
            order, half = np.argpartition(along, len(rows) // 2), len(rows) // 2
            todo += [rows[order[:half]], rows[order[half:]]]
        order = np.concatenate(leaves)
        self.ids, self.vectors, self.points = ids[order], vectors[order], points[order]
        self.ends = np.cumsum([len(x) for x in leaves])
        starts = self.ends - [len(x) for x in leaves]
        self.starts = starts
        self.low = np.minimum.reduceat(self.points, starts)
        self.high = np.maximum.reduceat(self.points, starts)

    def search(self, own: int, query: np.ndarray, point: np.ndarray, k: int, bound: float,
               quantile: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest found within ``bound``."""
        near = box_distances(point, self.low, self.high)
        leaves = np.argsort(near)
        ids, found, at, step = np.empty(0, dtype=np.int64), np.empty(0), 0, 4
        # Beyond the limit, a vector as close as the k-th found would have been met before.
        while at < len(leaves) and near[leaves[at]] <= reach(point, bound, quantile):
            rows = np.concatenate([np.arange(self.starts[x], self.ends[x]) for x in leaves[at:at + step]])
            ahead = ((self.points[rows] - point) ** 2).sum(axis=1) <= reach(point, bound, quantile)
            rows = rows[ahead & (self.ids[rows] != own)]
            ids = np.r_[ids, self.ids[rows]]
            found = np.r_[found, np.sqrt(((self.vectors[rows] - query) ** 2).sum(axis=1))]
            best = np.lexsort((ids, found))[:k]
            ids, found = ids[best], found[best]
            if len(found) == k:
                bound = min(bound, float(found[-1]))
            at, step = at + step, 2 * step
        return ids, found


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that take part."""
    v = F.col("vector")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"),
                          F.col(vector_col).cast("array<double>").alias("vector")).where(
        v.isNotNull() & F.col("vec_id").isNotNull()
        & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(v, lambda x: x != 0))
    most = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (most["n"] if most else 0))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", confidence: float = CONFIDENCE) -> DataFrame:
    """The ``k`` nearest rows found for every row where ``is_query`` (over ``vec_id``) holds.

    Columns: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score`` (Euclidean distance).
    Queries that repeat both id and vector are answered once. An id with several vectors
    gets ``k`` rows for each of them, ranked apart.
    """
    rows = stage(usable_vectors(vectors, id_col, vector_col), "vectors")
    total = rows.count()
    if not total:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id",
                           F.lit(0.0).alias("score"))
    share = min(1.0, SAMPLE_ROWS / total)
    sample = np.array([r[0] for r in rows.where(
        F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(share * (1 << 30))).select("vector")
        .limit(2 * SAMPLE_ROWS).collect()]).reshape(-1, len(rows.first()["vector"]))
    project, quantile = projection(sample.shape[1]), chi_square_quantile(confidence, PROJECTED)
    depth = min(10, max(0, math.ceil(math.log2(total / CHUNK_ROWS))))
    tree = CellTree(sample @ project, depth)
    dealt = pa.schema([("vec_id", pa.int64()), ("vector", pa.list_(pa.float64())), ("cell", pa.int32())])

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                cells = tree.cells(_matrix(b.column("vector")) @ project)
                yield record_batch(dealt, vec_id=b.column("vec_id"), vector=b.column("vector"),
                                   cell=cells.astype(np.int32))

    placed = stage(rows.mapInArrow(deal, "vec_id long, vector array<double>, cell int"), "cells")
    chunks = np.ones(1 << depth, dtype=np.int64)
    for cell, n in placed.groupBy("cell").count().collect():
        chunks[cell] = -(-n // CHUNK_ROWS)
    first_chunk = np.cumsum(chunks) - chunks
    first = F.array(*[F.lit(int(x)).cast("long") for x in first_chunk])
    many = F.array(*[F.lit(int(x)).cast("long") for x in chunks])
    data = placed.select("vec_id", "vector", (F.element_at(first, F.col("cell") + 1) + F.pmod(
        F.xxhash64("vec_id"), F.element_at(many, F.col("cell") + 1))).alias("chunk"))
    queries = stage(placed.where(is_query).dropDuplicates(["vec_id", "vector"]).select(
        F.monotonically_increasing_id().alias("query"), F.col("vec_id").alias("query_id"), "vector", "cell"),
        "queries")
    found = pa.schema([("query", pa.int64()), ("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def search(table: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple[int, int, int, float]] = []
        if table.num_rows and asked.num_rows:
            index = ChunkIndex(table.column("vec_id").to_numpy(), _matrix(table.column("vector")), project)
            wanted = _matrix(asked.column("vector"))
            for number, own, query, point, bound in zip(
                    asked.column("query").to_pylist(), asked.column("query_id").to_pylist(), wanted,
                    wanted @ project, asked.column("bound").to_pylist()):
                ids, scores = index.search(own, query, point, k, bound, quantile)
                out += [(number, own, i, s) for i, s in zip(ids.tolist(), scores.tolist())]
        return pa.table([pa.array(c, type=f.type) for c, f in zip(list(zip(*out)) or [[]] * 4, found)],
                        schema=found)

    def ask(asked: DataFrame) -> DataFrame:
        return data.groupBy("chunk").cogroup(asked.groupBy("chunk")).applyInArrow(
            search, "query long, query_id long, vec_id long, score double")

    home = stage(ask(queries.select(
        "query", "query_id", "vector", F.lit(math.inf).alias("bound"),
        F.element_at(first, F.col("cell") + 1).alias("chunk"))), "home")
    bounds = home.groupBy("query").agg(F.when(F.count("*") >= k, F.max("score"))
                                       .otherwise(math.inf).alias("bound"))
    sent = pa.schema([("query", pa.int64()), ("query_id", pa.int64()), ("vector", pa.list_(pa.float64())),
                      ("bound", pa.float64()), ("chunk", pa.int64())])

    def visit(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows:
                continue
            points, who, where = _matrix(b.column("vector")) @ project, [], []
            for i, (point, cell, bound) in enumerate(zip(
                    points, b.column("cell").to_pylist(), b.column("bound").to_pylist())):
                near = np.flatnonzero(box_distances(point, tree.low, tree.high) <= reach(point, bound, quantile))
                to = np.concatenate([first_chunk[c] + np.arange(chunks[c]) for c in near])
                to = to[to != first_chunk[cell]]
                who.append(np.full(len(to), i))
                where.append(to)
            taken = pa.array(np.concatenate(who))
            yield record_batch(sent, chunk=np.concatenate(where), **{
                c: b.column(c).take(taken) for c in ("query", "query_id", "vector", "bound")})

    others = queries.join(bounds, "query", "left").select(
        "query", "query_id", "vector", "cell", F.coalesce("bound", F.lit(math.inf)).alias("bound")).mapInArrow(
        visit, "query long, query_id long, vector array<double>, bound double, chunk long")
    order = Window.partitionBy("query").orderBy("score", "vec_id")
    return home.unionByName(ask(others)).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
