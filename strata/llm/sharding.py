"""Contiguous shards of equal size from global prefix sums.

The rows are measured, ordered by id and written once; each written part adds up
its own sizes, and the totals of the parts before it give every row its global
position in bytes. The shards are cut at equal targets of that position, so each
is a contiguous range of ids, and shard sizes differ by about one row. Only one
total for each part reaches the driver.

The size of a row is its text's length in UTF-8 bytes (none for null) plus 8.
Null ids come first; rows that repeat are counted like any other. With fewer rows
than shards some shards stay empty. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import record_batch, stage
from strata.sources.tables import read_table

SHARDS = 24
ROW_BYTES = 8


def text_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``size`` and ``text_crc32`` of every row."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))


def byte_shards(sizes: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Rows of ``doc_id``, ``size`` and ``text_crc32`` with ``shard`` and ``slot``."""
    names = "doc_id long, size long, text_crc32 long"
    within = pa.schema([("doc_id", pa.int64()), ("size", pa.int64()), ("text_crc32", pa.int64()),
                        ("part", pa.int32()), ("row", pa.int64()), ("before", pa.int64())])

    def running(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        part, row, total = TaskContext.get().partitionId(), 0, 0
        for b in batches:
            size = b.column("size").to_numpy()
            ends = np.cumsum(size)
            yield record_batch(within, part=np.full(b.num_rows, part, dtype=np.int32),
                               row=row + np.arange(b.num_rows), before=total + ends - size,
                               **{c: b.column(c) for c in ("doc_id", "size", "text_crc32")})
            row, total = row + b.num_rows, total + int(size.sum())

    # Measured once, so sampling the ranges doesn't read the texts again.
    measured = stage(sizes, "sizes")
    parts = stage(measured.repartitionByRange("doc_id", "text_crc32")
                  .sortWithinPartitions("doc_id", "text_crc32")
                  .mapInArrow(running, f"{names}, part int, row long, before long"), "ordered")
    totals = parts.groupBy("part").agg(F.sum("size"), F.count("*")).orderBy("part").collect()
    number, size, count = np.array(totals, dtype=np.int64).reshape(-1, 3).T
    first_byte, first_row, all_bytes = np.cumsum(size) - size, np.cumsum(count) - count, size.sum()

    placed = pa.schema([("doc_id", pa.int64()), ("size", pa.int64()), ("text_crc32", pa.int64()),
                        ("shard", pa.int32()), ("global_row", pa.int64())])

    def place(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                at = np.searchsorted(number, b.column("part").to_numpy())
                # A row belongs to the shard that holds its middle.
                middle = first_byte[at] + b.column("before").to_numpy() \
                    + b.column("size").to_numpy() / 2
                shard = np.minimum(middle * shards // all_bytes, shards - 1)
                yield record_batch(placed, shard=shard.astype(np.int32),
                                   global_row=first_row[at] + b.column("row").to_numpy(),
                                   **{c: b.column(c) for c in ("doc_id", "size", "text_crc32")})

    rows = parts.mapInArrow(place, f"{names}, shard int, global_row long")
    first = {shard: row for shard, row in rows.groupBy("shard").agg(F.min("global_row")).collect()}
    start = F.element_at(F.array(*[F.lit(first.get(s, 0)).cast("long") for s in range(shards)]),
                         F.col("shard") + 1)
    return rows.select("doc_id", "size", "text_crc32", "shard",
                       (F.col("global_row") - start).alias("slot"))


def document_shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 contiguous shards of nearly equal bytes."""
    return byte_shards(text_sizes(read_table(spark, folder, "documents"))).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
