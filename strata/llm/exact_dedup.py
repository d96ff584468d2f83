"""Exact deduplication with a two-pass Bloom filter.

The first pass adds the hash of every text to a Bloom filter that counts up to
two. A text that occurs more than once finds all its positions counted twice,
so the second pass can tell for every row whether its text may be repeated.
Only those rows are shuffled and compared by their full SHA-256 digest; the
rest pass straight through.

The filter has 16 bits for each row up to a fixed size. Beyond that more rows
are shuffled needlessly, but the result stays exact.

Texts are equal when they are identical after lower-casing A-Z; a null text
counts as empty. Of equal texts the row with the largest id stays (a null id is
the smallest). Rows that repeat the id too count as copies like any other: one stays.
An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.common import record_batch, small_batches, stage, text_bytes
from strata.sources.tables import read_table

MAX_FILTER_BITS = 1 << 27  # 16 MiB
PROBES = 3
_SEGMENT_BITS = 1 << 19


def _digest(texts: list[bytes]) -> list[bytes]:
    return [hashlib.sha256(t.lower()).digest() for t in texts]


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the ``digest`` of every row's text."""
    schema = pa.schema([("doc_id", pa.int64()), ("digest", pa.binary())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for b in small_batches(batches):
            yield record_batch(schema, doc_id=b.column("doc_id"),
                               digest=_digest(text_bytes(b.column("text"))))

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(run, "doc_id long, digest binary")


def _positions(digests: list[bytes], bits: int) -> np.ndarray:
    """The filter positions of each digest, one row each."""
    words = np.frombuffer(b"".join(digests), dtype="<u8").reshape(-1, 4)[:, :PROBES]
    return (words & np.uint64(bits - 1)).astype(np.int64)


def repeat_filter(digests: DataFrame, rows: int, max_bits: int = MAX_FILTER_BITS) -> np.ndarray:
    """The positions that at least two rows have hit, as packed bits."""
    bits = 1 << 16
    while bits < min(16 * rows, max_bits):
        bits *= 2
    segment_bits = min(bits, _SEGMENT_BITS)
    hits = pa.schema([("segment", pa.int32()), ("positions", pa.binary()), ("twice", pa.binary())])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows:
                continue
            where = _positions(b.column("digest").to_pylist(), bits)
            # A text that hits one position with two probes counts it once.
            where.sort(axis=1)
            where[:, 1:][where[:, 1:] == where[:, :-1]] = -1
            at, n = np.unique(where[where >= 0], return_counts=True)
            segment, local = at // segment_bits, (at % segment_bits).astype("<u4")
            cuts = np.flatnonzero(np.diff(segment)) + 1
            yield record_batch(
                hits, segment=segment[np.r_[0, cuts]].astype(np.int32),
                positions=[x.tobytes() for x in np.split(local, cuts)],
                twice=[np.packbits(x > 1).tobytes() for x in np.split(n, cuts)])

    merged = pa.schema([("segment", pa.int32()), ("bits", pa.binary())])

    def merge(table: pa.Table) -> pa.Table:
        seen = np.zeros(segment_bits, dtype=np.uint8)
        for positions, twice in zip(table.column("positions").to_pylist(),
                                    table.column("twice").to_pylist()):
            at = np.frombuffer(positions, dtype="<u4")
            more = 1 + np.unpackbits(np.frombuffer(twice, dtype=np.uint8), count=len(at))
            seen[at] = np.minimum(seen[at] + more, 2)
        return pa.table([[table.column("segment")[0].as_py()],
                         [np.packbits(seen > 1).tobytes()]], schema=merged)

    found = digests.mapInArrow(count, "segment int, positions binary, twice binary") \
        .groupBy("segment").applyInArrow(merge, "segment int, bits binary").collect()
    out = np.zeros((bits // segment_bits, segment_bits // 8), dtype=np.uint8)
    for row in found:
        out[row["segment"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return out.reshape(-1)


def _maybe_repeated(digests: list[bytes], twice: np.ndarray) -> np.ndarray:
    at = _positions(digests, len(twice) * 8)
    return ((twice[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).all(axis=1)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     max_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """Every row with the id of the row that stays for its text.

    Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    """
    digests = stage(text_digests(docs, id_col, text_col)
                    .withColumn("row", F.monotonically_increasing_id()), "digests")
    shared = docs.sparkSession.sparkContext.broadcast(
        repeat_filter(digests, digests.count(), max_bits))
    flagged = pa.schema([("doc_id", pa.int64()), ("digest", pa.binary()), ("row", pa.int64()),
                         ("maybe", pa.bool_())])

    def flag(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                yield record_batch(flagged, maybe=_maybe_repeated(
                    b.column("digest").to_pylist(), shared.value),
                    **{c: b.column(c) for c in ("doc_id", "digest", "row")})

    rows = stage(digests.mapInArrow(flag, "doc_id long, digest binary, row long, maybe boolean"),
                 "flagged")
    maybe = rows.where("maybe")
    # Written before the join, so adaptive execution can split a digest with many rows.
    groups = stage(maybe.groupBy("digest").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size")), "groups")
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return maybe.join(groups, "digest").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), digest,
    ).unionByName(rows.where("NOT maybe").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), digest))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          max_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """``docs`` with one row for each text, all columns kept.

    Rows whose text can't be repeated are never shuffled. The others are
    reduced before the shuffle, so a text with many copies travels once from
    each task.
    """
    digests = stage(text_digests(docs, id_col, text_col), "digests")
    shared = docs.sparkSession.sparkContext.broadcast(
        repeat_filter(digests, digests.count(), max_bits))

    # Plain names inside, so no column of the documents can clash with the key.
    names = docs.columns
    plain = docs.toDF(*[f"c{k}" for k in range(len(names))])
    id_name, text_name = f"c{names.index(id_col)}", f"c{names.index(text_col)}"
    keyed_schema = T.StructType([T.StructField("key", T.BinaryType()), *plain.schema.fields])

    def key(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for b in small_batches(batches, text_name):
            found = _digest(text_bytes(b.column(text_name)))
            maybe = _maybe_repeated(found, shared.value)
            # Null marks a text that occurs once.
            keys = pa.array([d if m else None for d, m in zip(found, maybe)], type=pa.binary())
            yield pa.RecordBatch.from_arrays([keys, *b.columns], names=["key", *b.schema.names])

    keyed = plain.mapInArrow(key, keyed_schema)
    largest = F.max(F.struct(F.col(id_name).alias("id"), F.struct(*plain.columns).alias("row")))
    kept = keyed.where("key IS NOT NULL").groupBy("key").agg(largest.alias("doc")).select("doc.row.*")
    return keyed.where("key IS NULL").select(*plain.columns).unionByName(kept).toDF(*names)


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays among those of equal text."""
    return exact_duplicates(read_table(spark, folder, "documents"))
