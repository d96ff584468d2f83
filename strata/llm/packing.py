"""Packing token sequences by exact complements.

Documents are tokenised, closed with an end id and cut where they are longer
than a sequence. Which lengths share a sequence is decided on the histogram of
lengths alone, which has at most ``capacity`` entries whatever the input's
size: for each length, longest first, one, two or three other lengths that fill
the gap exactly are looked up in the sums of the lengths still available, and as
many such sequences are made as the counts allow. Lengths without an exact
complement are filled best-fit with the longest that still fits.

The pieces then find their places by rank: the n-th piece of a length takes the
n-th place that the plan has for this length. Ranks come from counts per written
part and length, so no length, however common, is gathered in one task.

A null text counts as empty and holds just the end id. A special token's string in a
text is ordinary text. Rows that repeat are
packed like any other. An empty table gives an empty result.
"""

from __future__ import annotations

import base64
import itertools
import zlib
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import record_batch, small_batches, stage, tokenizer_file
from strata.sources.tables import read_table

CAPACITY = 2048
END_ID = 0
# How byte-level vocabularies divide a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def byte_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level encoding of a rank file, one for each Python worker."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of every document, with the rank of each among its length in its part.

    Columns: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``part``, ``nth``.
    Only the first piece of a document may be shorter than ``capacity``.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids_crc32", pa.int64()), ("part", pa.int32()),
                        ("nth", pa.int64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        encode, part, seen = byte_encoding(tokenizer).encode_ordinary, TaskContext.get().partitionId(), Counter()
        for b in small_batches(batches):
            rows = []
            for doc_id, text in zip(b.column("doc_id").to_pylist(), b.column("text").to_pylist()):
                ids = np.array([*encode(text or ""), end_id], dtype="<u4")
                n = len(ids)
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                for k, (a, z) in enumerate(itertools.pairwise(cuts)):
                    rows.append((doc_id, k, a, z - a, zlib.crc32(ids[a:z]), part, seen[z - a]))
                    seen[z - a] += 1
            yield record_batch(schema, **dict(zip(schema.names, zip(*rows))))

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                         "part int, nth long")


def _pair(left: np.ndarray, gap: int) -> tuple[int, ...]:
    """Two available lengths that sum to ``gap``, with the longest possible first."""
    free = left[:gap] > 0
    fits = free[1:] & free[:0:-1]
    if gap % 2 == 0:
        fits[gap // 2 - 1] = left[gap // 2] > 1
    found = np.flatnonzero(fits) + 1
    return (int(found[-1]), gap - int(found[-1])) if len(found) else ()


def _complement(left: np.ndarray, gap: int) -> tuple[int, ...]:
    """One, two or three available lengths that sum to ``gap``, with the longest possible first.

    ``left[n]`` pieces have length n; none is used more often than that.
    """
    if left[gap]:
        return (gap,)
    if pair := _pair(left, gap):
        return pair
    for a in np.flatnonzero(left[:gap])[::-1].tolist():
        others = left[:gap].copy()
        others[a] -= 1
        if pair := _pair(others, gap - a):
            return a, *pair
    return ()


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Groups of lengths that share a sequence, each with how many sequences are made like it.

    ``counts[n]`` pieces have length n; the last index is the capacity.
    """
    left, capacity, plan = counts.astype(np.int64), len(counts) - 1, []

    def take(lengths: tuple[int, ...]) -> None:
        need = Counter(lengths)
        times = min(int(left[n]) // k for n, k in need.items())
        for n, k in need.items():
            left[n] -= k * times
        plan.append((lengths, times))

    if left[capacity]:
        take((capacity,))
    for longest in range(capacity - 1, 0, -1):
        while left[longest]:
            left[longest] -= 1
            found = _complement(left, capacity - longest)
            if not found:
                gap, group = capacity - longest, []
                while len(fits := np.flatnonzero(left[:gap + 1] > np.bincount(
                        group, minlength=capacity + 1)[:gap + 1])):
                    group.append(int(fits[-1]))
                    gap -= group[-1]
                found = tuple(group)
            left[longest] += 1
            take((longest, *found))
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (from :func:`token_pieces`, written) with ``sequence_id`` and ``offset``."""
    per_part = pieces.groupBy("part", "length").count()
    before = per_part.select("part", "length", (F.sum("count").over(
        Window.partitionBy("length").orderBy("part")) - F.col("count")).alias("before"))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    places, first_sequence = [], 0  # length, sequences, first sequence, offset
    for lengths, times in plan_sequences(counts):
        for length, end in zip(lengths, itertools.accumulate(lengths)):
            places.append((length, times, first_sequence, end - length))
        first_sequence += times
    places.sort()
    length, times, sequence, offset = np.array(places, dtype=np.int64).reshape(-1, 4).T
    rank = np.cumsum(times) - times  # over all lengths in order
    length_first = np.cumsum(counts) - counts
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids_crc32", pa.int64()),
                        ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def place(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                nth = length_first[b.column("length").to_numpy()] + b.column("rank").to_numpy()
                at = np.searchsorted(rank, nth, side="right") - 1
                yield record_batch(schema, sequence_id=sequence[at] + nth - rank[at],
                                   offset=offset[at], **{c: b.column(c) for c in schema.names[:5]})

    return pieces.join(before, ["part", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("before") + F.col("nth")).alias("rank")).mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
               "sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY,
                   end_id: int = END_ID) -> DataFrame:
    """The documents' pieces with their places in sequences of at most ``capacity`` tokens."""
    path = tokenizer or tokenizer_file("byte_bpe_50k.tiktoken")
    return pack(stage(token_pieces(docs, path, capacity, end_id), "pieces"), capacity)


def packed_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
