"""A bigram language model with deleted interpolation.

The probability of a word after another mixes the maximum-likelihood estimates of
the pair and of the word with a uniform share for unseen words. The weights
depend on how often the context word occurs, in buckets of powers of two, and
are learned by expectation-maximisation on held-out counts: every training
token is scored with its own occurrence deleted from all counts.

All counts are gathered from the whole training text. Documents are kept in
blocks of a few megabytes. Every block sends each distinct word and word pair
once, as a 64-bit hash with its count in the block, to the task that adds up
this hash range, and gets the totals back. So common words cost no more than
rare ones, no text is shuffled, and no table of words has to fit anywhere.

Tokens are the words of a text in lower case (A-Z only) and then one end, which is
also the context of the first word. A null text counts as empty. Rows that
repeat count each time. An empty table gives an empty result.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import record_batch, shared_path, small_batches, stage, text_bytes
from strata.sources.tables import read_table

BLOCK_BYTES = 8 << 20
_END = b" "  # no word holds a space
_STEPS = 4  # of a probability's histogram for each power of two
_ROUNDS = 60
_STATS = -1


@dataclass
class Block:
    """The tokens of a block's documents and its distinct words and pairs."""

    ends: np.ndarray    # each document's last token
    train: np.ndarray   # of each token: is it learned from
    word: np.ndarray    # of each token: its word's place in ``grams``
    context: np.ndarray
    pair: np.ndarray    # of each token: its pair's place in ``grams``
    grams: np.ndarray   # hashes in ascending order; words are odd, pairs even

    @classmethod
    def of(cls, table: pa.Table) -> Block:
        number: defaultdict[bytes, int] = defaultdict()
        number.default_factory = number.__len__
        end = number[_END]
        codes, sizes = [], []
        for chunk in table.column("text").chunks:
            for text in text_bytes(chunk):
                words = text.lower().split()
                codes.append(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
                codes.append(np.array([end]))
                sizes.append(len(words) + 1)
        token = np.concatenate(codes)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, number), np.uint64, len(number))
        before = np.r_[end, token[:-1]]
        pairs, pair = np.unique(before * len(number) + token, return_inverse=True)
        first, second = np.divmod(pairs, len(number))
        mixed = (hashes[first] * np.uint64(0x9E3779B97F4A7C15)) ^ (hashes[second] >> np.uint64(7))
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        grams = np.r_[hashes | np.uint64(1), (mixed * np.uint64(0xD6E8FEB86659FD93)) & ~np.uint64(1)]
        order = np.argsort(grams)
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        learn = table.column("train").to_numpy()
        return cls(np.cumsum(sizes) - 1, np.repeat(learn, sizes), place[token], place[before],
                   place[len(number) + pair], grams[order])

    def counts(self) -> np.ndarray:
        """How often the block's training documents hold each of its grams."""
        n = len(self.grams)
        return np.bincount(self.word[self.train], minlength=n) \
            + np.bincount(self.pair[self.train], minlength=n)


def _bucket(count: np.ndarray) -> np.ndarray:
    """0 for none, else one more than the whole part of the binary logarithm."""
    return np.frexp(count.astype(np.float64))[1].astype(np.int64)


def _ratio(count: np.ndarray, of: np.ndarray | int) -> np.ndarray:
    return np.where(count > 0, count / np.maximum(of, 1), 0.0)


def learn_weights(cells: np.ndarray, uniform: float) -> np.ndarray:
    """Weights of pair, word and uniform estimate for each of 65 context buckets.

    ``cells`` has rows of bucket, pair step, word step and number of tokens. A
    bucket without tokens takes the weights of the nearest one below it, or else
    leaves all to the uniform estimate.
    """
    weights = np.tile([0.0, 0.0, 1.0], (65, 1))
    for bucket in range(65):
        _, pair, word, n = cells[cells[:, 0] == bucket].T
        if not n.sum():
            if bucket > 1:
                weights[bucket] = weights[bucket - 1]
            continue
        estimates = np.stack([np.where(pair < 0, 0.0, 2.0 ** (-pair / _STEPS)),
                              np.where(word < 0, 0.0, 2.0 ** (-word / _STEPS)),
                              np.full(len(n), uniform)])
        mix = np.full(3, 1 / 3)
        for _ in range(_ROUNDS):
            share = estimates * mix[:, None]
            mix = (share / share.sum(axis=0) * n).sum(axis=1) / n.sum()
        weights[bucket] = mix
    return weights


def _blocks(docs: DataFrame, table: str) -> DataFrame:
    """Write ``docs`` as a table in which each block lies in one bucket, so it isn't shuffled."""
    names = "doc_id long, text string, train boolean"
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("train", pa.bool_()),
                        ("block", pa.int64())])

    def number(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        block, filled = TaskContext.get().partitionId() << 32, 0
        for b in small_batches(batches, most=BLOCK_BYTES // 4):
            yield record_batch(schema, block=np.full(b.num_rows, block),
                               **{c: b.column(c) for c in schema.names[:3]})
            filled += b.column("text").nbytes
            if filled >= BLOCK_BYTES:
                block, filled = block + 1, 0

    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs.mapInArrow(number, f"{names}, block long").write.bucketBy(buckets, "block") \
        .option("path", shared_path(spark, "blocks")).option("compression", "zstd").saveAsTable(table)
    return spark.table(table)


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Log10 probabilities of every text under the model learned from rows where ``train`` holds.

    Columns: ``doc_id``, ``n_tokens``, ``n_known`` (tokens that the training text
    has), ``train_tokens``, ``base_score`` (single words with half a count added)
    and ``score``.
    """
    table = f"text_blocks_{uuid.uuid4().hex}"
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.coalesce(train, F.lit(False)).alias("train"))
    blocks = _blocks(rows, table)
    n_blocks = blocks.select("block").distinct().count()
    # Ranges grow with the root of the blocks, so neither they nor their number get large.
    bits = max(3, int(np.ceil(np.log2(8 * np.sqrt(max(n_blocks, 1))))))
    sent = pa.schema([("block", pa.int64()), ("part", pa.int32()), ("grams", pa.binary()),
                      ("counts", pa.binary())])

    def ask(texts: pa.Table) -> pa.Table:
        block = Block.of(texts)
        cuts = np.searchsorted(block.grams >> np.uint64(64 - bits), np.arange(1, 1 << bits))
        return pa.table({
            "block": [texts.column("block")[0].as_py()] * (1 << bits), "part": range(1 << bits),
            "grams": [g.tobytes() for g in np.split(block.grams, cuts)],
            "counts": [c.astype("<u4").tobytes() for c in np.split(block.counts(), cuts)],
        }, schema=sent)

    got = pa.schema([("block", pa.int64()), ("part", pa.int32()), ("totals", pa.binary())])

    def add_up(asked: pa.Table) -> pa.Table:
        grams = [np.frombuffer(g, dtype="<u8") for g in asked.column("grams").to_pylist()]
        counts = np.frombuffer(b"".join(asked.column("counts").to_pylist()), dtype="<u4")
        distinct, at = np.unique(np.concatenate(grams), return_inverse=True)
        totals = np.bincount(at, counts, len(distinct)).astype("<u8")
        words = totals[(distinct & np.uint64(1)).astype(bool)]
        answers = np.split(totals[at], np.cumsum([len(g) for g in grams])[:-1])
        # One more row tells how many words there are, and how many distinct ones.
        stats = np.array([words.sum(), np.count_nonzero(words)], dtype="<u8")
        return pa.table({"block": [*asked.column("block").to_pylist(), _STATS],
                         "part": [asked.column("part")[0].as_py()] * (len(grams) + 1),
                         "totals": [x.tobytes() for x in (*answers, stats)]}, schema=got)

    totals = stage(blocks.groupBy("block").applyInArrow(
        ask, "block long, part int, grams binary, counts binary").groupBy("part").applyInArrow(
        add_up, "block long, part int, totals binary"), "totals")
    stats = totals.where(F.col("block") == _STATS).select("totals").collect()
    n_train, n_words = (int(x) for x in sum(
        (np.frombuffer(r[0], dtype="<u8") for r in stats), np.zeros(2, dtype="<u8")))
    uniform = 1 / (n_words + 1)
    answers = totals.where(F.col("block") != _STATS)

    def counted(texts: pa.Table, found: pa.Table) -> tuple[Block, np.ndarray, np.ndarray, np.ndarray]:
        """A block with the total counts of each token's pair, word and context."""
        parts = sorted(zip(found.column("part").to_pylist(), found.column("totals").to_pylist()))
        total = np.frombuffer(b"".join(t for _, t in parts), dtype="<u8").astype(np.int64)
        block = Block.of(texts)
        return block, total[block.pair], total[block.word], total[block.context]

    cell = pa.schema([("bucket", pa.int64()), ("pair", pa.int64()), ("word", pa.int64()),
                      ("n", pa.int64())])

    def step(p: np.ndarray) -> np.ndarray:
        return np.where(p > 0, np.rint(-_STEPS * np.log2(np.where(p > 0, p, 1))), -1).astype(np.int64)

    def deleted(texts: pa.Table, found: pa.Table) -> pa.Table:
        block, pair, word, context = counted(texts, found)
        pair, word, context = (x[block.train] - 1 for x in (pair, word, context))
        keys = (_bucket(context) << 32) + ((step(_ratio(pair, context)) + 1) << 16) \
            + step(_ratio(word, n_train - 1)) + 1
        keys, n = np.unique(keys, return_counts=True)
        return pa.table([keys >> 32, (keys >> 16 & 0xFFFF) - 1, (keys & 0xFFFF) - 1, n], schema=cell)

    def together(function, columns: str) -> DataFrame:
        return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(function, columns)

    cells = together(deleted, "bucket long, pair long, word long, n long") \
        .groupBy("bucket", "pair", "word").agg(F.sum("n")).collect()
    weights = learn_weights(np.array(cells, dtype=np.int64).reshape(-1, 4), uniform)
    scored = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                        ("train_tokens", pa.int64()), ("base_score", pa.float64()),
                        ("score", pa.float64())])

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        block, pair, word, context = counted(texts, found)
        mix = weights[_bucket(context)]
        p = mix[:, 0] * _ratio(pair, context) + mix[:, 1] * _ratio(word, n_train) + mix[:, 2] * uniform
        base = (word + 0.5) / (n_train + 0.5 * (n_words + 1))
        starts = np.r_[0, block.ends[:-1] + 1]
        return pa.table([
            texts.column("doc_id").combine_chunks(), block.ends - starts + 1,
            np.add.reduceat((word > 0).astype(np.int64), starts),
            np.full(len(starts), n_train), np.add.reduceat(np.log10(base), starts),
            np.add.reduceat(np.log10(np.maximum(p, 1e-300)), starts)], schema=scored)

    result = stage(together(score, "doc_id long, n_tokens long, n_known long, train_tokens long, "
                                   "base_score double, score double"), "scores")
    docs.sparkSession.sql(f"DROP TABLE {table}")
    return result


def document_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability, learned from four fifths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score_texts(read_table(spark, folder, "documents"), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
        "score")
