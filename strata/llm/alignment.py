"""Alignment of two tokenizers over the same text, by pointer jumping.

A byte-level vocabulary (A) and a vocabulary of pieces (B) cut a text differently. Every
token points to the token of the other vocabulary that holds its last byte: of all tokens that
overlap it, the one that reaches farthest right. Replacing each pointer by its target's
pointer, for all tokens at once, doubles the steps taken, until every token points to the
last token of its connected component. That labels the smallest groups of tokens that cover
the same bytes on both sides. The two tokens that end a group are linked.

How often two ids are linked in the whole corpus says how well they correspond. Of two linked
tokens one's bytes are the end of the other's, so the number of such pairs is bounded
by the vocabularies, a few for each id, however large the corpus is; their counts are handed to all tasks.

No token of either vocabulary spans the boundary before a space or line break that
follows a visible character. Each task therefore aligns a stretch between two such
boundaries once, however often it occurs.

A text that is null or empty, or that one of the vocabularies doesn't give back byte by byte,
has no tokens. Texts are never cut, rows that repeat are counted like any other, and an empty
table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import accumulate, chain, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from strata.llm.common import record_batch, small_batches, stage, tokenizer_file
from strata.llm.packing import byte_encoding
from strata.sources.tables import read_table

# A stretch of text that starts at a space or line break after a visible character.
_STRETCH = re.compile(r"[ \n]\s*+(?:\S++[^\S \n]\s*+)*+\S*+")
_JOINS_WORDS = re.compile(r"[^▁]▁|.\n|\n.")
_CACHED_CHARS = 6_000_000


def component_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For each token of A, then of B, the position in B of the last token of its component.

    Both sequences of tokens cover the same bytes and are given by their tokens' ends.
    """
    a, b = np.arange(len(ends_a)), np.arange(len(ends_b))
    over_a = np.searchsorted(ends_b, ends_a)  # the token of B that holds the last byte
    over_b = np.searchsorted(ends_a, ends_b)
    target = np.r_[len(a) + over_a, np.where(ends_a[over_b] > ends_b, over_b, len(a) + b)]
    while not np.array_equal(jumped := target[target], target):
        target = jumped
    return target - len(a)


class Numbered(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        number = self[key] = len(self)
        return number


class Aligner:
    """Aligns stretches of text and keeps what it has found."""

    def __init__(self, byte_path: str, piece_path: str):
        self.encoding, self.model = byte_encoding(byte_path), SentencePieceProcessor(model_file=piece_path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        self.by_word = not any(map(_JOINS_WORDS.search, pieces))
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.length_a = np.array([len(self.encoding.decode_single_token_bytes(i))
                                  for i in range(self.encoding.n_vocab)])
        self.length_b = np.array([len(x) for x in self.bytes_b])
        # Every id's decimal digits, as bytes filled up with zeros.
        ids = np.arange(max(len(self.length_a), len(self.length_b))).astype("S")
        self.digits = ids.view(np.uint8).reshape(len(ids), -1)
        self.forget()

    def forget(self) -> None:
        self.known = Numbered()
        self.groups: list[str] = []
        self.held = 0
        # For each stretch: tokens of A (-1: can't be given back), tokens of B, groups.
        self.sizes = np.zeros((0, 3), dtype=np.int64)
        self.first_link = np.zeros(1, dtype=np.int64)
        self.links = np.zeros(0, dtype=np.int64)

    def stretches(self, text: str) -> list[str]:
        """The parts of a text, with the space before it, that can be aligned on their own."""
        return _STRETCH.findall(f" {text}") if self.by_word else [f" {text}"]

    def learn(self, new: list[str]) -> None:
        """Tokenise and align new stretches, all in one go."""
        # The model itself puts a space first, except in an empty text; before a line break it is one too many.
        tokens_b = self.model.encode([s[1:] if s[0] == " " else s for s in new], num_threads=1)
        for s, ids in zip(new, tokens_b):
            if s == " ":
                ids.append(self.model.piece_to_id("▁"))
            elif s[0] != " ":
                del ids[0]
        parts = [s.encode() for s in new]
        whole = np.array([b"".join(map(self.bytes_b.__getitem__, ids)) == part
                          for part, ids in zip(parts, tokens_b)])
        tokens_b = [ids if w else [] for ids, w in zip(tokens_b, whole)]
        size_b = np.array([len(ids) for ids in tokens_b])
        b = np.fromiter(chain.from_iterable(tokens_b), dtype=np.int64)
        a = self._byte_tokens(new)
        stretch = np.searchsorted(np.cumsum([len(part) for part in parts]), np.cumsum(self.length_a[a]))
        a, size_a = a[whole[stretch]], np.bincount(stretch, minlength=len(new))
        ends_a, ends_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        last_b = np.unique(component_ends(ends_a, ends_b)[len(a):])
        last_a = np.searchsorted(ends_a, ends_b[last_b])
        first = np.r_[0, np.searchsorted(last_b, np.cumsum(size_b))]
        texts = iter(self._written(a, b, last_a, last_b, first[1:][whole] - 1))
        self.groups += [next(texts) if w else "" for w in whole]
        self.sizes = np.r_[self.sizes, np.c_[np.where(whole, size_a, -1), size_b, np.diff(first)]]
        self.first_link = np.r_[self.first_link, len(self.links) + first[1:]]
        self.links = np.r_[self.links, a[last_a] * len(self.length_b) + b[last_b]]
        self.held += sum(map(len, new))

    def _byte_tokens(self, new: list[str]) -> np.ndarray:
        """The tokens of A of all stretches; those that end in a visible character are encoded together."""
        ends = [k for k, s in enumerate(new, 1) if s[-1].isspace()]
        return np.concatenate([
            self.encoding.encode_to_numpy("".join(new[i:k]), disallowed_special=()).astype(np.int64)
            for i, k in pairwise([0, *ends, len(new)])])

    def _written(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray,
                 last_group: np.ndarray) -> list[str]:
        """The groups of each stretch as text, such as ``1,2|3;4|5``.

        Groups are given by their last tokens, stretches by their last groups.
        """
        after_a, after_b = np.full(len(a), ord(",")), np.full(len(b), ord(","))
        after_a[last_a], after_b[last_b] = ord("|"), ord(";")
        after_b[last_b[last_group]] = ord("\n")
        # A group's tokens of A come after all earlier groups, those of B after them.
        before_a = np.searchsorted(last_a, np.arange(len(a)))
        before_b = np.searchsorted(last_b, np.arange(len(b)))
        place = np.r_[np.arange(len(a)) + np.r_[0, last_b + 1][before_a],
                      np.arange(len(b)) + (last_a + 1)[before_b]]
        out = np.zeros((len(place), self.digits.shape[1] + 1), dtype=np.uint8)
        out[place, :-1] = self.digits[np.r_[a, b]]
        out[place, -1] = np.r_[after_a, after_b]
        return out[out > 0].tobytes().decode().split("\n")

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Each text's numbers of tokens and groups, its groups, and its distinct links.

        The links come as one array with their counts beside it and the place where each text's links end.
        """
        if self.held > _CACHED_CHARS:
            self.forget()
        index = [list(map(self.known.__getitem__, self.stretches(t))) if t else [] for t in texts]
        if len(self.known) > len(self.groups):
            self.learn(list(islice(self.known, len(self.groups), None)))
        flat = np.fromiter(chain.from_iterable(index), dtype=np.int64)
        text = np.repeat(np.arange(len(texts)), [len(i) for i in index])
        bad = np.bincount(text[self.sizes[flat, 0] < 0], minlength=len(texts)) > 0
        flat, text = flat[~bad[text]], text[~bad[text]]
        sizes = np.stack([np.bincount(text, self.sizes[flat, c], len(texts)) for c in range(3)], axis=1)
        groups = ["" if bad[k] else ";".join(map(self.groups.__getitem__, i)) for k, i in enumerate(index)]
        # All links of all stretches, then each text's distinct ones.
        times = self.first_link[flat + 1] - self.first_link[flat]
        at = np.arange(times.sum()) + np.repeat(self.first_link[flat] - (np.cumsum(times) - times), times)
        pairs = len(self.length_a) * len(self.length_b)
        keys, counts = np.unique(np.repeat(text, times) * pairs + self.links[at], return_counts=True)
        ends = np.searchsorted(keys, (np.arange(len(texts)) + 1) * pairs)
        return sizes.astype(np.int64), groups, keys % pairs, counts, ends


@lru_cache(maxsize=1)
def aligner(byte_path: str, piece_path: str) -> Aligner:
    """One aligner for each Python worker."""
    return Aligner(byte_path, piece_path)


_ALIGNED = pa.schema([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                      ("n_groups", pa.int64()), ("groups_sha256", pa.string()),
                      ("links", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))])


def aligned_texts(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Token and group counts of every text, a digest of its groups, and its links.

    ``links`` holds the text's distinct pairs of linked ids (A's times the size of B's
    vocabulary, plus B's), ``times`` how often each occurs in it.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        both = aligner(byte_path, piece_path)
        for b in small_batches(batches):
            sizes, groups, links, times, ends = both.align([t or "" for t in b.column("text").to_pylist()])
            offsets = pa.array(np.r_[0, ends], type=pa.int32())
            yield record_batch(
                _ALIGNED, doc_id=b.column("doc_id"), n_a=sizes[:, 0], n_b=sizes[:, 1], n_groups=sizes[:, 2],
                groups_sha256=[hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups],
                links=pa.ListArray.from_arrays(offsets, pa.array(links)),
                times=pa.ListArray.from_arrays(offsets, pa.array(times)))

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
             "links array<long>, times array<long>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """``link`` and ``count`` over all texts; every task adds up its own texts first."""
    schema = pa.schema([("link", pa.int64()), ("count", pa.int64())])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        links = counts = np.zeros(0, dtype=np.int64)
        for b in batches:
            links = np.r_[links, b.column("links").flatten().to_numpy(zero_copy_only=False)]
            links, place = np.unique(links, return_inverse=True)
            new = np.r_[counts, b.column("times").flatten().to_numpy(zero_copy_only=False)]
            counts = np.bincount(place, new, len(links)).astype(np.int64)
        yield record_batch(schema, link=links, count=counts)

    return aligned.select("links", "times").mapInArrow(add, "link long, count long") \
        .groupBy("link").agg(F.sum("count").alias("count"))


def align_tokenizers(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """How two tokenizers' tokens correspond in every document.

    Columns: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links
    that are the most frequent one of their id of B in the corpus), ``count_sum`` (the links' counts in the
    corpus, added up) and ``groups_sha256``.
    """
    aligned = stage(aligned_texts(docs, byte_path, piece_path), "aligned")
    size_b = SentencePieceProcessor(model_file=piece_path).vocab_size()
    found = link_counts(aligned).toArrow().sort_by("link")
    link, count = (found.column(c).to_numpy() for c in ("link", "count"))
    highest = np.zeros(size_b, dtype=np.int64)
    np.maximum.at(highest, link % size_b, count)
    best = count == highest[link % size_b]
    shared = docs.sparkSession.sparkContext.broadcast((link, count, best))
    schema = pa.schema([*[(c, pa.int64()) for c in (
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")], ("groups_sha256", pa.string())])

    def score(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        link, count, best = shared.value
        for b in batches:
            links, times = (b.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("links", "times"))
            row = np.repeat(np.arange(b.num_rows), np.diff(list(accumulate(
                b.column("links").value_lengths().to_pylist(), initial=0))))
            at = np.searchsorted(link, links)
            n_links, n_best = (np.bincount(row, x, b.num_rows).astype(np.int64)
                               for x in (times, times * best[at]))
            total = np.zeros(b.num_rows, dtype=np.int64)
            np.add.at(total, row, times * count[at])
            yield record_batch(schema, n_links=n_links, n_best=n_best, count_sum=total,
                               **{c: b.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "groups_sha256")})

    return aligned.mapInArrow(score, "doc_id long, n_a long, n_b long, n_groups long, n_links long, "
                                     "n_best long, count_sum long, groups_sha256 string")


def aligned_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, cut by a byte-level and by a piece vocabulary."""
    return align_tokenizers(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"),
                            tokenizer_file("piece_bpe_32k.model"))
