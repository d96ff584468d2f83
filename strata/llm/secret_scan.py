"""Secrets in texts, found by fixed patterns and a linear-chain conditional random field.

The patterns find keys of known forms. The field adds what only looks like a secret in its
place: it tags every token as the begin of a secret, as inside one or as outside, from the
token's shape, the words around it and features of its file, and the best sequence of tags
is decoded by Viterbi. It is trained on the patterns' own finds in a bounded sample of the
rows. Every second training window leaves out the neighbouring words, so that it also
learns to go by the shape alone.

Decoding has no limit on length: the tokens are divided into blocks of equal length, the best
score between any two tags is worked out for all blocks at once, the same is done with the
blocks as tokens, and their tags then fix the tags within each block.

A null text counts as empty and has no secrets. Texts are read whole, and rows that repeat
have the same secrets. Without any find in the sample the field tags nothing. An empty table
gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import record_batch, small_batches
from strata.sources.tables import read_table

# Forms of known secrets: the pattern, the group that holds the secret, the fewest characters in it.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.A | re.I), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
MODEL_KIND = "model"
OUTSIDE, BEGIN, INSIDE = 0, 1, 2

# Rows and windows of text that the field is trained on, at most.
SAMPLE_ROWS, SAMPLE_WINDOWS = 8_000, 3_000
WINDOW = 32
STEPS, RATE, SHRINK, FEWEST = 60, 0.15, 1e-4, 25
# How much surer than even the field must be that a secret begins.
DOUBT = 1.0

WORD_BUCKETS, FILE_BUCKETS = 4096, 64
_LENGTHS = np.array([2, 4, 8, 12, 16, 24, 40])
_SWITCHES = np.array([1, 2, 4, 8, 16])
# Sizes of the features' ranges; index 0 of each stands for a place outside the text.
_RANGES = [257, 65, *[WORD_BUCKETS + 1] * 4, 257, 257, FILE_BUCKETS + 1, 17, 65]
_OFFSETS = np.cumsum([0, *_RANGES])
_NEIGHBOURS = slice(2, 8)

# What the characters are; those beyond ASCII stand in the upper half by their last seven bits.
_LOWER, _UPPER, _DIGIT, _LETTER, _NOT_HEX, _SIGN = (1 << k for k in range(6))
_KIND = np.full(256, _LETTER | _NOT_HEX, dtype=np.uint8)
_KIND[:128] = [0 if c.isspace() else (_DIGIT if c.isdigit() else _UPPER if c.isupper() else _LOWER if c.isalpha()
                                      else _SIGN) | (0 if c in "0123456789abcdefABCDEF" else _NOT_HEX)
               for c in map(chr, range(128))]
_SMALL = np.array([0 if chr(c).isspace() and c < 128 else ord(chr(c).lower()) if c < 128 else c for c in range(256)],
                  dtype=np.uint32)
_FACTORS = np.random.default_rng(11).integers(1, 1 << 32, 16, dtype=np.uint32) | np.uint32(1)


@dataclass(frozen=True)
class Tokens:
    """The tokens of several texts: runs of letters and digits, and single signs."""

    start: np.ndarray  # in the joined texts
    end: np.ndarray
    text: np.ndarray
    features: np.ndarray


def joined(texts: list[str]) -> tuple[str, np.ndarray]:
    """The texts with a line break after each, and where each starts."""
    first = np.cumsum([0, *[len(t) + 1 for t in texts]])
    return "".join(f"{t}\n" for t in texts), first


def tokenised(whole: str, first: np.ndarray, files: np.ndarray) -> Tokens:
    """Tokens and features of joined texts; ``files`` holds a number from 0 to 63 for each text's file."""
    codes = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    low = codes.astype(np.uint8) | (codes > 127).astype(np.uint8) << 7
    kind = _KIND[low]
    word, sign = (kind & (_LOWER | _UPPER | _DIGIT | _LETTER)) > 0, (kind & _SIGN) > 0
    edge = np.diff(word, prepend=False)
    start = np.flatnonzero(edge & word | sign)
    if not len(start):
        return Tokens(start, start, start, np.zeros((0, len(_RANGES)), dtype=np.int32))
    length = np.flatnonzero(np.diff(word, append=False) & word | sign) + 1 - start
    size = np.searchsorted(_LENGTHS, length, side="right")
    mix = np.bitwise_or.reduceat(kind, start).astype(np.int32) & 31
    shape = np.where(sign[start], 0, mix) * 8 + size
    # The same for capitals and small letters: are there letters, digits, and others than those of a hex number?
    caseless = ((mix & (_LOWER | _UPPER | _LETTER)) > 0) * 4 + ((mix & _DIGIT) > 0) * 2 + ((mix & _NOT_HEX) > 0)
    changes = (np.diff(kind & 15, prepend=0) > 0) & word & ~edge
    switches = np.searchsorted(_SWITCHES, np.add.reduceat(changes, start, dtype=np.int32), side="right")
    place = np.arange(len(codes), dtype=np.int32)
    place[start[0]:] -= np.repeat(start.astype(np.int32), np.diff(start, append=len(codes)))
    mixed = np.add.reduceat(_SMALL[low] * _FACTORS[np.minimum(place, 15)], start, dtype=np.uint32)
    words = (mixed >> np.uint32(20)).astype(np.int32)
    text = np.searchsorted(first, start, side="right") - 1
    spaced = np.r_[True, start[1:] > start[:-1] + length[:-1]]

    def beside(values: np.ndarray, step: int) -> np.ndarray:
        """The values of the tokens ``step`` places on, plus 1, or 0 outside the text."""
        out = np.zeros(len(values), dtype=np.int32)
        here, there = (slice(-step, None), slice(None, step)) if step < 0 else (slice(None, -step), slice(step, None))
        out[here] = np.where(text[here] == text[there], values[there] + 1, 0)
        return out

    # How many of the file's tokens hold digits or capitals, in eighths.
    share = np.bincount(text, (mix & (_DIGIT | _UPPER)) > 0, len(first)) / np.maximum(1, np.bincount(text, minlength=len(first)))
    eighth = np.minimum(7, (share * 8).astype(np.int32))[text]
    columns = [shape + 1, switches * 8 + size + 1, beside(words, -1), beside(words, -2), beside(words, -3),
               beside(words, 1), beside(shape, -1), beside(shape, 1), files[text] + 1, eighth * 2 + spaced + 1,
               caseless * 8 + size + 1]
    features = np.stack(columns, axis=1).astype(np.int32) + _OFFSETS[:-1].astype(np.int32)
    return Tokens(start, start + length, text, features)


def pattern_spans(whole: str) -> Iterator[tuple[str, int, int, int]]:
    """Kind, start, end and start of the secret itself of every find, kind after kind."""
    for kind, (pattern, group, fewest) in PATTERNS.items():
        for found in pattern.finditer(whole):
            if found.end(group) - found.start(group) >= fewest:
                yield kind, found.start(), found.end(), found.start(group)


def best_tags(steps: np.ndarray, block: int = 32) -> np.ndarray:
    """The tags of the best path, of which the first step starts outside.

    ``steps[i, j, t]`` is the score of having tag j at place t after tag i before it.
    """
    tags, n = len(steps), steps.shape[2]
    blocks = -(-n // block)
    padded = np.full((tags, tags, blocks * block), -np.inf, dtype=steps.dtype)
    padded[np.arange(tags), np.arange(tags)] = 0  # beyond the end the tag stays
    padded[:, :, :n] = steps
    steps = np.moveaxis(padded.reshape(tags, tags, blocks, block), 3, 0).copy()
    if blocks > 1:
        total = steps[0]
        for step in steps[1:]:
            total = np.stack([np.stack([np.max([total[i, k] + step[k, j] for k in range(tags)], axis=0)
                                        for j in range(tags)]) for i in range(tags)])
        last = best_tags(total - total.max(axis=(0, 1)), block)
        before = np.r_[OUTSIDE, last[:-1]]
    else:
        last, before = None, np.array([OUTSIDE])
    every = np.arange(blocks)
    score, back = steps[0][before, :, every].T, []
    for step in steps[1:]:
        paths = score[:, None] + step
        back.append(paths.argmax(axis=0).astype(np.uint8))
        score = paths.max(axis=0)
    tag = score.argmax(axis=0) if last is None else last
    out = np.empty((blocks, block), dtype=np.int64)
    for k in range(block - 1, 0, -1):
        out[:, k] = tag
        tag = back[k - 1][tag, every]
    out[:, 0] = tag
    return out.ravel()[:n]


@dataclass(frozen=True)
class Field:
    """A linear-chain conditional random field: weights of features and of pairs of tags."""

    weights: np.ndarray
    moves: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """What the features of each token say for each tag."""
        return sum(self.weights[features[..., k]] for k in range(features.shape[-1]))

    def tags(self, tokens: Tokens) -> np.ndarray:
        """The best sequence of tags for each text."""
        if not len(tokens.start):
            return np.zeros(0, dtype=np.int64)
        steps = self.moves[:, :, None] + self.scores(tokens.features).T[None]
        opening = np.flatnonzero(np.diff(tokens.text, prepend=-1))
        steps[:, :, opening] = steps[OUTSIDE, :, opening].T  # nothing carries over from the text before
        return best_tags(steps.astype(np.float32))

    @classmethod
    def trained(cls, features: np.ndarray, tags: np.ndarray) -> Field:
        """The field that makes the tags of the windows most likely, by gradient ascent.

        ``features`` has a row of features for each token of each window.
        """
        windows, length, width = features.shape
        weights = np.zeros((_OFFSETS[-1], 3), dtype=np.float64)
        moves = np.zeros((3, 3))
        closed = np.zeros((3, 3))
        closed[OUTSIDE, INSIDE] = -1e4  # a secret has to begin
        given = np.eye(3)[tags]
        before = np.concatenate([np.eye(3)[np.zeros((windows, 1), dtype=int)], given[:, :-1]], axis=1)
        seen_moves = np.einsum("wti,wtj->ij", before, given)
        flat = features.reshape(-1, width)
        # A rare word would be learnt by heart.
        common = (np.bincount(flat.ravel(), minlength=len(weights)) >= FEWEST)[:, None]
        memory = [[np.zeros_like(x), np.zeros_like(x)] for x in (weights, moves)]
        for turn in range(1, STEPS + 1):
            chance, pairs = _marginals(cls(weights, moves + closed).scores(features), moves + closed)
            error = (given - chance).reshape(-1, 3)
            slope = np.stack([sum(np.bincount(flat[:, k], error[:, y], len(weights)) for k in range(width))
                              for y in range(3)], axis=1) * common
            for x, gradient, (mean, square) in zip((weights, moves), (slope, seen_moves - pairs), memory):
                gradient = gradient / windows - SHRINK * x
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient ** 2 - square)
                x += RATE * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-8)
        closed[OUTSIDE, BEGIN] = -DOUBT
        return cls(weights.astype(np.float32), (moves + closed).astype(np.float32))


def _marginals(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chance of each tag at each token, and how often each pair of tags is expected."""
    windows, length, _ = scores.shape
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(moves)
    forward, backward = np.empty_like(local), np.ones_like(local)
    now = np.eye(3)[[OUTSIDE] * windows]
    for t in range(length):
        now = now @ step * local[:, t]
        now /= now.sum(axis=1, keepdims=True)
        forward[:, t] = now
    for t in range(length - 1, 0, -1):
        now = (backward[:, t] * local[:, t]) @ step.T
        backward[:, t - 1] = now / now.sum(axis=1, keepdims=True)
    chance = forward * backward
    chance /= chance.sum(axis=2, keepdims=True)
    earlier = np.concatenate([np.eye(3)[np.full((windows, 1), OUTSIDE)], forward[:, :-1]], axis=1)
    pairs = earlier[..., None] * step * (local * backward)[:, :, None]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    return chance, pairs.sum(axis=(0, 1))


def _batches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, str, np.ndarray, Tokens]]:
    for b in small_batches(batches, most=4 << 20):
        whole, first = joined([t or "" for t in b.column("text").to_pylist()])
        yield b, whole, first, tokenised(whole, first, b.column("file").to_numpy())


def _rows(docs: DataFrame, id_col: str, text_col: str, file_cols: Iterable[str]) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.pmod(F.xxhash64(*map(F.col, file_cols)), F.lit(FILE_BUCKETS)).cast("int").alias("file"))


def train_field(docs: DataFrame, sample_rows: int = SAMPLE_ROWS, windows: int = SAMPLE_WINDOWS,
                id_col: str = "doc_id", text_col: str = "text", file_cols: Iterable[str] = ("source",)) -> Field:
    """A field trained on the patterns' finds in about ``sample_rows`` rows, chosen by a hash of their ids.

    Each find gives a window of tokens around it, and each text one around its longest other
    token; at most ``windows`` of them are used.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for _, whole, first, tokens in _batches(batches):
            tags = np.zeros(len(tokens.start), dtype=np.int32)
            for _, _, end, secret in sorted(pattern_spans(whole), key=lambda s: s[2] - s[3]):
                i, k = np.searchsorted(tokens.end, secret, side="right"), np.searchsorted(tokens.start, end)
                tags[i:k] = INSIDE
                tags[i:i + 1] = BEGIN
            # The longest token of each text that is no secret, and the first of each secret.
            length = np.where(tags == OUTSIDE, tokens.end - tokens.start, 0)
            order = np.lexsort((length, tokens.text))
            longest = order[np.flatnonzero(np.diff(tokens.text[order], append=-1))]
            centre = np.unique(np.r_[longest, np.flatnonzero(tags == BEGIN)]).astype(np.int64)
            at = centre[:, None] + np.arange(WINDOW) - WINDOW // 2
            inside = (at >= 0) & (at < len(tags))
            at = at.clip(0, max(0, len(tags) - 1))
            inside &= tokens.text[at] == tokens.text[centre][:, None]
            found = np.where(inside[..., None], tokens.features[at], _OFFSETS[:-1].astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x.tobytes() for x in found.astype("<i4")], type=pa.binary()),
                 pa.array([x.tobytes() for x in np.where(inside, tags[at], OUTSIDE).astype("<i4")], type=pa.binary())],
                ["features", "tags"])

    share = min(1.0, sample_rows / max(1, docs.count()))
    chosen = F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30))
    rows = _rows(docs.where(chosen), id_col, text_col, file_cols).mapInArrow(cut, "features binary, tags binary")
    found = rows.orderBy(F.xxhash64("features")).limit(windows).collect()
    features = np.frombuffer(b"".join(r.features for r in found), dtype="<i4").reshape(-1, WINDOW, len(_RANGES)).copy()
    tags = np.frombuffer(b"".join(r.tags for r in found), dtype="<i4").reshape(-1, WINDOW)
    if not (tags == BEGIN).any():
        return Field(np.zeros((_OFFSETS[-1], 3), dtype=np.float32), np.zeros((3, 3), dtype=np.float32))
    features[1::2, :, _NEIGHBOURS] = _OFFSETS[_NEIGHBOURS]
    return Field.trained(features, tags)


def find_secrets(docs: DataFrame, field: Field, id_col: str = "doc_id", text_col: str = "text",
                 file_cols: Iterable[str] = ("source",)) -> DataFrame:
    """``doc_id`` and ``spans``: kind, start and end (exclusive) of every secret, in code points.

    Spans are ordered by start, then by kind: the patterns' kinds as listed, then
    ``model`` for what the field adds outside their finds.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([("doc_id", pa.int64()), ("spans", pa.list_(span))])
    kinds = [*PATTERNS, MODEL_KIND]
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for b, whole, first, tokens in _batches(batches):
            found = [(start, kinds.index(kind), end) for kind, start, end, _ in pattern_spans(whole)]
            tags = shared.value.tags(tokens)
            begin = np.flatnonzero(tags == BEGIN)
            stop = np.flatnonzero((tags != OUTSIDE) & np.r_[tags[1:] != INSIDE, True])
            # A find that no other of the patterns' holds: compare with the farthest end up to its start.
            known = np.array(sorted((s, e) for s, _, e in found), dtype=np.int64).reshape(-1, 2)
            reach = np.r_[0, np.maximum.accumulate(known[:, 1])]
            start, end = tokens.start[begin], tokens.end[stop]
            new = reach[np.searchsorted(known[:, 0], start, side="right")] < end
            found += zip(start[new].tolist(), [len(PATTERNS)] * int(new.sum()), end[new].tolist())
            spans: list[list[dict]] = [[] for _ in range(b.num_rows)]
            for start, kind, end in sorted(found):
                row = int(np.searchsorted(first, start, side="right")) - 1
                spans[row].append({"kind": kinds[kind], "start": start - first[row], "end": end - first[row]})
            yield record_batch(schema, doc_id=b.column("doc_id"), spans=spans)

    return _rows(docs, id_col, text_col, file_cols).mapInArrow(
        run, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def span_digests(found: DataFrame) -> DataFrame:
    """Counts of the patterns' finds, a digest of them, and all spans as text."""
    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str):
        return F.filter("spans", lambda s: s["kind"] == kind)

    base = F.filter("spans", lambda s: s["kind"] != MODEL_KIND)
    return found.select("doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS],
                        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def document_secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of all documents."""
    docs = read_table(spark, folder, "documents")
    return span_digests(find_secrets(docs, train_field(docs)))
