"""SentencePiece encoding and decoding of merge-type (BPE) models by backtracking.

Merging pair by pair is replaced by a search for the same result. An Aho-Corasick
automaton finds the vocabulary's pieces in a word, and the longest one at the
current position is tried first. It may follow the piece before it only if
merging the two pieces' characters gives exactly these two again. Where no piece
fits, the position is marked as failed in a bitfield and the search steps back to
a shorter piece. A sequence in which all neighbours pass this test is the one
that merging gives.

No piece spans the boundary before a space or line break, so each distinct word
is encoded once and kept. Characters outside the vocabulary become byte pieces.
A null text counts as empty and has no ids. Texts are never cut. An empty table
gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from strata.llm.common import record_batch, small_batches, tokenizer_file
from strata.sources.tables import read_table

SPACE = "▁"
_CACHED_WORDS = 500_000
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")
_WORD = re.compile(f"\n[^{SPACE}\n]*|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+")


class PieceCodec:
    """Encodes and decodes with the vocabulary of a model file."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        self.pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
        self.silent = {i for i in range(len(self.pieces)) if model.is_control(i)}
        self.bytes = {int(_BYTE.fullmatch(p)[1], 16): i for i, p in enumerate(self.pieces)
                      if model.is_byte(i)}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.unknown = model.unk_id()
        self.ids = {p: i for i, p in enumerate(self.pieces)
                    if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i)
                            or model.is_unused(i))}
        self.scores = {p: model.get_score(i) for p, i in self.ids.items()}
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}|.\n|\n.", p) for p in self.ids)
        self.automaton = ahocorasick.Automaton()
        # How merging builds a piece at its right and left end: (characters, when they are merged).
        self.right: dict[str, list[tuple[str, float]]] = {}
        self.left: dict[str, list[tuple[str, float]]] = {}
        for piece in sorted(self.ids, key=len):
            self._add(piece)
        # Single characters need no search; common pieces come first, which makes steps short.
        for piece in self.ids:
            if len(piece) > 1 and piece in self.left:
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        # The next shorter piece to try at the same position.
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 1, -1) if p[:n] in self.left), p[0])
                        for p in self.left if len(p) > 1}
        self.longest_piece = max(map(len, self.left), default=1)
        self.fits: dict[tuple[str, str], bool] = {}
        self.words: dict[str, str] = {}
        self.texts: dict[str, str] = {}

    def merge(self, text: str) -> list[str]:
        """The pieces that merging the best-scored neighbours of a short text leaves."""
        parts = list(text)
        while len(parts) > 1:
            score, at = max((self.scores.get(parts[i] + parts[i + 1], float("-inf")), -i)
                            for i in range(len(parts) - 1))
            if score == float("-inf"):
                break
            self._last = parts[-at], parts[1 - at]
            parts[-at:2 - at] = ["".join(self._last)]
        return parts

    def _add(self, piece: str) -> None:
        """Note how a piece is merged, unless merging never leaves it."""
        if self.merge(piece) != [piece]:
            return
        if len(piece) == 1:
            self.right[piece] = self.left[piece] = [(piece, float("-inf"))]
        else:
            first, second = self._last
            when = max(-self.scores[piece], self.right[first][-1][1], self.right[second][-1][1])
            self.right[piece] = [*self.right[second], (piece, when)]
            self.left[piece] = [*self.left[first], (piece, when)]

    def _remerge(self, left: str, right: str) -> bool:
        """Whether merging again never joins anything across the boundary of two pieces."""
        if left[-1] == right[0] == SPACE:  # equal scores: the order depends on the position
            return self.merge(left + right) == [left, right]
        a = self.right.get(left) or [(left, 0.0)]
        b = self.left.get(right) or [(right, 0.0)]
        i = j = 0
        while True:
            next_a = a[i + 1][1] if i + 1 < len(a) else float("inf")
            next_b = b[j + 1][1] if j + 1 < len(b) else float("inf")
            across = self.scores.get(a[i][0] + b[j][0])
            if across is not None and -across < next_a and -across <= next_b:
                return False
            if next_a == next_b == float("inf"):
                return True
            if next_a <= next_b:
                i += 1
            else:
                j += 1

    def _fits(self, left: str, right: str) -> bool:
        found = self.fits.get((left, right))
        if found is None:
            if len(self.fits) > _CACHED_WORDS:
                self.fits.clear()
            found = self.fits[left, right] = self._remerge(left, right)
        return found

    def _longest(self, word: str, at: int) -> str:
        """The longest piece at a position, else its character."""
        part = word[at:at + self.longest_piece]
        end, piece = next(self.automaton.iter_long(part), (-1, ""))
        return piece if piece and end + 1 == len(piece) else word[at]

    def split(self, word: str) -> list[str]:
        """The pieces of a word, in which every unknown character stands alone."""
        chosen: list[str] = []
        failed, at, end = 0, 0, len(word)
        piece: str | None = self._longest(word, 0)
        while True:
            while piece and (failed >> at + len(piece) & 1
                             or chosen and not self._fits(chosen[-1], piece)):
                piece = self.shorter.get(piece)
            if piece:
                chosen.append(piece)
                at += len(piece)
                if at == end:
                    return chosen
                piece = self._longest(word, at)
            else:
                failed |= 1 << at
                piece = chosen.pop()
                at -= len(piece)
                piece = self.shorter.get(piece)

    def word_ids(self, word: str) -> list[int]:
        out: list[int] = []
        for piece in self.split(word):
            if piece in self.ids:
                out.append(self.ids[piece])
            elif self.bytes:
                out += [self.bytes[b] for b in piece.encode()]
            elif not out or out[-1] != self.unknown:
                out.append(self.unknown)
        return out

    def _words(self, text: str) -> list[str]:
        """The text's words, each with the space or line break before it."""
        if not text:
            return []
        text = text.replace(SPACE, " ")
        if not self.by_word:
            return [SPACE + text.replace(" ", SPACE)]
        words = text.replace("\n", " \n").split(" ")
        if "" in words:
            return _WORD.findall(SPACE + text.replace(" ", SPACE))
        return [SPACE + words[0], *[w if w[0] == "\n" else SPACE + w for w in words[1:]]]

    def round_trip(self, text: str) -> tuple[str, str]:
        """The text's ids in decimal, joined by commas, and the text they decode to."""
        words, known = self._words(text), self.words
        if len(known) > _CACHED_WORDS:
            known.clear()
            self.texts.clear()
        for word in set(words).difference(known):
            ids = self.word_ids(word)
            known[word], self.texts[word] = ",".join(map(str, ids)), self._text(ids)
        return (",".join(map(known.__getitem__, words)),
                "".join(map(self.texts.__getitem__, words)).removeprefix(" "))

    def encode(self, text: str) -> list[int]:
        return [int(i) for i in self.round_trip(text)[0].split(",") if i]

    def _text(self, ids: Iterable[int]) -> str:
        parts: list[bytes] = []
        for i in ids:
            if i in self.byte_of:
                parts.append(bytes([self.byte_of[i]]))
            elif i == self.unknown:
                parts.append(" ⁇ ".encode())
            elif i not in self.silent:
                parts.append(self.pieces[i].replace(SPACE, " ").encode())
        return b"".join(parts).decode("utf-8", "replace")

    def decode(self, ids: Iterable[int]) -> str:
        """The text of the ids, without the space that encoding puts before it."""
        return self._text(ids).removeprefix(" ")


@lru_cache(maxsize=2)
def piece_codec(path: str) -> PieceCodec:
    """One codec for each model file and Python worker."""
    return PieceCodec(path)


def encode_pieces(docs: DataFrame, model: str, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``doc_id`` and the ``ids`` of every row's whole text."""
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        codec = piece_codec(model)
        for b in small_batches(batches):
            yield record_batch(schema, doc_id=b.column("doc_id"),
                               ids=[codec.encode(t or "") for t in b.column("text").to_pylist()])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(run, "doc_id long, ids array<int>")


def piece_round_trip(docs: DataFrame, model: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Digests of every text's ids and of the text that they decode to.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()),
                        ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        codec = piece_codec(model)
        for b in small_batches(batches):
            rows = []
            for doc_id, text in zip(b.column("doc_id").to_pylist(), b.column("text").to_pylist()):
                joined, decoded = codec.round_trip(text or "")
                rows.append((doc_id, joined.count(",") + 1 if joined else 0,
                             hashlib.sha256(joined.encode()).hexdigest(),
                             hashlib.sha256(decoded.encode()).hexdigest()))
            yield record_batch(schema, **dict(zip(schema.names, zip(*rows))))

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def piece_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with the 32,000-piece model and decoded again."""
    return piece_round_trip(read_table(spark, folder, "documents"),
                            tokenizer_file("piece_bpe_32k.model"))
