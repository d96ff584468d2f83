"""Language identification by cross-parsing entropy.

For every language a suffix automaton is built from labelled text. A text is
parsed against it from left to right: each phrase is the longest match found
anywhere in the labelled text. The fewer phrases a language needs, normalised by
the length of its labelled text and of the parsed text, the closer the text is
to it; the language that needs the fewest wins.

The labelled text is a bounded sample: the whole texts of ``rows`` rows of each language,
chosen by a hash of their id. Texts of over ``usual`` characters are only taken where a
language has too few others. Texts are always parsed whole, in segments of equal length side by side.

A text that is null or has no letter is ``und`` with score 0, and so is every text
if no row is labelled. Ties go to the language that sorts first. An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import record_batch, small_batches
from strata.sources.tables import read_table

SAMPLE_ROWS = 24
USUAL_CHARS = 8192
UNKNOWN = "und"
_SEGMENT = 1024
_SIDE_BY_SIDE = 1 << 20


def has_letter(text: str) -> bool:
    """Whether a text holds a letter; signs such as ½ are none."""
    return any(map(str.isalpha, text))


def training_sample(labelled: DataFrame, rows: int = SAMPLE_ROWS,
                    usual: int = USUAL_CHARS) -> dict[str, str]:
    """Labelled text of every language from rows of ``doc_id``, ``text`` and ``lang``."""
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    order = F.xxhash64("doc_id")
    # Only a share of the rows that surely holds enough is ranked.
    totals = {lang: n for lang, n in labelled.groupBy("lang").count().collect()}
    if not totals:
        return {}
    share = F.create_map(*[x for lang, n in totals.items()
                           for x in (F.lit(lang), F.lit(min(1.0, (4 * rows + 32) / n)))])
    likely = labelled.where((F.pmod(order, F.lit(1 << 20)) / float(1 << 20)) < share[F.col("lang")])
    ranked = likely.select("lang", "text", order.alias("hash"), F.row_number().over(
        Window.partitionBy("lang").orderBy(F.length("text") > usual, order, "text")).alias("n")).where(F.col("n") <= rows)
    found: dict[str, list[str]] = {}
    for lang, text in ranked.select("lang", "text").orderBy("lang", "hash").collect():
        found.setdefault(lang, []).append(text)
    return {lang: " ".join(texts) for lang, texts in found.items()}


def suffix_automaton(symbols: Iterable[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads every substring; state 0 is the start."""
    step, link, length, last = [{}], [-1], [0], 0
    for c in symbols:
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                twin = len(step)
                step.append(dict(step[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = twin
                while p >= 0 and step[p].get(c) == q:
                    step[p][c] = twin
                    p = link[p]
        last = new
    return step


class CrossParser:
    """Counts the phrases that each language needs for texts."""

    def __init__(self, sample: tuple[tuple[str, str], ...]):
        self.languages = [lang for lang, _ in sample]
        letters = sorted({c for _, text in sample for c in text.lower() if c.isalpha()})
        # 0: padding, 1: all that isn't a letter, 2: letters that no sample has.
        self.width = len(letters) + 3
        self.symbol = np.full(0x110000, 1, dtype=np.uint16)
        for c in range(0x110000):
            if chr(c).isalpha():
                self.symbol[c] = 2
        for k, c in enumerate(letters):
            for form in (c, c.upper()):
                if len(form) == 1:
                    self.symbol[ord(form)] = k + 3
        self.tables, self.norms = [], []
        for _, text in sample:
            known = self.symbols(text)
            step = suffix_automaton(known.tolist())
            # An entry is twice the next state's row, plus 1 where a phrase begins.
            start = np.full(self.width, 1, dtype=np.int32)
            for c, to in step[0].items():
                start[c] = 2 * to * self.width + 1
            table = np.tile(start, (len(step), 1))
            for state, to in enumerate(step[1:], 1):
                for c, next_ in to.items():
                    table[state, c] = 2 * next_ * self.width
            table[:, 0] = 0
            self.tables.append(table.reshape(-1))
            self.norms.append(np.log2(len(known) + 2))

    def symbols(self, text: str) -> np.ndarray:
        return self.symbol[np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4")]

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Normalised phrases for each character: one row a text, one column a language."""
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        pieces = -(-lengths // _SEGMENT)
        owner = np.repeat(np.arange(len(texts)), pieces)
        # Each text starts a segment of its own; the rest of its last one is padding.
        grid = np.zeros((len(owner), _SEGMENT), dtype=np.uint16)
        flat, start = grid.reshape(-1), (np.cumsum(pieces) - pieces) * _SEGMENT
        found = self.symbols("".join(texts))
        flat[np.repeat(start - (np.cumsum(lengths) - lengths), lengths) + np.arange(len(found))] = found
        grid = np.ascontiguousarray(grid.T)
        out = np.empty((len(texts), len(self.tables)))
        for k, table in enumerate(self.tables):
            state, count = np.zeros(len(owner), dtype=np.int32), np.zeros(len(owner), dtype=np.int32)
            for column in grid:
                entry = table[state + column]
                count += entry & 1
                state = entry >> 1
            out[:, k] = np.bincount(owner, count, len(texts)) * self.norms[k]
        return out / np.maximum(lengths, 1)[:, None]


@lru_cache(maxsize=2)
def cross_parser(sample: tuple[tuple[str, str], ...]) -> CrossParser:
    """One parser for each sample and Python worker."""
    return CrossParser(sample)


def predict(texts: list[str], languages: tuple[tuple[str, str], ...]) -> tuple[list[str], np.ndarray]:
    """The language of each text and its score."""
    parser = cross_parser(languages) if languages else None
    names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
    readable = [i for i, t in enumerate(texts) if parser and has_letter(t)]
    if readable:
        # A few megabytes side by side, so that memory doesn't grow with the batch.
        ends = np.cumsum([len(texts[i]) for i in readable])
        cuts = np.flatnonzero(np.diff(ends // _SIDE_BY_SIDE)) + 1
        cost = np.concatenate([parser.phrases([texts[i] for i in part])
                               for part in np.split(np.array(readable), cuts)])
        best, ordered = cost.argmin(axis=1), np.sort(cost, axis=1)
        second = ordered[:, 1] if len(languages) > 1 else np.inf
        scores[readable] = 1 / (1 + ordered[:, 0] / second)
        for i, k in zip(readable, best.tolist()):
            names[i] = parser.languages[k]
    return names, scores


def identify_languages(docs: DataFrame, sample: dict[str, str], id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row.

    The score is the runner-up's share of the phrases that the best two languages need.
    """
    languages = tuple(sorted(sample.items()))
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for b in small_batches(batches):
            names, scores = predict([t or "" for t in b.column("text").to_pylist()], languages)
            yield record_batch(schema, doc_id=b.column("doc_id"), lang_pred=names, score=scores)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(run, "doc_id long, lang_pred string, score double")


def drop_unidentified(docs: DataFrame, sample: dict[str, str], text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text is in no language, all columns kept.

    Without a sample no language can be named, so only texts that are null or have no letter go.
    """
    languages = tuple(sorted(sample.items()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for b in small_batches(batches, text_col):
            texts = [t or "" for t in b.column(text_col).to_pylist()]
            if languages:
                kept = [lang != UNKNOWN for lang in predict(texts, languages)[0]]
            else:
                kept = [has_letter(t) for t in texts]
            yield b.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(fold: int, folds: int = 4, id_col: str = "doc_id") -> Column:
    """Whether a row's id falls in ``fold`` (never for a null id)."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labelled documents."""
    docs = read_table(spark, folder, "documents")
    sample = training_sample(docs.where(~held_out(2)))
    return identify_languages(docs, sample).select(
        "doc_id", held_out(2).alias("held_out"), "lang_pred", "score")
