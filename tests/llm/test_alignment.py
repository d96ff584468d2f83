"""Tokenizer alignment against the two libraries and a direct count."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from strata.llm.alignment import align_tokenizers, component_ends
from strata.llm.common import tokenizer_file

BYTES, PIECES = "byte_bpe_50k", "piece_bpe_32k.model"


def ends_by_library(texts):
    """For every text the ids of both libraries with the bytes where they end; None where they differ."""
    byte_level = Tokenizer.from_file(tokenizer_file(f"{BYTES}.json"))
    byte_level.encode_special_tokens = True
    model = SentencePieceProcessor(model_file=tokenizer_file(PIECES))
    # A space becomes this letter in byte-level tokens, and every other byte a letter of its own.
    letters = {}
    for code in range(256):
        shown = code if 33 <= code <= 126 or 161 <= code <= 172 or 174 <= code else None
        letters[code] = shown
    free = iter(range(256, 512))
    to_byte = {chr(shown if shown is not None else next(free)): code for code, shown in letters.items()}
    assert set(to_byte) == set(ByteLevel.alphabet())
    for text in texts:
        if not text:
            yield None
            continue
        a = byte_level.encode(" " + text, add_special_tokens=False)
        a = [(i, bytes(to_byte[c] for c in token)) for i, token in zip(a.ids, a.tokens)]
        b = [(i, bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
              else model.id_to_piece(i).replace("▁", " ").encode()) for i in model.encode(text)]
        if not b"".join(x for _, x in a) == b"".join(x for _, x in b) == b" " + text.encode():
            yield None
            continue
        yield [list(zip([i for i, _ in ids], np.cumsum([len(x) for _, x in ids]).tolist())) for ids in (a, b)]


def expected(texts):
    rows, links = [], []
    for found in ends_by_library(texts):
        if found is None:
            rows.append((0, 0, 0, ""))
            links.append([])
            continue
        a, b = found
        groups, i, k, pairs = [], 0, 0, []
        for end in sorted({e for _, e in a} & {e for _, e in b}):
            to_a, to_b = (next(n for n, (_, e) in enumerate(ids, 1) if e == end) for ids in (a, b))
            groups.append("|".join(",".join(str(t) for t, _ in ids) for ids in (a[i:to_a], b[k:to_b])))
            pairs.append((a[to_a - 1][0], b[to_b - 1][0]))
            i, k = to_a, to_b
        rows.append((len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest()))
        links.append(pairs)
    count = Counter(p for pairs in links for p in pairs)
    highest = {b: max(n for (_, other), n in count.items() if other == b) for _, b in count}
    return [(*row[:3], len(pairs), sum(count[p] == highest[p[1]] for p in pairs), sum(map(count.get, pairs)), row[3])
            for row, pairs in zip(rows, links)]


def test_alignment_equals_the_libraries(spark, no_docs):
    draw = random.Random(2)
    signs = ["a", "b", "the", "ing", " ", " ", "  ", "\n", "\t", " \n ", "é", "漢字", "🙂", "'s", "12", "!", ".", " ",
             "\x1c", "\x85", " ", "　", "\r\n", "Ünï"]
    texts = [None, "", " ", "\n", "a ", "  lead", "with ▁ sign", "<|endoftext|>", "<0x41> <s>", "\x00", "no" * 3000,
             "漢字" * 500, "same text here", "same text here", "ﬁ ligature", "é"]
    texts += ["".join(draw.choices(signs, k=draw.randint(1, 40))) for _ in range(300)]
    docs = spark.createDataFrame([(k, t, "clash", k) for k, t in enumerate(texts)],
                                 "doc_id long, text string, links string, n_a int").repartition(3)
    paths = tokenizer_file(f"{BYTES}.tiktoken"), tokenizer_file(PIECES)
    found = align_tokenizers(docs, *paths)
    assert [tuple(r)[1:] for r in sorted(found.collect())] == expected(texts)
    assert align_tokenizers(no_docs, *paths).count() == 0


def test_pointers_end_at_the_last_token_of_a_component():
    draw = random.Random(4)
    for _ in range(100):
        size = draw.randint(1, 60)
        a, b = ([*sorted(draw.sample(range(1, size), draw.randint(0, size - 1))), size] for _ in range(2))
        both = sorted(set(a) & set(b))
        last = [b.index(next(e for e in both if e >= end)) for end in a + b]
        assert component_ends(np.array(a), np.array(b)).tolist() == last
