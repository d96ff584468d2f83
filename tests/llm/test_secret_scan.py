"""Secret scans: patterns text by text, exact decoding and training, and accuracy on held-out texts.

All credentials are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from strata.llm import secret_scan
from strata.llm.secret_scan import MODEL_KIND, Field, find_secrets, span_digests, train_field

SCHEMA = "doc_id long, text string, source string, spans string"
KEY = "(?ai:(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+))"


def expected(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(KEY, text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in sorted(found)]


@pytest.fixture(scope="module")
def docs(spark):
    """Prose of a few words, in which every third text holds a key."""
    draw = random.Random(8)
    words = "stone river the of tree naïve été x9 under 漢字 42 over. (near) a-b far, below".split()
    rows = []
    for k in range(900):
        text = draw.choices(words, k=draw.randint(5, 60))
        if k % 3 == 0:
            digits = "".join(draw.choices("0123456789abcdef", k=draw.randint(18, 40)))
            name = draw.choice(["token = ", "password=", "API_KEY: '", "", "key ", "secret\" : \""])
            capitals = "AKIA" + "".join(draw.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=16))
            text.insert(draw.randrange(len(text)), draw.choice([name + digits, name + digits, capitals]))
        rows.append((k, " ".join(text), f"src{k % 4}", "clash"))
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_patterns_are_found_text_by_text(spark, docs, odd_docs):
    odd = [None, "", "token = short", "secret = token: abcdefghijklmnop", "paſſword=abcdefghijklmnop", "AKIA" + "B" * 13,
           "toKEN:\n0123456789abcdef0", "🙂 token=é0123456789abcdef", "api-key=0123456789abcdefg", "f" * 50_000]
    rows = spark.createDataFrame([(k, t, None, None) for k, t in enumerate(odd)], SCHEMA)
    field = train_field(docs)
    for df in (rows, docs):
        texts = {r.doc_id: r.text or "" for r in df.collect()}
        found = span_digests(find_secrets(df, field)).collect()
        assert {r.doc_id for r in found} == set(texts)
        for r in found:
            own = expected(texts[r.doc_id])
            assert [s for s in r.spans.split(",") if s and not s.startswith(MODEL_KIND)] == own
            assert r.base_sha256 == hashlib.sha256(",".join(own).encode()).hexdigest()
            assert [r.n_assign, r.n_access, r.n_hex] == [sum(s.startswith(k) for s in own)
                                                         for k in ("assign", "access", "hex")]
    assert find_secrets(rows.limit(0), field).count() == 0


def test_field_finds_held_out_secrets(docs):
    """Trained on one half of the texts, it tags the patterns' finds in the other, and nothing else."""
    field = train_field(docs.where("doc_id % 2 = 0"))
    texts = [r.text for r in docs.where("doc_id % 2 = 1").collect()]
    whole, first = secret_scan.joined(texts)
    tokens = secret_scan.tokenised(whole, first, np.zeros(len(texts), dtype=int))
    begins = set(tokens.start[field.tags(tokens) == secret_scan.BEGIN].tolist())
    real = {secret for *_, secret in secret_scan.pattern_spans(whole)}
    assert len(begins & real) >= 0.9 * len(real)
    assert len(begins - real) <= 0.02 * len(texts)
    # Keys in capitals, which no pattern knows, are told by place and shape.
    draw = random.Random(6)
    unknown = ["river stone '" + "".join(f"{draw.randint(10, 99)}{draw.choice('ABCDEF')}E" for _ in range(5)) + "' under the tree" for _ in range(50)]
    whole, first = secret_scan.joined(unknown)
    assert not list(secret_scan.pattern_spans(whole))
    tokens = secret_scan.tokenised(whole, first, np.zeros(50, dtype=int))
    assert (field.tags(tokens) == secret_scan.BEGIN).sum() >= 45


def test_without_finds_nothing_is_tagged(spark, no_docs):
    plain = spark.createDataFrame([(1, "stone river", "a", None), (2, None, None, None)], SCHEMA)
    for df in (plain, plain.limit(0)):
        field = train_field(df)
        assert [r.spans for r in find_secrets(plain, field).collect()] == [[], []]


@pytest.mark.parametrize("n", [1, 2, 4, 5, 17, 70])
def test_best_tags_equal_plain_viterbi(n):
    steps = np.random.default_rng(n).normal(size=(3, 3, n))
    score, back = steps[0, :, 0], []
    for t in range(1, n):
        paths = score[:, None] + steps[:, :, t]
        back.append(paths.argmax(axis=0))
        score = paths.max(axis=0)
    best = [int(score.argmax())]
    for b in reversed(back):
        best.append(int(b[best[-1]]))
    assert secret_scan.best_tags(steps, block=4).tolist() == best[::-1]


def test_marginals_equal_all_sequences():
    draw = np.random.default_rng(1)
    scores, moves = draw.normal(size=(1, 4, 3)), draw.normal(size=(3, 3))
    chance, pairs, total = np.zeros((4, 3)), np.zeros((3, 3)), 0.0
    for tags in itertools.product(range(3), repeat=4):
        steps = list(itertools.pairwise((secret_scan.OUTSIDE, *tags)))
        weight = np.exp(sum(scores[0, t, tag] for t, tag in enumerate(tags)) + sum(moves[s] for s in steps))
        total += weight
        for t, tag in enumerate(tags):
            chance[t, tag] += weight
        for s in steps:
            pairs[s] += weight
    found = secret_scan._marginals(scores, moves)
    assert np.allclose(found[0][0], chance / total) and np.allclose(found[1], pairs / total)


def test_tags_do_not_carry_over_between_texts():
    field = Field(np.zeros((secret_scan._OFFSETS[-1], 3), dtype=np.float32),
                  np.array([[0, -1, -9], [0, 0, 5], [0, 0, 5]], dtype=np.float32))
    whole, first = secret_scan.joined(["a b", "", "c"])
    assert field.tags(secret_scan.tokenised(whole, first, np.zeros(3, dtype=int))).tolist() in ([1, 2, 0], [0, 0, 0])
