"""The Merkle manifest against a tree built whole in memory."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from strata.llm.merkle import checked_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, at int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc_id, source, lang, n_chars, text):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}"
                 for v in (doc_id, source, lang, n_chars, text)])


def tree(nodes):
    """The root, and for each node the siblings on its way up, each with whether it is on the left."""
    paths, places, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for path, at in zip(paths, places):
            path.append([(k < at, level[k]) for k in (at ^ 1,) if k < len(level)])
        places = [at // 2 for at in places]
        level = [sha(*level[k:k + 2]) for k in range(0, len(level), 2)]
    return level[0], paths


def expected(rows, change):
    langs = defaultdict(list)
    for row in rows:
        langs[row[2]].append(row)
    order = sorted(langs, key=lambda x: (x is not None, (x or "").encode()))
    inner = {}
    for lang in order:
        langs[lang].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(*r)))
        inner[lang] = tree([leaf_of(*r) for r in langs[lang]])
    root, outer = tree([inner[lang][0] for lang in order])
    out = []
    for lang, last in zip(order, outer):
        subroot, paths = inner[lang]
        for row, first in zip(langs[lang], paths):
            path = first + last
            digest = leaf_of(*change(row))
            for step in path:
                digest = sha(*[d for left, d in step if left], digest, *[d for left, d in step if not left])
            proof = sha(*[d for step in path for _, d in step])
            out.append((row[0], leaf_of(*row), subroot, root, proof, digest, digest == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("bits", [1, 2, 12])
def test_manifest_equals_whole_tree(spark, bits):
    rows = [(k * 3 % 101, f"src{k % 4}", [None, "", "en", "fr", "Été", "en", "en"][k % 7], k, "text é" * (k % 5))
            for k in range(75)]
    rows += [(None, None, None, None, None), (200, "a", "lonely", 1, ""), (5, "x", "en", None, "twice"),
             (5, "x", "en", None, "twice"), (7, "y", "en", 1, None)]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(5)
    found = checked_manifest(docs, {"n_chars": F.when(F.col("doc_id") % 5 == 0, F.col("n_chars") + 1)
                             .otherwise(F.col("n_chars"))}, bits).collect()
    change = lambda r: (*r[:3], r[3] + 1 if r[3] is not None and r[0] % 5 == 0 else r[3], r[4])
    assert sorted((tuple(r) for r in found), key=str) == expected(rows, change)
    assert {r.verified for r in found} == {True, False}


def test_manifest_of_few_rows(spark, no_docs):
    assert checked_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
    one = checked_manifest(spark.createDataFrame([(1, "a", "en", 2, "b", None, 0)], SCHEMA)).collect()
    assert [tuple(r) for r in one] == expected([(1, "a", "en", 2, "b")], lambda r: r)
    assert one[0].leaf == one[0].root and one[0].verified
