"""Small documents with odd rows, made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, digest string, _key int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Texts that are null, empty, blank, repeated and long, and columns with clashing names."""
    draw = random.Random(3)
    words = ["stone", "river", "The", "of", "Été", "naïve", "x", "tree,", "end."]
    texts = [None, "", " \n\t ", "One two", "one TWO", "one  two", "Ä ä", "ä ä", "!?", "word " * 9000]
    texts += [" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(60)]
    texts += [texts[20] + " more", texts[20], texts[20].upper()]
    rows = [(i, t, None if i % 5 == 0 else "en", "clash", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(4)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
