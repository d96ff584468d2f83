"""Per-key selection: deterministic winners, whatever the partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators.dedupe import first_per_key, latest_per_key

from tests.helpers import bag

TEXT = st.text(alphabet=st.characters(min_codepoint=1, max_codepoint=0x2FFF), max_size=6)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=12))
def test_greatest_text_wins(spark, values):
    rows = [("k", v, i) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "k string, v string, i int")
    got = latest_per_key(df, ["k"], "v").first()
    present = [v for v in values if v is not None]
    if present:
        # Spark compares text by UTF-8 bytes.
        top = max(present, key=lambda s: s.encode("utf-8"))
        assert got.v == top
        assert got.i == min(i for i, v in enumerate(values) if v == top)
    else:
        assert got.v is None and got.i == 0


def test_result_ignores_partitioning(spark):
    base = dt.datetime(2025, 1, 1)
    rows = [(f"k{i % 5}", base + dt.timedelta(hours=i % 7), i % 3, f"x{i}") for i in range(300)]
    rows += [("hot", base, 1, f"h{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, n int, s string")
    one = bag(latest_per_key(df.coalesce(1), ["k"], "t").collect())
    many = bag(latest_per_key(df.repartition(37), ["k"], "t").collect())
    assert one == many
    hot = [r for r in one if r[0] == "hot"]
    assert hot == [("hot", base, 1, "h0")]


def test_first_per_key_orders_then_breaks_ties_on_row(spark):
    df = spark.createDataFrame([(1, 2, "b"), (1, 2, "a"), (1, 1, "z"), (None, 5, "n")],
                               "k int, o int, s string")
    got = {r.k: (r.o, r.s) for r in first_per_key(df, ["k"], [F.col("o")]).collect()}
    assert got == {1: (1, "z"), None: (5, "n")}
    latest = {r.k: (r.o, r.s) for r in latest_per_key(df, ["k"], "o").collect()}
    assert latest[1] == (2, "a")
