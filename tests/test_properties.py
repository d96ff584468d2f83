"""Randomised checks that set-wise folds equal applying batches one at a time."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators import history
from strata.operators.merge import fold_column_merges, merge_columns
from strata.operators.validation import split_quarantine
from strata.plans.policies import SNAPSHOT_COLUMNS, TRACKED

from tests.helpers import bag

FEED = ("change_id bigint, batch_id int, policy_id string, customer_id bigint, policy_type string, "
        "premium_amount decimal(12,2), coverage_amount decimal(12,2), start_date date, end_date date, "
        "status string, updated_at timestamp_ntz, loaded_at timestamp_ntz")

# One extract row: batch, policy, status, premium, update day offset.
ROW = st.tuples(st.integers(1, 4), st.sampled_from(["A", "B", "C", None]),
                st.sampled_from(["active", "ACTIVE", None]), st.sampled_from([None, 10, 20]),
                st.integers(0, 2))


def feed_frame(spark, rows):
    out = []
    for i, (batch, pid, status, premium, lag) in enumerate(rows):
        stamp = dt.datetime(2025, 10, batch, 3)
        out.append((i, batch, pid, 1, "auto", None if premium is None else Decimal(premium),
                    Decimal(1), None, None, status, stamp - dt.timedelta(days=lag), stamp))
    return spark.createDataFrame(out, FEED)


def advance(snapshot, feed):
    return history.advance_snapshot(snapshot, feed, "policy_id", TRACKED, SNAPSHOT_COLUMNS,
                                    "batch_id", "updated_at", "change_id", "loaded_at")


@settings(max_examples=8, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=12))
def test_history_setwise_equals_sequential(spark, rows):
    feed = feed_frame(spark, rows)
    full = advance(None, feed)
    snap = None
    for batch in sorted({r[0] for r in rows}):
        snap = advance(snap, feed.where(F.col("batch_id") == batch))
        snap = spark.createDataFrame(snap.collect(), snap.schema)
    assert bag(full.collect()) == bag(snap.collect())
    rows_out = full.collect()
    for key in {r.policy_id for r in rows_out}:
        versions = sorted((r.valid_from, r.valid_to) for r in rows_out if r.policy_id == key)
        assert sum(1 for _, end in versions if end is None) == 1
        for (start, end), (next_start, _) in zip(versions, versions[1:]):
            assert end == next_start and start < end


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3"]), st.integers(1, 4),
                          st.sampled_from(["x", "y", None])), min_size=1, max_size=10),
       st.lists(st.sampled_from(["k1", "k2", "k4"]), max_size=3, unique=True))
def test_fold_equals_sequential_merges(spark, batch_rows, target_keys):
    # One row per key and batch, as staged batches are.
    seen, rows = set(), []
    for key, batch, value in batch_rows:
        if (key, batch) not in seen:
            seen.add((key, batch))
            rows.append((key, batch, value, batch * 10))
    batches = spark.createDataFrame(rows, "k string, b int, v string, w int")
    target = spark.createDataFrame([(k, 0, "t", 0) for k in target_keys],
                                   "k string, b int, v string, w int")
    update, insert = ("v", "w"), ("k", "b", "v", "w")
    seq = target
    for batch in sorted({r[1] for r in rows}):
        seq = merge_columns(seq, batches.where(F.col("b") == batch), ["k"], update, insert)
        seq = spark.createDataFrame(seq.collect(), seq.schema)
    folded = fold_column_merges(target, batches, ["k"], "b", update, insert)
    assert bag(folded.collect()) == bag(seq.collect())


RAW = ("claim_id string, policy_id string, claim_date string, claim_amount string, claim_type string, "
       "claim_status string, description string, filed_by string, created_at string, loaded_at string")


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(
    st.sampled_from(["C1", "C2", "", "  ", None]),
    st.sampled_from(["P1", "P9", " P1", "", None]),
    st.sampled_from(["2024-01-01", "2099-01-01", "2023-02-30", "n/a", None]),
    st.sampled_from(["1.00", "-1", "NaN", "$5", "1,000.00", None])), min_size=0, max_size=15))
def test_quarantine_split_is_a_partition_of_the_input(spark, rows):
    # Made-up claims mixing valid and broken values.
    raw = spark.createDataFrame([r + (None,) * 6 for r in rows], RAW)
    policies = spark.createDataFrame([("P1",)], "policy_id string")
    clean, quarantine = split_quarantine(raw, dt.date(2026, 1, 1), dt.datetime(2026, 1, 1), policies)
    clean_rows = [tuple(r[c] for c in raw.columns) for r in clean.collect()]
    quarantined = [tuple(r[c] for c in raw.columns) for r in quarantine.collect()]
    assert bag(clean_rows + quarantined) == bag(raw.collect())
    assert all(r.quarantine_reason for r in quarantine.collect())
