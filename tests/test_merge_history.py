"""Merges, the latest-row fold and type-2 history, checked against sequential application."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.operators import history
from strata.operators.merge import (
    DuplicateSourceKeys,
    fold_column_merges,
    merge_columns,
    merge_upsert,
    merge_when_changed,
    upsert_latest,
)
from strata.plans.policies import SNAPSHOT_COLUMNS, TRACKED, batch_rows, snapshot_policies

from tests.helpers import bag

FEED = ("change_id bigint, batch_id int, policy_id string, customer_id bigint, policy_type string, "
        "premium_amount decimal(12,2), coverage_amount decimal(12,2), start_date date, end_date date, "
        "status string, updated_at timestamp_ntz, loaded_at timestamp_ntz")


def feed_row(change, batch, pid, premium, status, updated_day, coverage=100):
    stamp = dt.datetime(2025, 10, batch, 3, 0)
    return (change, batch, pid, 1, "auto", None if premium is None else Decimal(premium),
            Decimal(coverage), None, None, status, dt.datetime(2025, 10, updated_day), stamp)


@pytest.fixture()
def feed(spark):
    rows = [
        feed_row(1, 1, "A", "100", "active", 1), feed_row(2, 1, "B", "50", "active", 1),
        feed_row(3, 1, None, "1", "active", 1),
        # Same policy twice in a batch: the later update wins; equal times go to the smaller change.
        feed_row(4, 2, "A", "120", "active", 2), feed_row(5, 2, "A", "999", "active", 1),
        feed_row(6, 2, "B", "50", "active", 2, coverage=200),
        feed_row(7, 3, "A", "120", "ACTIVE", 3), feed_row(8, 3, "C", None, None, 3),
        feed_row(9, 3, "C", "5", None, 3),
        feed_row(10, 4, "C", None, None, 4), feed_row(11, 4, "A", "120", "ACTIVE", 4),
    ]
    return spark.createDataFrame(rows, FEED)


def test_merge_upsert_source_wins_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "id int, v string")
    source = spark.createDataFrame([(2, "B"), (3, "C"), (None, "m")], "id int, v string")
    once = merge_upsert(target, source, ["id"])
    assert bag(once.collect()) == bag([(1, "a"), (2, "B"), (3, "C"), (None, "n"), (None, "m")])
    twice = merge_upsert(once, source.where("id is not null"), ["id"])
    assert bag(twice.collect()) == bag(once.collect())
    with pytest.raises(DuplicateSourceKeys):
        merge_upsert(target, source.unionByName(source), ["id"])


def test_merge_upsert_keeps_columns_missing_from_source(spark):
    target = spark.createDataFrame([(1, "a", 5.0)], "id int, v string, score double")
    source = spark.createDataFrame([(1, "A"), (2, "B")], "id int, v string")
    assert bag(merge_upsert(target, source, ["id"]).collect()) == bag([(1, "A", 5.0), (2, "B", None)])


def test_merge_when_changed_null_blocks_update(spark):
    target = spark.createDataFrame([(1, 10, "t"), (2, None, "t"), (3, 30, "t")], "id int, p int, at string")
    source = spark.createDataFrame([(1, 11, "s"), (2, 20, "s"), (3, 30, "s"), (4, 40, "s")],
                                   "id int, p int, at string")
    got = merge_when_changed(target, source, ["id"], "p", ["p", "at"], ["id", "p", "at"])
    assert bag(got.collect()) == bag([(1, 11, "s"), (2, None, "t"), (3, 30, "t"), (4, 40, "s")])


def test_fold_equals_sequential_merges(spark):
    target = spark.createDataFrame([("A", 1, "x0", 0)], "k string, b int, v string, w int")
    batches = spark.createDataFrame(
        [("A", 1, "x1", 1), ("B", 1, "y1", 1), ("B", 2, "y2", 2), ("C", 3, "z3", 3), ("A", 3, "x3", 3)],
        "k string, b int, v string, w int")
    update, insert = ("v",), ("k", "b", "v", "w")
    seq = target
    for b in (1, 2, 3):
        seq = merge_columns(seq, batches.where(F.col("b") == b), ["k"], update, insert)
    folded = fold_column_merges(target, batches, ["k"], "b", update, insert)
    assert bag(folded.collect()) == bag(seq.collect())
    assert bag(folded.collect()) == bag([("A", 1, "x3", 0), ("B", 1, "y2", 1), ("C", 3, "z3", 3)])


def test_upsert_latest_keeps_newest_then_first(spark):
    def rows(*values):
        return spark.createDataFrame(values, "name string, seen_at string, origin string").withColumn(
            "seen_at", F.col("seen_at").cast("timestamp_ntz"))

    stored = rows(("tie", "2025-05-05 12:00:00", "stored"), ("newer", "2025-05-05 12:00:00", "stored"),
                  ("older", "2025-05-05 12:00:00", "stored"))
    incoming = rows(("tie", "2025-05-05 12:00:00", "incoming"), ("newer", "2025-05-05 12:00:01", "incoming"),
                    ("older", "2025-05-05 11:59:59", "incoming"), (None, "2025-01-01 00:00:00", "incoming"),
                    (None, "2025-01-02 00:00:00", "latest"))
    once = upsert_latest(stored, incoming, ["name"], "seen_at", ["origin"])
    expected = {"tie": "stored", "newer": "incoming", "older": "stored", None: "latest"}
    assert {r.name: r.origin for r in once.collect()} == expected and once.count() == 4
    twice = upsert_latest(once, incoming, ["name"], "seen_at", ["origin"])
    assert {r.name: r.origin for r in twice.collect()} == expected


def test_batch_rows_pick(spark, feed):
    picked = {(r.policy_id, r.batch_id): r.change_id for r in batch_rows(feed).collect()}
    assert picked[("A", 2)] == 4 and picked[("C", 3)] == 8 and (None, 1) not in picked


def sequential_snapshot(spark, feed):
    """Apply batches one by one, the slow way, for comparison."""
    snap = None
    for b in sorted(r.batch_id for r in feed.select("batch_id").distinct().collect()):
        snap = history.advance_snapshot(snap, feed.where(F.col("batch_id") == b), "policy_id", TRACKED,
                                        SNAPSHOT_COLUMNS, "batch_id", "updated_at", "change_id", "loaded_at")
        snap = spark.createDataFrame(snap.collect(), snap.schema)
    return snap


def test_snapshot_history(spark, feed):
    full = history.advance_snapshot(None, feed, "policy_id", TRACKED, SNAPSHOT_COLUMNS, "batch_id",
                                    "updated_at", "change_id", "loaded_at")
    rows = sorted((r.policy_id, r.valid_from.day, r.valid_to.day if r.valid_to else None, r.status,
                   r.premium_amount) for r in full.collect())
    assert rows == [
        ("A", 1, 2, "active", Decimal("100.00")), ("A", 2, 3, "active", Decimal("120.00")),
        ("A", 3, None, "ACTIVE", Decimal("120.00")),
        ("B", 1, None, "active", Decimal("50.00")),
        ("C", 3, None, None, None),
    ]
    assert bag(full.collect()) == bag(sequential_snapshot(spark, feed).collect())
    opens = full.where("valid_to is null").groupBy("policy_id").count().where("count > 1")
    assert opens.count() == 0


def test_snapshot_store_is_incremental_and_rerunnable(spark, feed, lake):
    snapshot_policies(lake, feed.where("batch_id <= 2"))
    opened = {p: lake.spark.sql(f"DESCRIBE TABLE EXTENDED {lake.qualified('policy_snapshot')} "
                                f"PARTITION (closed_month_key = '{p.split('=')[1]}')")
              .where("col_name = 'Location'").first()[1] for p in lake.partitions("policy_snapshot")}
    assert set(opened) == {"closed_month_key=2025-10", "closed_month_key=open"}
    after = bag(snapshot_policies(lake, feed).collect())
    assert bag(snapshot_policies(lake, feed).collect()) == after
    full = history.advance_snapshot(None, feed, "policy_id", TRACKED, SNAPSHOT_COLUMNS, "batch_id",
                                    "updated_at", "change_id", "loaded_at")
    assert after == bag(full.collect())


def test_history_queries(spark, feed):
    snap = history.advance_snapshot(None, feed, "policy_id", TRACKED, SNAPSHOT_COLUMNS, "batch_id",
                                    "updated_at", "change_id", "loaded_at")
    versions = history.batch_stamps(feed, "batch_id", "loaded_at")
    hist = {r.version: (r.inserted, r.updated, r.deleted)
            for r in history.history_by_version(snap, versions, "policy_id", "batch_id").collect()}
    assert hist == {1: (2, 0, 0), 2: (0, 1, 0), 3: (1, 1, 0), 4: (0, 0, 0)}
    at = F.lit(dt.datetime(2025, 10, 2, 12)).cast("timestamp_ntz")
    assert sorted(r.premium_amount for r in history.as_of(snap, at).collect()) == [
        Decimal("50.00"), Decimal("120.00")]
    cutoff = F.lit(dt.datetime(2025, 10, 2, 3)).cast("timestamp_ntz")
    kept = history.expire_history(snap, cutoff)
    assert kept.count() == 4 and kept.where("valid_to is null").count() == 3


class Stopped(RuntimeError):
    pass


@pytest.mark.parametrize("step", range(1, 7))
def test_snapshot_survives_a_stop_after_any_step(spark, feed, lake, monkeypatch, step):
    """A run stopped after its nth change to the catalog or ledger is repaired by the next one."""
    snapshot_policies(lake, feed.where("batch_id <= 1"))
    sql, append, done = lake.spark.sql, lake.append, [0]

    def count(call):
        def counted(*args, **kwargs):
            out = call(*args, **kwargs)
            if call is append or str(args[0]).startswith("ALTER TABLE"):
                done[0] += 1
                if done[0] == step:
                    raise Stopped
            return out
        return counted

    with monkeypatch.context() as patched:
        patched.setattr(type(lake.spark), "sql", lambda _, *a, **k: count(sql)(*a, **k))
        patched.setattr(lake, "append", count(append))
        try:
            snapshot_policies(lake, feed)
        except Stopped:
            pass
    lake.spark.sql(f"REFRESH TABLE {lake.qualified('policy_snapshot')}")
    full = history.advance_snapshot(None, feed, "policy_id", TRACKED, SNAPSHOT_COLUMNS, "batch_id",
                                    "updated_at", "change_id", "loaded_at")
    assert bag(snapshot_policies(lake, feed).collect()) == bag(full.collect())


def test_first_snapshot_is_rebuilt_when_its_ledger_is_missing(spark, feed, lake):
    want = bag(snapshot_policies(lake, feed).collect())
    lake.truncate("policy_snapshot_batches")
    assert bag(snapshot_policies(lake, feed).collect()) == want
