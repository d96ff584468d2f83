"""The chainable checker, warehouse data tests and run gates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators import data_tests, gates


def report(checker):
    return {r.check_name: (r.passed, r.rows_checked, r.rows_failed) for r in checker.results().collect()}


def test_warehouse_tests_follow_their_own_null_rules(spark):
    df = spark.createDataFrame([("a", "paid"), ("a", "PAID"), (None, None), (None, "paid "), ("", "x")],
                               "id string, status string")
    assert sorted(tuple(r) for r in data_tests.test_unique(df, "id").collect()) == [("a", 2)]
    assert data_tests.test_not_null(df, "id").count() == 2
    bad = sorted(tuple(r) for r in data_tests.test_accepted_values(
        df, "status", ["paid"]).collect())
    assert bad == [("PAID", 1), ("paid ", 1), ("x", 1)]
    ref = spark.createDataFrame([("a",)], "id string")
    assert [r.from_field for r in data_tests.test_relationships(df, "id", ref, "id").collect()] == [""]


def test_threshold_checks_run_all_then_fail(spark):
    df = spark.createDataFrame([(None, 1.0), ("x", -1.0), ("y", None)], "claim_id string, amt double")
    rep = gates.threshold_checks(df, [
        gates.ThresholdCheck("no_null_ids", F.col("claim_id").isNull()),
        gates.ThresholdCheck("positive", F.col("amt") <= 0),
        gates.ThresholdCheck("loose", F.col("amt") <= 0, 5),
    ])
    assert [(r.check_name, r.failures, r.status) for r in rep.collect()] == [
        ("no_null_ids", 1, "FAIL"), ("positive", 1, "FAIL"), ("loose", 1, "PASS")]
    with pytest.raises(gates.GateFailed, match="no_null_ids, positive"):
        gates.enforce_thresholds(rep)


def test_sql_checks_stop_at_first_failure(spark):
    spark.createDataFrame([(1,), (-1,)], "v int").createOrReplaceTempView("checked_values")
    rep = gates.sql_checks_fail_fast(spark, [
        ("not_empty", "SELECT CASE WHEN COUNT(*) = 0 THEN 1 ELSE 0 END FROM checked_values"),
        ("no_negative", "SELECT COUNT(*) FROM checked_values WHERE v < 0"),
        ("never_run", "SELECT 1/0"),
    ])
    assert [(r.check_name, r.result, r.passed) for r in rep.collect()] == [
        ("not_empty", 0, True), ("no_negative", 1, False)]
    with pytest.raises(gates.GateFailed, match="no_negative"):
        gates.sql_checks_fail_fast(spark, [("no_negative", "SELECT COUNT(*) FROM checked_values WHERE v < 0")],
                                   raise_on_failure=True)


def test_freshness_statuses_and_truncated_hours(spark):
    as_of = dt.datetime(2026, 1, 1, 1, 1, 0)
    t = lambda *a: spark.createDataFrame([(dt.datetime(*a),)], "loaded_at timestamp_ntz")
    sources = [gates.Source("fresh", t(2025, 12, 31, 12, 0), F.col("loaded_at")),
               gates.Source("warn", t(2025, 12, 30, 12, 0), F.col("loaded_at")),
               gates.Source("stale", t(2025, 12, 20, 0, 0), F.col("loaded_at")),
               gates.Source("empty", spark.createDataFrame([], "loaded_at timestamp_ntz"),
                            F.col("loaded_at"))]
    st = {r.table_name: r.status for r in gates.source_freshness(sources, as_of).collect()}
    assert st == {"fresh": "pass", "warn": "warn", "stale": "error", "empty": "error"}
    ages = gates.table_age_hours([gates.Source("x", t(2026, 1, 1, 0, 59), F.col("loaded_at"))], as_of)
    assert ages.first().age_hours == 1
    probe = gates.recent_rows_probe(sources, as_of).collect()
    assert all(r.proceed for r in probe)


def test_volume_bounds_fail_at_first_breach(spark):
    small = spark.range(3)
    rep = gates.source_volume_bounds([gates.VolumeBound("a", spark.range(10), 5, 100),
                                      gates.VolumeBound("b", small, 5, 100),
                                      gates.VolumeBound("c", small, 5, 100)])
    assert [r.passed for r in rep.collect()] == [True, False, False]
    with pytest.raises(gates.GateFailed, match="^b has 3 rows"):
        gates.enforce_volume_bounds(rep)
