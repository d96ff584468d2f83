"""Claim validation, quarantine and transform on small hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators.validation import (
    Expectation,
    ExpectationFailed,
    expect_or_drop,
    expect_or_fail,
    quarantine_all_matches,
    quarantined_rows,
    remove_quarantined,
    split_quarantine,
    tag_first_match,
    violations,
)
from strata.plans.claims import claims_transform, job_metrics
from strata.operators.gates import quality_gate
from strata.plans.warehouse import typed_claims

AS_OF = dt.date(2026, 1, 1)
RUN_TS = dt.datetime(2026, 1, 1, 6, 0, 0)
RAW = ("claim_id string, policy_id string, claim_date string, claim_amount string, "
       "claim_type string, claim_status string, description string, filed_by string, "
       "created_at string, loaded_at string")


def raw(spark, rows):
    full = [r + (None,) * (10 - len(r)) for r in rows]
    return spark.createDataFrame(full, RAW)


@pytest.fixture()
def claims(spark):
    """One row for each rule, named for it, and three that break none."""
    return raw(spark, [
        ("plain", "known", "2025-02-10", "99.50", "Liability", "SUBMITTED"),
        ("padded", "known", "2025-11-30", "0.01", " medical ", " Denied"),
        ("large", "unlisted", "2024-02-29", "10000.01", "home", "paid"),
        ("amount-below-zero", "known", "2025-02-10", "-0.01"),
        ("amount-missing", "known", "2025-02-10", None),
        ("tomorrow", "known", "2026-01-02", "3.00"),
        ("no-policy", None, "2025-02-10", "3.00"),
        ("", "known", "2025-02-10", "3.00"),
    ])


def reasons(df):
    return {r.claim_id: r.quarantine_reason for r in df.collect()}


def test_first_match_reasons(spark, claims):
    assert reasons(tag_first_match(claims, AS_OF)) == {
        "plain": None, "padded": None, "large": None, "amount-below-zero": "invalid_amount",
        "amount-missing": "invalid_amount", "tomorrow": "future_date", "no-policy": "null_policy_id",
        "": "null_claim_id"}


def test_odd_values(spark):
    # Made-up dirty values: blank ids, unparseable amounts and impossible dates.
    df = raw(spark, [
        ("   ", "P1", "2021-01-01", "1.00"),
        ("X1", "  ", "2021-01-01", "1.00"),
        ("X2", "P1", "2021-01-01", "NaN"),
        ("X3", "P1", "2021-01-01", "n/a"),
        ("X4", "P1", "2021-01-01", "$120"),
        ("X5", "P1", "2021-01-01", "1,250.00"),
        ("X6", "P1", "2023-02-30", "1.00"),
        ("X7", "P1", "2021/06/15", "1.00"),
        ("X8", "P1", None, "1.00"),
        ("X9", "P1", "2099-01-01", "-1"),
        ("Y1", "P1", "2021-01-01", " 7.5 "),
        ("Y2", "P1", "2021-01-01", "1d"),
        ("Y3", "P1", "2021-01-01", "0.00"),
    ])
    got = reasons(tag_first_match(df, AS_OF))
    assert got == {"   ": "null_claim_id", "X1": "null_policy_id", "X2": None,
                   "X3": "invalid_amount", "X4": "invalid_amount", "X5": "invalid_amount",
                   "X6": "invalid_date", "X7": "invalid_date", "X8": None,
                   "X9": "invalid_amount", "Y1": None, "Y2": "invalid_amount", "Y3": None}
    nan_row = tag_first_match(df, AS_OF).where("claim_id = 'X2'").first()
    assert nan_row.claim_amount_num != nan_row.claim_amount_num


def test_split_is_disjoint_and_complete(spark, claims):
    policies = spark.createDataFrame([("known",), ("unused",)], "policy_id string")
    clean, quarantine = split_quarantine(claims, AS_OF, RUN_TS, policies)
    assert clean.count() + quarantine.count() == claims.count()
    assert quarantine.columns[0] == "policy_id" and "quarantine_reason" not in clean.columns
    assert reasons(quarantine)["large"] == "orphan_policy"
    assert {r.quarantined_at for r in quarantine.collect()} == {RUN_TS}
    assert {r.claim_id for r in clean.collect()} == {"plain", "padded"}


def test_transform_columns_and_flags(spark, claims):
    out = claims_transform(claims, RUN_TS)
    assert out.columns == ["claim_id", "policy_id", "claim_date", "claim_amount", "claim_type",
                           "claim_status", "description", "filed_by", "claim_month",
                           "claim_year", "is_high_value", "created_at", "loaded_at",
                           "processed_at"]
    rows = {r.claim_id: r for r in out.collect()}
    assert len(rows) == claims.count()
    assert (rows["padded"].claim_type, rows["padded"].claim_status) == ("medical", "denied")
    assert (rows["large"].is_high_value, rows["plain"].is_high_value,
            rows["amount-missing"].is_high_value) == (True, False, None)
    assert (rows["large"].claim_month, rows["large"].claim_year) == (dt.date(2024, 2, 1), 2024)


def test_high_value_boundary_and_nan(spark):
    df = raw(spark, [("A", "P", "2021-01-01", "10000.00"), ("B", "P", "2021-01-01", "10000.01"),
                     ("C", "P", "2021-01-01", "NaN")])
    flags = {r.claim_id: r.is_high_value for r in claims_transform(df, RUN_TS).collect()}
    assert flags == {"A": False, "B": True, "C": True}


def test_metrics_and_gate(spark, claims):
    policies = spark.createDataFrame([("known",), ("unlisted",)], "policy_id string")
    from strata.operators.validation import tag_with_orphans
    m = job_metrics(tag_with_orphans(claims, AS_OF, policies)).first()
    assert (m.input_count, m.quarantine_count, m.clean_count, m.output_count) == (8, 5, 3, 3)
    assert m.quarantine_rate == pytest.approx(5 / 8)
    gate = quality_gate(job_metrics(tag_with_orphans(claims, AS_OF, policies))).first()
    assert gate.passed is False and gate.reason == "quarantine_rate"


def test_gate_boundaries(spark):
    metrics = spark.createDataFrame(
        [(0.5, 10), (0.51, 10), (0.1, 0), (None, 3)], "quarantine_rate double, output_count bigint")
    got = [(r.passed, r.reason) for r in quality_gate(metrics).collect()]
    assert got == [(True, None), (False, "quarantine_rate"), (False, "zero_output"),
                   (False, "missing_metrics")]


def test_empty_input_rate_is_zero(spark):
    empty = tag_first_match(raw(spark, []), AS_OF)
    m = job_metrics(empty).first()
    assert m.input_count == 0 and m.quarantine_rate == 0.0


def test_all_matches_one_row_per_rule(spark):
    typed = typed_claims(raw(spark, [
        ("M1", "P404", "2099-01-01", "-5.00"),
        ("M2", None, "2021-01-01", "5.00"),
        ("M3", "P001", None, None),
        ("M4", "P001", "2021-01-01", "0.00"),
    ]))
    policies = spark.createDataFrame([("P001",)], "policy_id string")
    q = quarantine_all_matches(typed, policies, AS_OF, RUN_TS)
    got = sorted((r.claim_id, r.quarantine_reason) for r in q.collect())
    assert got == [("M1", "future_date"), ("M1", "negative_amount"), ("M1", "orphan_policy"),
                   ("M2", "orphan_policy")]
    kept = remove_quarantined(typed, q)
    gone = quarantined_rows(typed, q)
    assert kept.count() + gone.count() == typed.count()
    assert {r.claim_id for r in kept.collect()} == {"M3", "M4"}


def test_remove_quarantined_keeps_null_ids(spark):
    typed = typed_claims(raw(spark, [(None, "P9", "2021-01-01", "-1.00"), ("", "P9"), ("", "P001")]))
    policies = spark.createDataFrame([("P001",)], "policy_id string")
    q = quarantine_all_matches(typed, policies, AS_OF, RUN_TS)
    kept = remove_quarantined(typed, q).collect()
    assert [r.claim_id for r in kept] == [None]


def test_expectations(spark):
    df = spark.createDataFrame([(1, 5.0), (2, None), (None, -1.0)], "id int, amount double")
    rules = [Expectation("positive", F.col("amount") > 0), Expectation("has_id", F.col("id").isNotNull())]
    assert [r.id for r in expect_or_drop(df, rules).collect()] == [1]
    counts = {r.expectation: r.violations for r in violations(df, rules).collect()}
    assert counts == {"positive": 2, "has_id": 1}
    with pytest.raises(ExpectationFailed, match="has_id failed for 1 rows"):
        expect_or_fail(df, [Expectation("has_id", F.col("id").isNotNull())])
    assert expect_or_fail(df.where("id is not null"),
                          [Expectation("has_id", F.col("id").isNotNull())]).count() == 2
