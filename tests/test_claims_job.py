"""The claims job end to end on landed CSV files written by the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from strata.operators.gates import GateFailed
from strata.operators.validation import split_quarantine, tag_first_match, tag_with_orphans, tag_with_unknown, unknown_policies
from strata.plans.claims import split_orphans
from strata.plans.policies import load_staged_batches
from strata.session import RunParams

from tests.helpers import bag

PARAMS = RunParams(as_of=dt.date(2026, 1, 1), run_ts=dt.datetime(2026, 1, 1, 6))
RAW = ("claim_id string, policy_id string, claim_date string, claim_amount string, claim_type string, "
       "claim_status string, description string, filed_by string, created_at string, loaded_at string")


# Made-up claims: three good ones and two broken ones.
CLAIMS = [
    ("C1", "P1", "2025-01-02", "5200.00", " Collision ", "PAID", "rear bumper", "7", "2025-01-02", "2025-01-03 01:00:00"),
    ("C2", "P1", "2025-02-02", "15000.00", "theft", "submitted", "", "7", "2025-02-02", "2025-02-03 01:00:00"),
    ("C3", "P2", "2025-03-02", "NaN", "medical", "approved", None, "8", "2025-03-02", "2025-03-03 01:00:00"),
    ("B1", "P1", "2025-01-05", "n/a", "theft", "paid", None, "7", "2025-01-05", "2025-01-06 01:00:00"),
    ("B2", "P404", "2025-01-05", "10.00", "theft", "paid", None, "7", "2025-01-05", "2025-01-06 01:00:00"),
]


def test_claims_are_tagged_without_a_shuffle(spark, lake):
    policies = spark.createDataFrame([("P1",), ("P2",)], "policy_id string")
    odd = [("X", key, *CLAIMS[0][2:]) for key in (None, "", "P1 ", "p1", "P404", "P404")]
    claims = spark.createDataFrame(CLAIMS + odd, RAW)
    unknown = lake.stage("unknown", unknown_policies(claims, policies)).read()
    tagged = tag_with_unknown(claims, PARAMS.as_of, unknown)
    expected = tag_with_orphans(claims, PARAMS.as_of, policies)
    assert bag(tagged.select(*expected.columns).collect()) == bag(expected.collect())
    assert "hashpartitioning" not in tagged._jdf.queryExecution().executedPlan().toString()


def test_clean_claims_are_not_shuffled_however_many_policies_are_unknown(spark, lake):
    policies = spark.range(2000).selectExpr("concat('P', id) AS policy_id")
    # Made-up claims: two for each of 2,000 policies, one for each of 1,000 unknown ones, and odd ids.
    ids = [*(f"P{i}" for i in range(2000)), *(f"P{i}" for i in range(3000)), None, "", "P1 ", "p1"]
    claims = spark.createDataFrame([*CLAIMS, *((f"C{n}", key, *CLAIMS[0][2:]) for n, key in enumerate(ids))], RAW)
    tagged = lake.stage("tagged", tag_first_match(claims, PARAMS.as_of)).read()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        clean, quarantine = split_orphans(lake, tagged, policies, PARAMS)
        plan = clean._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    expected_clean, expected_quarantine = split_quarantine(claims, PARAMS.as_of, PARAMS.run_ts, policies)
    assert bag(clean.select(*expected_clean.columns).collect()) == bag(expected_clean.collect())
    assert bag(quarantine.collect()) == bag(expected_quarantine.collect())
    assert lake.read("claims_checked").count() < 1500


FEED = ("change_id bigint, batch_id int, policy_id string, customer_id bigint, policy_type string, "
        "premium_amount decimal(12,2), coverage_amount decimal(12,2), start_date date, end_date date, "
        "status string, updated_at timestamp_ntz, loaded_at timestamp_ntz")


def test_staged_policy_loads_skip_applied_extracts(spark, lake):
    t = dt.datetime(2025, 10, 1)
    target = spark.createDataFrame(
        [("P1", 1, "auto", Decimal("10"), Decimal("100"), None, None, "active", dt.date(2025, 1, 1), t)],
        "policy_id string, customer_id bigint, policy_type string, premium_amount decimal(12,2), "
        "coverage_amount decimal(12,2), start_date date, end_date date, status string, created_at date, "
        "loaded_at timestamp_ntz")
    lake.publish("policies", target)
    feed = spark.createDataFrame([
        (1, 1, "P1", 9, "home", Decimal("12"), Decimal("900"), None, None, "cancelled", t, t),
        (2, 1, "P2", 2, "life", Decimal("5"), Decimal("50"), None, None, "active", t, t),
        (3, 2, "P2", 3, "pet", Decimal("6"), Decimal("60"), None, None, "expired", t, t + dt.timedelta(1)),
    ], FEED)
    once = {r.policy_id: r for r in load_staged_batches(lake, feed).collect()}
    assert (once["P1"].status, once["P1"].premium_amount, once["P1"].policy_type) == (
        "cancelled", Decimal("12.00"), "auto")
    assert (once["P2"].status, once["P2"].customer_id, once["P2"].created_at) == ("expired", 2, None)
    version = lake.current_location("policies")
    load_staged_batches(lake, feed)
    assert lake.current_location("policies") == version
    assert lake.read("policies_staging").count() == 0


def test_sql_etl_reruns_give_the_same_target(spark, lake):
    from strata.plans.sql_etl import CLAIMS_BY_STATUS_SQL, run_sql_etl

    source = spark.createDataFrame(CLAIMS, RAW)
    first = bag(run_sql_etl(lake, source, "by_status", CLAIMS_BY_STATUS_SQL).collect())
    second = bag(run_sql_etl(lake, source, "by_status", CLAIMS_BY_STATUS_SQL).collect())
    assert first == second == bag([("paid", 3), ("submitted", 1), ("approved", 1)])
    assert lake.read("by_status_staging").count() == len(CLAIMS)
    with pytest.raises(GateFailed):
        run_sql_etl(lake, source.where("1 = 0"), "by_status", CLAIMS_BY_STATUS_SQL)
