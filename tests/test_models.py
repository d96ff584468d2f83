"""Warehouse models on the seed tables of the claims warehouse (hand-built)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from strata.plans import warehouse as W

# Made-up policies, claims and customers of a small warehouse, for the test.
POLICIES = [
    # policy, customer, status, premium, coverage
    ("P2001", 1001, "active", "175", "50000"), ("P2002", 1001, "active", "200", "250000"),
    ("P2003", 1002, "expired", "175", "60000"), ("P2004", 1003, "active", "300", "500000"),
    ("P2005", 1003, "active", "140", "45000"), ("P2006", 1004, "active", "450", "100000"),
    ("P2007", 1005, "active", "160", "55000"), ("P2008", 1006, "active", "220", "300000"),
    ("P2009", 1007, "expired", "180", "65000"), ("P2010", 1008, "active", "350", "750000"),
    ("P2011", 1009, "cancelled", "400", "80000"), ("P2012", 1010, "active", "155", "52000"),
]
CLAIMS = [("P2001", "5200"), ("P2001", "1800"), ("P2002", "15000"), ("P2003", "8500"),
          ("P2005", "3200"), ("P2006", "12000"), ("P2007", "4100"), ("P2007", "3800"),
          ("P2008", "22000"), ("P2009", "6700"), ("P2010", "2500"), ("P2011", "9800"),
          ("P2012", "4500")]
LOSS = {"P2001": 40.00, "P2002": 75.00, "P2003": 48.57, "P2004": 0.00, "P2005": 22.86,
        "P2006": 26.67, "P2007": 49.38, "P2008": 100.00, "P2009": 37.22, "P2010": 7.14,
        "P2011": 24.50, "P2012": 29.03}
POLICY_SCHEMA = ("policy_id string, customer_id bigint, policy_type string, premium_amount decimal(12,2), "
                 "coverage_amount decimal(12,2), start_date date, end_date date, status string, "
                 "created_at date, loaded_at timestamp_ntz")
CLAIM_SCHEMA = ("claim_id string, policy_id string, claim_date date, claim_amount decimal(12,2), "
                "claim_type string, claim_status string, description string, filed_by bigint, "
                "created_at date, loaded_at timestamp_ntz")
CUSTOMER_SCHEMA = ("customer_id bigint, first_name string, last_name string, email string, "
                   "state_code string, date_of_birth date, created_at date, loaded_at timestamp_ntz")


@pytest.fixture()
def policies(spark):
    return spark.createDataFrame(
        [(p, c, "Auto", Decimal(pr), Decimal(cv), None, None, st.upper(), None, None)
         for p, c, st, pr, cv in POLICIES], POLICY_SCHEMA)


@pytest.fixture()
def claims(spark):
    holder = {p: c for p, c, *_ in POLICIES}
    return spark.createDataFrame(
        [(f"C{i}", p, dt.date(2024, 3, 15), Decimal(a), "Auto", "PAID", None, holder[p], None, None)
         for i, (p, a) in enumerate(CLAIMS)], CLAIM_SCHEMA)


def test_loss_ratio_rounds_half_up(spark, policies, claims):
    dim = W.dim_policies(W.stg_policies(policies), W.stg_claims(claims))
    got = {r.policy_id: r.loss_ratio for r in dim.collect()}
    assert got == LOSS
    p4 = dim.where("policy_id = 'P2004'").first()
    assert (p4.claim_count, p4.total_claimed) == (0, Decimal("0.00"))
    assert dim.where("policy_id = 'P2001'").first().status == "active"


def test_zero_and_null_premium_give_zero_ratio(spark):
    pol = spark.createDataFrame([("Z1", 1, None, Decimal(0), Decimal(0), None, None, None, None, None),
                                 ("Z2", 1, None, None, Decimal(5), None, None, None, None, None)],
                                POLICY_SCHEMA)
    cl = spark.createDataFrame([("c", "Z1", None, Decimal(10), None, None, None, 1, None, None)], CLAIM_SCHEMA)
    got = {r.policy_id: (r.claim_count, r.loss_ratio) for r in W.dim_policies(pol, cl).collect()}
    assert got == {"Z1": (1, 0.0), "Z2": (0, 0.0)}


def test_coverage_ratio_and_enrichment(spark, policies, claims):
    customers = spark.createDataFrame(
        [(1001, " Ana ", "Lima", None, "sp", None, dt.date(2020, 1, 1), None),
         (1002, "Bo", None, None, None, None, None, None)], CUSTOMER_SCHEMA)
    enriched = W.int_claims_enriched(W.stg_claims(claims), W.stg_policies(policies),
                                     W.stg_customers(customers))
    rows = enriched.collect()
    ratios = sorted(r.claim_coverage_ratio for r in rows if r.policy_id == "P2007")
    assert ratios == [6.91, 7.45]
    by_amount = {(r.policy_id, float(r.claim_amount)): r for r in rows}
    assert by_amount[("P2001", 5200.0)].customer_name == "Ana  Lima"
    assert by_amount[("P2003", 8500.0)].customer_name is None
    assert by_amount[("P2012", 4500.0)].customer_id is None


def test_dim_customers_aggregates_sides_separately(spark, policies, claims):
    customers = spark.createDataFrame(
        [(1001, "A", "B", None, None, None, None, None), (1999, "No", "Policy", None, None, None, None, None)],
        CUSTOMER_SCHEMA)
    dim = W.dim_customers(W.stg_customers(customers), W.stg_policies(policies), W.stg_claims(claims))
    got = {r.customer_id: r for r in dim.collect()}
    c = got[1001]
    assert (c.total_policies, c.active_policies, c.total_premium) == (2, 2, Decimal("375.00"))
    assert (c.total_claims, c.total_claim_amount) == (3, Decimal("22000.00"))
    assert c.avg_claim_amount == pytest.approx(22000 / 3)
    z = got[1999]
    assert (z.total_policies, z.total_claims, z.avg_claim_amount) == (0, 0, 0.0)


def test_loss_preview_is_top_n_in_order(spark, policies, claims):
    dim = W.dim_policies(W.stg_policies(policies), W.stg_claims(claims))
    top = W.loss_preview(dim, 3).collect()
    assert [(r.rank, r.policy_id) for r in top] == [(1, "P2008"), (2, "P2002"), (3, "P2007")]


def test_typed_claims_parse_strictly(spark):
    raw = spark.createDataFrame(
        [("C1", "P1", "2023-02-30", "1,250.00", None, None, None, "00123", "2024-01-01", "2024-01-01 10:00:00"),
         ("C2", "P1", "2024-02-29", "-12.5", None, None, None, "unknown", "bad", "2024-01-01"),
         ("C3", "P1", "2024-02-29", "99999999999.00", None, None, None, "99999999999999999999", None, None)],
        "claim_id string, policy_id string, claim_date string, claim_amount string, claim_type string, "
        "claim_status string, description string, filed_by string, created_at string, loaded_at string")
    rows = {r.claim_id: r for r in W.typed_claims(raw).collect()}
    assert rows["C1"].claim_date is None and rows["C1"].claim_amount is None
    assert rows["C1"].filed_by == 123 and rows["C1"].loaded_at == dt.datetime(2024, 1, 1, 10)
    assert rows["C2"].claim_amount == Decimal("-12.50") and rows["C2"].filed_by is None
    assert rows["C2"].created_at is None and rows["C2"].loaded_at is None
    assert rows["C3"].claim_amount is None and rows["C3"].filed_by is None


def test_incremental_filter(spark):
    src = spark.createDataFrame([(1, dt.datetime(2025, 1, 1)), (2, dt.datetime(2025, 2, 1)),
                                 (3, None)], "id int, loaded_at timestamp_ntz")
    target = src.where("id = 1")
    assert [r.id for r in W.incremental_filter(src, target).collect()] == [2]
    assert W.incremental_filter(src, src.where("id = 0")).count() == 3
    assert W.incremental_filter(src, None).count() == 3
