"""Incremental runs rewrite only what they touch and equal a single full build."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from strata.plans.incremental import MONTH_KEY, update_claims_fact

from tests.helpers import bag

STAGED = ("claim_id string, policy_id string, claim_date date, claim_amount decimal(12,2), "
          "claim_type string, claim_status string, description string, customer_id bigint, "
          "created_at date, loaded_at timestamp_ntz")


def staged_rows(spark):
    d = dt.date
    t = dt.datetime
    rows = [
        ("C1", "P1", d(2024, 1, 5), Decimal("10"), "auto", "submitted", None, 1, None, t(2024, 2, 1)),
        ("C2", "P1", d(2024, 2, 5), Decimal("20"), "auto", "submitted", None, 1, None, t(2024, 2, 1)),
        ("C3", "P2", None, Decimal("30"), "auto", "submitted", None, 2, None, t(2024, 2, 2)),
        (None, "P2", d(2024, 3, 1), Decimal("1"), "auto", "paid", None, 2, None, t(2024, 3, 2)),
        # Later deliveries: C1 moves on and changes month; C2 is re-sent unchanged at the same time.
        ("C1", "P1", d(2024, 3, 5), Decimal("11"), "auto", "paid", None, 1, None, t(2024, 4, 1)),
        ("C2", "P1", d(2024, 2, 5), Decimal("20"), "auto", "approved", None, 1, None, t(2024, 2, 1)),
        ("C4", "P9", d(2024, 4, 1), Decimal("40"), "auto", "paid", None, 3, None, t(2024, 4, 2)),
        ("C5", "P9", d(2024, 4, 1), Decimal("50"), "auto", "paid", None, 3, None, None),
    ]
    return spark.createDataFrame(rows, STAGED)


def dims(spark):
    # A made-up policy and customer.
    policies = spark.createDataFrame([("P1", "auto", Decimal("100"))],
                                     "policy_id string, policy_type string, premium_amount decimal(12,2)")
    customers = spark.createDataFrame([(1, "Ann Lee", "sp")],
                                      "customer_id bigint, full_name string, state_code string")
    return policies, customers


def locations(lake, table):
    out = {}
    for p in lake.partitions(table):
        key, value = p.split("=", 1)
        desc = lake.spark.sql(
            f"DESCRIBE TABLE EXTENDED {lake.qualified(table)} PARTITION (`{key}` = '{value}')")
        out[value] = [r.data_type for r in desc.collect() if r.col_name == "Location"][0]
    return out


def test_runs_touch_only_their_months(spark, lake):
    staged = staged_rows(spark)
    policies, customers = dims(spark)
    update_claims_fact(lake, staged, policies, customers, visible_before=dt.datetime(2024, 3, 1))
    first = locations(lake, "fct_claims_incremental")
    assert set(first) == {"2024-02"}
    final = update_claims_fact(lake, staged, policies, customers)
    second = locations(lake, "fct_claims_incremental")
    # C1 was re-delivered in April, so February (its old load month) was rewritten.
    assert set(second) == {"2024-02", "2024-03", "2024-04"}
    assert second["2024-02"] != first["2024-02"]
    third_run_staged = staged.unionByName(spark.createDataFrame(
        [("C9", "P1", dt.date(2024, 5, 1), Decimal("9"), "auto", "paid", None, 1, None,
          dt.datetime(2024, 5, 2))], STAGED))
    update_claims_fact(lake, third_run_staged, policies, customers)
    third = locations(lake, "fct_claims_incremental")
    # A run with only a new May claim leaves every earlier month in place.
    assert {k: third[k] for k in second} == second and "2024-05" in third
    final = update_claims_fact(lake, staged.where("1 = 0"), policies, customers).where("claim_id != 'C9' or claim_id is null")
    got = sorted((r.claim_id, r.claim_status, r.policy_type, r.customer_name) for r in final.collect()
                 if r.claim_id)
    assert got == [("C1", "paid", "auto", "Ann Lee"), ("C2", "approved", "auto", "Ann Lee"),
                   ("C3", "submitted", None, None), ("C4", "paid", None, None)]
    assert final.where("claim_id is null").count() == 1
    assert MONTH_KEY not in final.columns

    again = update_claims_fact(lake, third_run_staged, policies, customers)
    assert locations(lake, "fct_claims_incremental") == third
    assert bag(again.where("claim_id != 'C9' or claim_id is null").collect()) == bag(final.collect())


def test_one_full_run_equals_several(spark, scratch):
    from strata.lake import Lake

    staged = staged_rows(spark)
    policies, customers = dims(spark)
    a, b = Lake.scoped(spark, "full", base=scratch), Lake.scoped(spark, "steps", base=scratch)
    full = update_claims_fact(a, staged, policies, customers)
    for cut in (dt.datetime(2024, 2, 2), dt.datetime(2024, 3, 2), dt.datetime(2024, 4, 2)):
        update_claims_fact(b, staged, policies, customers, visible_before=cut)
    steps = update_claims_fact(b, staged, policies, customers)
    assert bag(steps.collect()) == bag(full.collect())


RAW = ("claim_id string, policy_id string, claim_date string, claim_amount string, claim_type string, "
       "claim_status string, description string, filed_by string, created_at string, loaded_at string, "
       "_source_file string")
MANIFEST = "path string, size_bytes bigint, modified_at timestamp_ntz"


def landed(spark):
    f1, f2, f3 = "/l/dt=2024-01-01/a.csv", "/l/dt=2024-01-02/b.csv", "/l/dt=2024-01-03/c.csv"
    raw = spark.createDataFrame([
        ("C1", "P", "2023-05-01", "10.00", "auto", "submitted", "x", "1", "2023-05-01", "2024-01-01 01:00:00", f1),
        ("C2", "P", "2023-06-01", "20.00", "auto", "submitted", "y", "1", "2023-06-01", "2024-01-01 01:00:00", f1),
        ("  ", "P", "2023-06-01", "1.00", "auto", "submitted", "z", "1", "2023-06-01", "2024-01-01 01:00:00", f1),
        ("C1", "P", "2023-05-01", "12.00", "auto", "paid", "new", "2", "2023-05-09", "2024-01-02 01:00:00", f2),
        ("C3", "P", None, "30.00", "auto", "submitted", None, None, None, "2024-01-02 02:00:00", f2),
        ("C3", "P", None, "31.00", "auto", "approved", None, None, None, "2024-01-03 02:00:00", f3),
    ], RAW)
    manifest = spark.createDataFrame([(f1, 5000, dt.datetime(2024, 1, 1)), (f2, 5000, dt.datetime(2024, 1, 2)),
                                      (f3, 5000, dt.datetime(2024, 1, 3))], MANIFEST)
    return raw, manifest


def test_daily_load_runs_and_partitions(spark, scratch):
    from strata.lake import Lake
    from strata.plans.incremental import load_daily_claims

    raw, manifest = landed(spark)
    one = Lake.scoped(spark, "daily_one", base=scratch)
    full = load_daily_claims(one, raw, manifest)
    got = {r.claim_id: (r.claim_amount, r.claim_status, r.description, r.created_at) for r in full.collect()}
    assert got == {"C1": ("12.00", "paid", "x", "2023-05-01"), "C2": ("20.00", "submitted", "y", "2023-06-01"),
                   "C3": ("31.00", "approved", None, None)}

    steps = Lake.scoped(spark, "daily_steps", base=scratch)
    load_daily_claims(steps, raw, manifest.where("path like '%2024-01-01%'"))
    first = locations(steps, "claims")
    after = load_daily_claims(steps, raw, manifest)
    second = locations(steps, "claims")
    assert bag(after.collect()) == bag(full.collect())
    assert second["2023-06"] == first["2023-06"] and second["2023-05"] != first["2023-05"]
    again = load_daily_claims(steps, raw, manifest)
    assert locations(steps, "claims") == second and bag(again.collect()) == bag(full.collect())


def test_late_day_gives_the_same_claims(spark, scratch):
    from strata.lake import Lake
    from strata.plans.incremental import load_daily_claims

    raw, manifest = landed(spark)
    full = load_daily_claims(Lake.scoped(spark, "days_in_order", base=scratch), raw, manifest)
    late = Lake.scoped(spark, "day_late", base=scratch)
    load_daily_claims(late, raw, manifest.where("path not like '%2024-01-01%'"))
    assert bag(load_daily_claims(late, raw, manifest).collect()) == bag(full.collect())


def test_clock_ignores_the_planning_machines_zone(spark, monkeypatch):
    import time

    from strata.functions.dates import clock

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        shown = spark.range(1).select(clock(dt.datetime(2025, 7, 1, 6, 30)).cast("string")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert shown == "2025-07-01 06:30:00"


def test_warehouse_rerun_replaces_its_quarantine_partition(spark, data_root, scratch):
    import os

    from strata.lake import Lake
    from strata.plans.warehouse_build import build_warehouse
    from strata.session import RunParams

    from strata.operators.gates import GateFailed

    folder = os.path.join(data_root, "sf0.001")
    lake = Lake.scoped(spark, "wh_rerun", base=scratch)
    params = RunParams()

    def build(run_id):
        # The sample claims break the post-checks, so the build fails after its report.
        try:
            build_warehouse(spark, folder, lake, params, run_id=run_id)
        except GateFailed:
            pass
        return bag(lake.read("post_checks").collect())

    first = build("r1")
    q1 = lake.read("claims_quarantine").count()
    build("r2")
    assert build("r1") == first
    per_run = {r.run_id: r["count"] for r in lake.read("claims_quarantine").groupBy("run_id").count().collect()}
    assert per_run == {"r1": q1, "r2": q1}
    from strata.plans.runlog import run_log_summary

    runs = run_log_summary(lake.read("run_events")).collect()
    assert {r.run_id for r in runs} == {"warehouse_build_r1", "warehouse_build_r2"}
    assert all(r.status == "failed" and "no_null_ids" in r.error_message for r in runs)
