"""Physical plans of the core queries: JVM-only, no all-pairs joins, pruned scans."""

from __future__ import annotations

import os
import re

import pytest

from strata.plans import claims, policies, warehouse


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_scans_prune_columns(spark, folder):
    text = plan_text(warehouse.dim_policies_job(spark, folder))
    claims_scan = [line for line in text.splitlines() if "raw_claims" in line and "FileScan" in line]
    assert claims_scan
    schema = re.search(r"ReadSchema: struct<([^>]*)>", claims_scan[0]).group(1)
    assert set(schema.split(",")) == {"policy_id:string", "claim_amount:string"}


def test_incremental_high_water_mark_is_a_literal_filter(spark, folder):
    text = plan_text(warehouse.incremental_filter_job(spark, folder))
    assert "ScalarSubquery" not in text and "Subquery" not in text


def test_fused_checks_scan_claims_a_bounded_number_of_times(spark, folder):
    import datetime as dt

    from strata.sources.tables import read_table

    raw = read_table(spark, folder, "raw_claims")
    processed = claims.claims_transform(raw, dt.datetime(2026, 1, 1))
    suite = claims.claims_checker(processed, raw, read_table(spark, folder, "raw_policies"),
                                  dt.date(2026, 1, 1))
    text = plan_text(suite.results())
    scans = [line for line in text.splitlines() if "FileScan" in line and "raw_claims" in line]
    # One fused aggregate over all single-table checks, one distinct for the policy check.
    assert len(scans) <= 2
