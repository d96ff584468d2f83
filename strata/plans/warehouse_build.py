"""The claims warehouse build as one Spark application.

Order: source pre-checks (recent rows, volume bounds), typed load, warehouse
quarantine (replaced per run, never appended twice), removal of quarantined
claims, staging views, the policy snapshot, mart tables, data tests, then the
post-checks on the fact, which fail the run after their report is written.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.parsing import parse_timestamp_ymd_hms
from strata.lake import Lake
from strata.operators import gates
from strata.operators.gates import Source, ThresholdCheck, VolumeBound
from strata.operators.maintenance import delete_where
from strata.operators.validation import (
    Expectation,
    ExpectationFailed,
    expect_or_drop,
    expect_or_fail,
    quarantine_all_matches,
    quarantined_rows,
    remove_quarantined,
    violations,
)
from strata.plans import warehouse as W
from strata.plans.policies import snapshot_policies
from strata.plans.runlog import tracked_run
from strata.plans.views import store_staging_views
from strata.session import RunParams
from strata.sources.tables import read_table

log = logging.getLogger(__name__)

# Inclusive row-count bounds per raw source, checked in this order.
VOLUME_BOUNDS = (("raw_customers", 5, 10_000_000), ("raw_policies", 5, 50_000_000),
                 ("raw_claims", 5, 100_000_000))


def raw_sources(spark: SparkSession, folder: str) -> list[Source]:
    claims = read_table(spark, folder, "raw_claims")
    return [
        Source("raw_customers", read_table(spark, folder, "raw_customers"), F.col("loaded_at")),
        Source("raw_policies", read_table(spark, folder, "raw_policies"), F.col("loaded_at")),
        # Claim load times are text; unparseable ones never count.
        Source("raw_claims", claims, parse_timestamp_ymd_hms("loaded_at")),
    ]


def fact_post_checks(fact: DataFrame) -> DataFrame:
    return gates.threshold_checks(fact, [
        ThresholdCheck("no_null_ids", F.col("claim_id").isNull(), 0),
        ThresholdCheck("positive_amounts", F.col("claim_amount") <= 0, 0),
    ])


def build_warehouse(spark: SparkSession, folder: str, lake: Lake, params: RunParams,
                    run_id: str = "manual", volume_bounds=VOLUME_BOUNDS) -> DataFrame | None:
    """Run the build; returns the post-check report, or ``None`` when there is nothing new.

    ``volume_bounds`` lists each raw table with its smallest and largest row count.

    The run is recorded in the lake's ``run_events`` (failed when a gate stops it).
    """
    with tracked_run(lake, "warehouse_build", f"warehouse_build_{run_id}") as metrics:
        return _build(spark, folder, lake, params, run_id, volume_bounds, metrics)


def _build(spark: SparkSession, folder: str, lake: Lake, params: RunParams, run_id: str,
           volume_bounds, metrics: dict) -> DataFrame | None:
    probe = gates.recent_rows_probe(raw_sources(spark, folder), params.as_of_ts)
    if not probe.first()["proceed"]:
        return None
    bounds = gates.source_volume_bounds([VolumeBound(n, read_table(spark, folder, n), lo, hi)
                                         for n, lo, hi in volume_bounds])
    gates.enforce_volume_bounds(bounds)

    raw_policies = read_table(spark, folder, "raw_policies")
    lake.publish("raw_claims_typed", W.typed_claims(read_table(spark, folder, "raw_claims")))
    typed = lake.read("raw_claims_typed")
    quarantine = quarantine_all_matches(typed, raw_policies, params.as_of, params.run_ts) \
        .withColumn("run_id", F.lit(run_id))
    # The quarantine is partitioned by run: a rerun replaces its own partition
    # and never touches other runs' rows.
    if lake.exists("claims_quarantine"):
        lake.replace_partitions("claims_quarantine", quarantine, "run_id", [run_id])
    else:
        lake.publish("claims_quarantine", quarantine, partition_by=("run_id",))
    run_quarantine = lake.read("claims_quarantine").where(F.col("run_id") == run_id)
    metrics["quarantined_rows"] = run_quarantine.count()
    # The kept claims are stored once; the views, tests and marts all read them.
    lake.publish_all({"raw_claims": remove_quarantined(typed, run_quarantine),
                      "raw_policies": raw_policies,
                      "raw_customers": read_table(spark, folder, "raw_customers")})
    store_staging_views(lake)
    claims, policies, customers = map(lake.read, ("stg_claims", "stg_policies", "stg_customers"))
    snapshot_policies(lake, read_table(spark, folder, "policy_feed"))

    tests = W.warehouse_data_tests(claims, policies)
    failures = [df.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(name).alias("test_name"), "failures") for name, df in tests.items()]
    report = failures[0]
    for f in failures[1:]:
        report = report.unionByName(f)
    lake.publish_all({
        "fct_claims": W.fct_claims(W.int_claims_enriched(claims, policies, customers)),
        "dim_policies": W.dim_policies(policies, claims),
        "dim_customers": W.dim_customers(customers, policies, claims),
        "data_test_results": report,
    })

    checks = fact_post_checks(lake.read("fct_claims"))
    lake.publish("post_checks", checks)
    result = lake.read("post_checks")
    gates.enforce_thresholds(result)
    return result


# ------------------------------------------------ jobs over a folder of tables

def warehouse_build_job(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Build the warehouse; the report of post-checks is returned even when one fails."""
    lake = lake or Lake.scoped(spark, "warehouse")
    params = RunParams.from_session(spark)
    try:
        report = build_warehouse(spark, folder, lake, params)
    except gates.GateFailed:
        if not lake.exists("post_checks"):
            raise
        report = lake.read("post_checks")
    if report is None:
        return spark.createDataFrame(
            [], "check_name string, failures bigint, max_allowed bigint, status string")
    return report


def source_freshness_job(spark: SparkSession, folder: str) -> DataFrame:
    return gates.source_freshness(raw_sources(spark, folder), RunParams.from_session(spark).as_of_ts)


def recent_rows_probe_job(spark: SparkSession, folder: str) -> DataFrame:
    return gates.recent_rows_probe(raw_sources(spark, folder), RunParams.from_session(spark).as_of_ts)


def source_volume_bounds_job(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts against their bounds; raises at the first source that breaks them."""
    report = gates.source_volume_bounds([VolumeBound(n, read_table(spark, folder, n), lo, hi)
                                         for n, lo, hi in VOLUME_BOUNDS])
    rows = report.collect()
    gates.enforce_volume_bounds(spark.createDataFrame(rows, report.schema))
    return spark.createDataFrame(rows, report.schema)


def table_age_hours_job(spark: SparkSession, folder: str) -> DataFrame:
    sources = [Source(n, read_table(spark, folder, n), F.col("loaded_at"))
               for n in ("raw_customers", "raw_policies", "policy_feed")]
    return gates.table_age_hours(sources, RunParams.from_session(spark).as_of_ts, 24)


def marts_threshold_checks_job(spark: SparkSession, folder: str, lake: Lake | None = None
                               ) -> DataFrame:
    """Evaluate every post-check on the claims fact, store the report, then fail the
    run (recorded in ``run_events``) when any check is FAIL; the report is returned."""
    lake = lake or Lake.scoped(spark, "marts_checks")
    try:
        with tracked_run(lake, "marts_threshold_checks"):
            lake.publish("post_checks", fact_post_checks(W.fct_claims_job(spark, folder)))
            gates.enforce_thresholds(lake.read("post_checks"))
    except gates.GateFailed as failure:
        log.warning("post-checks failed: %s", failure)
    return lake.read("post_checks")


def sql_checks_fail_fast_job(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Scalar SQL checks on the stored policy dimension, stopping at the first failure.

    The report is stored first; a check that finds a problem then fails the run,
    which is recorded with the check's name.
    """
    lake = lake or Lake.scoped(spark, "sql_checks")
    lake.publish("dim_policies", W.dim_policies_job(spark, folder))
    view = lake.qualified("dim_policies")
    checks = [
        ("target_is_empty", f"SELECT CASE WHEN COUNT(*) = 0 THEN 1 ELSE 0 END FROM {view}"),
        ("null_policy_id", f"SELECT COUNT(*) FROM {view} WHERE policy_id IS NULL"),
        ("negative_loss_ratio", f"SELECT COUNT(*) FROM {view} WHERE loss_ratio < 0"),
    ]
    try:
        with tracked_run(lake, "sql_checks"):
            lake.publish("sql_checks", gates.sql_checks_fail_fast(spark, checks))
            gates.enforce_sql_checks(lake.read("sql_checks"))
    except gates.GateFailed as failure:
        log.warning("check failed: %s", failure)
    return lake.read("sql_checks")


def quarantine_all_matches_job(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Replace the run's warehouse quarantine rows and return them."""
    params = RunParams.from_session(spark)
    lake = lake or Lake.scoped(spark, "warehouse_quarantine")
    typed = W.typed_claims(read_table(spark, folder, "raw_claims"))
    lake.publish("claims_quarantine", quarantine_all_matches(
        typed, read_table(spark, folder, "raw_policies"), params.as_of, params.run_ts))
    return lake.read("claims_quarantine")


def _typed_and_quarantine(spark: SparkSession, folder: str):
    params = RunParams.from_session(spark)
    typed = W.typed_claims(read_table(spark, folder, "raw_claims"))
    q = quarantine_all_matches(typed, read_table(spark, folder, "raw_policies"),
                               params.as_of, params.run_ts)
    return typed, q


def remove_quarantined_job(spark: SparkSession, folder: str) -> DataFrame:
    return remove_quarantined(*_typed_and_quarantine(spark, folder))


def quarantined_claim_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return quarantined_rows(*_typed_and_quarantine(spark, folder))


def claim_expectations() -> list[Expectation]:
    """Expectations on staged claims: positive amount, a policy id and a claim date."""
    return [
        Expectation("valid_amount", F.col("claim_amount") > 0),
        Expectation("valid_policy", F.col("policy_id").isNotNull()),
        Expectation("valid_date", F.col("claim_date").isNotNull()),
    ]


def expect_or_drop_job(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Drop claims violating any expectation; the violation counts are stored beside them."""
    lake = lake or Lake.scoped(spark, "expectations")
    claims = W.stg_claims_job(spark, folder)
    lake.publish("claim_expectation_violations", violations(claims, claim_expectations()))
    return expect_or_drop(claims, claim_expectations())


def expect_or_fail_job(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Publish staged claims only when every claim id is present; else raise."""
    lake = lake or Lake.scoped(spark, "expect_or_fail")
    claims = W.stg_claims_job(spark, folder)
    if not lake.exists("stg_claims"):
        lake.publish("stg_claims", spark.createDataFrame([], claims.schema))
    try:
        with tracked_run(lake, "expect_or_fail"):
            expect_or_fail(claims, [Expectation("valid_claim_id", F.col("claim_id").isNotNull())])
    except ExpectationFailed as failure:
        # Nothing is published: the stored table stays as it was.
        log.warning("load aborted: %s", failure)
        return lake.read("stg_claims")
    lake.publish("stg_claims", claims)
    return lake.read("stg_claims")


def delete_where_job(spark: SparkSession, folder: str) -> DataFrame:
    return delete_where(W.stg_claims_job(spark, folder), F.col("claim_amount") < 0)
