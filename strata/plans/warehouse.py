"""The claims warehouse models: typed raw claims, staging, enrichment and marts.

Each model is a function of DataFrames, so the call order is the dependency
graph and Catalyst sees staging, enrichment and mart as one plan. Joins are
left to Catalyst and adaptive execution: policies can number in the tens of
millions, so nothing is forced to broadcast, and the fleet policy's hot
partition is split by the adaptive skew-join rule.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.dates import clock, month_start
from strata.functions.money import cents_to_dollars, exact_mean, ratio_rounded
from strata.functions.parsing import (
    parse_bigint_digits,
    parse_date_ymd,
    parse_money,
    parse_timestamp_ymd_hms,
)
from strata.lake import Lake
from strata.operators import data_tests
from strata.sources.tables import read_table

# Accepted status and type values of the staged tables.
POLICY_TYPES = ("auto", "home", "life", "health")
POLICY_STATUSES = ("active", "cancelled", "expired")
CLAIM_STATUSES = ("submitted", "under_review", "approved", "denied", "paid")


def typed_claims(raw_claims: DataFrame) -> DataFrame:
    """Raw claim text typed for the warehouse; unparseable values become NULL."""
    return raw_claims.select(
        "claim_id",
        "policy_id",
        parse_date_ymd("claim_date").alias("claim_date"),
        parse_money("claim_amount").alias("claim_amount"),
        "claim_type",
        "claim_status",
        "description",
        parse_bigint_digits("filed_by").alias("filed_by"),
        parse_date_ymd("created_at").alias("created_at"),
        parse_timestamp_ymd_hms("loaded_at").alias("loaded_at"),
    )


def stg_claims(typed: DataFrame) -> DataFrame:
    """Lower-cased type and status (not trimmed); the filer becomes ``customer_id``."""
    return typed.select(
        "claim_id", "policy_id", "claim_date", "claim_amount",
        F.lower("claim_type").alias("claim_type"),
        F.lower("claim_status").alias("claim_status"),
        "description",
        F.col("filed_by").alias("customer_id"),
        "created_at", "loaded_at",
    )


def stg_policies(raw_policies: DataFrame) -> DataFrame:
    """Lower-cased policy type and status; nothing else changes."""
    return raw_policies.select(
        "policy_id", "customer_id",
        F.lower("policy_type").alias("policy_type"),
        "premium_amount", "coverage_amount", "start_date", "end_date",
        F.lower("status").alias("status"),
        "created_at", "loaded_at",
    )


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """Full name as ``trim(first || ' ' || last)``, NULL when either part is NULL."""
    return raw_customers.select(
        "customer_id",
        F.trim(F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))).alias("full_name"),
        "email", "state_code", "date_of_birth",
        F.col("created_at").alias("customer_since"),
        "loaded_at",
    )


def int_claims_enriched(claims: DataFrame, policies: DataFrame, customers: DataFrame) -> DataFrame:
    """Each staged claim with its policy and its filer's customer record.

    Policy and customer columns, keys included, come from the matched side and
    are NULL without a match. ``claim_coverage_ratio`` is the exactly computed
    percentage rounded half up to two places, NULL for zero coverage.
    """
    c = claims.alias("c")
    p = policies.alias("p")
    u = customers.alias("u")
    joined = (c.join(p, F.col("c.policy_id") == F.col("p.policy_id"), "left")
              .join(u, F.col("c.customer_id") == F.col("u.customer_id"), "left"))
    return joined.select(
        F.col("c.claim_id").alias("claim_id"),
        F.col("c.claim_date").alias("claim_date"),
        F.col("c.claim_amount").alias("claim_amount"),
        F.col("c.claim_type").alias("claim_type"),
        F.col("c.claim_status").alias("claim_status"),
        F.col("p.policy_id").alias("policy_id"),
        F.col("p.policy_type").alias("policy_type"),
        F.col("p.premium_amount").alias("premium_amount"),
        F.col("p.coverage_amount").alias("coverage_amount"),
        F.col("p.status").alias("policy_status"),
        F.col("u.customer_id").alias("customer_id"),
        F.col("u.full_name").alias("customer_name"),
        F.col("u.state_code").alias("state_code"),
        ratio_rounded(F.col("c.claim_amount") * F.lit(100), F.col("p.coverage_amount"))
        .alias("claim_coverage_ratio"),
    )


def fct_claims(enriched: DataFrame) -> DataFrame:
    """The claims fact: enriched columns plus calendar month and year."""
    return enriched.select(
        "claim_id", "claim_date", "claim_amount", "claim_type", "claim_status",
        "policy_id", "policy_type", "customer_id", "customer_name", "state_code",
        "claim_coverage_ratio",
        month_start("claim_date").alias("claim_month"),
        F.year("claim_date").alias("claim_year"),
    )


def dim_policies(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Per policy: claim count, total claimed and loss ratio.

    Claims are aggregated to one row per policy before the join (map-side
    combine absorbs a hot policy), so the join never fans out.
    """
    per_policy = claims.groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.sum("claim_amount").alias("total_claimed"),
    )
    joined = policies.join(per_policy, "policy_id", "left")
    total = F.coalesce(F.col("total_claimed"), F.lit(0).cast("decimal(22,2)"))
    premium = F.col("premium_amount")
    return joined.select(
        "policy_id", "customer_id", "policy_type", "premium_amount", "coverage_amount",
        "start_date", "end_date", "status",
        F.coalesce(F.col("claim_count"), F.lit(0)).cast("bigint").alias("claim_count"),
        total.alias("total_claimed"),
        F.when(premium > 0, ratio_rounded(total, premium)).otherwise(F.lit(0.0))
        .alias("loss_ratio"),
    )


def dim_customers(customers: DataFrame, policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Per customer: policy totals and claim totals, each side aggregated on its own."""
    pol = policies.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_policies"),
        F.count_if(F.col("status") == "active").alias("active_policies"),
        F.sum("premium_amount").alias("total_premium"),
    )
    clm = claims.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.sum("claim_amount").alias("total_claim_amount"),
        exact_mean("claim_amount").alias("avg_claim_amount"),
    )
    joined = customers.join(pol, "customer_id", "left").join(clm, "customer_id", "left")
    zero_money = F.lit(0).cast("decimal(22,2)")
    return joined.select(
        "customer_id", "full_name", "email", "state_code", "customer_since",
        F.coalesce("total_policies", F.lit(0)).cast("bigint").alias("total_policies"),
        F.coalesce("active_policies", F.lit(0)).cast("bigint").alias("active_policies"),
        F.coalesce(F.col("total_premium"), zero_money).alias("total_premium"),
        F.coalesce("total_claims", F.lit(0)).cast("bigint").alias("total_claims"),
        F.coalesce(F.col("total_claim_amount"), zero_money).alias("total_claim_amount"),
        F.coalesce(F.col("avg_claim_amount"), F.lit(0.0)).alias("avg_claim_amount"),
    )


def loss_preview(dim: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` policies by loss ratio (descending), then policy id.

    ``orderBy().limit()`` becomes a top-k that keeps ``n`` rows per task; only
    those ``n`` rows are then numbered.
    """
    order = [F.col("loss_ratio").desc(), F.col("policy_id").asc()]
    top = dim.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "policy_id", "claim_count", "total_claimed", "loss_ratio",
    )


def orphan_claims(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Claims whose policy id matches no policy; NULL ids always qualify."""
    keys = policies.select("policy_id").where(F.col("policy_id").isNotNull())
    return claims.join(keys, "policy_id", "left_anti").select(
        "claim_id", "policy_id", "claim_amount", "loaded_at")


def incremental_filter(source: DataFrame, target: DataFrame | None,
                       column: str = "loaded_at") -> DataFrame:
    """Source rows strictly newer than the target's newest ``column``.

    The target's maximum is one scalar; it becomes a literal predicate, so the
    scan of a Parquet source can skip row groups by their statistics. An empty
    or missing target, or a NULL maximum, is a first run and takes everything.
    """
    high = None if target is None else target.agg(F.max(column)).first()[0]
    if high is None:
        return source
    return source.where(F.col(column) > (clock(high) if isinstance(high, dt.datetime) else F.lit(high)))


# ---------------------------------------------------------------- data tests

def warehouse_data_tests(claims: DataFrame, policies: DataFrame) -> dict[str, DataFrame]:
    """The staged models' data tests, by name; each passes when it has no rows."""
    return {
        "test_unique_claim_id": data_tests.test_unique(claims, "claim_id"),
        "test_not_null_policy_customer_id": data_tests.test_not_null(
            policies, "customer_id", ("policy_id", "customer_id", "status")),
        "test_accepted_values_claim_status": data_tests.test_accepted_values(
            claims, "claim_status", CLAIM_STATUSES),
        "test_accepted_values_policy_type": data_tests.test_accepted_values(
            policies, "policy_type", POLICY_TYPES),
        "test_accepted_values_policy_status": data_tests.test_accepted_values(
            policies, "status", POLICY_STATUSES),
        "test_relationships_claim_policy": data_tests.test_relationships(
            claims, "policy_id", policies, "policy_id"),
        "test_claim_amount_positive": data_tests.test_singular(
            claims, F.col("claim_amount") <= 0, ("claim_id", "policy_id", "claim_amount")),
    }


# ------------------------------------------------ jobs over a folder of tables
#
# Each job reads the landed tables it needs from ``folder`` and returns the
# model's rows. Jobs that store tables write them into a :class:`Lake`.

def _staged(spark, folder: str):
    claims = stg_claims(typed_claims(read_table(spark, folder, "raw_claims")))
    policies = stg_policies(read_table(spark, folder, "raw_policies"))
    customers = stg_customers(read_table(spark, folder, "raw_customers"))
    return claims, policies, customers


def seed_load_job(spark, folder: str, lake: Lake | None = None) -> DataFrame:
    """Replace the typed raw claims table with this load and return its rows."""
    lake = lake or Lake.scoped(spark, "seed_load")
    lake.publish("raw_claims_typed", typed_claims(read_table(spark, folder, "raw_claims")))
    return lake.read("raw_claims_typed")


def stg_claims_job(spark, folder: str) -> DataFrame:
    return stg_claims(typed_claims(read_table(spark, folder, "raw_claims")))


def cents_to_dollars_job(spark, folder: str) -> DataFrame:
    """The staged claims' amounts, taken as cents, in dollars."""
    return stg_claims_job(spark, folder).select(
        "claim_id", F.col("claim_amount").alias("amount_cents"),
        cents_to_dollars("claim_amount").cast("decimal(12,2)").alias("amount_dollars"))


def stg_policies_job(spark, folder: str) -> DataFrame:
    return stg_policies(read_table(spark, folder, "raw_policies"))


def stg_customers_job(spark, folder: str) -> DataFrame:
    return stg_customers(read_table(spark, folder, "raw_customers"))


def int_claims_enriched_job(spark, folder: str) -> DataFrame:
    return int_claims_enriched(*_staged(spark, folder))


def fct_claims_job(spark, folder: str) -> DataFrame:
    return fct_claims(int_claims_enriched(*_staged(spark, folder)))


def dim_policies_job(spark, folder: str) -> DataFrame:
    claims, policies, _ = _staged(spark, folder)
    return dim_policies(policies, claims)


def dim_customers_job(spark, folder: str) -> DataFrame:
    claims, policies, customers = _staged(spark, folder)
    return dim_customers(customers, policies, claims)


def policies_loss_preview_job(spark, folder: str) -> DataFrame:
    claims, policies, _ = _staged(spark, folder)
    return loss_preview(dim_policies(policies, claims), 20)


def orphan_claims_job(spark, folder: str) -> DataFrame:
    claims, policies, _ = _staged(spark, folder)
    return orphan_claims(claims, policies)


def test_unique_job(spark, folder: str) -> DataFrame:
    return data_tests.test_unique(stg_claims_job(spark, folder), "claim_id")


def test_not_null_job(spark, folder: str) -> DataFrame:
    return data_tests.test_not_null(stg_policies_job(spark, folder), "customer_id",
                                    ("policy_id", "customer_id", "status"))


def test_accepted_values_job(spark, folder: str) -> DataFrame:
    return data_tests.test_accepted_values(stg_claims_job(spark, folder), "claim_status",
                                           CLAIM_STATUSES)


def test_relationships_job(spark, folder: str) -> DataFrame:
    claims, policies, _ = _staged(spark, folder)
    return data_tests.test_relationships(claims, "policy_id", policies, "policy_id")


def test_claim_amount_positive_job(spark, folder: str) -> DataFrame:
    return data_tests.test_singular(stg_claims_job(spark, folder), F.col("claim_amount") <= 0,
                                    ("claim_id", "policy_id", "claim_amount"))


def incremental_filter_job(spark, folder: str,
                           target_before: dt.datetime = dt.datetime(2025, 7, 1)) -> DataFrame:
    """Staged claims newer than a target holding the claims loaded before ``target_before``."""
    staged = stg_claims_job(spark, folder)
    target = staged.where(F.col("loaded_at") < clock(target_before))
    return incremental_filter(staged, target)


def compact_files_job(spark, folder: str, lake: Lake | None = None, max_files: int = 8) -> DataFrame:
    """Store the raw claims, then rewrite them into at most ``max_files`` files."""
    from strata.operators.maintenance import compact

    lake = lake or Lake.scoped(spark, "compact")
    lake.publish("raw_claims", read_table(spark, folder, "raw_claims"))
    compact(lake, "raw_claims", max_files)
    return lake.read("raw_claims")


def cluster_rewrite_job(spark, folder: str, lake: Lake | None = None,
                        rows_per_file: int = 2_000_000) -> DataFrame:
    """Rewrite the staged claims clustered by policy and claim date."""
    from strata.operators.maintenance import cluster_rewrite

    lake = lake or Lake.scoped(spark, "cluster")
    lake.publish("stg_claims", cluster_rewrite(stg_claims_job(spark, folder),
                                               ["policy_id", "claim_date"], rows_per_file))
    return lake.read("stg_claims")


def claims_two_column_layout_job(spark, folder: str, lake: Lake | None = None, files: int = 256) -> DataFrame:
    """Store the staged claims, lay them out by policy and claim date, and report the files that filters read."""
    from strata.operators.layout import files_read, tenths, z_order

    lake = lake or Lake.scoped(spark, "two_columns")
    lake.publish("stg_claims", stg_claims_job(spark, folder))
    columns = ("policy_id", "claim_date")
    lake.publish("stg_claims", z_order(lake.read("stg_claims"), columns, files))
    stored = lake.read("stg_claims")
    reports = [files_read(stored, c, tenths(lake, stored, c)) for c in columns]
    return reports[0].unionByName(reports[1])
