"""Releasing quarantined claims once their policy has arrived."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import clock
from strata.lake import Lake
from strata.operators.validation import clean_rows, known_keys, quarantine_rows, tag_with_orphans
from strata.plans.claims import claims_transform
from strata.session import RunParams
from strata.sources.tables import read_table

# Partition column of the processed claims: the run that added the rows.
ADDED_BY = "added_by"
FIRST_PASS = "first-pass"


def first_pass(lake: Lake, raw: DataFrame, policies: DataFrame, params: RunParams) -> None:
    """Store the claims' quarantine and the processed clean claims."""
    lake.publish("claims_tagged", tag_with_orphans(raw, params.as_of, policies))
    tagged = lake.read("claims_tagged")
    lake.publish("claims_quarantine", quarantine_rows(tagged, params.run_ts))
    lake.publish("claims_processed", claims_transform(clean_rows(tagged), params.run_ts)
                 .withColumn(ADDED_BY, F.lit(FIRST_PASS)), partition_by=(ADDED_BY,))


def replay_orphans(lake: Lake, policies: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Move quarantined orphans whose policy is known by now to the processed claims.

    The released rows fill one partition named after the quarantine version they
    left. A replay that stops before the quarantine is switched finds the same version
    again and replaces that partition, so no row is lost or added twice.
    Returns the released rows.
    """
    quarantine = lake.read("claims_quarantine")
    replay = "from-" + lake.current_location("claims_quarantine").rstrip("/").rsplit("/", 1)[-1]
    checked = quarantine.join(known_keys(policies, "policy_id", "policy_id"), "policy_id", "left")
    released = (F.col("quarantine_reason") == "orphan_policy") & F.col("_known").isNotNull()
    lake.publish("claims_checked", checked.withColumn("_released", released))
    checked = lake.read("claims_checked")
    rows = claims_transform(checked.where("_released"), run_ts)
    lake.replace_partitions("claims_processed", rows.withColumn(ADDED_BY, F.lit(replay)),
                            ADDED_BY, [replay])
    lake.publish("claims_quarantine", checked.where("NOT _released").select(*quarantine.columns))
    return lake.read("claims_processed").where(F.col(ADDED_BY) == replay).drop(ADDED_BY)


def quarantine_replay_job(spark: SparkSession, folder: str, lake: Lake | None = None,
                          known_before: dt.datetime = dt.datetime(2025, 12, 29)) -> DataFrame:
    """Validate the claims with the policies loaded early, then replay with all of them."""
    lake = lake or Lake.scoped(spark, "quarantine_replay")
    params = RunParams.from_session(spark)
    policies = read_table(spark, folder, "raw_policies")
    first_pass(lake, read_table(spark, folder, "raw_claims"),
               policies.where(F.col("loaded_at") < clock(known_before)), params)
    return replay_orphans(lake, policies, params.run_ts)
