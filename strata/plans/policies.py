"""Keeping the policy tables current from the daily policy extracts.

Each extract (``batch_id``) is a full state per policy. Three ways of applying
them are offered: type-2 history (every status or premium change becomes a
version), a staged merge that updates a few columns of known policies, and a
latest-row fold. Pending batches are applied in one set-wise pass that gives
the same table as applying them one by one in ``batch_id`` order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import clock
from strata.lake import Lake
from strata.operators import history
from strata.operators.dedupe import descending, first_per_key
from strata.operators.gates import GateFailed
from strata.operators.maintenance import add_columns
from strata.operators.merge import fold_column_merges, merge_when_changed, upsert_latest
from strata.plans.warehouse import dim_policies, stg_claims, stg_policies, typed_claims
from strata.sources.tables import read_table

SNAPSHOT_COLUMNS = ("policy_id", "customer_id", "policy_type", "premium_amount",
                    "coverage_amount", "start_date", "end_date", "status", "loaded_at")
TRACKED = ("status", "premium_amount")
# Partition column of the stored snapshot: the month a version closed, or "open".
CLOSED_KEY = "closed_month_key"
OPEN = "open"
STAGED_UPDATE = ("status", "premium_amount", "loaded_at")
INSERT_COLUMNS = ("policy_id", "customer_id", "policy_type", "premium_amount", "coverage_amount",
                  "start_date", "end_date", "status", "loaded_at")


def batch_rows(feed: DataFrame) -> DataFrame:
    """Per batch and policy, the row with the greatest ``updated_at``, ties to the smallest
    ``change_id``; rows without a policy id are dropped."""
    rows = feed.where(F.col("policy_id").isNotNull())
    return first_per_key(rows, ["policy_id", "batch_id"],
                         [*descending(rows, "updated_at"), F.col("change_id")])


# ------------------------------------------------------------ type-2 history

def snapshot_policies(lake: Lake, feed: DataFrame, table: str = "policy_snapshot") -> DataFrame:
    """Apply every batch not yet applied to the stored snapshot and publish it.

    Applied batch ids are kept in ``<table>_batches``; a batch already applied
    is skipped, so rerunning changes nothing.

    The table is partitioned by the month a version was closed, with ``open``
    for current versions. Closed versions never change, so a run reads only
    the ``open`` partition and the months since the last applied batch, and
    rewrites them together with the months in which it closes versions; older
    history is neither read nor rewritten.

    The ledger is written last. What a run that stopped before it left in the
    table lies after the last applied batch and is undone first.
    """
    ledger = f"{table}_batches"
    pending, high, last = feed, None, None
    if lake.exists(ledger):
        high, last = lake.read(ledger).agg(F.max("batch_id"), F.max("stamp")).first()
        if high is not None:
            pending = feed.where(F.col("batch_id") > F.lit(high))
    stamps = history.batch_stamps(pending, "batch_id", "loaded_at")
    if not stamps.take(1):
        if lake.exists(table):
            return lake.read(table).drop(CLOSED_KEY)
        return lake.spark.createDataFrame([], _snapshot_schema(feed))
    # Without an applied batch, a stored table is what a stopped first run left.
    current = lake.read(table) if high is not None and lake.exists(table) else None
    recent, since = None, f"{last:%Y-%m}" if last else ""
    if current is not None:
        # "open" sorts after every month.
        recent = current.where(F.col(CLOSED_KEY) >= since).drop(CLOSED_KEY)
        recent = history.undo_after(recent, clock(last)) if last else recent
    advanced = history.advance_snapshot(
        recent, pending, key="policy_id", tracked=TRACKED, columns=SNAPSHOT_COLUMNS,
        batch_col="batch_id", updated_col="updated_at", tie_col="change_id",
        loaded_col="loaded_at")
    keyed = advanced.withColumn(
        CLOSED_KEY, F.coalesce(F.date_format("valid_to", "yyyy-MM"), F.lit(OPEN)))
    if current is None:
        lake.publish(table, keyed, partition_by=(CLOSED_KEY,))
    else:
        staged = lake.stage(f"{table}_advanced", keyed).read()
        stored = {p.split("=", 1)[1] for p in lake.partitions(table)}
        touched = sorted({OPEN} | {m for m in stored if m >= since}
                         | {r[0] for r in staged.select(CLOSED_KEY).distinct().collect()})
        older = current.where(F.col(CLOSED_KEY).isin(touched) & (F.col(CLOSED_KEY) < since))
        lake.replace_partitions(table, older.unionByName(staged), CLOSED_KEY, touched)
    # One file, so that the ledger takes all of the run's batches or none.
    lake.append(ledger, stamps.select(F.col("batch_id"), F.col("_stamp").alias("stamp")).coalesce(1))
    return lake.read(table).drop(CLOSED_KEY)


def _snapshot_schema(feed: DataFrame):
    return feed.select(*SNAPSHOT_COLUMNS, F.col("loaded_at").alias("valid_from"),
                       F.col("loaded_at").alias("valid_to")).schema


def stamp_of(feed: DataFrame, batch_id: int) -> DataFrame:
    """One-row frame holding the stamp (earliest load time) of ``batch_id`` as ``_t``."""
    return feed.where(F.col("batch_id") == batch_id).agg(F.min("loaded_at").alias("_t"))


def claims_with_policy_history(claims: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Each claim with its policy's status and premium as they stood on the claim date.

    At most one version of a policy is in force at a time, so no claim repeats. A
    claim without a version in force (no policy, no date, or too early) keeps NULLs.
    """
    start = F.col("claim_date").cast("timestamp_ntz")
    versions = snapshot.select(
        F.col("policy_id").alias("_policy"), F.col("status").alias("policy_status"),
        "premium_amount", "valid_from", "valid_to")
    in_force = ((F.col("policy_id") == F.col("_policy")) & (F.col("valid_from") <= start)
                & (F.col("valid_to").isNull() | (F.col("valid_to") > start)))
    return claims.join(versions, in_force, "left").select(
        "claim_id", "policy_id", "claim_date", "claim_amount", "policy_status", "premium_amount",
        "valid_from")


# ------------------------------------------------------------ merges

def merge_extract_if_premium_changed(target: DataFrame, feed: DataFrame, batch_id: int) -> DataFrame:
    """Merge one extract: update premium and load time only where the premium differs."""
    source = batch_rows(feed.where(F.col("batch_id") == batch_id))
    return merge_when_changed(target, source.select(*INSERT_COLUMNS), ["policy_id"],
                              compare="premium_amount",
                              update=("premium_amount", "loaded_at"), insert=INSERT_COLUMNS)


def load_staged_batches(lake: Lake, feed: DataFrame, target_table: str = "policies",
                        staging_table: str = "policies_staging") -> DataFrame:
    """Load pending extracts through the staging table into the target.

    The pending batches' rows (one per policy and batch) are written to staging,
    merged into the target in one pass (status, premium and load time of known
    policies updated, new policies inserted), the new target version published
    only when non-empty, and staging emptied. A failure before publishing leaves
    the target version unchanged. Applied extracts are recorded in
    ``<target>_batches``; only later extracts are loaded, so a rerun changes
    nothing.
    """
    ledger = f"{target_table}_batches"
    pending = feed
    if lake.exists(ledger):
        high = lake.read(ledger).agg(F.max("batch_id")).first()[0]
        if high is not None:
            pending = feed.where(F.col("batch_id") > F.lit(high))
    lake.publish(staging_table, batch_rows(pending))
    staged = lake.read(staging_table)
    batches = staged.select("batch_id").distinct()
    if batches.take(1):
        target = lake.read(target_table)
        merged = fold_column_merges(target, staged.select(*INSERT_COLUMNS, "batch_id"),
                                    ["policy_id"], "batch_id", STAGED_UPDATE, INSERT_COLUMNS)
        if not merged.take(1):
            raise GateFailed(f"{target_table} would be empty after the merge")
        lake.publish(target_table, merged)
        lake.append(ledger, batches)
    lake.truncate(staging_table)
    return lake.read(target_table)


# ------------------------------------------------ jobs over a folder of tables

def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "policy_feed")


def policy_snapshot_history_job(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    lake = lake or Lake.scoped(spark, "policy_snapshot")
    return snapshot_policies(lake, _feed(spark, folder))


def claims_with_policy_history_job(spark: SparkSession, folder: str) -> DataFrame:
    claims = stg_claims(typed_claims(read_table(spark, folder, "raw_claims")))
    return claims_with_policy_history(claims, policy_snapshot_history_job(spark, folder))


def version_as_of_job(spark: SparkSession, folder: str, batch_id: int = 45) -> DataFrame:
    feed = _feed(spark, folder)
    snap = policy_snapshot_history_job(spark, folder)
    at = stamp_of(feed, batch_id).first()[0]
    return history.as_of(snap, clock(at)).select(
        *SNAPSHOT_COLUMNS, "valid_from")


def table_history_job(spark: SparkSession, folder: str) -> DataFrame:
    feed = _feed(spark, folder)
    snap = policy_snapshot_history_job(spark, folder)
    return history.history_by_version(
        snap, history.batch_stamps(feed, "batch_id", "loaded_at"), "policy_id", "batch_id")


def expire_history_job(spark: SparkSession, folder: str,
                       retention: dt.timedelta = dt.timedelta(hours=168)) -> DataFrame:
    feed = _feed(spark, folder)
    snap = policy_snapshot_history_job(spark, folder)
    last = feed.agg(F.max("batch_id")).first()[0]
    stamp = stamp_of(feed, last).first()[0]
    cutoff = clock(stamp - retention)
    return history.expire_history(snap, cutoff)


def merge_conditional_job(spark: SparkSession, folder: str, batch_id: int = 1) -> DataFrame:
    target = stg_policies(read_table(spark, folder, "raw_policies"))
    return merge_extract_if_premium_changed(target, _feed(spark, folder), batch_id)


def merge_staged_job(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    lake = lake or Lake.scoped(spark, "merge_staged")
    lake.publish("policies", stg_policies(read_table(spark, folder, "raw_policies")))
    return load_staged_batches(lake, _feed(spark, folder))


def upsert_latest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Latest state per policy over every extract; ties keep the earlier row."""
    feed = _feed(spark, folder)
    latest = upsert_latest(None, feed, ["policy_id"], "updated_at", ["batch_id", "change_id"])
    return latest.orderBy(F.col("policy_id").asc_nulls_first())


def add_columns_job(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Store the policy dimension, then add a nullable ``risk_score`` column to it."""
    lake = lake or Lake.scoped(spark, "add_columns")
    claims = stg_claims(typed_claims(read_table(spark, folder, "raw_claims")))
    policies = stg_policies(read_table(spark, folder, "raw_policies"))
    lake.publish("dim_policies", dim_policies(policies, claims))
    add_columns(lake, "dim_policies", {"risk_score": "DOUBLE"})
    return lake.read("dim_policies")
