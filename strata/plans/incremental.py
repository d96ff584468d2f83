"""Incremental loads: the claims fact upserted by load time, and the daily file load.

Both take only what is new since the last run (a high-water mark or the day's
files), deduplicate it by key with a defined winner, and publish the merged
table as a new version, so a failed run leaves the previous one in place and a
rerun with nothing new changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import clock, month_start
from strata.functions.parsing import is_blank
from strata.lake import Lake
from strata.operators.dedupe import latest_per_key
from strata.operators.gates import GateFailed
from strata.operators.merge import fold_column_merges
from strata.plans.runlog import tracked_run
from strata.plans.warehouse import (
    incremental_filter,
    stg_claims,
    stg_customers,
    stg_policies,
    typed_claims,
)
from strata.sources.files import claim_file_days
from strata.sources.tables import read_table

# Partition column of the stored fact: the month the claim row was loaded, yyyy-MM.
MONTH_KEY = "load_month_key"
FACT_COLUMNS = ("claim_id", "claim_date", "claim_amount", "claim_type", "claim_status",
                "policy_id", "policy_type", "premium_amount", "customer_id", "customer_name",
                "state_code", "loaded_at", "claim_month")


def enrich_for_fact(claims: DataFrame, policies: DataFrame, customers: DataFrame) -> DataFrame:
    """Claims left-joined to their policy and filer; keys come from the claim."""
    c = claims.alias("c")
    p = policies.select("policy_id", "policy_type", "premium_amount").alias("p")
    u = customers.select("customer_id", "full_name", "state_code").alias("u")
    joined = (c.join(p, F.col("c.policy_id") == F.col("p.policy_id"), "left")
              .join(u, F.col("c.customer_id") == F.col("u.customer_id"), "left"))
    return joined.select(
        F.col("c.claim_id").alias("claim_id"), F.col("c.claim_date").alias("claim_date"),
        F.col("c.claim_amount").alias("claim_amount"), F.col("c.claim_type").alias("claim_type"),
        F.col("c.claim_status").alias("claim_status"), F.col("c.policy_id").alias("policy_id"),
        F.col("p.policy_type").alias("policy_type"),
        F.col("p.premium_amount").alias("premium_amount"),
        F.col("c.customer_id").alias("customer_id"),
        F.col("u.full_name").alias("customer_name"), F.col("u.state_code").alias("state_code"),
        F.col("c.loaded_at").alias("loaded_at"),
        month_start(F.col("c.claim_date")).alias("claim_month"),
    )


def update_claims_fact(lake: Lake, staged: DataFrame, policies: DataFrame, customers: DataFrame,
                       visible_before: dt.datetime | None = None,
                       table: str = "fct_claims_incremental") -> DataFrame:
    """One incremental run of the claims fact.

    Takes staged claims loaded strictly after the fact's newest ``loaded_at``
    (everything on a first run; an empty or missing fact is a first run), among
    those visible to the run (``loaded_at`` before ``visible_before``). Per
    claim id the greatest ``loaded_at`` wins, ties to the smallest row; NULL ids
    never match and are all inserted. Incoming rows replace stored ones.

    The fact is partitioned by load month: a run's new rows all land in the
    months it loads, and it rewrites only those and the months of the rows it
    replaces (re-delivered claims, mostly recent); the rest of the table is
    neither read nor written. The incoming rows are staged once, so they are computed
    a single time however often the run consults them.
    """
    visible = staged.where(F.col("loaded_at").isNotNull())
    if visible_before is not None:
        visible = visible.where(F.col("loaded_at") < clock(visible_before))
    current = lake.read(table) if lake.exists(table) else None
    taken = incremental_filter(visible, current)
    keyed = latest_per_key(taken.where(F.col("claim_id").isNotNull()), ["claim_id"], "loaded_at")
    incoming = keyed.unionByName(taken.where(F.col("claim_id").isNull()))
    enriched = enrich_for_fact(incoming, policies, customers).withColumn(
        MONTH_KEY, F.date_format("loaded_at", "yyyy-MM"))
    if current is None:
        lake.publish(table, enriched, partition_by=(MONTH_KEY,))
        return lake.read(table).select(*FACT_COLUMNS)
    batch = lake.stage(f"{table}_incoming", enriched).read()
    ids = batch.select("claim_id").where(F.col("claim_id").isNotNull())
    old_months = current.select("claim_id", MONTH_KEY).join(ids, "claim_id", "left_semi")
    touched = sorted({r[0] for r in old_months.select(MONTH_KEY).union(
        batch.select(MONTH_KEY)).distinct().collect()})
    if touched:
        kept = current.where(F.col(MONTH_KEY).isin(touched)).join(ids, "claim_id", "left_anti")
        lake.replace_partitions(table, kept.unionByName(batch.select(*current.columns)),
                                MONTH_KEY, touched)
    return lake.read(table).select(*FACT_COLUMNS)


RAW_COLUMNS = ("claim_id", "policy_id", "claim_date", "claim_amount", "claim_type",
               "claim_status", "description", "filed_by", "created_at", "loaded_at")
DAILY_UPDATE = ("claim_status", "claim_amount", "loaded_at")
# Partition column of the loaded claims: created month as yyyy-MM, "unknown" otherwise.
CREATED_KEY = "created_month_key"


def daily_claims_batches(raw_claims: DataFrame, manifest: DataFrame,
                         min_mib: float = 0.001) -> DataFrame:
    """Rows of each landed day's passing files, one per claim id and day.

    A file passes when it is a ``.csv`` under ``dt=<day>`` of at least
    ``min_mib`` MiB. Rows with a blank claim id are dropped; per id and day the
    greatest ``loaded_at`` wins, ties to the smallest row.
    """
    files = claim_file_days(manifest).where(F.col("size_bytes") / F.lit(1048576.0) >= min_mib)
    rows = raw_claims.join(files.select(F.col("path").alias("_source_file"), "file_date"),
                           "_source_file", "inner").where(~is_blank("claim_id"))
    return latest_per_key(rows.select(*RAW_COLUMNS, "file_date"), ["claim_id", "file_date"],
                          "loaded_at")


def load_daily_claims(lake: Lake, raw_claims: DataFrame, manifest: DataFrame,
                      target: str = "claims", staging: str = "claims_staging") -> DataFrame:
    """Merge every pending day's claims into the target through a staging table.

    Days apply in ascending order: a known claim id updates status, amount and
    load time; a new id inserts the whole row. Pending days are those
    not recorded in ``<target>_days``, so a rerun changes nothing. The days are
    folded in one pass that equals applying them one by one. When a day arrives
    after later ones were loaded, its claims are folded again from all their
    days, so the table is the same as if the days had come in order.

    The target is partitioned by the claims' created month, which an update
    never changes, so a load rewrites only the months holding its claims. The
    merged months are checked before any switch: the target must not end up
    empty. Staging is emptied afterwards.
    """
    with tracked_run(lake, "daily_claims_load") as metrics:
        batches, again = daily_claims_batches(raw_claims, manifest), False
        ledger = f"{target}_days"
        if lake.exists(ledger):
            loaded = lake.read(ledger)
            pending = batches.join(loaded, "file_date", "left_anti")
            newest, first = (df.agg(f("file_date")).first()[0]
                             for df, f in ((loaded, F.max), (pending, F.min)))
            again = None not in (newest, first) and first < newest
            batches = (batches.join(pending.select("claim_id"), "claim_id", "left_semi") if again
                       else pending)
        lake.publish(staging, batches)
        staged = lake.read(staging)
        days = staged.select("file_date").distinct()
        if lake.exists(ledger):
            days = days.join(lake.read(ledger), "file_date", "left_anti")
        metrics["staged_rows"] = staged.count()
        if metrics["staged_rows"]:
            _merge_days(lake, staged, target, raw_claims.select(*RAW_COLUMNS).schema, again)
            lake.append(ledger, days)
        lake.truncate(staging)
        if not lake.exists(target):
            raise GateFailed(f"{target} is empty after the daily load")
    return lake.read(target).select(*RAW_COLUMNS)


def _created_month(created_at: str = "created_at"):
    month = F.regexp_extract(F.col(created_at), r"^(\d{4}-\d{2})-\d{2}$", 1)
    return F.when(month != "", month).otherwise(F.lit("unknown"))


def _merge_days(lake: Lake, staged: DataFrame, target: str, schema, again: bool) -> None:
    """Fold the staged days into the target, or ``again`` from all days of their claims."""
    if not lake.exists(target):
        empty = lake.spark.createDataFrame([], schema)
        merged = fold_column_merges(empty, staged, ["claim_id"], "file_date", DAILY_UPDATE,
                                    RAW_COLUMNS).withColumn(CREATED_KEY, _created_month())
        if not merged.take(1):
            raise GateFailed(f"{target} would be empty after the daily load")
        lake.publish(target, merged, partition_by=(CREATED_KEY,))
        return
    current = lake.read(target)
    keys = staged.select("claim_id").distinct()
    existing = current.select("claim_id", CREATED_KEY).join(keys, "claim_id", "left_semi")
    touched = sorted({r[0] for r in existing.select(CREATED_KEY).union(
        staged.select(_created_month().alias(CREATED_KEY))).distinct().collect()})
    scope = current.where(F.col(CREATED_KEY).isin(touched)).select(*RAW_COLUMNS)
    if again:
        scope = scope.join(keys, "claim_id", "left_anti")
    merged = fold_column_merges(scope, staged, ["claim_id"], "file_date", DAILY_UPDATE,
                                RAW_COLUMNS).withColumn(CREATED_KEY, _created_month())
    others = {p.split("=", 1)[1] for p in lake.partitions(target)} - set(touched)
    if not others and not merged.take(1):
        raise GateFailed(f"{target} would be empty after the daily load")
    lake.replace_partitions(target, merged, CREATED_KEY, touched)


# ------------------------------------------------ jobs over a folder of tables

def incremental_claims_fact_job(spark: SparkSession, folder: str, lake: Lake | None = None,
                                runs: tuple[dt.datetime, ...] = (dt.datetime(2025, 1, 1),)
                                ) -> DataFrame:
    """Build the fact in several runs: one per cut in ``runs``, then one seeing everything."""
    lake = lake or Lake.scoped(spark, "claims_fact")
    staged = stg_claims(typed_claims(read_table(spark, folder, "raw_claims")))
    policies = stg_policies(read_table(spark, folder, "raw_policies"))
    customers = stg_customers(read_table(spark, folder, "raw_customers"))
    for cut in runs:
        update_claims_fact(lake, staged, policies, customers, visible_before=cut)
    return update_claims_fact(lake, staged, policies, customers)


def daily_claims_load_job(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    lake = lake or Lake.scoped(spark, "daily_claims")
    return load_daily_claims(lake, read_table(spark, folder, "raw_claims"),
                             read_table(spark, folder, "file_manifest"))
