"""Weekly releases of the latest policy states: publishing, comparing, cleaning up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.lake import Lake
from strata.operators.merge import upsert_latest
from strata.releases import Releases
from strata.sources.tables import read_table

BATCHES_A_WEEK = 7
COMPARED = (("status", "status"), ("premium_amount", "premium"))


def publish_weekly(lake: Lake, feed: DataFrame) -> Releases:
    """Fold each week's extracts into the previous release and publish the result.

    A week reads only its own extracts and the release before it. Weeks that are
    already published are skipped.
    """
    releases = Releases(lake, "policies")
    week = F.ceil(F.col("batch_id") / BATCHES_A_WEEK)
    loaded = dict(feed.where("batch_id IS NOT NULL").groupBy(week).agg(F.max("loaded_at")).collect())
    done = len(releases.published())
    newest = None
    for number in range(1, max(loaded, default=0) + 1):
        newest = max((t for t in (newest, loaded.get(number)) if t is not None), default=None)
        if number <= done:
            continue
        before = releases.read("latest") if number > 1 else None
        rows = upsert_latest(before, feed.where(week == number), ["policy_id"], "updated_at",
                             ["batch_id", "change_id"])
        releases.publish({"latest": rows}, newest)
    return releases


def changed_policies(old: DataFrame, new: DataFrame) -> DataFrame:
    """Policies only in ``new`` or with another status or premium there.

    Both hold one row per policy id; a NULL id is a key like any other.
    """
    o = old.select(F.col("policy_id").alias("_id"), F.lit(True).alias("_old"),
                   *[F.col(c).alias(f"old_{name}") for c, name in COMPARED])
    n = new.select("policy_id", *[F.col(c).alias(f"new_{name}") for c, name in COMPARED])
    same = F.lit(True)
    for _, name in COMPARED:
        same = same & F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}"))
    return (n.join(o, F.col("policy_id").eqNullSafe(F.col("_id")), "left")
            .where(F.col("_old").isNull() | ~same)
            .select("policy_id",
                    F.when(F.col("_old").isNull(), "added").otherwise("changed").alias("change"),
                    "old_status", "new_status", "old_premium", "new_premium"))


def table_version_changes_job(spark: SparkSession, folder: str, lake: Lake | None = None,
                              version: int = 6) -> DataFrame:
    """What was added or changed in the policies since an earlier weekly release."""
    releases = publish_weekly(lake or Lake.scoped(spark, "policy_releases"),
                              read_table(spark, folder, "policy_feed"))
    return changed_policies(releases.read("latest", version), releases.read("latest"))


def expire_table_versions_job(spark: SparkSession, folder: str, lake: Lake | None = None,
                              now: dt.datetime = dt.datetime(2026, 1, 1),
                              retention: dt.timedelta = dt.timedelta(hours=168)) -> DataFrame:
    """Remove long replaced weekly releases of the policies and report every release."""
    releases = publish_weekly(lake or Lake.scoped(spark, "policy_expiry"),
                              read_table(spark, folder, "policy_feed"))
    releases.expire(now, retention)
    gone = releases.removed()
    return spark.createDataFrame(
        [(r.version, r.published_at, r.row_counts["latest"], r.version not in gone)
         for r in releases.published()],
        "version int, published_at timestamp_ntz, row_count bigint, retained boolean")
