"""Daily active users kept current as events arrive, with every correction on record.

Events can arrive days late, so a day's count may rise long after the day. The state holds
each day's distinct users, in parts by month. New events are compared with the months they
belong to; earlier events are never read again. All pending arrival days are taken in one pass,
whose corrections equal those of running day after day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.lake import Lake
from strata.parts import Change, PartedTables
from strata.sources.tables import read_table

_MONTH = "date_format(event_date, 'yyyy-MM')"


def add_events(tables: PartedTables, events: DataFrame, run: str) -> None:
    """Take in events that arrived after all earlier ones; a run done before changes nothing.

    ``events`` needs ``event_date``, ``user_id`` and ``run_date``, the day of arrival. The
    tables are ``users`` (each day's users), ``counts`` (each day's present count) and
    ``corrections``.
    """
    if tables.done(run):
        return
    month = F.expr(_MONTH)
    # One row for each day and user, and one without a user that tells when the day came up.
    arrived = tables.lake.stage(f"{tables.name}_arrived", events.select("event_date", "run_date", F.explode(
        F.array_distinct(F.array(F.lit(None).cast("string"), "user_id"))).alias("user_id"))
        .groupBy("event_date", "user_id").agg(F.min("run_date").alias("run_date"))).read()
    months = [r.m for r in arrived.select(month.alias("m")).distinct().collect()]
    users, counts, listed = (tables.read(t, months) for t in ("users", "counts", "corrections"))
    new = arrived
    if users is not None:
        same = (arrived.event_date == users.event_date) & arrived.user_id.eqNullSafe(users.user_id)
        new = arrived.join(users, same, "left_anti")
    # A day's rows are one for each day of arrival: the window holds no users.
    steps = new.groupBy("event_date", "run_date").agg(F.count("user_id").alias("added"))
    if counts is not None:
        steps = steps.join(counts, "event_date", "left")
    else:
        steps = steps.withColumn("active_users", F.lit(None).cast("long"))
    so_far = F.sum("added").over(Window.partitionBy("event_date").orderBy("run_date"))
    first = F.row_number().over(Window.partitionBy("event_date").orderBy("run_date")) == 1
    now = F.coalesce("active_users", F.lit(0)) + so_far
    corrections = tables.lake.stage(f"{tables.name}_new", steps.select(
        "run_date", "event_date", now.alias("active_users"),
        F.when(first, F.col("active_users")).otherwise(now - F.col("added")).alias("previous_users"))).read()
    latest = corrections.groupBy("event_date").agg(F.max("active_users").alias("active_users"))
    if counts is not None:
        latest = counts.join(latest, "event_date", "left_anti").unionByName(latest)
        new = users.unionByName(new.select("event_date", "user_id"))
        corrections = listed.unionByName(corrections)
    tables.commit(run, {"users": Change(new.select("event_date", "user_id"), month, months),
                        "counts": Change(latest, month, months),
                        "corrections": Change(corrections, month, months)})


def active_users_restated_job(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Take in the events quarter by quarter of arrival; returns all corrections."""
    tables = PartedTables(lake or Lake.scoped(spark, "active_users"), "activity")
    events = read_table(spark, folder, "activity_events").select(
        "event_date", "user_id", F.to_date("received_at").alias("run_date"))
    quarter = F.date_trunc("quarter", "run_date").cast("date")
    for r in events.select(quarter.alias("q")).distinct().orderBy("q").collect():
        add_events(tables, events.where(quarter == F.lit(r.q)), f"{r.q}")
    found = tables.read("corrections")
    return found if found is not None else spark.createDataFrame(
        [], "run_date date, event_date date, active_users long, previous_users long")
