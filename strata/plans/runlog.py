"""Run tracking as an append-only event table, folded into one record per run.

A job appends one event per status transition (initialized, running,
completed, failed) carrying any metrics and quality results learned so far.
Nothing is updated in place: :func:`run_log_summary` folds the events, so a
duplicated or late event cannot corrupt a run's record.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.lake import Lake
from strata.sources.tables import read_table

RUN_EVENTS_SCHEMA = (
    "event_seq bigint, run_id string, job_name string, status string, event_time timestamp_ntz, "
    "metrics array<struct<name:string,value:bigint>>, "
    "quality_results array<struct<check_name:string,passed:boolean,details:string,"
    "rows_checked:bigint,rows_failed:bigint>>, error_message string"
)


class RunTracker:
    """Appends a job run's events to the ``run_events`` table of a lake."""

    table = "run_events"

    def __init__(self, lake: Lake, job_name: str, run_id: str | None = None):
        self.lake = lake
        self.job_name = job_name
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.run_id = run_id or f"{job_name}_{now:%Y%m%d_%H%M%S_%f}"

    def _row(self, status: str, metrics: Mapping[str, int] | None = None,
             quality: Sequence[Mapping] | None = None, error: str | None = None) -> tuple:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        return (
            time.time_ns(), self.run_id, self.job_name, status, now,
            [(k, int(v)) for k, v in metrics.items()] if metrics else None,
            [(q["check_name"], q["passed"], q.get("details"), q.get("rows_checked"),
              q.get("rows_failed")) for q in quality] if quality else None,
            error,
        )

    def _write(self, rows: list[tuple]) -> None:
        self.lake.append(self.table, self.lake.spark.createDataFrame(rows, RUN_EVENTS_SCHEMA))

    def _emit(self, status: str, metrics: Mapping[str, int] | None = None,
              quality: Sequence[Mapping] | None = None, error: str | None = None) -> None:
        self._write([self._row(status, metrics, quality, error)])

    def start(self) -> None:
        """Record the run as initialized and running, in one append."""
        self._write([self._row("initialized"), self._row("running")])

    def update_metrics(self, metrics: Mapping[str, int]) -> None:
        self._emit("running", metrics=metrics)

    def add_quality_results(self, results: Sequence[Mapping]) -> None:
        self._emit("running", quality=results)

    def complete(self, metrics: Mapping[str, int] | None = None) -> None:
        self._emit("completed", metrics=metrics)

    def fail(self, error: str) -> None:
        self._emit("failed", error=error)


@contextmanager
def tracked_run(lake: Lake, job_name: str, run_id: str | None = None) -> Iterator[dict]:
    """Record a run around a block: started, then completed with the metrics the
    block put in the yielded dict, or failed with the error (which is re-raised)."""
    tracker = RunTracker(lake, job_name, run_id)
    tracker.start()
    metrics: dict = {}
    try:
        yield metrics
    except Exception as exc:
        tracker.fail(f"{type(exc).__name__}: {exc}")
        raise
    tracker.complete({k: v for k, v in metrics.items() if v is not None})


def run_log_summary(events: DataFrame) -> DataFrame:
    """One record per ``(job_name, run_id)`` folded from its events.

    Events are ordered by ``event_time`` then ``event_seq``. The last event
    gives the status; ``start_time`` is the first running event, ``end_time``
    the last completed or failed one. Metrics merge by name, later values
    winning. ``quality_passed`` comes from the last event carrying results (a
    NULL ``passed`` counts as false). Every fold is an aggregate, so runs with
    many events combine on the map side.
    """
    keys = ["job_name", "run_id"]
    order = [F.col("event_time"), F.col("event_seq")]
    ended = F.col("status").isin("completed", "failed")
    summary = events.groupBy(*keys).agg(
        F.max(F.struct(*order, F.col("status"))).alias("_last"),
        F.min(F.when(F.col("status") == "running", F.col("event_time"))).alias("start_time"),
        F.max(F.when(ended, F.struct(*order))).alias("_end"),
        F.max(F.when(F.col("quality_results").isNotNull(),
                     F.struct(*order, F.col("quality_results")))).alias("_q"),
        F.max(F.when(F.col("status") == "failed",
                     F.struct(*order, F.col("error_message")))).alias("_err"),
    )
    metric_values = (events.where(F.col("metrics").isNotNull())
                     .select(*keys, *order, F.explode("metrics").alias("m"))
                     .groupBy(*keys, F.col("m.name").alias("name"))
                     .agg(F.max(F.struct("event_time", "event_seq", F.col("m.value"))).alias("_v"))
                     .groupBy(*keys)
                     .agg(F.array_sort(F.collect_list(
                         F.struct(F.col("name"), F.col("_v.value").alias("value")))).alias("metrics")))
    joined = summary.join(metric_values, keys, "left")
    end_time = F.col("_end.event_time")
    start_time = F.col("start_time")
    quality = F.col("_q.quality_results")
    return joined.select(
        *keys,
        F.col("_last.status").alias("status"),
        start_time.alias("start_time"),
        end_time.alias("end_time"),
        (F.timestamp_diff("MICROSECOND", start_time, end_time) / F.lit(1e6)).alias("duration_seconds"),
        F.coalesce(F.col("metrics"),
                   F.array().cast("array<struct<name:string,value:bigint>>")).alias("metrics"),
        F.when(F.col("_q").isNotNull(),
               F.forall(quality, lambda q: F.coalesce(q["passed"], F.lit(False))))
        .alias("quality_passed"),
        F.col("_err.error_message").alias("error_message"),
    )


def failed_runs(summary: DataFrame) -> DataFrame:
    """Runs whose final status is failed, with their error messages."""
    return summary.where(F.col("status") == "failed").select(
        "job_name", "run_id", "start_time", "end_time", "error_message")


def run_log_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_log_summary(read_table(spark, folder, "run_events"))


def failed_runs_job(spark: SparkSession, folder: str) -> DataFrame:
    return failed_runs(run_log_summary(read_table(spark, folder, "run_events")))
