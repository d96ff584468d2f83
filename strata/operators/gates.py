"""Run gates and source checks: small reports that decide whether a run proceeds.

Each check yields a report DataFrame (one row per table or per check) built
from one aggregate per source; an ``enforce_*`` function then raises when the
report says the run must stop.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import clock, hours_between_truncated
from strata.operators.rows import combine_one_row


class GateFailed(RuntimeError):
    """Raised when a run must stop before publishing."""


# ------------------------------------------------------------ quality gate

def quality_gate(metrics: DataFrame, max_quarantine_rate: float = 0.5) -> DataFrame:
    """Verdict on a run's metrics row: rate above the maximum or no output fails.

    A rate exactly at the maximum passes. Missing metrics fail first.
    """
    rate = F.col("quarantine_rate")
    out = F.col("output_count")
    reason = (F.when(rate.isNull() | out.isNull(), F.lit("missing_metrics"))
              .when(rate > max_quarantine_rate, F.lit("quarantine_rate"))
              .when(out == 0, F.lit("zero_output")))
    return metrics.select(
        rate.alias("quarantine_rate"),
        out.alias("output_rows"),
        reason.isNull().alias("passed"),
        reason.alias("reason"),
    )


def enforce_gate(gate_row) -> None:
    if not gate_row["passed"]:
        raise GateFailed(f"quality gate failed: {gate_row['reason']}")


# -------------------------------------------------------- source checks

@dataclass(frozen=True)
class Source:
    """A table to check and the expression giving its load time."""

    name: str
    df: DataFrame
    loaded_at: Column


def source_freshness(sources: Sequence[Source], as_of_ts: dt.datetime,
                     warn_hours: float = 24, error_hours: float = 48) -> DataFrame:
    """Per source: newest load time, its age in hours, and pass / warn / error."""
    parts = []
    for s in sources:
        parts.append(s.df.agg(F.max(s.loaded_at).cast("timestamp_ntz").alias("max_loaded_at"))
                     .select(F.lit(s.name).alias("table_name"), "max_loaded_at"))
    report = _union(parts)
    age = F.timestamp_diff("MICROSECOND", F.col("max_loaded_at"),
                           clock(as_of_ts)) / F.lit(3_600_000_000.0)
    return report.select(
        "table_name", "max_loaded_at", age.alias("age_hours"),
        F.when(F.col("max_loaded_at").isNull() | (age > error_hours), F.lit("error"))
        .when(age > warn_hours, F.lit("warn")).otherwise(F.lit("pass")).alias("status"),
    )


def table_age_hours(sources: Sequence[Source], as_of_ts: dt.datetime,
                    max_age_hours: int = 24) -> DataFrame:
    """Per source: whole hours between its newest load and ``as_of_ts``, hour-truncated."""
    parts = []
    for s in sources:
        parts.append(s.df.agg(F.max(s.loaded_at).cast("timestamp_ntz").alias("_m"))
                     .select(F.lit(s.name).alias("table_name"), "_m"))
    report = _union(parts)
    age = hours_between_truncated(F.col("_m"), clock(as_of_ts))
    return report.select(
        "table_name", age.cast("bigint").alias("age_hours"),
        F.coalesce(age <= max_age_hours, F.lit(False)).alias("fresh"))


def recent_rows_probe(sources: Sequence[Source], as_of_ts: dt.datetime,
                      window: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Per source: rows loaded after ``as_of_ts - window``; proceed if any source has some.

    Each source is one aggregate; the counts are combined into one row, the
    verdict is computed there, and the row is unpivoted per source.
    """
    since = clock(as_of_ts - window)
    counts = combine_one_row([
        s.df.agg(F.count_if(s.loaded_at.cast("timestamp_ntz") > since).alias(f"_r{i}"))
        for i, s in enumerate(sources)])
    proceed = F.lit(False)
    for i in range(len(sources)):
        proceed = proceed | (F.col(f"_r{i}") > 0)
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(s.name).alias("table_name"), F.col(f"_r{i}").alias("recent_rows"),
                 proceed.alias("proceed"))
        for i, s in enumerate(sources)])))


@dataclass(frozen=True)
class VolumeBound:
    name: str
    df: DataFrame
    min_rows: int
    max_rows: int


def source_volume_bounds(bounds: Sequence[VolumeBound]) -> DataFrame:
    """Per source, in the given order: row count against inclusive bounds."""
    parts = [b.df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(b.name).alias("table_name"), "row_count",
        F.lit(b.min_rows).cast("bigint").alias("min_rows"),
        F.lit(b.max_rows).cast("bigint").alias("max_rows"),
        F.lit(i).alias("_order")) for i, b in enumerate(bounds)]
    report = _union(parts)
    return report.select(
        "table_name", "row_count", "min_rows", "max_rows",
        F.col("row_count").between(F.col("min_rows"), F.col("max_rows")).alias("passed"),
        "_order").orderBy("_order").drop("_order")


def enforce_volume_bounds(report: DataFrame) -> None:
    """Raise at the first source, in report order, outside its bounds."""
    for row in report.collect():
        if not row["passed"]:
            raise GateFailed(
                f"{row['table_name']} has {row['row_count']} rows, outside "
                f"[{row['min_rows']}, {row['max_rows']}]")


# ----------------------------------------------------- threshold checks

@dataclass(frozen=True)
class ThresholdCheck:
    """A named failure count (``failing`` rows) that may not exceed ``max_allowed``."""

    name: str
    failing: Column
    max_allowed: int = 0


def threshold_checks(df: DataFrame, checks: Sequence[ThresholdCheck]) -> DataFrame:
    """Every check evaluated in one scan: failures, maximum, PASS or FAIL."""
    counts = df.agg(*[F.count_if(F.coalesce(c.failing, F.lit(False))).alias(f"_c{i}")
                      for i, c in enumerate(checks)])
    rows = counts.select(F.inline(F.array(*[
        F.struct(F.lit(c.name).alias("check_name"), F.col(f"_c{i}").alias("failures"),
                 F.lit(c.max_allowed).cast("bigint").alias("max_allowed"))
        for i, c in enumerate(checks)])))
    return rows.withColumn(
        "status", F.when(F.col("failures") <= F.col("max_allowed"), "PASS").otherwise("FAIL"))


def enforce_thresholds(report: DataFrame) -> None:
    failed = [r["check_name"] for r in report.where(F.col("status") == "FAIL").collect()]
    if failed:
        raise GateFailed(f"checks failed: {', '.join(failed)}")


def enforce_sql_checks(report: DataFrame) -> None:
    """Raise naming the check that failed in a :func:`sql_checks_fail_fast` report."""
    failed = report.where(~F.col("passed")).first()
    if failed:
        raise GateFailed(f"check {failed['check_name']} failed with result {failed['result']}")


def sql_checks_fail_fast(spark, checks: Sequence[tuple[str, str]], raise_on_failure: bool = False
                         ) -> DataFrame:
    """Run named scalar SQL checks in order, stopping at the first result above 0.

    Each query returns one number; the report lists the checks evaluated up to
    and including the first failing one. Later checks are not run.
    """
    rows = []
    for i, (name, sql) in enumerate(checks, start=1):
        value = spark.sql(sql).first()[0]
        result = int(value or 0)
        rows.append((i, name, result, result == 0))
        if result > 0:
            if raise_on_failure:
                raise GateFailed(f"check {name} failed with result {result}")
            break
    return spark.createDataFrame(
        rows, "check_order int, check_name string, result bigint, passed boolean")


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
