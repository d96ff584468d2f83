"""The claims job: validate and quarantine landed claims, transform, gate, publish.

The landed CSV is read once, tagged and stored as one Parquet bronze version; later
passes read only the columns they need from it, and no data rows reach the driver. Run
counts come from the written tables, the gate decides on them, and only then
are the processed claims staged, checked on the staged files and switched in
as the new table version. A failed gate publishes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import clock, month_start
from strata.lake import Lake
from strata.operators import gates
from strata.operators.key_filter import mark_possible
from strata.operators.quality import QualityChecker
from strata.operators.validation import (
    RAW_CLAIM_COLUMNS,
    clean_rows,
    quarantine_rows,
    reason_counts,
    tag_first_match,
    tag_with_orphans,
    tag_with_unknown,
    unknown_policies,
    with_parsed_claim_values,
)
from strata.plans.runlog import RunTracker
from strata.session import RunParams
from strata.sources.landed import scan_claims_csv
from strata.sources.tables import read_table

def claims_transform(claims: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Typed processed claims, one per input row.

    Amount and date are parsed strictly (NULL when unparseable), type and status
    are trimmed and lower-cased, and month, year and a high-value flag
    (amount above 10000, NaN counting as above) are added.
    """
    if "claim_amount_num" not in claims.columns:
        claims = with_parsed_claim_values(claims)
    amount = F.col("claim_amount_num")
    date = F.col("claim_date_parsed")
    return claims.select(
        "claim_id", "policy_id",
        date.alias("claim_date"),
        amount.alias("claim_amount"),
        F.lower(F.trim("claim_type")).alias("claim_type"),
        F.lower(F.trim("claim_status")).alias("claim_status"),
        "description", "filed_by",
        month_start(date).alias("claim_month"),
        F.year(date).alias("claim_year"),
        (amount > F.lit(10000)).alias("is_high_value"),
        "created_at", "loaded_at",
        clock(run_ts).alias("processed_at"),
    )


def job_metrics(tagged: DataFrame) -> DataFrame:
    """One row of run counts from a tagged frame, in a single aggregate."""
    counts = tagged.agg(
        F.count(F.lit(1)).alias("input_count"),
        F.count_if(F.col("quarantine_reason").isNotNull()).alias("quarantine_count"),
    )
    return metrics_from_counts(counts)


def metrics_from_counts(counts: DataFrame) -> DataFrame:
    clean = F.col("input_count") - F.col("quarantine_count")
    return counts.select(
        "input_count",
        clean.alias("clean_count"),
        "quarantine_count",
        clean.alias("output_count"),
        F.when(F.col("input_count") == 0, F.lit(0.0))
        .otherwise(F.col("quarantine_count") / F.col("input_count")).alias("quarantine_rate"),
    )


# Checks run on processed claims before they are published, in report order.
CLAIM_STATUS_VALUES = ("submitted", "under_review", "approved", "denied", "paid")


def claims_checker(processed: DataFrame, raw: DataFrame, policies: DataFrame | None,
                   as_of: dt.date) -> QualityChecker:
    """The claims checker suite, in call order."""
    checker = (QualityChecker(processed, "claims")
               .not_null("claim_id")
               .unique("claim_id")
               .in_range("claim_amount", 0, 1_000_000)
               .accepted_values("claim_status", CLAIM_STATUS_VALUES))
    if policies is not None:
        checker = checker.referential_integrity("policy_id", policies, "policy_id")
    return checker.freshness("claim_date", as_of, 7).row_count(1, 100_000_000)


def split_orphans(lake: Lake, tagged: DataFrame, policies: DataFrame, params: RunParams) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)`` of stored claims with first-match tags, adding ``orphan_policy``.

    Only claims that broke a rule or may have an unknown policy are joined with the unknown ids
    and stored again, as ``claims_checked``. All others are clean and never shuffled.
    """
    unknown = lake.stage("unknown_policies", unknown_policies(clean_rows(tagged), policies)).read()
    marked = mark_possible(tagged, "policy_id", unknown, "_suspect")
    suspects = marked.where(F.col("quarantine_reason").isNotNull() | F.col("_suspect"))
    lake.publish("claims_checked", tag_with_unknown(suspects, params.as_of, unknown))
    checked = lake.read("claims_checked")
    clean = clean_rows(marked.where(~F.col("_suspect")).drop("_suspect"))
    return clean.unionByName(clean_rows(checked)), quarantine_rows(checked, params.run_ts)


def run_claims_job(spark: SparkSession, landed: str, lake: Lake, params: RunParams,
                   policies: DataFrame | None = None, run_id: str | None = None,
                   partition_by: tuple[str, ...] = (), multiline: bool = False) -> dict:
    """Run the claims job end to end and return its metrics and gate verdict.

    Writes ``claims_quarantine`` (always, also when empty), then, if the gate
    passes, stages ``claims_processed``, runs the checker suite on the staged
    files and switches readers to them. Every step is recorded in
    ``run_events``. ``multiline`` allows line breaks inside quoted fields.
    """
    tracker = RunTracker(lake, "claims_job", run_id)
    tracker.start()
    try:
        # The landed claims are stored once, with the rules they break by themselves; every later
        # pass reads only the columns it needs from there.
        raw = scan_claims_csv(spark, landed, multiline, keep_empty=True)
        stored = lake.publish("claims_tagged", tag_first_match(raw, params.as_of))
        tagged = lake.read("claims_tagged")
        lake.register("claims_landed", stored, tagged.select(*RAW_CLAIM_COLUMNS))
        if policies is None:
            clean, quarantine = clean_rows(tagged), quarantine_rows(tagged, params.run_ts)
        else:
            clean, quarantine = split_orphans(lake, tagged, policies, params)
        lake.publish("claims_quarantine", quarantine)
        # Counts come from the written tables, not from accumulators, so retried
        # tasks or stages after an executor loss cannot count a row twice.
        counts = (tagged.count(), lake.read("claims_quarantine").count())
        metrics = spark.createDataFrame(
            [counts], "input_count bigint, quarantine_count bigint").transform(metrics_from_counts)
        m = metrics.first().asDict()
        gate = gates.quality_gate(metrics).first()
        tracker.update_metrics({k: m[k] for k in ("input_count", "clean_count",
                                                  "quarantine_count", "output_count")})
        gates.enforce_gate(gate)
        processed = claims_transform(clean, params.run_ts)
        staged = lake.stage("claims_processed", processed, partition_by=partition_by)
        report = claims_checker(staged.read(), lake.read("claims_landed"), policies, params.as_of).results()
        tracker.add_quality_results([r.asDict() for r in report.collect()])
        lake.switch("claims_processed", staged)
        tracker.complete({"rows_read": m["input_count"], "output_count": m["output_count"]})
        return {"metrics": m, "gate": gate.asDict(), "run_id": tracker.run_id}
    except Exception as exc:
        tracker.fail(f"{type(exc).__name__}: {exc}")
        raise


# ------------------------------------------------ jobs over a folder of tables

def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_claims")


def claims_transform_job(spark: SparkSession, folder: str) -> DataFrame:
    params = RunParams.from_session(spark)
    return claims_transform(_raw(spark, folder), params.run_ts)


def quarantine_first_match_job(spark: SparkSession, folder: str) -> DataFrame:
    params = RunParams.from_session(spark)
    return tag_first_match(_raw(spark, folder), params.as_of)


def _tagged(spark: SparkSession, folder: str) -> DataFrame:
    params = RunParams.from_session(spark)
    return tag_with_orphans(_raw(spark, folder), params.as_of,
                            read_table(spark, folder, "raw_policies"))


def quarantine_split_job(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Write the quarantine (even when empty) and return it; clean rows stay beside it."""
    params = RunParams.from_session(spark)
    lake = lake or Lake.scoped(spark, "quarantine_split")
    lake.publish("claims_tagged", _tagged(spark, folder))
    tagged = lake.read("claims_tagged")
    lake.publish("claims_quarantine", quarantine_rows(tagged, params.run_ts))
    lake.publish("claims_clean", clean_rows(tagged))
    return lake.read("claims_quarantine")


def quarantine_reason_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    params = RunParams.from_session(spark)
    return reason_counts(quarantine_rows(_tagged(spark, folder), params.run_ts))


def claims_job_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    return job_metrics(_tagged(spark, folder))


def quality_gate_job(spark: SparkSession, folder: str) -> DataFrame:
    return gates.quality_gate(job_metrics(_tagged(spark, folder)))


def _checker(spark: SparkSession, folder: str) -> QualityChecker:
    params = RunParams.from_session(spark)
    raw = _raw(spark, folder)
    processed = claims_transform(raw, params.run_ts)
    return claims_checker(processed, raw, read_table(spark, folder, "raw_policies"), params.as_of)


def _single(spark: SparkSession, folder: str, build) -> DataFrame:
    raw = _raw(spark, folder)
    params = RunParams.from_session(spark)
    checker = build(QualityChecker(claims_transform(raw, params.run_ts), "claims"), raw, params)
    return checker.results().select("check_name", "passed", "rows_checked", "rows_failed")


def check_not_null_job(spark: SparkSession, folder: str) -> DataFrame:
    return _single(spark, folder, lambda c, raw, p: c.not_null("claim_id"))


def check_unique_job(spark: SparkSession, folder: str) -> DataFrame:
    return _single(spark, folder, lambda c, raw, p: c.unique("claim_id"))


def check_range_job(spark: SparkSession, folder: str) -> DataFrame:
    return _single(spark, folder, lambda c, raw, p: c.in_range("claim_amount", 0, 1_000_000))


def check_accepted_values_job(spark: SparkSession, folder: str) -> DataFrame:
    return _single(spark, folder,
                   lambda c, raw, p: c.accepted_values("claim_status", CLAIM_STATUS_VALUES))


def check_referential_integrity_job(spark: SparkSession, folder: str) -> DataFrame:
    policies = read_table(spark, folder, "raw_policies")
    return _single(spark, folder, lambda c, raw, p: QualityChecker(raw, "raw_claims")
                   .referential_integrity("policy_id", policies, "policy_id"))


def check_row_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return _single(spark, folder, lambda c, raw, p: c.row_count(1, 100_000_000))


def check_freshness_job(spark: SparkSession, folder: str) -> DataFrame:
    params = RunParams.from_session(spark)
    processed = claims_transform(_raw(spark, folder), params.run_ts)
    return QualityChecker(processed, "claims").freshness("claim_date", params.as_of, 7) \
        .freshness_detail()


def quality_report_job(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Run the claims checker suite once, store the report and its failed checks,
    and attach the report to a run record."""
    lake = lake or Lake.scoped(spark, "quality_report")
    tracker = RunTracker(lake, "claims_quality")
    tracker.start()
    lake.publish("quality_report", _checker(spark, folder).results())
    report = lake.read("quality_report")
    lake.publish("quality_failures", report.where(~F.col("passed")))
    tracker.add_quality_results([r.asDict() for r in report.collect()])
    tracker.complete()
    return report
