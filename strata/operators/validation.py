"""Claim validation: rule tagging, quarantine splits and quarantine cleanup.

Two conventions exist side by side. The claims job tags each row with the
*first* rule it breaks, so a rejected row has exactly one reason. The warehouse
quarantine emits one row *per* broken rule, in a single scan, by exploding an
array of reasons. Both read rules as ordered ``(name, predicate)`` pairs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import clock
from strata.functions.parsing import is_blank, parse_date_ymd, parse_double_strict

RAW_CLAIM_COLUMNS = (
    "claim_id", "policy_id", "claim_date", "claim_amount", "claim_type",
    "claim_status", "description", "filed_by", "created_at", "loaded_at",
)


@dataclass(frozen=True)
class Rule:
    """A named rule; ``broken`` is true for rows that violate it."""

    name: str
    broken: Column


def claim_rules(as_of: dt.date) -> list[Rule]:
    """The claims job's rules, in the order they are tried.

    Expects ``claim_amount_num`` and ``claim_date_parsed`` beside the raw text.
    A NaN amount is not below zero and passes; a NULL date breaks no rule.
    """
    amount = F.col("claim_amount_num")
    parsed = F.col("claim_date_parsed")
    return [
        Rule("null_claim_id", is_blank("claim_id")),
        Rule("null_policy_id", is_blank("policy_id")),
        Rule("invalid_amount", amount.isNull() | (amount < 0)),
        Rule("future_date", parsed > F.lit(as_of)),
        Rule("invalid_date", F.col("claim_date").isNotNull() & parsed.isNull()),
    ]


def first_broken(rules: Sequence[Rule]) -> Column:
    """Name of the first rule a row breaks, else NULL."""
    expr = None
    for rule in rules:
        cond = F.coalesce(rule.broken, F.lit(False))
        expr = F.when(cond, rule.name) if expr is None else expr.when(cond, rule.name)
    return expr if expr is not None else F.lit(None).cast("string")


def all_broken(rules: Sequence[Rule]) -> Column:
    """Array of the names of every rule a row breaks (possibly empty)."""
    return F.array_compact(F.array(*[
        F.when(F.coalesce(r.broken, F.lit(False)), F.lit(r.name)) for r in rules]))


def with_parsed_claim_values(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The ten raw claim columns, any ``keep`` columns, ``claim_amount_num`` and
    ``claim_date_parsed``."""
    return raw.select(
        *RAW_CLAIM_COLUMNS, *keep,
        parse_double_strict("claim_amount").alias("claim_amount_num"),
        parse_date_ymd("claim_date").alias("claim_date_parsed"),
    )


def tag_first_match(raw: DataFrame, as_of: dt.date, keep: Sequence[str] = ()) -> DataFrame:
    """Raw claims with parsed values and the first broken rule as ``quarantine_reason``."""
    parsed = with_parsed_claim_values(raw, keep)
    return parsed.withColumn("quarantine_reason", first_broken(claim_rules(as_of)))


def known_keys(ref: DataFrame, ref_col: str, key: str) -> DataFrame:
    """Distinct reference keys under the name ``key`` with a ``_known`` marker.

    The keys are made distinct together with their hash. That leaves them
    partitioned by more than the key, so a join on the key shuffles them once more,
    and only a join fed by a shuffle on both sides is split at a hot key.
    """
    keys = ref.select(F.col(ref_col).alias(key)).where(F.col(key).isNotNull())
    return (keys.withColumn("_hash", F.xxhash64(key)).distinct()
            .select(key, F.lit(True).alias("_known")))


def tag_with_orphans(raw: DataFrame, as_of: dt.date, policies: DataFrame | None,
                     keep: Sequence[str] = ()) -> DataFrame:
    """First-match tagging plus ``orphan_policy`` for untagged rows with an unknown policy.

    Policy ids match exactly (no trimming). The policy side is reduced to
    distinct ids before the join, and the join is left to Catalyst and adaptive
    execution, which split a hot policy's partition.
    """
    if policies is None:
        return tag_first_match(raw, as_of, keep)
    # Values are parsed after the join, so that only the raw ones are shuffled.
    joined = raw.join(known_keys(policies, "policy_id", "policy_id"), "policy_id", "left")
    reason = F.coalesce(
        F.col("quarantine_reason"),
        F.when(F.col("_known").isNull(), F.lit("orphan_policy")),
    )
    return (tag_first_match(joined, as_of, [*keep, "_known"])
            .withColumn("quarantine_reason", reason).drop("_known"))


def unknown_policies(raw: DataFrame, policies: DataFrame) -> DataFrame:
    """The claims' policy ids that no policy has, each once."""
    used = raw.select("policy_id").where(F.col("policy_id").isNotNull()).distinct()
    return used.join(policies.select("policy_id"), "policy_id", "left_anti")


def tag_with_unknown(raw: DataFrame, as_of: dt.date, unknown: DataFrame) -> DataFrame:
    """The tags of :func:`tag_with_orphans`, given the stored result of :func:`unknown_policies`.

    Spark knows the size of a stored table and sends a small one to the claims, which then need
    no shuffle. Unknown ids grow in number with the claims, so for many claims first leave out
    those that can't have one (:func:`strata.operators.key_filter.mark_possible`).
    """
    joined = raw.join(unknown.withColumn("_unknown", F.lit(True)), "policy_id", "left")
    reason = F.coalesce("quarantine_reason", F.when(F.col("_unknown"), F.lit("orphan_policy")))
    return tag_first_match(joined, as_of, ["_unknown"]).withColumn("quarantine_reason", reason).drop("_unknown")


QUARANTINE_COLUMNS = (
    "policy_id", "claim_id", "claim_date", "claim_amount", "claim_type", "claim_status",
    "description", "filed_by", "created_at", "loaded_at", "claim_amount_num",
    "claim_date_parsed", "quarantine_reason", "quarantined_at",
)


def quarantine_rows(tagged: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Rejected rows: policy id first, raw and parsed values, reason and run stamp."""
    return (tagged.where(F.col("quarantine_reason").isNotNull())
            .withColumn("quarantined_at", clock(run_ts))
            .select(*QUARANTINE_COLUMNS))


def clean_rows(tagged: DataFrame) -> DataFrame:
    """Rows that broke no rule, without the reason column."""
    return tagged.where(F.col("quarantine_reason").isNull()).drop("quarantine_reason")


def split_quarantine(raw: DataFrame, as_of: dt.date, run_ts: dt.datetime,
                     policies: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: disjoint, and together exactly the input rows."""
    tagged = tag_with_orphans(raw, as_of, policies)
    return clean_rows(tagged), quarantine_rows(tagged, run_ts)


def reason_counts(quarantine: DataFrame) -> DataFrame:
    """Rejected rows per reason."""
    return quarantine.groupBy("quarantine_reason").agg(F.count(F.lit(1)).alias("rejected"))


# ---------------------------------------------------------------- all matches

def warehouse_claim_rules(as_of: dt.date) -> list[Rule]:
    """Rules of the warehouse quarantine over typed claims (``_known`` marks a known policy)."""
    return [
        Rule("negative_amount", F.col("claim_amount") < 0),
        Rule("future_date", F.col("claim_date") > F.lit(as_of)),
        Rule("orphan_policy", F.col("_known").isNull()),
    ]


def quarantine_all_matches(typed: DataFrame, policies: DataFrame, as_of: dt.date,
                           run_ts: dt.datetime) -> DataFrame:
    """One output row per broken rule, from a single scan of the claims.

    A NULL policy id never matches a policy and so counts as an orphan; NULL
    amounts and dates break no rule.
    """
    joined = typed.join(known_keys(policies, "policy_id", "policy_id"), "policy_id", "left")
    exploded = joined.select(
        *typed.columns,
        F.explode(all_broken(warehouse_claim_rules(as_of))).alias("quarantine_reason"),
    )
    return exploded.select(
        *typed.columns,
        clock(run_ts).alias("quarantined_at"),
        "quarantine_reason",
    )


def remove_quarantined(typed: DataFrame, quarantine: DataFrame, key: str = "claim_id") -> DataFrame:
    """Rows whose key was never quarantined; NULL keys always stay."""
    return typed.join(quarantine.select(key).where(F.col(key).isNotNull()),
                      key, "left_anti")


def quarantined_rows(typed: DataFrame, quarantine: DataFrame, key: str = "claim_id") -> DataFrame:
    """Rows whose key was quarantined (what a cleanup deletes); NULL keys never match."""
    return typed.join(quarantine.select(key).where(F.col(key).isNotNull()),
                      key, "left_semi")


# ------------------------------------------------------------- expectations

@dataclass(frozen=True)
class Expectation:
    """A named row predicate; a row whose predicate is not true violates it."""

    name: str
    holds: Column


def violations(df: DataFrame, expectations: Sequence[Expectation]) -> DataFrame:
    """One row per expectation with the number of rows violating it (one scan)."""
    counts = df.agg(*[
        F.count_if(~F.coalesce(e.holds, F.lit(False))).alias(f"_v{i}")
        for i, e in enumerate(expectations)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(e.name).alias("expectation"), F.col(f"_v{i}").alias("violations"))
        for i, e in enumerate(expectations)])))


def expect_or_drop(df: DataFrame, expectations: Sequence[Expectation]) -> DataFrame:
    """Rows satisfying every expectation; a NULL predicate counts as a violation."""
    keep = F.lit(True)
    for e in expectations:
        keep = keep & F.coalesce(e.holds, F.lit(False))
    return df.where(keep)


class ExpectationFailed(RuntimeError):
    """Raised when rows violate an expectation that must hold before publishing."""


def expect_or_fail(df: DataFrame, expectations: Sequence[Expectation]) -> DataFrame:
    """Return ``df`` unchanged, or raise naming the rule and its violating row count."""
    for row in violations(df, expectations).collect():
        if row["violations"]:
            raise ExpectationFailed(
                f"expectation {row['expectation']} failed for {row['violations']} rows")
    return df
