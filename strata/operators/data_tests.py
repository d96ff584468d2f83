"""Warehouse data tests: each returns the failing rows, and passes when empty.

These follow the warehouse convention, which differs from the checker's: only
NULL fails ``not_null`` (blanks pass), ``unique`` ignores NULLs and lists each
repeated value, ``accepted_values`` compares exactly, and ``relationships``
lists every orphan row whose key is not NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def test_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring in more than one row, with their row counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1)
            .select(F.col(column).alias("unique_field"), "n_records"))


def test_not_null(df: DataFrame, column: str, report: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``column`` is NULL, with the ``report`` columns."""
    return df.where(F.col(column).isNull()).select(*(report or df.columns))


def test_accepted_values(df: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """Each non-NULL value outside ``accepted`` (exact match) with its row count."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
            .groupBy(column).agg(F.count(F.lit(1)).alias("n_records"))
            .select(F.col(column).alias("value_field"), "n_records"))


def test_relationships(df: DataFrame, column: str, ref: DataFrame, ref_column: str) -> DataFrame:
    """Every row whose non-NULL ``column`` matches no ``ref_column`` value."""
    keys = ref.select(F.col(ref_column).alias(column)).where(F.col(column).isNotNull())
    return (df.where(F.col(column).isNotNull()).join(keys, column, "left_anti")
            .select(F.col(column).alias("from_field")))


def test_singular(df: DataFrame, failing: Column, report: Sequence[str] = ()) -> DataFrame:
    """Rows for which the ``failing`` predicate is true."""
    return df.where(failing).select(*(report or df.columns))
