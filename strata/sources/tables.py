"""Reading the landed Parquet tables of a folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw tables of the claims warehouse and the payments medallion.
RAW_TABLES = (
    "raw_claims",
    "raw_policies",
    "raw_customers",
    "policy_feed",
    "bank_transactions",
    "activity_events",
    "run_events",
    "api_pages",
    "file_manifest",
    "payment_lines",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(table_path(folder, name))
