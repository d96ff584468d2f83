"""A configurable SQL job: copy a source into staging, transform into a target.

The staging table is created if missing and loaded by column name with this
run's copy of the source; the caller's SQL (reading ``{staging}``) writes the
target, which must not be empty afterwards. Rerunning replaces both tables,
so the same input gives the same target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.lake import Lake
from strata.operators.gates import GateFailed
from strata.sources.tables import read_table

# Claims per normalised status: the transform used by the claims-by-status job.
CLAIMS_BY_STATUS_SQL = """
SELECT lower(trim(claim_status)) AS claim_status, COUNT(*) AS claim_count
FROM {staging}
GROUP BY lower(trim(claim_status))
"""


def run_sql_etl(lake: Lake, source: DataFrame, target: str, transform_sql: str) -> DataFrame:
    spark = lake.spark
    staging = f"{target}_staging"
    staging_q = lake.qualified(staging)
    if lake.exists(staging):
        # A fresh, empty version; the previous run's copy stays readable in its folder.
        lake.truncate(staging)
    else:
        lake.publish(staging, spark.createDataFrame([], source.schema))
    source_view = f"{lake.database}_{target}_source"
    source.createOrReplaceTempView(source_view)
    spark.sql(f"INSERT INTO {staging_q} BY NAME SELECT * FROM `{source_view}`")
    spark.sql(f"REFRESH TABLE {staging_q}")
    lake.publish(target, spark.sql(transform_sql.format(staging=staging_q)))
    out = lake.read(target)
    if not out.take(1):
        raise GateFailed(f"target {target} is empty")
    return out


def sql_etl_job(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    lake = lake or Lake.scoped(spark, "sql_etl")
    return run_sql_etl(lake, read_table(spark, folder, "raw_claims"), "claims_by_status",
                       CLAIMS_BY_STATUS_SQL)
