"""Silver and gold transactions kept current as bronze rows arrive month by month.

Each run takes its own month's bronze rows and the tables that earlier runs left, and
rewrites the parts that its rows change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import clock
from strata.lake import Lake
from strata.parts import PartedTables
from strata.plans.medallion import gold_customer_transactions, silver_validated
from strata.plans.medallion_changes import fold_transactions, gold_customers
from strata.session import RunParams
from strata.sources.tables import read_table


def next_run_end(moment: dt.datetime) -> dt.datetime:
    """The first 01:00 on the first day of a month that lies after ``moment``."""
    end = moment.replace(day=1, hour=1, minute=0, second=0, microsecond=0)
    return end if end > moment else (end + dt.timedelta(days=32)).replace(day=1)


def medallion_incremental_job(spark: SparkSession, folder: str, lake: Lake | None = None) -> DataFrame:
    """Run month after month over the transactions; returns the customers' gold table."""
    bronze = read_table(spark, folder, "bank_transactions")
    run_ts = RunParams.from_session(spark).run_ts
    tables = PartedTables(lake or Lake.scoped(spark, "medallion_monthly"), "transactions")
    first, last = bronze.agg(F.min("_ingested_at"), F.max("_ingested_at")).first()
    if first is None:
        return gold_customer_transactions(silver_validated(bronze, run_ts))
    start = first
    while start <= last:
        end = next_run_end(start)
        arrived = (F.col("_ingested_at") >= clock(start)) & (F.col("_ingested_at") < clock(end))
        fold_transactions(tables, bronze.where(arrived), end.isoformat(), run_ts)
        start = end
    return gold_customers(tables)
