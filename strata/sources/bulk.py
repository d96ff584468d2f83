"""Bulk loading of Parquet files under a landing prefix, each file exactly once.

The load is a file-source stream run with ``trigger(availableNow=True)``: the
stream's checkpoint records every file it has read, and the Parquet sink
commits each batch through its own log, so a file's rows are appended once and
only once, also across failures and restarts. Each run lists the prefix and
reads only files the checkpoint has not seen; nothing already staged is read
again or rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from strata.lake import Lake


def bulk_load_parquet(lake: Lake, prefix: str, table: str,
                      columns: Sequence[str] | None = None) -> int:
    """Append the rows of not-yet-loaded ``*.parquet`` files under ``prefix`` to ``table``.

    Returns the number of rows appended by this run.
    """
    spark = lake.spark
    sample = (spark.read.option("recursiveFileLookup", True)
              .option("pathGlobFilter", "*.parquet").parquet(prefix))
    rows = (spark.readStream.schema(sample.schema)
            .option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
            .option("maxFileAge", "36500d")  # late copies of old files count too
            .parquet(prefix))
    if columns:
        rows = rows.select(*columns)
    data, checkpoint = lake.location(table, "data"), lake.location("_checkpoints", table)
    query = (rows.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(data))
    query.awaitTermination()
    loaded = sum(p["numInputRows"] for p in query.recentProgress)
    if not lake.exists(table):
        lake.register(table, data, spark.read.parquet(data))
    else:
        spark.sql(f"REFRESH TABLE {lake.qualified(table)}")
    return loaded


def staged_rows(lake: Lake, table: str) -> DataFrame:
    """The rows staged so far."""
    return lake.read(table)
