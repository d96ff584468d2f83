"""Spark session settings and run parameters shared by the pipelines.

Operators never create or stop a session; only command-line entry points and
tests call :func:`build_session`. Run parameters (the run date and run time) are
passed explicitly to operators, and folder-level jobs read them from the
session's ``strata.run.*`` settings so a scheduler can set them per run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Settings every pipeline relies on: ANSI semantics, UTC wall clock, adaptive
# execution with skew-join splitting and partition coalescing.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# Sizing for inputs of many terabytes on a large cluster. Shuffles start with
# many partitions and adaptive execution coalesces them towards the advisory
# size, so no partition outgrows executor memory; scans split files at 256 MiB;
# a partition is split as skewed once it is five times the median and above
# 256 MiB, which is what spreads a hot policy or customer over many tasks.
LARGE_INPUT_CONF: dict[str, str] = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}


def build_session(app_name: str = "strata", master: str | None = None,
                  conf: dict[str, str] | None = None, large_input: bool = False) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    ``large_input`` adds :data:`LARGE_INPUT_CONF`; ``conf`` overrides both.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**RECOMMENDED_CONF, **(LARGE_INPUT_CONF if large_input else {}), **(conf or {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The session's reliable checkpoint folder.

    Uses the folder the cluster names in ``spark.checkpoint.dir`` (or one set on
    the context). Only when none is set, ``fallback`` is installed.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    target = configured or fallback
    if not target:
        raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


@dataclass(frozen=True)
class RunParams:
    """Parameters of one pipeline run.

    ``as_of`` is the run date used by date rules, ``as_of_ts`` the run's
    reference instant for freshness, and ``run_ts`` the stamp written on
    produced rows. None of them is read from the clock inside an operator, so
    reruns with the same parameters give the same tables.
    """

    as_of: dt.date = dt.date(2026, 1, 1)
    as_of_ts: dt.datetime = dt.datetime(2026, 1, 1, 0, 0, 0)
    run_ts: dt.datetime = dt.datetime(2026, 1, 1, 0, 0, 0)

    @classmethod
    def from_session(cls, spark: SparkSession) -> RunParams:
        """Read ``strata.run.as_of``, ``strata.run.as_of_ts`` and ``strata.run.run_ts``."""
        base = cls()
        conf = spark.conf
        as_of = conf.get("strata.run.as_of", None)
        as_of_ts = conf.get("strata.run.as_of_ts", None)
        run_ts = conf.get("strata.run.run_ts", None)
        return cls(
            as_of=dt.date.fromisoformat(as_of) if as_of else base.as_of,
            as_of_ts=dt.datetime.fromisoformat(as_of_ts) if as_of_ts else base.as_of_ts,
            run_ts=dt.datetime.fromisoformat(run_ts) if run_ts else base.run_ts,
        )
