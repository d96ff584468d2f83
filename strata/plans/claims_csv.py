"""The claims job from the command line: landed CSV files in, CSV files out.

    python -m strata.plans.claims_csv /landed/claims /out/processed /out/rejected \\
        --policies /landed/policies --as-of 2026-01-01 --run-ts 2026-01-01T06:00:00

A run replaces the earlier output once the new one is complete; the earlier folder is kept
beside it, under its name with ``.replaced-`` and the run's id. When the quality gate fails, the
rejected claims are still written, the processed ones are not, and the exit code is 1.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import DataFrame, SparkSession

from strata.lake import Lake, new_version_id
from strata.operators.gates import GateFailed
from strata.operators.validation import reason_counts
from strata.plans.claims import run_claims_job
from strata.session import RunParams, build_session
from strata.sinks.writers import write_csv
from strata.sources.landed import scan_header_csv


def replace_csv(rows: DataFrame, path: str, run: str) -> None:
    """Write ``rows`` as CSV completely, then let the new folder take the place of ``path``."""
    spark, path = rows.sparkSession, path.rstrip("/")
    write_csv(rows, f"{path}.new-{run}")
    new, target, old = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (f"{path}.new-{run}", path, f"{path}.replaced-{run}"))
    fs = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(target) and not fs.rename(target, old) or not fs.rename(new, target):
        raise OSError(f"can't replace {path}")


def run_on_csv(spark: SparkSession, claims: str, processed: str, rejected: str, lake: Lake,
               params: RunParams, policies: str | None = None) -> None:
    """Run the claims job, write processed and rejected claims, and print the run's counts.

    Without ``policies`` no claim counts as an orphan. The counts are also printed when the gate fails.
    """
    run, output = new_version_id(), 0
    known = scan_header_csv(spark, policies, multiline=True)
    if known is not None:
        # A file with line breaks in its fields is read by one task, so it is read only once.
        known = lake.stage("policies", known.select("policy_id")).read()
    try:
        output = run_claims_job(spark, claims, lake, params, known, multiline=True)["metrics"]["output_count"]
    finally:
        if lake.exists("claims_quarantine"):
            quarantine = lake.read("claims_quarantine")
            replace_csv(quarantine, rejected, run)
            landed, bad = lake.read("claims_landed").count(), quarantine.count()
            for name, count in (("input", landed), ("clean", landed - bad), ("quarantine", bad), ("output", output)):
                print(f"{name}_count: {count}")
            for reason, count in reason_counts(quarantine).orderBy("quarantine_reason").collect():
                print(f"rejected as {reason}: {count}")
    replace_csv(lake.read("claims_processed"), processed, run)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m strata.plans.claims_csv",
                                     description=__doc__.split("\n")[0])
    parser.add_argument("claims", help="folder of landed claim files (*.csv)")
    parser.add_argument("processed", help="folder for processed claims")
    parser.add_argument("rejected", help="folder for rejected claims")
    parser.add_argument("--policies", help="policies CSV; without it no claim is an orphan")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.date.today())
    parser.add_argument("--run-ts", type=dt.datetime.fromisoformat, default=dt.datetime.now())
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session("strata-claims-csv", args.master)
    try:
        run_on_csv(spark, args.claims, args.processed, args.rejected, Lake.scoped(spark, "claims_csv"),
                   RunParams(as_of=args.as_of, run_ts=args.run_ts), args.policies)
    except GateFailed as failure:
        print(f"quality gate failed: {failure}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
