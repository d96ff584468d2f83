"""Run a job over a folder of landed tables from the command line.

    python -m strata dim_policies /data/landed --show 20
    python -m strata daily_active_users /data/landed --output /data/reports/dau
    python -m strata --list

Run parameters can be given as ``--as-of``, ``--as-of-ts`` and ``--run-ts``;
``--lake`` names the folder that jobs writing tables use. ``--output`` writes
the result as Parquet to a new folder (an existing folder is never replaced).
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strata.plans import (
    active_users,
    activity,
    claims,
    claims_by_month,
    incremental,
    medallion,
    medallion_monthly,
    policies,
    policy_releases,
    replay,
    reports,
    runlog,
    sql_etl,
    views,
    warehouse,
    warehouse_build,
)
from strata.session import build_session

Job = Callable[[SparkSession, str], DataFrame]


def _jobs() -> dict[str, Job]:
    """Every job of ``(spark, folder)``, by the name of the table or report it produces."""
    found: dict[str, Job] = {}
    for module in (active_users, activity, claims, claims_by_month, incremental, medallion,
                   medallion_monthly, policies, policy_releases, replay, reports, runlog, sql_etl,
                   views, warehouse, warehouse_build):
        for attr in dir(module):
            if not attr.endswith("_job") or attr.startswith("_"):
                continue
            func = getattr(module, attr)
            required = [p for p in inspect.signature(func).parameters.values()
                        if p.default is inspect.Parameter.empty]
            if len(required) == 2:
                found[attr[: -len("_job")]] = func
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m strata", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job to run (see --list)")
    parser.add_argument("folder", nargs="?", help="folder of landed <table>.parquet files")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--lake", help="folder for tables written by jobs (strata.lake.dir)")
    parser.add_argument("--as-of", help="run date, yyyy-MM-dd")
    parser.add_argument("--as-of-ts", help="run instant, yyyy-MM-ddTHH:mm:ss")
    parser.add_argument("--run-ts", help="stamp written on produced rows, yyyy-MM-ddTHH:mm:ss")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--large-input", action="store_true",
                        help="use the settings for inputs of many terabytes")
    parser.add_argument("--explain", action="store_true",
                        help="print the formatted physical plan of the result instead of rows")
    args = parser.parse_args(argv)

    jobs = _jobs()
    if args.list or not args.job:
        print("\n".join(jobs))
        return 0
    if args.job not in jobs or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    conf = {key: value for key, value in {
        "strata.lake.dir": args.lake,
        "strata.run.as_of": args.as_of,
        "strata.run.as_of_ts": args.as_of_ts,
        "strata.run.run_ts": args.run_ts,
    }.items() if value}
    spark = build_session(f"strata-{args.job}", args.master, conf, large_input=args.large_input)
    result = jobs[args.job](spark, args.folder)
    if args.explain:
        result.explain("formatted")
    elif args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
