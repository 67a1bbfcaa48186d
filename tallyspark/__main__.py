"""Run one whole-table job from the command line.

    python -m tallyspark --list
    python -m tallyspark leaderboard /data/desk --show 20
    python -m tallyspark sales_ledger /data/desk --out /data/reports/ledger
    python -m tallyspark kpis /data/desk --filter from=2026-01-01 --filter status=partial
    python -m tallyspark leaderboard /data/desk --explain

With ``--out`` the result is written as Parquet; otherwise its first rows
are printed.  ``--master`` defaults to the cluster's (or ``local[*]``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from . import jobs
from .operators.filters import SalesFilter
from .session import build_session


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tallyspark", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding the stored tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--explain", action="store_true", help="print the formatted physical plan instead of rows")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--filter", action="append", default=[], metavar="KEY=VALUE",
                        help="sales filter for ledger jobs: from, to, product_id, salesperson_id, status, q")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.folder:
        parser.error("give a job from --list and the table folder")
    active = _active()
    spark = active if active is not None and not args.master else build_session(args.master or "local[*]")
    job = getattr(jobs, args.job)
    if args.filter:
        if "flt" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} takes no sales filter")
        params = dict(item.split("=", 1) for item in args.filter)
        result = job(spark, args.folder, flt=SalesFilter.parse(params))
    else:
        result = job(spark, args.folder)
    if args.explain:
        result.explain("formatted")
    elif args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=60)
    return 0


def _active():
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession()


if __name__ == "__main__":
    sys.exit(main())
