"""Command line: list the jobs, or run one over a folder of Parquet tables.

    python -m lokerflow list
    python -m lokerflow run kpi_summary /data/jobboard --show 20
    python -m lokerflow run transform_postings /data/jobboard --out /data/new_postings
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .jobs import (
    audit_jobs, dashboard_jobs, extract_jobs, load_jobs, lookalike_jobs, market_jobs, recommender_jobs, report_jobs,
    staging_jobs,
)

MODULES = [extract_jobs, staging_jobs, load_jobs, audit_jobs, report_jobs, dashboard_jobs, market_jobs, lookalike_jobs,
           recommender_jobs]


def catalogue() -> dict:
    """Every job function of (spark, tables_dir, ...) by name."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lokerflow", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir", help="folder holding <table>.parquet files")
    run.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    run.add_argument("--out", help="write the result as Parquet to this new path instead of printing")
    run.add_argument("--ui", action="store_true", help="keep the Spark web UI on")
    args = parser.parse_args(argv)

    jobs = catalogue()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see 'python -m lokerflow list'", file=sys.stderr)
        return 2

    from pyspark.sql import SparkSession
    builder = SparkSession.builder.appName(f"lokerflow {args.job}")
    if not args.ui:
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
