"""Command line: run a job over a data folder and show or save its result.

    python -m feedworks list
    python -m feedworks run standardize_customers --data-dir /data/feeds [--out /data/out/customers] [--environment dev]
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from feedworks.jobs import control_jobs, extracts, ingestion, loads, reports, standardization, values, warehouse
from feedworks.sinks.lakehouse import ENVIRONMENT_CATALOGS, Lakehouse

JOB_MODULES = (standardization, ingestion, loads, reports, values, control_jobs, warehouse, extracts)


def available_jobs() -> dict:
    jobs = {}
    for module in JOB_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            code = getattr(fn, "__code__", None)
            if code is not None and code.co_varnames[:2] == ("spark", "data_dir"):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="feedworks")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the runnable jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data-dir", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the result here as Parquet instead of showing it")
    run.add_argument("--environment", choices=ENVIRONMENT_CATALOGS, help="whose tables to write (default: the session's catalog)")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:35s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'feedworks list'")
    spark = SparkSession.builder.appName(f"feedworks-{args.job}").getOrCreate()
    job = jobs[args.job]
    lake = Lakehouse.of_environment(spark, args.environment) if args.environment else Lakehouse()
    tables = {"lake": lake} if "lake" in inspect.signature(job).parameters else {}
    result = job(spark, args.data_dir, **tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
