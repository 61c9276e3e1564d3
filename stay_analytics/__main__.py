"""Run one job from the command line and store its result.

    spark-submit --py-files stay_analytics.zip stay_analytics/__main__.py JOB TABLES OUTPUT
    python -m stay_analytics JOB TABLES OUTPUT [--format parquet]
    python -m stay_analytics --list

JOB is the name of a job of ``(spark, folder)``, TABLES the folder holding
its input tables and OUTPUT the folder receiving the result as a committed
table version (see :mod:`stay_analytics.sources.storage`).  The session is
taken from ``SparkSession.builder.getOrCreate()``, so cluster settings come
from ``spark-submit``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stay_analytics.plans import batch, models
from stay_analytics.sources.storage import overwrite_table
from stay_analytics.streaming import jobs as stream_jobs

JOB_MODULES = (batch, models, stream_jobs)


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public function of the job modules that takes (spark, root)."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "root"] and optional:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stay_analytics", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        for name, fn in jobs.items():
            summary = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name}: {summary}")
        return 0
    if not (args.job and args.tables and args.output):
        parser.error("JOB, TABLES and OUTPUT are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"stay_analytics {args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables)
    written = overwrite_table(result, args.output, args.format)
    print(written)
    return 0


if __name__ == "__main__":
    sys.exit(main())
