"""Run one job from the command line and write its result as Parquet.

    python -m tidewater <job> <tables folder> <output folder> [--master local[8]]

``<job>`` is a function name from one of the job modules in
:mod:`tidewater.plans` (for example ``running_sum`` or ``hourly_file_sink``).
"""

from __future__ import annotations

import argparse
import importlib

PLAN_MODULES = ["readings", "text", "visits", "scores", "topics", "frames", "streams", "reports", "forecasts"]


def find_job(name: str):
    for module in PLAN_MODULES:
        mod = importlib.import_module(f"tidewater.plans.{module}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"no job named {name!r} in tidewater.plans")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidewater", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables")
    parser.add_argument("output")
    parser.add_argument("--master", default=None, help="Spark master; leave out under spark-submit")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    from tidewater.session import build_session
    if args.master:
        spark = build_session(args.master)
    else:
        from pyspark.sql import SparkSession
        spark = SparkSession.builder.appName(f"tidewater-{args.job}").getOrCreate()
    job(spark, args.tables).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
