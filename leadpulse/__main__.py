"""Run one job from the command line and write its result as Parquet.

    python -m leadpulse engagement_summary /data/landed /data/out/summary
    python -m leadpulse --list

Jobs are the public functions of the ``leadpulse.plans`` modules that take
``(spark, base_dir)``.  The session comes from ``spark-submit`` settings when
run on a cluster; ``--master`` only matters for local runs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from leadpulse.plans import approx, decisions, engagement, feeds, identity, landing, messages, origins, outreach, people, sync, triage

MODULES = (engagement, messages, people, sync, landing, feeds, identity, approx, triage, outreach, decisions, origins)


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "base_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="leadpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("out_dir", nargs="?", help="folder to write the result to (must not exist)")
    parser.add_argument("--master", default=None, help="Spark master for local runs, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            print(f"{name:32s} {(inspect.getdoc(jobs[name]) or '').splitlines()[0]}")
        return 0
    if args.job not in jobs or not args.base_dir or not args.out_dir:
        parser.error("give a job from --list, the input folder and an output folder")

    from pyspark.sql import SparkSession

    from leadpulse.session import RECOMMENDED_CONF
    builder = SparkSession.builder.appName(f"leadpulse-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    jobs[args.job](spark, args.base_dir).write.mode("errorifexists").parquet(args.out_dir)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
