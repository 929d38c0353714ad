"""Run one job over a folder of tables and save its result as Parquet.

    spark-submit --py-files spokewise.zip -m spokewise JOB TABLES_DIR OUT_PATH
    python -m spokewise hourly_profile /data/landed /data/out/summary_hourly
    python -m spokewise --list

OUT_PATH must not exist yet. With ``--state DIR`` a job that lands or merges data
keeps it in DIR, and its next run reads only what is new. The session comes from ``spark-submit`` (or a
local one when run with plain Python); ``spark.checkpoint.dir`` should point
at shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

JOB_MODULES = ["profiles", "stations", "ranking", "trips", "batch", "archives", "feeds", "lookups",
               "streams"]


def available_jobs() -> dict:
    jobs = {}
    for name in JOB_MODULES:
        module = importlib.import_module(f"spokewise.jobs.{name}")
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                jobs[attr] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="spokewise", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out_path", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master when not under spark-submit")
    parser.add_argument("--state", help="a lasting folder, for jobs that take up where they stopped")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.tables_dir or not args.out_path:
        parser.error("give a job from --list, a tables folder and an output path")
    options = {"state_dir": args.state} if args.state else {}
    if options and "state_dir" not in inspect.signature(jobs[args.job]).parameters:
        parser.error(f"{args.job} keeps no state")
    from spokewise.session import build_session
    spark = build_session(args.master)
    jobs[args.job](spark, args.tables_dir, **options).write.mode("errorifexists").parquet(args.out_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
