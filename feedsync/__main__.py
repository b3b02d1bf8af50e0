"""Run one job from the command line and write its result.

    python -m feedsync list
    python -m feedsync fetch_plan /data/feed-state --out /data/reports/fetch_plan
    python -m feedsync ingest_run /data/feed-state --run-id 7 --show 20

The job reads the state tables under the folder; ``--out`` writes the result as
Parquet (overwriting that output folder only), ``--show`` prints the first rows.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from feedsync import jobs
from feedsync.plans import jobs as effect_jobs
from feedsync.streaming import jobs as stream_jobs

MODULES = (effect_jobs, stream_jobs, jobs)


def available() -> dict:
    found = {}
    for module in reversed(MODULES):
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", None) == module.__name__:
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "folder"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="feedsync", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("folder", nargs="?", help="folder holding the state tables")
    parser.add_argument("--run-id", type=int, help="run to act on, for jobs that take one")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)
    table = available()
    if args.job == "list":
        for name in sorted(table):
            print(name)
        return 0
    if args.job not in table or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; try 'list'")
    from feedsync.session import local_session
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession() or local_session()
    fn = table[args.job]
    kwargs = {"run_id": args.run_id} if args.run_id is not None and "run_id" in inspect.signature(fn).parameters else {}
    df = fn(spark, args.folder, **kwargs)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
