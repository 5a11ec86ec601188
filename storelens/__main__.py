"""Run one job from the command line.

    python -m storelens <job> <export-folder> [--set NAME=NUMBER] [--out PATH] [--show N]
    spark-submit --py-files storelens.zip storelens/__main__.py <job> <folder> --out PATH

Without ``--out`` the first rows are printed; with it the result is written
as Parquet (replacing earlier output).  ``--set`` gives a job's own number,
such as ``--set ccu_min=500``, and may be repeated.  ``python -m storelens --list`` names
the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from pyspark.sql import SparkSession


def available_jobs() -> dict:
    from storelens.plans import jobs
    from storelens.streaming import jobs as streaming_jobs

    found = {}
    for module in (jobs, streaming_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            returns_frame = str(sig.return_annotation) in ("DataFrame", "pyspark.sql.DataFrame")
            if (
                fn.__module__ == module.__name__
                and not name.startswith("_")
                and list(sig.parameters)[:2] == ["spark", "folder"]
                and returns_frame
            ):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="storelens", description="Run a storelens job on a folder of export tables.")
    parser.add_argument("job", nargs="?", help="job name, e.g. top_labels_by_sales")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=NUMBER", help="a parameter of the job")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(found)))
        return 0
    if args.job not in found or not args.folder:
        parser.error(f"unknown job or missing folder; jobs: {', '.join(sorted(found))}")
    options = {name: json.loads(value) for name, value in (item.split("=", 1) for item in args.set)}
    spark = SparkSession.builder.appName(f"storelens-{args.job}").getOrCreate()
    result = found[args.job](spark, args.folder, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
