"""Command line: run one job over a folder of raw extracts and store its result.

    python -m trainlytics <job> <raw folder> <output path> [--format parquet|csv] [--store folder] [--master local[*]]
    python -m trainlytics --list

The exit code is 1 when the job reports a failure, such as failed data contracts; its result is stored all the same.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from trainlytics import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="trainlytics", description="Run one workforce-training job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--master", default=None, help="Spark master; omit when submitted to a cluster")
    parser.add_argument("--store", default=None, help="lasting folder of the job's tables or saved model, for jobs that keep one")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.list:
        for name, fn in sorted(known.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("job, data_dir and output are required")
    if args.job not in known:
        parser.error(f"unknown job {args.job!r}; see --list")
    options = {"store": args.store} if args.store else {}
    if options and "store" not in inspect.signature(known[args.job]).parameters:
        parser.error(f"{args.job} keeps nothing in a lasting folder")
    failures: list[str] = []
    if "on_failure" in inspect.signature(known[args.job]).parameters:
        options["on_failure"] = failures.append

    from pyspark.sql import SparkSession

    from trainlytics.session import CLUSTER_SETTINGS, build_session, ensure_checkpoint_dir
    from trainlytics.sources import layers

    if args.master:
        spark = build_session(args.master)
    else:
        builder = SparkSession.builder.appName(f"trainlytics-{args.job}")
        for key, value in CLUSTER_SETTINGS.items():
            builder = builder.config(key, value)
        spark = builder.getOrCreate()
        ensure_checkpoint_dir(spark)
    result = known[args.job](spark, args.data_dir, **options)
    if args.format == "csv":
        layers.write_csv(result, args.output)
    else:
        layers.ensure_replaceable(spark, args.output)
        result.write.mode("overwrite").parquet(args.output)
    spark.stop()
    for reason in failures:
        print(f"{args.job} failed: {reason}", file=sys.stderr)
    return 1 if failures else 0


if __name__ == "__main__":
    sys.exit(main())
