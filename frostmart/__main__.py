"""Run one job from the command line.

    python -m frostmart <job> <input-folder> [--output PATH] [--format parquet|csv|json] [--show N]

    python -m frostmart refresh_warehouse <input-folder> [--warehouse PATH] [--sales-format parquet|csv] [--run N]

Without --output the first rows are printed; with it the full result is
written (replacing PATH). `python -m frostmart --list` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from frostmart.jobs.registry import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="frostmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    refresh = parser.add_argument_group("jobs that keep a warehouse")
    refresh.add_argument("--warehouse", help="lasting folder of the warehouse")
    refresh.add_argument("--sales-format", choices=["parquet", "csv"], help="format of the sales exports")
    refresh.add_argument("--run", type=int, help="number of the weather fetch, by default the latest or a new one")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(JOBS.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in JOBS or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    options = {k: v for k in ("warehouse", "sales_format", "run") if (v := getattr(args, k)) is not None}
    unknown = [k for k in options if k not in inspect.signature(JOBS[args.job]).parameters]
    if unknown:
        parser.error(f"{args.job} has no option {', '.join(unknown)}")
    spark = SparkSession.builder.appName(f"frostmart-{args.job}").getOrCreate()
    df = JOBS[args.job](spark, args.folder, **options)
    if args.output:
        writer = df.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", "true")
        getattr(writer, args.format)(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
