"""Run one job from the command line.

    python -m crashlens JOB DATA_DIR [--out FOLDER] [--format parquet|csv|json] [--show N] [--roles NAME=ROLE,...]

The job's result is written to FOLDER in the chosen format, or its first
rows are shown.  ``python -m crashlens --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def job_names() -> list[str]:
    from crashlens import jobs

    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m crashlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--roles", help="roles of header names, for jobs that take them: NAME=ROLE,...")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    names = job_names()
    if args.list:
        print("\n".join(names))
        return 0
    if args.job not in names or not args.data_dir:
        parser.error(f"give a job ({', '.join(names[:5])}, ...) and a data folder; --list names them all")

    from pyspark.sql import SparkSession

    from crashlens import jobs

    spark = SparkSession.builder.appName(f"crashlens-{args.job}").getOrCreate()
    options = {"roles": dict(pair.split("=", 1) for pair in args.roles.split(","))} if args.roles else {}
    df = getattr(jobs, args.job)(spark, args.data_dir, **options)
    if args.out:
        writer = df.write.mode("overwrite").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.save(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
