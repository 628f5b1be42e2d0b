"""Run one job by name: ``python -m stopwise JOB TABLES_DIR [--out PATH] [--show N]``.

The session comes from ``spark-submit`` or the local defaults; it must name
a shared checkpoint folder (``spark.checkpoint.dir``) for the jobs that
persist state.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from stopwise.plans.catalog import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m stopwise", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS), metavar="JOB", help="one of: " + ", ".join(sorted(JOBS)))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"stopwise-{args.job}").getOrCreate()
    result = JOBS[args.job][0](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
