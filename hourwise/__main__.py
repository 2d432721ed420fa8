"""Run one ready-made job over a folder of tables and write its result.

    spark-submit --py-files hourwise.zip -m hourwise late_rows /data/tables /data/out/late_rows
    python -m hourwise --list
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from hourwise.plans.catalog import JOBS
from hourwise.session import configure


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hourwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(JOBS))
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet datasets")
    parser.add_argument("out", nargs="?", help="where to write the result (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(JOBS.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if not (args.tables and args.out):
        parser.error("a job needs the tables folder and an output path")
    spark = configure(SparkSession.builder.appName(f"hourwise-{args.job}").getOrCreate())
    JOBS[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
