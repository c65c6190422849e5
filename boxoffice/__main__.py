"""Run one scheduled job from the command line.

    python -m boxoffice <job> <folder of exports> --out <folder> [--format parquet]
    python -m boxoffice --list

Cluster settings come from spark-defaults.conf or PYSPARK_SUBMIT_ARGS as for any PySpark
program.

The result is written to ``--out`` (replacing it); without ``--out`` the first rows are
printed. Writing jobs also need ``spark.boxoffice.outputDir`` or ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from boxoffice.plans.jobs import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="boxoffice", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet or <table>/")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (parquet, json, csv)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name in sorted(JOBS):
            print(name)
        return 0
    if not args.job or not args.folder or args.job not in JOBS:
        parser.error("give a job from --list and a folder of exports")
    spark = SparkSession.builder.appName(f"boxoffice-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
