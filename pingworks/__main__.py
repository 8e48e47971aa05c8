"""Run one job from the command line and write its result table.

    python -m pingworks JOB DATA_FOLDER OUTPUT_FOLDER [--format parquet]
    python -m pingworks --list

``DATA_FOLDER`` holds the tables as ``<name>.parquet``.  The session is
taken from the environment (``spark-submit`` settings or a local master).
"""

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from pingworks import jobs
from pingworks.sources.sinks import write_result


def _jobs():
    return {n: f for n, f in inspect.getmembers(jobs, inspect.isfunction)
            if f.__module__ == jobs.__name__ and not n.startswith("_")}


def main(argv=None):
    parser = argparse.ArgumentParser(prog="pingworks")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet")
    if argv is None:
        argv = sys.argv[1:]
    if argv[:1] == ["--list"]:
        print("\n".join(sorted(_jobs())))
        return 0
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"pingworks-{args.job}").getOrCreate()
    write_result(_jobs()[args.job](spark, args.data), args.output, args.format)
    return 0


if __name__ == "__main__":
    sys.exit(main())
