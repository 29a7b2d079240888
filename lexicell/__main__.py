"""Run one job from the command line.

    spark-submit --py-files lexicell.zip lexicell/__main__.py word_count /data/folder --output /out/counts

``--output`` saves the job's result as Parquet; without it the job runs and
its row count is printed. ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from lexicell.plans import catalog, changes, loading, stored, streams, text


def jobs() -> dict:
    """Every job taking ``(spark, data_dir)``, by name."""
    found = {}
    for module in (text, catalog, loading, changes, stored, streams):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
                args = fn.__code__.co_varnames[: fn.__code__.co_argcount]
                if args[:2] == ("spark", "data_dir"):
                    found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="lexicell")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder")
    spark = SparkSession.builder.appName(f"lexicell-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
