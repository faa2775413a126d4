"""Run one named query: ``python -m contactlab QUERY DATA_DIR [--out PATH]``.

Without ``--out`` the first rows are printed; with it the result is written
as Parquet (or CSV) to a new folder, never over an existing one.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from contactlab.catalog import queries


def main(argv: list[str] | None = None) -> int:
    known = queries()
    parser = argparse.ArgumentParser(prog="contactlab", description="Run a named contactlab query.")
    parser.add_argument("query", choices=sorted(known), metavar="QUERY", help="query name; --list shows them")
    parser.add_argument("data_dir", help="folder holding one Parquet dataset per table")
    parser.add_argument("--out", help="write the result to this new folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    if argv is None:
        argv = sys.argv[1:]
    if argv[:1] == ["--list"]:
        for name in sorted(known):
            doc = (known[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"contactlab {args.query}").getOrCreate()
    result = known[args.query](spark, args.data_dir)
    if args.out:
        writer = result.write.mode("errorifexists")
        (writer.option("header", "true").csv(args.out) if args.format == "csv" else writer.parquet(args.out))
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
