"""Load CSV files of trips from the command line: ``spark-submit`` or ``python -m tripdrift PATH... --target FOLDER``."""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from .plans.files import load_files
from .schema import TRIP_SCHEMA


def main(arguments: list[str] | None = None) -> int:
    """Load the named files and all files in the named folders; returns 1 if any was rejected, and says why."""
    parser = argparse.ArgumentParser(prog="tripdrift", description="Append CSV files of trips to a document collection.")
    parser.add_argument("files", nargs="+", metavar="PATH", help="a CSV file, or a folder of them")
    parser.add_argument("--target", help="folder of the Parquet collection")
    parser.add_argument("--format", help="an outside store to write to instead, such as mongodb")
    parser.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="option of that store")
    chosen = parser.parse_args(arguments)
    if bool(chosen.target) == bool(chosen.format):
        parser.error("name either --target or --format")
    try:
        rejected = load_files(SparkSession.builder.getOrCreate(), chosen.files, TRIP_SCHEMA, chosen.target,
                              format=chosen.format, options=dict(x.split("=", 1) for x in chosen.option))
    except FileNotFoundError as err:
        print(err, file=sys.stderr)
        return 1
    for path, missing in rejected:
        print(f"rejected {path}: missing required columns: {', '.join(missing)}", file=sys.stderr)
    return int(bool(rejected))


if __name__ == "__main__":
    sys.exit(main())
