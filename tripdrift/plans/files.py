"""Loads of CSV files from storage into the document collection or a typed table.

These are the file-based forms of the feed loads.  All files of a load are read
by one plan, each with its own header and inferred types, checked for the
required columns, enriched and appended under its path as the load label.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import conform, feeddocs
from ..schema import ExpectedSchema
from ..sources import collection, csvfiles


def load_files(spark: SparkSession, paths: list[str], schema: ExpectedSchema, target: str | None,
               on_error: str = "skip", format: str | None = None,
               options: dict[str, str] | None = None) -> list[tuple[str, list[str]]]:
    """Append all accepted files at or below the paths to the collection at ``target``.

    A file that lacks required columns stores nothing and doesn't stop the others;
    it is returned with the columns it lacks, or with ``on_error="raise"`` the first
    one raises :class:`MissingColumnsError` before anything is stored.  So does a
    path without files, always, as :class:`FileNotFoundError`.  With a ``format``
    the rows go to that outside store, described by ``options``.
    """
    files = csvfiles.list_files(spark, paths)
    lines = csvfiles.file_lines(spark, paths)
    layouts = feeddocs.batch_layouts(lines, schema, infer_all=bool(format))
    missing = {r["batch_id"]: r["missing"] for r in layouts.select("batch_id", "missing").collect()}  # a row per file
    lacking = [(file, missing.get(file, schema.required)) for file in files]
    rejected = [(file, names) for file, names in lacking if names]
    if rejected and on_error == "raise":
        raise conform.MissingColumnsError(rejected[0][1])
    if format:
        for rows in feeddocs.flat_frames(lines, schema, layouts):
            collection.append_rows(rows, format, options or {})
    else:
        docs = feeddocs.feed_documents(lines, schema, layouts)
        collection.append(docs.withColumnRenamed("batch_id", collection.BATCH).drop("line_no"), target)
    return rejected


def conform_files(spark: SparkSession, paths: list[str], schema: ExpectedSchema) -> DataFrame:
    """All files conformed to the expected schema and combined by name, tagged with their path."""
    frames = [conform.conform(df, schema).withColumn("_source", F.lit(path))
              for path, df in csvfiles.read_batches(spark, paths).frames]
    return reduce(DataFrame.unionByName, frames)
