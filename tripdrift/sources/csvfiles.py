"""CSV files on storage: one delivered file (or folder of parts) per batch.

:func:`file_lines` reads any number of files at once, as text; each file keeps its
own header, so files of different columns can be loaded by one plan.

:func:`read_csv` reads one batch on its own with its own header, so columns bind by name and
never by position across files whose headers differ.  Reads keep ragged rows
(PERMISSIVE: short rows padded with NULL, long rows cut).  With inference on,
Spark derives each batch's column types in its own pass over the batch; pass a
schema to skip that pass.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_csv(spark: SparkSession, path: str, schema=None, infer: bool = True, **options) -> DataFrame:
    """Read one CSV batch with a header row (UTF-8, PERMISSIVE)."""
    reader = (spark.read.option("header", True).option("encoding", "UTF-8")
              .option("mode", "PERMISSIVE").option("escape", '"'))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer)
    return reader.options(**options).csv(path)


@dataclass
class BatchRead:
    """Batches that were read, and those skipped with the reason."""

    frames: list[tuple[str, DataFrame]] = field(default_factory=list)
    skipped: list[tuple[str, str]] = field(default_factory=list)


def read_batches(spark: SparkSession, paths: list[str], on_error: str = "raise", **options) -> BatchRead:
    """Read each path as its own batch.  ``on_error="skip"`` reports an unreadable
    batch (for example a missing file) and goes on with the rest."""
    if on_error not in ("raise", "skip"):
        raise ValueError("on_error must be 'raise' or 'skip'")
    out = BatchRead()
    for path in paths:
        try:
            out.frames.append((path, read_csv(spark, path, **options)))
        except AnalysisException as err:
            if on_error == "raise":
                raise
            out.skipped.append((path, str(err).splitlines()[0]))
    return out


# Options that make the CSV reader return whole lines: a separator that no text holds, and no quotes.
_WHOLE_LINES = {"header": True, "sep": "\x00\x01\x00", "quote": "", "escape": "\x00", "nullValue": "\x00"}


def list_files(spark: SparkSession, paths: list[str]) -> list[str]:
    """All files at or below the paths; a path without any raises :class:`FileNotFoundError`."""
    found = []
    for path in paths:
        try:
            files = _reader(spark).text(path).inputFiles()
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            files = []
        if not files:
            raise FileNotFoundError(f"no files at {path}")
        found += files
    return [re.sub("^file:/+", "/", unquote(file)) for file in found]


def _reader(spark: SparkSession):
    return spark.read.option("recursiveFileLookup", True).option("lineSep", "\n")


def file_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The lines of all files at or below the paths: batch_id (the file's path), line_no, line.

    A file's first line has ``line_no`` 0 and all others 1, so what reads
    delivered text by header reads files too.  Large files are split over tasks.
    """
    path = F.regexp_replace(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))), "^file:/+", "/")
    opening = _reader(spark).text(paths).where("_metadata.file_block_start = 0").select(
        path.alias("batch_id"), "value", F.monotonically_increasing_id().alias("place"))
    heads = opening.groupBy("batch_id").agg(F.min_by("value", "place").alias("line"))
    data = _reader(spark).schema("line string").options(**_WHOLE_LINES).csv(paths)
    return heads.select("batch_id", F.lit(0).alias("line_no"), "line").union(
        data.select(path.alias("batch_id"), F.lit(1).alias("line_no"), "line"))
