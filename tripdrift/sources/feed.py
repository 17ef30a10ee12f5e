"""Delivered CSV files held as text lines: headers, records and field values.

Deliveries arrive as a manifest (``feed_files``: one row per delivered file)
and the text of each file (``feed_lines``: batch_id, line_no, line; line 0 is
the header).  Each batch is read with its own header, so columns bind by name
and never by position across files with different headers.

All parsing is column expressions over the line rows: the header of every
batch is split once into an array of names, data lines into arrays of values,
and the two meet in one equi-join on ``batch_id``.  The header side has one row
per batch; adaptive execution broadcasts it when its measured size is under the
broadcast threshold and otherwise plans a sort-merge join whose hot batches are
split by skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.csvtext import field_value, header_names, split_fields

BOM = "\ufeff"
PART_LINES = 1 << 20


def line_text(lines: DataFrame) -> DataFrame:
    """batch_id, line_no, text: a trailing carriage return removed, and a leading
    byte-order mark removed from headers."""
    text = F.regexp_replace(F.col("line"), "\r$", "")
    text = F.when(F.col("line_no") == 0, F.regexp_replace(text, "^" + BOM, "")).otherwise(text)
    return lines.select("batch_id", "line_no", text.alias("text"))


def headers(lines: DataFrame) -> DataFrame:
    """One row per batch with lines: batch_id, columns (header names in order).

    Conditions on the names of a header stay above the explode.  Spark would
    otherwise join them with that on ``line_no`` and split every data line for them.
    """
    text = line_text(lines.where(F.col("line_no") == 0)).select("batch_id", F.explode_outer(F.array("text")).alias("text"))
    return text.select("batch_id", header_names(F.col("text")).alias("columns"))


def batches_with_lines(lines: DataFrame) -> DataFrame:
    """batch_id of every batch that has at least one line."""
    return lines.select("batch_id").distinct()


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-blank data lines: batch_id, line_no, text."""
    return line_text(lines.where(F.col("line_no") > 0)).where(F.col("text") != "")


def split_lines(data: DataFrame) -> DataFrame:
    """Add ``vals``, the raw field texts of ``text``.

    Read values with :func:`value_at`, which unquotes and turns empty fields to NULL.
    """
    return data.select("*", split_fields(F.col("text")).alias("vals"))


def records(lines: DataFrame) -> DataFrame:
    """Non-blank data lines: batch_id, line_no, text, vals (the raw field texts)."""
    return split_lines(data_lines(lines))


def lines_of(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """The lines of the given batches.

    Text is stored as it arrives, so the batches of one load lie close together.
    The range of their ids goes to the scan, which skips the files outside it.
    """
    first, last = batches.agg(F.min("batch_id"), F.max("batch_id")).first()
    return lines.where(F.col("batch_id").between(first, last)).join(batches, "batch_id", "left_semi")


def records_with(lines: DataFrame, heads: DataFrame) -> DataFrame:
    """:func:`records` with the columns of ``heads``, which has one row per batch, for counts per batch.

    Spark doesn't split a join on ``batch_id`` that a grouping by ``batch_id``
    follows.  So a batch is joined in parts of ``PART_LINES`` lines, and a huge
    one spreads over many tasks also where the headers are too many to broadcast.
    """
    part = F.expr(f"line_no div {PART_LINES}").alias("_part")
    parts = lines.select("batch_id", part).distinct()
    return records(lines).select("*", part).join(heads.join(parts, "batch_id"), ["batch_id", "_part"]).drop("_part")


def value_at(vals: F.Column, index: F.Column) -> F.Column:
    """1-based field value; NULL where the index is NULL, 0 or past the line's end, or empty."""
    return F.when(index > 0, field_value(F.try_element_at(vals, index)))


def scan_long(lines: DataFrame) -> DataFrame:
    """Every data line and header position: batch_id, line_no, position, column_name, value."""
    head = headers(lines)
    rows = records(lines).join(head, "batch_id")
    exploded = rows.select(
        "batch_id", "line_no", "vals",
        F.posexplode("columns").alias("pos", "column_name"),
    )
    return exploded.select(
        "batch_id", "line_no",
        (F.col("pos") + 1).cast("int").alias("position"),
        "column_name",
        value_at(F.col("vals"), F.col("pos") + 1).alias("value"),
    )
