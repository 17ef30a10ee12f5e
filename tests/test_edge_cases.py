"""Edge cases of reading, typing and enrichment."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tripdrift.functions import time
from tripdrift.operators import enrich
from tripdrift.sources import csvfiles


# The files below are made up for the tests.
def _file(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "f.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_header_only_file_has_string_columns_and_no_rows(spark):
    df = csvfiles.read_csv(spark, _file("a,b\n"))
    assert df.dtypes == [("a", "string"), ("b", "string")] and df.count() == 0


def test_zero_byte_file_has_no_columns(spark):
    df = csvfiles.read_csv(spark, _file(""))
    assert df.columns == [] and df.count() == 0


def test_duplicate_blank_and_dotted_header_names(spark):
    df = csvfiles.read_csv(spark, _file("a,A,x.y,\n1,2,3,4\n"))
    assert df.columns == ["a0", "A1", "x.y", "_c3"]


def test_duration_across_a_clock_change_is_elapsed_time(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT timestamp'2024-03-10 01:50:00' a, timestamp'2024-03-10 03:10:00' b")
        assert df.select(time.duration_seconds(F.col("a"), F.col("b"))).first()[0] == 1200
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_parse_timestamp_of_other_types_goes_through_text(spark):
    df = spark.createDataFrame([(20240101, "2024-01-07 10:00:00")], "n int, s string")
    out = enrich.parse_timestamp(enrich.parse_timestamp(df, "n"), "s").first()
    assert out["n"] is None and out["s"] is not None
