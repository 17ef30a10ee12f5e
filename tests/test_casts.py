"""Strict casts of delivered text and type inference codes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripdrift.functions import casts


def _eval(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_int_accepts_whole_points_only(spark):
    vals = ["1.0", "1.5", "abc", " 12 ", "+5", "-0", "007", "2147483648", None, "1.", "--", "12,50"]
    assert _eval(spark, vals, casts.text_to_int) == [1, None, None, 12, 5, 0, 7, None, None, 1, None, None]


def test_double_forms(spark):
    vals = ["12.5", " -3 ", "1e3", ".5", "unknown", "n/a", "NULL", "12,50", "NaN"]
    assert _eval(spark, vals, casts.text_to_double) == [12.5, -3.0, 1000.0, 0.5, None, None, None, None, None]


def test_timestamp_layouts(spark):
    vals = ["2024-01-07 10:00:00", "2024-01-07 10:00:00.5", "2024-01-07T10:00:00",
            "01/07/2024 10:00", "2024-1-7 10:00:00", " 2024-01-07 10:00:00", "2023-02-30 10:00:00",
            "not-a-time"]
    got = _eval(spark, vals, casts.text_to_timestamp)
    utc = dt.timezone.utc
    assert got[0].astimezone(utc) == dt.datetime(2024, 1, 7, 10, tzinfo=utc)
    assert got[1].astimezone(utc) == dt.datetime(2024, 1, 7, 10, 0, 0, 500000, tzinfo=utc)
    assert got[2:] == [None] * 6


def test_inference_codes(spark):
    vals = ["007", "3000000000", "1.5", "2024-01-07T10:00:00", "TRUE", " 1", "x", None]
    got = _eval(spark, vals, casts.type_code)
    assert got == [0, 1, 2, 10, 20, 30, 30, None]


def test_column_type_from_codes(spark):
    df = spark.createDataFrame([(0, 2), (0, 1), (10, 10), (20, 20), (0, 10), (None, None)], "lo int, hi int")
    got = [r[0] for r in df.select(casts.type_of_codes(F.col("lo"), F.col("hi"))).collect()]
    assert got == ["double", "bigint", "timestamp", "boolean", "string", "string"]
