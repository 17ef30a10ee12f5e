"""Durations, calendar parts and rate-code lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripdrift.functions import codes, time


def test_duration_drops_fractions_before_subtracting(spark):
    df = spark.sql("SELECT timestamp'2024-01-01 00:00:00.9' a, timestamp'2024-01-01 00:00:01.1' b, "
                   "CAST(NULL AS TIMESTAMP) c")
    r = df.select(time.duration_seconds(F.col("a"), F.col("b")).alias("d"),
                  time.duration_seconds(F.col("b"), F.col("a")).alias("n"),
                  time.duration_seconds(F.col("a"), F.col("c")).alias("z")).first()
    assert (r["d"], r["n"], r["z"]) == (1, -1, None)


def test_weekday_counts_from_sunday(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 23, 59, tzinfo=dt.timezone.utc),)], "t timestamp")
    r = df.select(time.pickup_weekday(F.col("t")), time.pickup_month(F.col("t")),
                  time.pickup_year(F.col("t"))).first()
    assert tuple(r) == (1, 1, 2024)


def test_calendar_parts_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT CAST('2024-01-07 02:00:00Z' AS TIMESTAMP) t")
        r = df.select(time.pickup_weekday(F.col("t")), time.pickup_month(F.col("t"))).first()
        assert tuple(r) == (1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_rate_code_labels_and_misses(spark):
    df = spark.createDataFrame([(c,) for c in [1, 2, 3, 4, 5, 6, 0, 7, 99, None]], "c int")
    got = [r[0] for r in df.select(codes.rate_code_name(F.col("c"))).collect()]
    assert got == ["Standard rate", "JFK", "Newark", "Nassau or Westchester", "Negotiated fare",
                   "Group ride", None, None, None, None]


def test_as_written_map_and_known_codes(spark):
    df = spark.createDataFrame([(c,) for c in [1, 2, 3, 5, 6, 99, None]], "c int")
    rows = df.select(codes.map_lookup(codes.AS_WRITTEN_RATE_CODE_MAP, F.col("c")),
                     codes.is_known_code(F.col("c")), codes.known_code(F.col("c"))).collect()
    assert [tuple(r) for r in rows] == [(2, True, 1), (None, True, 2), (4, True, 3), (6, True, 5),
                                        (None, True, 6), (None, False, None), (None, None, None)]
