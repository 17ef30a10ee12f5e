"""Streaming jobs: restarts resume from the checkpoint and results do not depend on batching."""

from __future__ import annotations

import datetime as dt
import tempfile

from tripdrift.streaming import documents as doc_stream
from tripdrift.streaming import sinks
from tripdrift.streaming import trips as trip_stream

UTC = dt.timezone.utc
TRIP_SCHEMA = ("trip_id bigint, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, "
               "RatecodeID int, loaded_at timestamp")


# Trips and documents in these tests are made up.
def _trips(spark, rows, folder):
    spark.createDataFrame(rows, TRIP_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _t(h, m=0):
    return dt.datetime(2024, 1, 7, h, m, tzinfo=UTC)


def test_trip_features_resume_without_loss_or_repeat(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = f"{run}/source"
    _trips(spark, [(1, _t(10), _t(10, 5), 1, _t(11)), (1, _t(10), _t(10, 5), 1, _t(11))], src)

    def start():
        stream = spark.readStream.schema(TRIP_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
        return sinks.start_append(trip_stream.trip_features(stream), f"{run}/sink", f"{run}/cp")

    start().awaitTermination()
    _trips(spark, [(2, _t(12), None, 7, _t(13))], src)
    start().awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{run}/sink").collect())
    assert got == [(1, 300, "Standard rate", 1, 2024, 1), (1, 300, "Standard rate", 1, 2024, 1),
                   (2, None, None, 1, 2024, 1)]


def test_monthly_counts_ignore_copies_across_restarts(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = f"{run}/source"
    _trips(spark, [(1, _t(10), None, 1, _t(11)), (2, _t(10), None, 1, _t(11))], src)

    def start():
        stream = spark.readStream.schema(TRIP_SCHEMA).parquet(src)
        return sinks.start_snapshot(trip_stream.monthly_distinct_trips(stream), f"{run}/out", f"{run}/cp")

    start().awaitTermination()
    # A copy of trip 1 arrives late, with a new trip from an earlier month.
    late = dt.datetime(2023, 12, 31, 23, tzinfo=UTC)
    _trips(spark, [(1, _t(10), None, 1, _t(20)), (3, late, None, 1, _t(20))], src)
    start().awaitTermination()
    got = sorted(tuple(r) for r in sinks.read_snapshot(spark, f"{run}/out").collect())
    assert got == [(2023, 12, 1), (2024, 1, 2)]


def test_a_pickup_years_ahead_closes_no_hours(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = f"{run}/source"
    ahead = dt.datetime(2030, 1, 1, tzinfo=UTC)
    _trips(spark, [(1, _t(10), None, 1, _t(11)), (2, ahead, None, 1, _t(11))], src)

    def start():
        stream = spark.readStream.schema(TRIP_SCHEMA).parquet(src)
        return sinks.start_append(trip_stream.hourly_counts(stream), f"{run}/sink", f"{run}/cp")

    start().awaitTermination()
    _trips(spark, [(3, _t(10, 30), None, 1, _t(12)), (4, _t(12), None, 1, _t(13))], src)
    start().awaitTermination()
    _trips(spark, [(5, _t(20), None, 1, _t(21))], src)
    start().awaitTermination()
    got = sorted((r["hour_start"].astimezone(UTC).hour, r["trips"]) for r in spark.read.parquet(f"{run}/sink").collect())
    assert got == [(10, 2), (12, 1)]
    assert [r["trip_id"] for r in trip_stream.future_pickups(spark.read.parquet(src)).collect()] == [2]


def test_doc_dedup_keeps_first_copy_whatever_the_batching(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = f"{run}/source"
    schema = "doc_id string, batch string, loaded_at timestamp, doc string"
    # Made-up documents; copies of one text arrive out of order within and across files.
    spark.createDataFrame([("b", "L1", _t(2), '{"a": 1}'), ("a", "L1", _t(2), '{"a": 1}'),
                           ("c", "L1", _t(3), '{"a": 2}')], schema).coalesce(1).write.parquet(src)

    def start():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
        return doc_stream.start_first_copies(stream, f"{run}/log", f"{run}/cp")

    start().awaitTermination()
    spark.createDataFrame([("z", "L1", _t(1), '{"a": 2}'), ("d", "L2", _t(4), '{"a": 1}')],
                          schema).coalesce(1).write.mode("append").parquet(src)
    start().awaitTermination()
    got = sorted((r["doc_id"], r["batch"], r["doc"]) for r in doc_stream.read_first_copies(spark.read.parquet(src), f"{run}/log").collect())
    assert got == [("a", "L1", '{"a": 1}'), ("d", "L2", '{"a": 1}'), ("z", "L1", '{"a": 2}')]
