"""Jobs without a SQL statement of their result: checked against brute force, round trips
or agreement with the exact job."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

from tests.helpers import duck
from tripdrift.plans import feeds, trips
from tripdrift.streaming import sinks
from tripdrift.streaming import trips as trip_stream

LABEL_SQL = ("CASE RatecodeID WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark' "
             "WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride' END")


def test_duration_quantiles_within_rank_error(spark, sf001):
    got = {r["rate_code_name"]: r for r in trips.approx_duration_quantiles(spark, sf001).collect()}
    con = duck(sf001)
    rows = con.execute(f"""
        SELECT {LABEL_SQL} AS label,
               CAST(floor(epoch_us(tpep_dropoff_datetime) / 1e6) AS BIGINT)
               - CAST(floor(epoch_us(tpep_pickup_datetime) / 1e6) AS BIGINT) AS d
        FROM (SELECT * FROM trip_records QUALIFY row_number() OVER (PARTITION BY trip_id) = 1)
        WHERE tpep_dropoff_datetime IS NOT NULL""").fetchall()
    groups: dict = {}
    for label, d in rows:
        groups.setdefault(label, []).append(d)
    assert set(groups) == set(got)
    for label, values in groups.items():
        n = len(values)
        assert got[label]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            r = math.ceil(q * n)
            v = got[label][col]
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert v in values and below < r + 0.01 * n and at_or_below >= r - 0.01 * n


def test_zone_pairs_within_five_percent(spark, sf001):
    got = {(r["year"], r["month"]): r["pairs"] for r in trips.approx_zone_pairs_per_month(spark, sf001).collect()}
    exact = dict(((y, m), n) for y, m, n in duck(sf001).execute("""
        SELECT CAST(year(tpep_pickup_datetime AT TIME ZONE 'UTC') AS INTEGER),
               CAST(month(tpep_pickup_datetime AT TIME ZONE 'UTC') AS INTEGER),
               count(DISTINCT (PULocationID, DOLocationID)) FROM trip_records GROUP BY 1, 2""").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_sampled_inference_agrees_with_full_inference(spark, sf001):
    full = {(r["batch_id"], r["position"]): r["inferred_type"]
            for r in feeds.csv_infer_schema(spark, sf001).collect()}
    everything = {(r["batch_id"], r["position"]): r["inferred_type"]
                  for r in feeds.sampled_schema_inference(spark, sf001, fraction=1.0).collect()}
    assert everything == full
    sampled = {(r["batch_id"], r["position"]): r["inferred_type"]
               for r in feeds.sampled_schema_inference(spark, sf001, fraction=0.3).collect()}
    assert set(sampled) == set(full)
    agree = sum(1 for k in full if sampled[k] == full[k]) / len(full)
    assert agree >= 0.8


def test_windowed_counts_close_hours_and_drop_late_rows(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = "trip_id bigint, tpep_pickup_datetime timestamp, loaded_at timestamp"
    utc = dt.timezone.utc

    def land(rows):
        spark.createDataFrame([(*row, row[1] + dt.timedelta(hours=2)) for row in rows], schema).coalesce(1).write.mode("append").parquet(f"{run}/src")

    def start():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{run}/src")
        return sinks.start_append(trip_stream.hourly_counts(stream, "1 hour"), f"{run}/out", f"{run}/cp")

    # Made-up pickups: hour 10 twice, then hour 13 moves the watermark to 12:00.
    land([(1, dt.datetime(2024, 1, 7, 10, 5, tzinfo=utc)), (2, dt.datetime(2024, 1, 7, 10, 50, tzinfo=utc))])
    land([(3, dt.datetime(2024, 1, 7, 13, 0, tzinfo=utc))])
    start().awaitTermination()
    # A row for hour 10 arriving after the watermark passed is dropped; hour 14 closes hour 13.
    land([(4, dt.datetime(2024, 1, 7, 10, 30, tzinfo=utc))])
    land([(5, dt.datetime(2024, 1, 7, 15, 30, tzinfo=utc))])
    start().awaitTermination()
    got = sorted((r["hour_start"].astimezone(utc).hour, r["trips"]) for r in spark.read.parquet(f"{run}/out").collect())
    assert got == [(10, 2), (13, 1)]


def test_column_profile_is_within_five_percent_and_ignores_copies(spark, sf001):
    got = {(r["month"], r["column_name"]): r for r in trips.landed_column_profile(spark, sf001).collect()}
    path, con = f"{sf001}/trip_records.parquet", duck(sf001)
    names = [r[0] for r in con.execute(f"DESCRIBE SELECT * FROM '{path}'").fetchall()]
    numbers = set(names) - {"tpep_pickup_datetime", "tpep_dropoff_datetime", "store_and_fwd_flag", "loaded_at"}
    checked = 0
    for name in names:
        low, high = (f'min("{name}")::DOUBLE', f'max("{name}")::DOUBLE') if name in numbers else ("NULL", "NULL")
        for month, n, nulls, distinct, lowest, highest in con.execute(f"""
                SELECT date_trunc('month', loaded_at AT TIME ZONE 'UTC')::DATE, count(*), count(*) - count("{name}"),
                       count(DISTINCT "{name}"), {low}, {high}
                FROM (SELECT DISTINCT ON (trip_id) * FROM trip_records) GROUP BY 1""").fetchall():
            r = got[month, name]
            assert (r["trips"], r["nulls"], r["lowest"], r["highest"]) == (n, nulls, lowest, highest)
            assert abs(r["distinct_values"] - distinct) <= 0.05 * distinct
            checked += 1
    assert checked == len(got)
