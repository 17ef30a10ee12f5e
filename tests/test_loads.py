"""Laws of the feed loads, on small made-up deliveries that include odd rows."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from tests.helpers import write_feed
from tripdrift.plans import feeds, ingest
from tripdrift.schema import TRIP_SCHEMA

# Made-up deliveries for the test: two trips, written with blank, repeated, ragged
# and badly typed lines, a byte-order mark, carriage returns and a reordered header.
HEAD = ("VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID,"
        "store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,mta_tax,tip_amount,"
        "tolls_amount,improvement_surcharge,total_amount,congestion_surcharge,airport_fee")
ROW1 = "2,2024-01-07 10:00:00,2024-01-07 10:20:00.5,1,2.5,1,N,1,2,1,12.5,0,0.5,1,0,1,15,2.5,0"
ROW2 = "1,2024-01-08 11:00:00,2024-01-08 10:59:00,1.0,0.1,99, n,3,4,2,unknown,0,0.5,0,0,1,3,,"
# The same two trips with columns in another order and a free-text note added.
REORDERED_HEAD = ("tpep_dropoff_datetime,VendorID,tpep_pickup_datetime,RatecodeID,dispatch_note,"
                  "passenger_count,trip_distance,store_and_fwd_flag,PULocationID,DOLocationID,payment_type,"
                  "fare_amount,extra,mta_tax,tip_amount,tolls_amount,improvement_surcharge,total_amount,"
                  "congestion_surcharge,Airport_fee")
R_ROW1 = '2024-01-07 10:20:00.5,2,2024-01-07 10:00:00,1,"note, with ""quotes""",1,2.5,N,1,2,1,12.5,0,0.5,1,0,1,15,2.5,0'
R_ROW2 = "2024-01-08 10:59:00,1,2024-01-08 11:00:00,99,,1.0,0.1, n,3,4,2,unknown,0,0.5,0,0,1,3,,"

FILES = [
    (1, "inbound/a/2024/01/trips_2024-01_0001.csv", "a", "2024-02-01 00:00:00", None),
    (2, "inbound/b/2024/01/trips_2024-01_0002.csv", "b", "2024-02-02 00:00:00", None),
    (3, "inbound/a/2024/01/trips_2024-01_0003.csv", "a", "2024-02-03 00:00:00", 100),  # lost
    (4, "inbound/a/2024/01/trips_2024-01_0004.csv", "a", "2024-02-04 00:00:00", 0),    # empty
    (5, "inbound/b/2024/01/trips_2024-01_0005.csv", "b", "2024-02-05 00:00:00", None),  # no RatecodeID
    (6, "inbound/a/2024/01/trips_2024-01_0001.csv", "a", "2024-02-06 00:00:00", None),  # redelivery
    (7, "inbound/b/2024/01/trips_2024-01_0007.csv", "b", "2024-02-07 00:00:00", None),  # header only
]
TEXTS = {
    1: [HEAD + "\r", ROW1 + "\r", "", ROW2 + "\r", ROW2 + "\r"],
    2: ["\ufeff" + REORDERED_HEAD, R_ROW1, R_ROW2, "1,2"],
    5: [HEAD.replace("RatecodeID", "RateCode"), ROW1],
    6: [HEAD, ROW1],
    7: [HEAD],
}


def _tables(spark):
    return write_feed(spark, FILES, TEXTS)


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_conform_ignores_header_order(spark):
    root = _tables(spark)
    rows = ingest.conformed_ingest(spark, root)
    names = [c for c in rows.columns if c not in ("batch_id", "line_no")]
    one = _rows(rows.where("batch_id = 1 and line_no in (1, 3)"), names)
    two = _rows(rows.where("batch_id = 2 and line_no in (1, 2)"), names)
    assert one == two


def test_conformed_rows_and_rejections(spark):
    root = _tables(spark)
    rows = ingest.conformed_ingest(spark, root)
    counts = {r["batch_id"]: r["count"] for r in rows.groupBy("batch_id").count().collect()}
    # Repeated lines stay, blank lines go, ragged lines are kept padded.
    assert counts == {1: 3, 2: 3, 6: 1}
    r = rows.where("batch_id = 1 and line_no = 3").first()
    assert r["RatecodeID"] == 99 and r["passenger_count"] == 1 and r["fare_amount"] is None
    assert r["store_and_fwd_flag"] == " n" and r["airport_fee"] is None


def test_conforming_twice_changes_nothing(spark):
    from tripdrift.operators import conform
    from tripdrift.schema import TRIP_SCHEMA
    root = _tables(spark)
    once = ingest.conformed_ingest(spark, root)
    again = conform.conform(once, TRIP_SCHEMA, extra="keep")
    cols = once.columns
    assert _rows(once, cols) == _rows(again.select(*cols), cols)


def test_guarded_outcomes(spark):
    root = _tables(spark)
    out = {r["batch_id"]: (r["status"], list(r["missing"]), r["rows"])
           for r in ingest.guarded_ingest(spark, root).collect()}
    assert out == {
        1: ("loaded", [], 3), 2: ("loaded", [], 3),
        3: ("unreadable", [], 0),
        4: ("rejected", ["RatecodeID", "tpep_dropoff_datetime", "tpep_pickup_datetime"], 0),
        5: ("rejected", ["RatecodeID"], 0), 6: ("loaded", [], 1), 7: ("loaded", [], 0),
    }


def test_evolving_ingest_keeps_unexpected_fields(spark):
    root = _tables(spark)
    out = ingest.evolving_ingest(spark, root)
    note = out.where("batch_id = 2 and line_no = 1").first()
    assert note["dispatch_note"] == 'note, with "quotes"'
    assert note["duration"] == 1200 and note["rate_code_name"] == "Standard rate" and note["weekday"] == 1
    assert out.count() == 7


def test_missing_required_column_names_it_and_stores_nothing(spark):
    import pytest
    from tripdrift.operators.conform import MissingColumnsError
    root = _tables(spark)
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/collection"
    with pytest.raises(MissingColumnsError, match="RatecodeID"):
        ingest.append_batch(spark, feeds.delivered_lines(spark, root), feeds.expected_schema(spark, root), 5, target)
    assert not os.path.exists(target)


def test_redelivery_replaces_and_is_idempotent(spark):
    root = _tables(spark)
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/trips"
    files = spark.read.parquet(f"{root}/feed_files.parquet")
    lines = feeds.delivered_lines(spark, root)
    schema = feeds.expected_schema(spark, root)
    ingest.replace_by_path(files, lines, schema, target)
    first = ingest.current_rows(spark, target, schema)
    per_path = {r["file_path"]: r["b"] for r in first.groupBy("file_path").agg(F.collect_set("batch_id").alias("b")).collect()}
    assert per_path["inbound/a/2024/01/trips_2024-01_0001.csv"] == [6]
    before = _rows(first, first.columns)
    ingest.replace_by_path(files, lines, schema, target)
    after = ingest.current_rows(spark, target, schema)
    assert _rows(after, after.columns) == before

    # A later delivery of the same path that holds only a header empties it.
    path = "inbound/a/2024/01/trips_2024-01_0001.csv"
    root = write_feed(spark, [(8, path, "a", "2024-02-08 00:00:00", None)], {8: [HEAD]})
    ingest.replace_by_path(feeds.manifest(spark, root), feeds.delivered_lines(spark, root), schema, target)
    left = ingest.current_rows(spark, target, schema)
    assert _rows(left, left.columns) == [r for r in before if r[0] != path]


def test_ragged_and_scan(spark):
    root = _tables(spark)
    ragged = {(r["batch_id"], r["line_no"]): (r["header_fields"], r["line_fields"])
              for r in feeds.csv_ragged_rows(spark, root).collect()}
    assert ragged == {(2, 3): (20, 2)}
    scan = feeds.csv_scan(spark, root).where("batch_id = 2 and line_no = 3").orderBy("position").collect()
    assert [r["value"] for r in scan[:3]] == ["1", "2", None] and len(scan) == 20
    assert scan[0]["column_name"] == "tpep_dropoff_datetime"


def test_first_of_names_differing_in_case_wins(spark):
    head = HEAD + ",Airport_fee"
    files = [(1, "inbound/a/2024/01/trips_2024-01_0001.csv", "a", "2024-02-01 00:00:00", None)]
    root = write_feed(spark, files, {1: [head, ROW1.rsplit(",", 1)[0] + ",7,9"]})
    conformed = ingest.conformed_ingest(spark, root).first()
    stored = ingest.evolving_ingest(spark, root).first()
    assert conformed["airport_fee"] == 7.0 and stored["airport_fee"] == 7.0


def test_a_batch_with_only_a_header_counts_as_loaded(spark):
    got = ingest.resumable_ingest(spark, _tables(spark)).collect()
    assert sorted(map(tuple, got)) == [(1, 3), (2, 3), (6, 1), (7, 0)]


def test_lines_with_faults_are_set_aside(spark):
    got = {(r["batch_id"], r["line_no"]): (r["loaded"], r["faults"]) for r in ingest.quarantine_load(spark, _tables(spark)).collect()}
    assert got == {
        (1, 1): (True, []), (1, 3): (False, ["fare_amount"]), (1, 4): (False, ["fare_amount"]),
        (2, 1): (True, []), (2, 2): (False, ["fare_amount"]), (2, 3): (False, ["fields", "tpep_dropoff_datetime"]), (6, 1): (True, [])}


def test_trips_delivered_again_are_merged(spark):
    rows = ingest.conformed_trip_dedup(spark, _tables(spark)).collect()
    got = sorted((r["batch_id"], r["line_no"], r["copies"], r["batches"]) for r in rows)
    assert got == [(1, 1, 3, 3), (1, 3, 1, 1), (1, 4, 1, 1), (2, 2, 1, 1), (2, 3, 1, 1)]


def test_loads_without_an_accepted_batch_return_no_rows(spark):
    root = write_feed(spark, [FILES[4]], {5: TEXTS[5]})
    for load in (ingest.evolving_ingest, ingest.batch_enrich_load, ingest.resumable_ingest, ingest.redelivery_replace_load):
        assert load(spark, root).collect() == []


def test_view_gives_values_by_header_name(spark):
    counts = {r["batch_id"]: r["rows"] for r in feeds.temp_view(spark, _tables(spark)).collect()}
    assert counts == {1: 3, 2: 3, 5: 1, 6: 1, 7: 0}
    got = spark.sql(f"SELECT DISTINCT batch_id, fields['RatecodeID'] r, fields['dispatch_note'] n FROM {feeds.RAW_VIEW} "
                    "WHERE line_no = 1 AND batch_id IN (1, 2, 5)").collect()
    assert sorted((r["batch_id"], r["r"], r["n"]) for r in got) == [
        (1, "1", None), (2, "1", 'note, with "quotes"'), (5, None, None)]


def test_quarantine_load_checks_every_line_once(spark, sf0001, monkeypatch):
    read = spark.sparkContext.accumulator(0)
    plain = ingest.delivered_lines(spark, sf0001)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    monkeypatch.setattr(ingest, "delivered_lines", lambda *_: plain.mapInArrow(count, plain.schema))
    ingest.quarantine_load(spark, sf0001).collect()
    assert read.value <= 2 * plain.count()  # once for headers, once for data lines
