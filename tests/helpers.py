"""Helpers for the tests: the test tables, made-up feeds and a DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb

TABLES = ("trip_records", "feed_files", "feed_lines", "trip_docs", "target_columns")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


TARGET_COLUMNS = [
    ("VendorID", 1, "int", False), ("tpep_pickup_datetime", 2, "timestamp", True),
    ("tpep_dropoff_datetime", 3, "timestamp", True), ("passenger_count", 4, "int", False),
    ("trip_distance", 5, "double", False), ("RatecodeID", 6, "int", True),
    ("store_and_fwd_flag", 7, "string", False), ("PULocationID", 8, "int", False),
    ("DOLocationID", 9, "int", False), ("payment_type", 10, "int", False),
    ("fare_amount", 11, "double", False), ("extra", 12, "double", False),
    ("mta_tax", 13, "double", False), ("tip_amount", 14, "double", False),
    ("tolls_amount", 15, "double", False), ("improvement_surcharge", 16, "double", False),
    ("total_amount", 17, "double", False), ("congestion_surcharge", 18, "double", False),
    ("airport_fee", 19, "double", False),
]


def write_feed(spark, files, texts, folder=None) -> str:
    """Write made-up delivery tables: ``files`` rows (batch_id, file_path, feed, arrived_at,
    byte_size) and ``texts`` {batch_id: [line, ...]}; returns the tables folder."""
    import datetime as _dt
    root = folder or tempfile.mkdtemp(prefix="tables-", dir="/tmp")
    spark.createDataFrame(
        [(b, p, f, _dt.datetime.fromisoformat(a), s) for b, p, f, a, s in files],
        "batch_id bigint, file_path string, feed string, arrived_at timestamp, byte_size bigint",
    ).write.mode("overwrite").parquet(f"{root}/feed_files.parquet")
    rows = [(b, i, line) for b, lines in texts.items() for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "batch_id bigint, line_no bigint, line string").write.mode(
        "overwrite").parquet(f"{root}/feed_lines.parquet")
    spark.createDataFrame(TARGET_COLUMNS, "column_name string, position int, type_name string, required boolean"
                          ).write.mode("overwrite").parquet(f"{root}/target_columns.parquet")
    return root


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    """Comparable form of a value from Spark or DuckDB."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(values) -> list:
    return sorted((tuple(norm(x) for x in r) for r in values), key=repr)


def assert_same(spark_df, con, sql: str):
    got_cols = spark_df.columns
    got = rows_of(spark_df.collect())
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = rows_of(res.fetchall())
    assert [c.lower() for c in got_cols] == [c.lower() for c in want_cols]
    assert len(got) == len(want)
    if got != want:
        extra = [r for r in got if r not in set(want)][:5]
        missing = [r for r in want if r not in set(got)][:5]
        raise AssertionError(f"rows differ; spark only: {extra}; sql only: {missing}")
