"""CSV files on storage: per-batch reads, ragged rows, missing files, file-based loads."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from tripdrift.__main__ import main
from tripdrift.plans import files as file_loads
from tripdrift.schema import TRIP_SCHEMA
from tripdrift.sources import csvfiles


# The CSV files below are made up for the tests.
def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_inference_and_quoted_values(spark, folder):
    p = _write(folder, "a.csv", 'id,big,city,empty\n007,3000000000,"Zürich, 東京",\n8,1,x,\n')
    df = csvfiles.read_csv(spark, p)
    assert dict(df.dtypes) == {"id": "int", "big": "bigint", "city": "string", "empty": "string"}
    assert sorted(r["city"] for r in df.collect()) == ["Zürich, 東京", "x"]


def test_ragged_rows_are_padded_or_cut(spark, folder):
    p = _write(folder, "r.csv", "a,b,c\n1,2\n1,2,3,4\n")
    rows = {tuple(r) for r in csvfiles.read_csv(spark, p, infer=False).collect()}
    assert rows == {("1", "2", None), ("1", "2", "3")}


def test_missing_file_raises_or_is_skipped(spark, folder):
    ok = _write(folder, "ok.csv", "a\n1\n")
    missing = os.path.join(folder, "missing.csv")
    with pytest.raises(AnalysisException):
        csvfiles.read_batches(spark, [missing, ok])
    read = csvfiles.read_batches(spark, [missing, ok], on_error="skip")
    assert [p for p, _ in read.frames] == [ok] and read.skipped[0][0] == missing


def test_outside_stores_get_plain_fields(spark, folder):
    head = ",".join(c.name for c in TRIP_SCHEMA.columns)
    row = "2,2024-01-07 10:00:00,2024-01-07 10:20:00,1,2.5,1,N,1,2,1,12.5,0,0.5,1,0,1,15,2.5,0"
    a = _write(folder, "a.csv", head + "\n" + row + "\n")
    out = os.path.join(folder, "store")
    assert main([a, "--format", "json", "--option", f"path={out}"]) == 0
    stored = spark.read.json(out).first()
    assert (stored["VendorID"], stored["duration"], stored["_batch"]) == (2, 1200, a)


def test_conform_files_combines_by_name(spark, folder):
    head = ",".join(c.name for c in TRIP_SCHEMA.columns)
    row = "2,2024-01-07 10:00:00,2024-01-07 10:20:00,1,2.5,1,N,1,2,1,12.5,0,0.5,1,0,1,15,2.5,0"
    a = _write(folder, "a.csv", head + "\n" + row + "\n")
    cols = [c.name for c in TRIP_SCHEMA.columns]
    order = cols[::-1]
    vals = row.split(",")[::-1]
    b = _write(folder, "b.csv", ",".join(order) + "\n" + ",".join(vals) + "\n")
    df = file_loads.conform_files(spark, [a, b], TRIP_SCHEMA)
    rows = {tuple(r[c] for c in cols) for r in df.collect()}
    assert len(rows) == 1
