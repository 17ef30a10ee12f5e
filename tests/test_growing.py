"""A table that grows with its deliveries, over several loads of made-up files."""

from __future__ import annotations

import tempfile

import pytest

from tests.helpers import write_feed
from tripdrift.operators.conform import conformed_rows
from tripdrift.plans import growing
from tripdrift.plans.feeds import delivered_lines, expected_schema, manifest

KEYS = "tpep_pickup_datetime,tpep_dropoff_datetime,RatecodeID"
TIMES = "2024-01-07 10:00:00,2024-01-07T10:20:00.50"


def _extend(spark, target, texts, days=None):
    files = [(b, f"f{b}.csv", "a", f"2024-02-{(days or {}).get(b, b):02d} 00:00:00", None) for b in texts]
    root = write_feed(spark, files, texts)
    growing.extend_table(spark, manifest(spark, root), delivered_lines(spark, root), expected_schema(spark, root), target)


def _history(spark, target):
    return sorted(map(tuple, growing.schema_history(spark, target).collect()), key=str)


def test_columns_are_added_and_widened_and_old_rows_stay_readable(spark):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    _extend(spark, target, {
        2: [f"{KEYS},Fee,note,seen", f"{TIMES},1,007,,true"],
        1: [f"{KEYS},fee", f"{TIMES},1,3000000000"],  # arrives first
        3: ["no,keys", "1,2"],
    })
    assert _history(spark, target) == [
        (1, 1, "RatecodeID", "added", None, "int"), (1, 1, "fee", "added", None, "bigint"),
        (1, 1, "tpep_dropoff_datetime", "added", None, "timestamp"), (1, 1, "tpep_pickup_datetime", "added", None, "timestamp"),
        (2, 2, "note", "added", None, None), (2, 2, "seen", "added", None, "boolean")]

    later = {4: [f"note,{KEYS},FEE,fee", f"12.50,{TIMES},1.5,n/a,9"], 5: [f"{KEYS},extra"],
             1: [f"{KEYS},other", f"{TIMES},1,1"]}  # batch 1 is loaded already
    _extend(spark, target, later)
    assert _history(spark, target)[6:] == [
        (3, 4, "RatecodeID", "retyped", "int", "double"), (3, 4, "fee", "retyped", "bigint", "string"),
        (3, 4, "note", "retyped", None, "double"), (4, 5, "extra", "added", None, None)]
    _extend(spark, target, {6: [f"{KEYS},note", f"x,{TIMES.split(',')[1]},1,TRUE"], 7: later[4]})
    assert _history(spark, target)[10:] == [
        (5, 6, "note", "retyped", "double", "string"), (5, 6, "tpep_pickup_datetime", "retyped", "timestamp", "string")]

    rows = {r["batch_id"]: r["fields"].asDict() for r in growing.grown_table(spark, target).collect()}
    assert [rows[b]["fee"] for b in (1, 2, 4, 6, 7)] == ["3000000000", "007", "n/a", None, "n/a"]
    assert [rows[b]["note"] for b in (1, 2, 4, 6, 7)] == [None, None, "12.50", "TRUE", "12.50"]
    assert [rows[b]["RatecodeID"] for b in (1, 2, 4, 6, 7)] == [1.0, 1.0, 1.5, 1.0, 1.5]
    assert rows[2]["seen"] is True and rows[1]["tpep_pickup_datetime"] == "2024-01-07 10:00:00"
    assert rows[1]["tpep_dropoff_datetime"].isoformat(" ") == "2024-01-07 10:20:00.500000"


def test_a_load_that_was_cut_short_leaves_no_trace(spark, monkeypatch):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    _extend(spark, target, {1: [f"{KEYS}", f"{TIMES},1"]})
    before = _history(spark, target)
    monkeypatch.setattr(growing, "table_rows", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        _extend(spark, target, {2: [f"{KEYS},new", f"{TIMES},1,2"]})
    monkeypatch.undo()
    assert _history(spark, target) == before
    _extend(spark, target, {2: [f"{KEYS},new", f"{TIMES},1,2"]})
    assert _history(spark, target) == before + [(2, 2, "new", "added", None, "int")]
    assert growing.grown_table(spark, target).count() == 2


def test_nothing_accepted_gives_an_empty_table(spark):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    _extend(spark, target, {1: ["a,b", "1,2"]})
    assert _history(spark, target) == [] and growing.grown_table(spark, target).collect() == []


def test_every_line_is_stored(spark, sf0001):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    lines, schema = delivered_lines(spark, sf0001), expected_schema(spark, sf0001)
    growing.extend_table(spark, manifest(spark, sf0001), lines, schema, target)
    assert growing.grown_table(spark, target).count() == conformed_rows(lines, schema).count()
