"""Splitting delivered lines into fields, headers into names."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripdrift.functions.csvtext import field_value, header_names, split_fields


def field_values(text):
    return F.transform(split_fields(text), field_value)


def _split(spark, lines, fn):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("s"))).collect()]


def test_quoted_fields_keep_commas_and_doubled_quotes(spark):
    got = _split(spark, ['a,"Zürich, 東京","say ""hi""",,x'], field_values)
    assert got == [["a", "Zürich, 東京", 'say "hi"', None, "x"]]


def test_field_counts_of_odd_lines(spark):
    lines = [",", ",,", "a", "a,", '"x,y",z', '"unclosed,d', "a b , c "]
    got = _split(spark, lines, split_fields)
    assert [len(x) for x in got] == [2, 3, 1, 2, 2, 2, 2]
    assert got[-1] == ["a b ", " c "]


def test_empty_quoted_field_is_null_and_spaces_are_kept(spark):
    assert _split(spark, ['"",  ,"  pad  "'], field_values) == [[None, "  ", "  pad  "]]


def test_long_quoted_note_does_not_overflow(spark):
    note = '"' + ("word, " * 5000) + '""quoted"""'
    got = _split(spark, ["1," + note + ",2"], field_values)
    assert len(got[0]) == 3 and got[0][2] == "2" and got[0][1].endswith('"quoted"')


def test_header_names_fill_empty_names(spark):
    assert _split(spark, ["a,,x.y,"], header_names) == [["a", "_c1", "x.y", "_c3"]]
