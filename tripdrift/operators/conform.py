"""Conforming drifting batches to the expected schema.

Two forms of the same rules:

* Frame level, for one batch read as a DataFrame (for example from a CSV file):
  :func:`select_expected`, :func:`cast_expected` and :func:`conform`.
* Feed level, for all delivered batches at once: :func:`locate` finds, once per
  batch, where each expected column sits in that batch's header (names match
  case-insensitively, first match wins); :func:`expected_text` and
  :func:`expected_values` then pick and cast the fields of every data line with
  plain array lookups.  Batches never have to be processed one by one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import casts
from ..schema import ExpectedSchema, column_index, missing_required
from ..sources import feed


class MissingColumnsError(ValueError):
    """A batch lacks columns the expected schema requires."""

    def __init__(self, missing: list[str]):
        self.missing = sorted(missing)
        super().__init__("missing required columns: " + ", ".join(self.missing))


# ---- frame level ------------------------------------------------------------

def _find(df: DataFrame, name: str) -> str | None:
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    return None


def check_required(df: DataFrame, schema: ExpectedSchema) -> None:
    """Raise :class:`MissingColumnsError` naming every required column ``df`` lacks."""
    missing = [n for n in schema.required if _find(df, n) is None]
    if missing:
        raise MissingColumnsError(missing)


def select_expected(df: DataFrame, schema: ExpectedSchema) -> DataFrame:
    """Exactly the expected columns in schema order; absent optional ones are NULL text.

    Upstream additions are dropped.  Names match case-insensitively.
    """
    check_required(df, schema)
    out = []
    for c in schema.columns:
        src = _find(df, c.name)
        out.append((F.col(f"`{src}`") if src else F.lit(None).cast("string")).alias(c.name))
    return df.select(*out)


def cast_value(col: Column, dtype: T.DataType, type_name: str) -> Column:
    """Cast a column of any source type to an expected type; values that do not fit are NULL."""
    if isinstance(dtype, T.StringType) or isinstance(dtype, T.NullType):
        return casts.cast_text(col.cast("string"), type_name)
    if type_name == "string":
        return col.cast("string")
    if type_name == "timestamp":
        if isinstance(dtype, T.TimestampType):
            return col
        if isinstance(dtype, T.TimestampNTZType):
            return F.concat(col.cast("string"), F.lit("Z")).try_cast("timestamp")
        return casts.text_to_timestamp(col.cast("string"))
    if isinstance(dtype, (T.IntegralType, T.DecimalType, T.FloatType, T.DoubleType)):
        if type_name == "double":
            return col.try_cast("double")
        whole = col == F.floor(col) if not isinstance(dtype, T.IntegralType) else F.lit(True)
        return F.when(whole, col.try_cast("int"))
    return casts.cast_text(col.cast("string"), type_name)


def cast_expected(df: DataFrame, schema: ExpectedSchema) -> DataFrame:
    """Cast every expected column present in ``df`` to its expected type, in place."""
    exprs = {}
    for c in schema.columns:
        src = _find(df, c.name)
        if src is not None:
            exprs[src] = cast_value(F.col(f"`{src}`"), df.schema[src].dataType, c.type_name)
    return df.withColumns(exprs) if exprs else df


def conform(df: DataFrame, schema: ExpectedSchema, extra: str = "drop") -> DataFrame:
    """Cast to the expected types, then keep only expected columns (``extra="drop"``)
    or keep unexpected ones after them (``extra="keep"``)."""
    check_required(df, schema)
    typed = cast_expected(df, schema)
    cols = []
    for c in schema.columns:
        src = _find(typed, c.name)
        if src is None:
            cols.append(F.lit(None).cast(casts.SPARK_TYPES[c.type_name]).alias(c.name))
        else:
            cols.append(F.col(f"`{src}`").alias(c.name))
    if extra == "keep":
        expected = {n.lower() for n in schema.names}
        cols += [F.col(f"`{c}`") for c in typed.columns if c.lower() not in expected]
    elif extra != "drop":
        raise ValueError("extra must be 'drop' or 'keep'")
    return typed.select(*cols)


# ---- feed level -------------------------------------------------------------

def _idx(i: int) -> str:
    return f"__idx{i}"


def locate(heads: DataFrame, schema: ExpectedSchema) -> DataFrame:
    """Per batch: columns, missing required names, and the header index of each expected column."""
    cols = F.col("columns")
    return heads.select(
        "batch_id", "columns",
        missing_required(cols, schema).alias("missing"),
        *[column_index(cols, c.name).alias(_idx(i)) for i, c in enumerate(schema.columns)],
    )


def located_records(lines: DataFrame, schema: ExpectedSchema, accepted_only: bool) -> DataFrame:
    """Non-blank data lines joined with their batch's located header."""
    loc = locate(feed.headers(lines), schema)
    if accepted_only:
        loc = loc.where(F.size("missing") == 0)
    return feed.records(lines).join(loc, "batch_id")


def expected_text(rows: DataFrame, schema: ExpectedSchema, keep: tuple[str, ...] = ()) -> DataFrame:
    """batch_id, line_no, then each expected column as delivered text (NULL where absent).

    One array function picks all fields: code for every single column would grow
    beyond what the JVM compiles.
    """
    places = F.array(*[F.col(_idx(i)) for i in range(len(schema.columns))])
    texts = F.transform(places, lambda i: feed.value_at(F.col("vals"), i)).alias("__texts")
    return rows.select("batch_id", "line_no", *keep, texts).select(
        "batch_id", "line_no", *keep, *[F.col("__texts")[i].alias(c.name) for i, c in enumerate(schema.columns)])


def _cast_to(type_name: str) -> Callable[[Column], Column]:
    return lambda text: casts.cast_text(text, type_name)


def expected_values(text: DataFrame, schema: ExpectedSchema, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cast the expected text columns to their expected types, those of one type together (see :func:`expected_text`)."""
    by_type: dict[str, list[str]] = {}
    for c in schema.columns:
        by_type.setdefault(c.type_name, []).append(c.name)
    typed = [F.transform(F.array(*[F.col(f"`{n}`") for n in names]), _cast_to(t)).alias(f"__{t}")
             for t, names in by_type.items()]
    return text.select("batch_id", "line_no", *keep, *typed).select(
        "batch_id", "line_no", *keep,
        *[F.col(f"__{c.type_name}")[by_type[c.type_name].index(c.name)].alias(c.name) for c in schema.columns])


def conformed_rows(lines: DataFrame, schema: ExpectedSchema, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed expected columns of every data line of every accepted batch."""
    rows = located_records(lines, schema, accepted_only=True)
    return expected_values(expected_text(rows, schema, keep), schema, keep)
