"""Strict casts from delivered text to the expected column types.

A delivered value either has the exact form of its type or becomes NULL; a bad
value never fails the batch.  The forms:

* int: optional sign and digits, optionally a point followed only by zeros
  (``1.0`` is 1, ``1.5`` is NULL), within 32-bit range; spaces around are ignored.
* double: a decimal number with optional sign, fraction and exponent; spaces
  around are ignored.
* timestamp: exactly ``yyyy-MM-dd HH:mm:ss`` with an optional point and one to
  six fraction digits, read as a UTC instant; other layouts, surrounding spaces
  and impossible dates give NULL.
* string: the text unchanged.

The same module holds the tests used by type inference, which is stricter about
spaces and accepts a ``T`` between date and time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import time

# Text forms accepted by the expected-type casts.
INT_TEXT = r"^[+-]?[0-9]+(\.0*)?$"
DOUBLE_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"

# Text forms used by type inference.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
INFER_TIMESTAMP_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
)
# A plain decimal number as stored in JSON text: no spaces, no exponent.
PLAIN_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"

EXPECTED_TYPES = ("int", "double", "timestamp", "string")
SPARK_TYPES = {"int": "int", "bigint": "bigint", "double": "double",
               "timestamp": "timestamp", "string": "string", "boolean": "boolean"}


def text_to_int(text: Column) -> Column:
    """Delivered text as an int by the expected-type rule, else NULL."""
    t = F.trim(text)
    return F.when(t.rlike(INT_TEXT), F.regexp_extract(t, r"^([+-]?[0-9]+)", 1).try_cast("int"))


def text_to_double(text: Column) -> Column:
    """Delivered text as a double by the expected-type rule, else NULL."""
    t = F.trim(text)
    return F.when(t.rlike(DOUBLE_TEXT), t.try_cast("double"))


def text_to_timestamp(text: Column) -> Column:
    """Exact ``yyyy-MM-dd HH:mm:ss[.f{1,6}]`` read as a UTC instant, whatever the session zone."""
    return F.when(
        text.rlike(TIMESTAMP_TEXT), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def cast_text(text: Column, type_name: str) -> Column:
    """Cast delivered text to one of the expected types, NULL where it does not fit."""
    if type_name == "int":
        return text_to_int(text)
    if type_name == "double":
        return text_to_double(text)
    if type_name == "timestamp":
        return text_to_timestamp(text)
    if type_name == "string":
        return text.cast("string")
    raise ValueError(f"unsupported expected type: {type_name}")


# ---- type inference -------------------------------------------------------

INFERENCE_ORDER = ("int", "bigint", "double", "timestamp", "boolean")


# Per-value type codes for inference: numbers are ordered by width; the other
# kinds only combine with themselves.
TYPE_CODES = {"int": 0, "bigint": 1, "double": 2, "timestamp": 10, "boolean": 20, "string": 30}


def type_code(value: Column) -> Column:
    """The narrowest inference type a text value fits, as a code of :data:`TYPE_CODES`; NULL for NULL."""
    integer = value.rlike(INTEGER_TEXT)
    return (
        F.when(value.isNull(), F.lit(None).cast("int"))
        .when(integer & value.try_cast("int").isNotNull(), F.lit(0))
        .when(integer & value.try_cast("bigint").isNotNull(), F.lit(1))
        .when(value.rlike(DOUBLE_TEXT), F.lit(2))
        .when(inferred_timestamp(value).isNotNull(), F.lit(10))
        .when(F.lower(value).isin("true", "false"), F.lit(20))
        .otherwise(F.lit(30))
    )


def type_of_codes(lowest: Column, highest: Column) -> Column:
    """Column type from the smallest and largest value code (NULL when no values)."""
    return (
        F.when(highest.isNull(), F.lit("string"))
        .when(highest <= 2, F.element_at(F.array(F.lit("int"), F.lit("bigint"), F.lit("double")),
                                         (highest + 1).cast("int")))
        .when((lowest == 10) & (highest == 10), F.lit("timestamp"))
        .when((lowest == 20) & (highest == 20), F.lit("boolean"))
        .otherwise(F.lit("string"))
    )


def inferred_timestamp(value: Column) -> Column:
    """Timestamp value of text that inference accepts (space or ``T`` between date and time)."""
    return F.when(
        value.rlike(INFER_TIMESTAMP_TEXT),
        F.concat(F.regexp_replace(value, "T", " "), F.lit("Z")).try_cast("timestamp"),
    )


def inferred_value(value: Column, type_name: str) -> Column:
    """A text value as the type inferred for its column, NULL where it does not fit."""
    if type_name == "timestamp":
        return inferred_timestamp(value)
    return value.try_cast(type_name)


def typed_text(value: Column, type_name: str) -> Column:
    """The plain text of a typed value: what :func:`inferred_value` reads, in its usual spelling."""
    return time.utc_text(value) if type_name == "timestamp" else value.cast("string")
