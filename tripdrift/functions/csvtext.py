"""Splitting one line of CSV text into fields, entirely with JVM-side expressions.

Fields are separated by commas.  A field that starts with a double quote runs
to its closing quote, may contain commas, reads a doubled quote as one and
loses its enclosing quotes.  A line without any quote is split on commas.  A
line with quotes is split by one regular expression that matches every field
followed by its comma (a comma is appended to the line), so the matches tile the
whole line and the field count is the number of matches; possessive quantifiers
keep the match linear even for notes thousands of characters long.

Splitting keeps the raw field texts.  Unquoting and the empty-to-NULL rule are
applied by :func:`field_value` to the fields a job actually reads, as plain
scalar expressions inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def split_fields(text: Column) -> Column:
    """Raw field texts of a line, quotes still in place; a blank line is one empty field."""
    return F.when(
        F.instr(text, '"') > 0,
        F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(FIELD_PATTERN), 1),
    ).otherwise(F.split(text, ",", -1))


def unquote(field: Column) -> Column:
    """Drop enclosing quotes and read doubled quotes as one."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    stripped = F.regexp_replace(F.regexp_extract(field, r'(?s)^"(.*)"$', 1), '""', '"')
    return F.when(quoted, stripped).otherwise(field)


def field_value(raw: Column) -> Column:
    """The value of one raw field: unquoted, NULL when empty."""
    return F.nullif(unquote(raw), F.lit(""))


def header_names(text: Column) -> Column:
    """Column names of a header line: unquoted, an empty name becomes ``_c`` + its 0-based index."""
    return F.transform(
        split_fields(text),
        lambda f, i: F.when(unquote(f) == "", F.concat(F.lit("_c"), i.cast("string")))
        .otherwise(unquote(f)),
    )
