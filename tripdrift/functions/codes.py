"""Rate-code lookups: the known codes, their labels, and the literal-map lookup."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rate codes of the trip records and their labels, spelled as published.
RATE_CODE_LABELS = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}

KNOWN_RATE_CODES = tuple(RATE_CODE_LABELS)

# A literal map from codes to codes, {1: 2, 3: 4, 5: 6}: the map that results when
# only the codes of the label table are paired up, kept as the literal-map example.
AS_WRITTEN_RATE_CODE_MAP = {1: 2, 3: 4, 5: 6}


def literal_map(mapping: dict) -> Column:
    """A constant map column; Catalyst folds it into the generated code."""
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))


def map_lookup(mapping: dict, key: Column) -> Column:
    """Value for ``key`` in a literal map; a missing or NULL key gives NULL."""
    return F.when(key.isNotNull(), F.try_element_at(literal_map(mapping), key))


def is_known_code(code: Column) -> Column:
    """True for codes 1-6, false for any other code, NULL for NULL."""
    return code.isin(*KNOWN_RATE_CODES)


def known_code(code: Column) -> Column:
    """The code where it is a known one, else NULL (no else branch)."""
    return F.when(is_known_code(code), code)


def rate_code_name(code: Column) -> Column:
    """Label of a rate code; unknown or missing codes get NULL."""
    return map_lookup(RATE_CODE_LABELS, code.cast("int"))
