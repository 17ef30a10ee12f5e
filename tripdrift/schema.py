"""The expected trip schema: ordered columns, their types and which are required.

The expected schema is a small, fixed table (one row per expected column).  It
is read once on the driver, because it decides the shape of the conformed
output; it never grows with the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .functions import casts


@dataclass(frozen=True)
class ExpectedColumn:
    name: str
    type_name: str
    required: bool


@dataclass(frozen=True)
class ExpectedSchema:
    columns: tuple[ExpectedColumn, ...]

    @classmethod
    def from_table(cls, target_columns: DataFrame) -> "ExpectedSchema":
        rows = (
            target_columns.select("column_name", "position", "type_name", "required")
            .orderBy("position")
            .collect()
        )
        cols = tuple(
            ExpectedColumn(r["column_name"], r["type_name"].lower(), bool(r["required"]))
            for r in rows
        )
        for c in cols:
            if c.type_name not in casts.EXPECTED_TYPES:
                raise ValueError(f"unsupported expected type {c.type_name!r} for {c.name}")
        return cls(cols)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return sorted(c.name for c in self.columns if c.required)

    def type_of(self, name: str) -> str:
        for c in self.columns:
            if c.name.lower() == name.lower():
                return c.type_name
        raise KeyError(name)

    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {casts.SPARK_TYPES[c.type_name]}" for c in self.columns)


def missing_required(columns: F.Column, schema: ExpectedSchema) -> F.Column:
    """Required names (spelled as expected, sorted) that a header lacks, compared case-insensitively."""
    lowered = F.transform(columns, F.lower)
    required = F.array(*[F.lit(n) for n in schema.required]).cast("array<string>")
    return F.filter(required, lambda r: ~F.array_contains(lowered, F.lower(r)))


def column_index(columns: F.Column, name: str) -> F.Column:
    """1-based position of the first header name equal to ``name`` ignoring case; NULL if none."""
    pos = F.array_position(F.transform(columns, F.lower), F.lit(name.lower()))
    return F.when(pos > 0, pos.cast("int"))


# The expected schema of yellow-cab trip files: name, type and whether required,
# in column order.
TRIP_COLUMNS = (
    ("VendorID", "int", False),
    ("tpep_pickup_datetime", "timestamp", True),
    ("tpep_dropoff_datetime", "timestamp", True),
    ("passenger_count", "int", False),
    ("trip_distance", "double", False),
    ("RatecodeID", "int", True),
    ("store_and_fwd_flag", "string", False),
    ("PULocationID", "int", False),
    ("DOLocationID", "int", False),
    ("payment_type", "int", False),
    ("fare_amount", "double", False),
    ("extra", "double", False),
    ("mta_tax", "double", False),
    ("tip_amount", "double", False),
    ("tolls_amount", "double", False),
    ("improvement_surcharge", "double", False),
    ("total_amount", "double", False),
    ("congestion_surcharge", "double", False),
    ("airport_fee", "double", False),
)

TRIP_SCHEMA = ExpectedSchema(tuple(ExpectedColumn(n, t, r) for n, t, r in TRIP_COLUMNS))
