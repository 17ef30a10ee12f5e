"""Trip enrichment: duration, rate-code label and pickup calendar parts.

Every step is a narrow projection, so a chain of them collapses into one
``Project`` inside whole-stage generated code and never shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType, TimestampType

from ..functions import codes, casts, time

DERIVED_COLUMNS = ("duration", "rate_code_name", "month", "year", "weekday")


@dataclass(frozen=True)
class TripColumns:
    """Names of the columns the enrichment reads; the defaults are the taxi trip names."""

    pickup: str = "tpep_pickup_datetime"
    dropoff: str = "tpep_dropoff_datetime"
    rate_code: str = "RatecodeID"


TRIP = TripColumns()


def parse_timestamp(df: DataFrame, name: str) -> DataFrame:
    """Replace column ``name`` in place by its timestamp value.

    Timestamps pass through unchanged (fraction kept); text must be exactly
    ``yyyy-MM-dd HH:mm:ss`` with an optional fraction, anything else is NULL;
    other types are read through their text.
    """
    dtype = df.schema[name].dataType
    c = F.col(f"`{name}`")
    if isinstance(dtype, TimestampType):
        parsed = c
    elif isinstance(dtype, TimestampNTZType):
        parsed = F.concat(c.cast("string"), F.lit("Z")).try_cast("timestamp")
    elif isinstance(dtype, StringType):
        parsed = casts.text_to_timestamp(c)
    else:
        parsed = casts.text_to_timestamp(c.cast("string"))
    return df.withColumn(name, parsed)


def with_duration(df: DataFrame, cols: TripColumns = TRIP) -> DataFrame:
    """Append ``duration``: whole epoch seconds of dropoff minus those of pickup."""
    return df.withColumn(
        "duration", time.duration_seconds(F.col(cols.pickup), F.col(cols.dropoff))
    )


def with_rate_code_name(df: DataFrame, cols: TripColumns = TRIP) -> DataFrame:
    """Append ``rate_code_name``, the label of the rate code."""
    return df.withColumn("rate_code_name", codes.rate_code_name(F.col(cols.rate_code)))


def with_calendar(df: DataFrame, cols: TripColumns = TRIP) -> DataFrame:
    """Parse pickup in place, then add its month, year and weekday (1 = Sunday)."""
    df = parse_timestamp(df, cols.pickup)
    pickup = F.col(cols.pickup)
    return df.withColumns({
        "month": time.pickup_month(pickup),
        "year": time.pickup_year(pickup),
        "weekday": time.pickup_weekday(pickup),
    })


def enrich_trips(df: DataFrame, cols: TripColumns = TRIP) -> DataFrame:
    """Parse both times, then append duration, rate_code_name, month, year, weekday."""
    df = parse_timestamp(parse_timestamp(df, cols.pickup), cols.dropoff)
    return with_calendar(with_rate_code_name(with_duration(df, cols), cols), cols)


def derived_columns(pickup: F.Column, dropoff: F.Column, rate_code: F.Column) -> dict:
    """The five derived columns as expressions over already typed inputs."""
    return {
        "duration": time.duration_seconds(pickup, dropoff),
        "rate_code_name": codes.rate_code_name(rate_code),
        "month": time.pickup_month(pickup),
        "year": time.pickup_year(pickup),
        "weekday": time.pickup_weekday(pickup),
    }
