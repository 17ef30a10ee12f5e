"""Streaming enrichment and counters over landed trips arriving in load order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import time
from ..operators import enrich


def trip_features(trips: DataFrame) -> DataFrame:
    """Per arriving row: trip_id and the five derived trip features (stateless)."""
    d = enrich.derived_columns(F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"),
                               F.col("RatecodeID"))
    return trips.select("trip_id", *[d[n].alias(n) for n in enrich.DERIVED_COLUMNS])


def monthly_distinct_trips(trips: DataFrame) -> DataFrame:
    """Running distinct trips per pickup month; copies of a seen trip_id are ignored.

    The seen trip ids are streaming deduplication state and the counts are
    aggregation state, both kept in the checkpoint.  Rows count for their
    pickup month however late they arrive, so no watermark drops them.
    """
    unique = trips.select("trip_id", "tpep_pickup_datetime").dropDuplicates(["trip_id"])
    p = F.col("tpep_pickup_datetime")
    return unique.groupBy(time.pickup_year(p).alias("year"), time.pickup_month(p).alias("month")).agg(
        F.count(F.lit(1)).alias("trips"))


def hourly_counts(trips: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Trips per pickup hour; an hour closes once the watermark (latest pickup seen minus
    ``lateness``) passes its end, and rows arriving after that are dropped.

    A pickup later than its own landing is a clock error.  It would move the
    watermark years ahead, so such trips are left to :func:`future_pickups`.
    """
    return (
        trips.where("tpep_pickup_datetime <= loaded_at").select("trip_id", "tpep_pickup_datetime")
        .withWatermark("tpep_pickup_datetime", lateness)
        .groupBy(F.window("tpep_pickup_datetime", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(F.col("w.start").alias("hour_start"), F.col("w.end").alias("hour_end"), "trips")
    )


def future_pickups(trips: DataFrame) -> DataFrame:
    """Arriving trips picked up after they were landed, which no hourly count holds."""
    return trips.where("tpep_pickup_datetime > loaded_at").select("trip_id", "tpep_pickup_datetime", "loaded_at")
