"""Jobs over the landed trip records: per-row features and trip statistics.

Landed trips may be sent twice as exact copies sharing a trip_id.  Per-row
features keep copies (one output row per input row); statistics count each
trip once, removing copies with one aggregation keyed by trip_id over only the
columns the statistic needs.

Each ``*_SQL`` constant states the same result in plain SQL over the input
tables; the test suite runs it in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, LongType, NumericType, StringType, TimestampType

from ..functions import codes, time
from ..operators import dedup, enrich
from ..tables import read_table

def _pickup():
    return F.col("tpep_pickup_datetime")


def _dropoff():
    return F.col("tpep_dropoff_datetime")


def _code():
    return F.col("RatecodeID")

# Shared SQL fragments (DuckDB): whole epoch seconds, UTC calendar parts, labels.
_EPOCH = "CAST(floor(epoch_us({c}) / 1000000.0) AS BIGINT)"
_DURATION = (f"({_EPOCH.format(c='tpep_dropoff_datetime')} - "
             f"{_EPOCH.format(c='tpep_pickup_datetime')})")
_LABEL = ("CASE RatecodeID WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark' "
          "WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare' "
          "WHEN 6 THEN 'Group ride' END")
_MONTH = "CAST(month(tpep_pickup_datetime AT TIME ZONE 'UTC') AS INTEGER)"
_YEAR = "CAST(year(tpep_pickup_datetime AT TIME ZONE 'UTC') AS INTEGER)"
_WEEKDAY = "CAST(dayofweek(tpep_pickup_datetime AT TIME ZONE 'UTC') + 1 AS INTEGER)"
_DEDUP = "(SELECT * FROM trip_records QUALIFY row_number() OVER (PARTITION BY trip_id) = 1)"


def _trips(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trip_records")


def _unique_trips(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    """Landed trips with copies removed, carrying only ``cols`` besides trip_id."""
    return dedup.drop_copies(_trips(spark, root).select("trip_id", *cols), "trip_id")


# ---- per-row features ------------------------------------------------------

def trip_features(spark: SparkSession, root: str) -> DataFrame:
    """Duration, rate-code label and pickup month, year, weekday of every landed row."""
    d = enrich.derived_columns(_pickup(), _dropoff(), _code())
    return _trips(spark, root).select(
        "trip_id", *[d[n].alias(n) for n in enrich.DERIVED_COLUMNS]
    )


TRIP_FEATURES_SQL = f"""
SELECT trip_id, {_DURATION} AS duration, {_LABEL} AS rate_code_name,
       {_MONTH} AS month, {_YEAR} AS year, {_WEEKDAY} AS weekday
FROM trip_records"""


def derive_column(spark: SparkSession, root: str) -> DataFrame:
    """All trip columns, pickup replaced in place by its parsed value, plus a last column duration."""
    df = enrich.parse_timestamp(_trips(spark, root), "tpep_pickup_datetime")
    return enrich.with_duration(df)


DERIVE_COLUMN_SQL = f"""
SELECT trip_id, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
       trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
       total_amount, congestion_surcharge, airport_fee, loaded_at, {_DURATION} AS duration
FROM trip_records"""


def in_list(spark: SparkSession, root: str) -> DataFrame:
    """Whether each trip's rate code is a known one; never drops a row."""
    return _trips(spark, root).select("trip_id", codes.is_known_code(_code()).alias("known"))


IN_LIST_SQL = "SELECT trip_id, RatecodeID IN (1, 2, 3, 4, 5, 6) AS known FROM trip_records"


def case_when(spark: SparkSession, root: str) -> DataFrame:
    """The rate code where it is a known one, else NULL."""
    return _trips(spark, root).select("trip_id", codes.known_code(_code()).alias("known_code"))


CASE_WHEN_SQL = """
SELECT trip_id, CASE WHEN RatecodeID IN (1, 2, 3, 4, 5, 6) THEN RatecodeID END AS known_code
FROM trip_records"""


def epoch_seconds(spark: SparkSession, root: str) -> DataFrame:
    """Pickup and dropoff as whole seconds since the epoch, fractions dropped."""
    return _trips(spark, root).select(
        "trip_id",
        time.epoch_seconds(_pickup()).alias("pickup_epoch"),
        time.epoch_seconds(_dropoff()).alias("dropoff_epoch"),
    )


EPOCH_SECONDS_SQL = f"""
SELECT trip_id, {_EPOCH.format(c='tpep_pickup_datetime')} AS pickup_epoch,
       {_EPOCH.format(c='tpep_dropoff_datetime')} AS dropoff_epoch
FROM trip_records"""


def trip_duration(spark: SparkSession, root: str) -> DataFrame:
    """Each landed row's duration: whole epoch seconds of dropoff minus those of pickup."""
    return _trips(spark, root).select(
        "trip_id", time.duration_seconds(_pickup(), _dropoff()).alias("duration")
    )


TRIP_DURATION_SQL = f"SELECT trip_id, {_DURATION} AS duration FROM trip_records"


def map_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Rate code looked up in the literal map {1: 2, 3: 4, 5: 6}; misses give NULL."""
    return _trips(spark, root).select(
        "trip_id",
        codes.map_lookup(codes.AS_WRITTEN_RATE_CODE_MAP, _code()).cast("int").alias("mapped"),
    )


MAP_LOOKUP_SQL = """
SELECT trip_id, CAST(CASE RatecodeID WHEN 1 THEN 2 WHEN 3 THEN 4 WHEN 5 THEN 6 END AS INTEGER) AS mapped
FROM trip_records"""


def rate_code_name(spark: SparkSession, root: str) -> DataFrame:
    """Each landed row's rate code and its label; unknown or missing codes get NULL."""
    return _trips(spark, root).select(
        "trip_id", "RatecodeID", codes.rate_code_name(_code()).alias("rate_code_name")
    )


RATE_CODE_NAME_SQL = f"SELECT trip_id, RatecodeID, {_LABEL} AS rate_code_name FROM trip_records"


def pickup_month(spark: SparkSession, root: str) -> DataFrame:
    """Calendar month (1-12) of each landed row's pickup, in UTC."""
    return _trips(spark, root).select("trip_id", time.pickup_month(_pickup()).alias("month"))


PICKUP_MONTH_SQL = f"SELECT trip_id, {_MONTH} AS month FROM trip_records"


def pickup_year(spark: SparkSession, root: str) -> DataFrame:
    """Calendar year of each landed row's pickup, in UTC, implausible years as they are."""
    return _trips(spark, root).select("trip_id", time.pickup_year(_pickup()).alias("year"))


PICKUP_YEAR_SQL = f"SELECT trip_id, {_YEAR} AS year FROM trip_records"


def pickup_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Day of week of each landed row's pickup, 1 = Sunday to 7 = Saturday, in UTC."""
    return _trips(spark, root).select("trip_id", time.pickup_weekday(_pickup()).alias("weekday"))


PICKUP_WEEKDAY_SQL = f"SELECT trip_id, {_WEEKDAY} AS weekday FROM trip_records"


def datetime_columns(spark: SparkSession, root: str) -> DataFrame:
    """Pickup parsed in place, plus its month, year and weekday."""
    df = enrich.with_calendar(_trips(spark, root).select("trip_id", "tpep_pickup_datetime"))
    return df.select("trip_id", "tpep_pickup_datetime", "month", "year", "weekday")


DATETIME_COLUMNS_SQL = f"""
SELECT trip_id, tpep_pickup_datetime, {_MONTH} AS month, {_YEAR} AS year, {_WEEKDAY} AS weekday
FROM trip_records"""


# ---- deduplication and statistics -------------------------------------------

def trip_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per trip_id with all its columns."""
    return dedup.drop_copies(_trips(spark, root), "trip_id")


TRIP_DEDUP_SQL = f"SELECT * FROM {_DEDUP}"


def trips_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per pickup year and month: trips, trips with a duration, mean duration, fare total."""
    t = _unique_trips(spark, root, "tpep_pickup_datetime", "tpep_dropoff_datetime", "fare_amount")
    t = t.select(
        time.pickup_year(_pickup()).alias("year"), time.pickup_month(_pickup()).alias("month"),
        time.duration_seconds(_pickup(), _dropoff()).alias("duration"), "fare_amount",
    )
    return t.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count("duration").alias("timed_trips"),
        F.avg("duration").alias("mean_duration"),
        F.sum("fare_amount").alias("fare_total"),
    )


TRIPS_BY_MONTH_SQL = f"""
SELECT {_YEAR} AS year, {_MONTH} AS month, count(*) AS trips,
       count({_DURATION}) AS timed_trips, avg({_DURATION}) AS mean_duration,
       sum(fare_amount) AS fare_total
FROM {_DEDUP} t GROUP BY 1, 2"""


def trips_by_weekday_rate(spark: SparkSession, root: str) -> DataFrame:
    """Trips per pickup weekday and rate-code label (NULL labels grouped together)."""
    t = _unique_trips(spark, root, "tpep_pickup_datetime", "RatecodeID")
    t = t.select(
        time.pickup_weekday(_pickup()).alias("weekday"),
        codes.rate_code_name(_code()).alias("rate_code_name"),
    )
    return t.groupBy("weekday", "rate_code_name").agg(F.count(F.lit(1)).alias("trips"))


TRIPS_BY_WEEKDAY_RATE_SQL = f"""
SELECT {_WEEKDAY} AS weekday, {_LABEL} AS rate_code_name, count(*) AS trips
FROM {_DEDUP} t GROUP BY 1, 2"""


def duration_by_rate_code(spark: SparkSession, root: str) -> DataFrame:
    """Per rate-code label: trips, timed trips, min, max and mean duration, negative durations."""
    t = _unique_trips(spark, root, "tpep_pickup_datetime", "tpep_dropoff_datetime", "RatecodeID")
    t = t.select(
        codes.rate_code_name(_code()).alias("rate_code_name"),
        time.duration_seconds(_pickup(), _dropoff()).alias("duration"),
    )
    return t.groupBy("rate_code_name").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count("duration").alias("timed_trips"),
        F.min("duration").alias("min_duration"),
        F.max("duration").alias("max_duration"),
        F.avg("duration").alias("mean_duration"),
        F.count(F.when(F.col("duration") < 0, 1)).alias("negative_trips"),
    )


DURATION_BY_RATE_CODE_SQL = f"""
SELECT {_LABEL} AS rate_code_name, count(*) AS trips, count({_DURATION}) AS timed_trips,
       min({_DURATION}) AS min_duration, max({_DURATION}) AS max_duration,
       avg({_DURATION}) AS mean_duration, count(*) FILTER (WHERE {_DURATION} < 0) AS negative_trips
FROM {_DEDUP} t GROUP BY 1"""


def pickup_zone_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per pickup zone: trips, fare total, mean distance and share of all trips.

    The hot zone is reduced by partial aggregation in every task.  The total adds
    up the zones' counts, one row for each of a few hundred zones.
    """
    t = _unique_trips(spark, root, "PULocationID", "fare_amount", "trip_distance")
    total = F.sum("trips").over(Window.partitionBy())
    return t.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").alias("fare_total"),
        F.avg("trip_distance").alias("mean_distance"),
    ).withColumn("share", F.col("trips") / total)


PICKUP_ZONE_SUMMARY_SQL = f"""
SELECT PULocationID, count(*) AS trips, sum(fare_amount) AS fare_total,
       avg(trip_distance) AS mean_distance,
       count(*) / (SELECT count(DISTINCT trip_id) FROM trip_records) AS share
FROM {_DEDUP} t GROUP BY 1"""


TOP_PAIRS = 20


def top_zone_pairs(spark: SparkSession, root: str, k: int = TOP_PAIRS) -> DataFrame:
    """The ``k`` most frequent pickup-dropoff zone pairs, ties by smaller zone ids."""
    t = _unique_trips(spark, root, "PULocationID", "DOLocationID")
    pairs = t.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("trips"))
    order = [F.col("trips").desc(), F.col("PULocationID").asc(), F.col("DOLocationID").asc()]
    top = pairs.orderBy(*order).limit(k)
    # The ranking window sees at most k rows.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "PULocationID", "DOLocationID", "trips")


TOP_ZONE_PAIRS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY trips DESC, PULocationID, DOLocationID) AS INTEGER) AS rank,
       PULocationID, DOLocationID, trips
FROM (SELECT PULocationID, DOLocationID, count(*) AS trips FROM {_DEDUP} t GROUP BY 1, 2)
ORDER BY trips DESC, PULocationID, DOLocationID LIMIT 20"""


def monthly_trip_change(spark: SparkSession, root: str) -> DataFrame:
    """Per zone and month with trips: trips, the zone's trips in the calendar month before, change."""
    t = _unique_trips(spark, root, "PULocationID", "tpep_pickup_datetime")
    counts = t.groupBy(
        "PULocationID",
        time.pickup_year(_pickup()).alias("year"),
        time.pickup_month(_pickup()).alias("month"),
    ).agg(F.count(F.lit(1)).alias("trips"))
    counts = counts.withColumn("__m", F.col("year") * 12 + F.col("month") - 1)
    prev = counts.select(
        "PULocationID", (F.col("__m") + 1).alias("__m"), F.col("trips").alias("prev_trips")
    )
    joined = counts.join(prev, ["PULocationID", "__m"], "left")
    prev_trips = F.coalesce(F.col("prev_trips"), F.lit(0)).cast("bigint")
    return joined.select(
        "PULocationID", "year", "month", "trips",
        prev_trips.alias("prev_trips"), (F.col("trips") - prev_trips).alias("change"),
    )


MONTHLY_TRIP_CHANGE_SQL = f"""
WITH c AS (
  SELECT PULocationID, {_YEAR} AS year, {_MONTH} AS month, count(*) AS trips
  FROM {_DEDUP} t GROUP BY 1, 2, 3)
SELECT c.PULocationID, c.year, c.month, c.trips, coalesce(p.trips, 0) AS prev_trips,
       c.trips - coalesce(p.trips, 0) AS change
FROM c LEFT JOIN c p ON p.PULocationID = c.PULocationID
  AND p.year * 12 + p.month = c.year * 12 + c.month - 1"""


QUANTILE_ACCURACY = 10_000


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile duration per rate-code label.

    ``percentile_approx`` keeps a mergeable sketch per group with rank error
    1/accuracy, far inside one percent, so a hot label costs no more than others.
    """
    t = _unique_trips(spark, root, "tpep_pickup_datetime", "tpep_dropoff_datetime", "RatecodeID")
    t = t.select(
        codes.rate_code_name(_code()).alias("rate_code_name"),
        time.duration_seconds(_pickup(), _dropoff()).alias("duration"),
    ).where(F.col("duration").isNotNull())
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = t.groupBy("rate_code_name").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "rate_code_name", "n",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


PAIRS_RSD = 0.01


def approx_zone_pairs_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct pickup-dropoff pairs per pickup month (HyperLogLog++, 1% rsd)."""
    t = _trips(spark, root).select(
        time.pickup_year(_pickup()).alias("year"),
        time.pickup_month(_pickup()).alias("month"),
        (F.col("PULocationID").cast("bigint") * 65536 + F.col("DOLocationID")).alias("pair"),
    )
    return t.groupBy("year", "month").agg(
        F.approx_count_distinct("pair", PAIRS_RSD).alias("pairs")
    )


# ---- data-quality audits of landed trips ------------------------------------------------

def flag_value_report(spark: SparkSession, root: str) -> DataFrame:
    """Per raw store-and-forward flag value: trips, and the Y/N value it stands for once stray
    case and spaces are removed (NULL when it is neither)."""
    t = _unique_trips(spark, root, "store_and_fwd_flag")
    clean = F.upper(F.trim(F.col("store_and_fwd_flag")))
    return t.groupBy("store_and_fwd_flag").agg(F.count(F.lit(1)).alias("trips")).select(
        F.col("store_and_fwd_flag").alias("raw_flag"),
        F.when(clean.isin("Y", "N"), clean).alias("flag"),
        "trips",
    )


FLAG_VALUE_REPORT_SQL = f"""
SELECT store_and_fwd_flag AS raw_flag,
       CASE WHEN upper(trim(store_and_fwd_flag)) IN ('Y', 'N') THEN upper(trim(store_and_fwd_flag)) END AS flag,
       count(*) AS trips
FROM {_DEDUP} t GROUP BY 1, 2"""


DAY_SECONDS = 86400


def duration_outlier_report(spark: SparkSession, root: str) -> DataFrame:
    """Per pickup year and month: trips without a dropoff, with a negative, zero or
    longer-than-a-day duration, as recorded (each trip once)."""
    t = _unique_trips(spark, root, "tpep_pickup_datetime", "tpep_dropoff_datetime")
    d = time.duration_seconds(_pickup(), _dropoff())
    t = t.select(time.pickup_year(_pickup()).alias("year"), time.pickup_month(_pickup()).alias("month"),
                 d.alias("d"))
    c = F.col("d")
    return t.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(c.isNull(), 1)).alias("no_dropoff"),
        F.count(F.when(c < 0, 1)).alias("negative"),
        F.count(F.when(c == 0, 1)).alias("zero"),
        F.count(F.when(c > DAY_SECONDS, 1)).alias("over_a_day"),
    )


DURATION_OUTLIER_REPORT_SQL = f"""
SELECT {_YEAR} AS year, {_MONTH} AS month, count(*) AS trips,
       count(*) FILTER (WHERE {_DURATION} IS NULL) AS no_dropoff,
       count(*) FILTER (WHERE {_DURATION} < 0) AS negative,
       count(*) FILTER (WHERE {_DURATION} = 0) AS zero,
       count(*) FILTER (WHERE {_DURATION} > 86400) AS over_a_day
FROM {_DEDUP} t GROUP BY 1, 2"""


LATE_LANDING_DAYS = 7


def late_landing_report(spark: SparkSession, root: str, days: int = LATE_LANDING_DAYS) -> DataFrame:
    """Per pickup year and month: trips, trips landed more than ``days`` days after pickup,
    and the largest landing delay in days (each trip once)."""
    t = _unique_trips(spark, root, "tpep_pickup_datetime", "loaded_at")
    delay = (F.unix_micros("loaded_at") - F.unix_micros("tpep_pickup_datetime")) / (DAY_SECONDS * 1e6)
    t = t.select(time.pickup_year(_pickup()).alias("year"), time.pickup_month(_pickup()).alias("month"),
                 delay.alias("delay"))
    return t.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(F.col("delay") > days, 1)).alias("late_trips"),
        F.max("delay").alias("max_delay_days"),
    )


LATE_LANDING_REPORT_SQL = f"""
SELECT {_YEAR} AS year, {_MONTH} AS month, count(*) AS trips,
       count(*) FILTER (WHERE (epoch_us(loaded_at) - epoch_us(tpep_pickup_datetime)) / 86400e6 > 7) AS late_trips,
       max((epoch_us(loaded_at) - epoch_us(tpep_pickup_datetime)) / 86400e6) AS max_delay_days
FROM {_DEDUP} t GROUP BY 1, 2"""


# ---- profile of every column ---------------------------------------------------------

def _hashable(value: Column, kind: DataType) -> Column:
    """A value in a form that sketches take: whole numbers and text as they are, times in microseconds, others as text."""
    if isinstance(kind, TimestampType):
        return F.unix_micros(value)
    return value if isinstance(kind, (IntegerType, LongType, StringType)) else value.cast("string")


def landed_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per landing month and column: trips, nulls, distinct values (within 5 percent), and lowest and highest number.

    Copies of a trip count once.  Only trip ids, months and which columns are NULL
    are shuffled to drop copies; distinct values, lowest and highest don't depend
    on copies, so sketches of all columns are built where the rows are read.  The
    sketches count a few hundred values exactly and more to about one percent.
    """
    trips = read_table(spark, root, "trip_records")
    month = F.trunc(time.utc_date(F.col("loaded_at")), "month").alias("month")
    columns = [(f.name, F.col(f"`{f.name}`"), isinstance(f.dataType, NumericType)) for f in trips.schema]

    once = trips.select("trip_id", month, F.concat(*[F.when(c.isNull(), "1").otherwise("0") for _, c, _ in columns]).alias("gaps")).distinct()
    patterns = once.groupBy("month", "gaps").agg(F.count("*").alias("n"))
    counts = patterns.groupBy("month").agg(F.sum("n").alias("trips"), F.array(*[
        F.sum(F.when(F.substring("gaps", i + 1, 1) == "1", F.col("n")).otherwise(0)) for i in range(len(columns))]).alias("nulls"))

    def sketch(name: str, value: Column, number: bool) -> Column:
        real = F.when(~F.isnan(value.cast("double")), value.cast("double")) if number else F.lit(None).cast("double")
        distinct = F.hll_sketch_estimate(F.hll_sketch_agg(_hashable(value, trips.schema[name].dataType), F.lit(14)))
        return F.struct(F.lit(name).alias("column_name"), F.coalesce(distinct, F.lit(0)).alias("distinct_values"),
                        F.min(real).alias("lowest"), F.max(real).alias("highest"))

    sketches = trips.groupBy(month).agg(F.array(*[sketch(*c) for c in columns]).alias("columns"))
    return counts.join(sketches, "month").select("month", "trips", "nulls", F.posexplode("columns").alias("at", "c")).select(
        "month", "c.column_name", "trips", F.col("nulls")[F.col("at")].alias("nulls"), "c.distinct_values", "c.lowest", "c.highest")
