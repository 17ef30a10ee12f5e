"""One typed table for all deliveries, whose schema grows with them.

Batches are applied in order of arrival.  A column that appears for the first
time is added; one whose values no longer fit its type is widened (int, bigint,
double, and text for everything else); none is ever dropped or narrowed.  Every
such change is kept as a row of the schema history.

Stored files are never rewritten.  Rows are stored with the types their load
ended with, next to files of other versions of the schema, and are read with the
types of today.  A value whose usual spelling differs from the delivered one
(``007``, ``12.50``) is stored with that spelling too, so a column that turns
into text later gives back what was delivered.

A target folder holds ``rows/version=<n>/load=<id>``, ``history`` and ``loads``,
the record of loaded batches.  That record is written last and decides what is
read, so a load that was cut short leaves no trace and can be run again.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import casts
from ..operators import infer
from ..schema import TRIP_SCHEMA, ExpectedSchema, missing_required
from ..sources import feed
from ..workspace import new_run_dir
from . import feedsql as q
from .feeds import delivered_lines, expected_schema, manifest

HISTORY = "version int, batch_id bigint, column_name string, change string, old_type string, new_type string"
LOADS = "batch_id bigint, load string, version int"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table of the target folder; empty before the first load."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def schema_history(spark: SparkSession, target: str) -> DataFrame:
    """All schema changes of the table: version, batch_id, column_name, change, old_type, new_type."""
    loads = _stored(spark, f"{target}/loads", LOADS).select("load").distinct()
    return _stored(spark, f"{target}/history", f"{HISTORY}, load string").join(loads, "load", "left_semi").drop("load")


def current_columns(history: DataFrame) -> list[tuple[str, str | None]]:
    """Names and types of the table's columns, in the order in which they were added."""
    rows = history.groupBy(F.lower("column_name").alias("key")).agg(
        F.min(F.struct("version", "column_name")).alias("first"), F.max_by("new_type", "version").alias("type"))
    return [(r["first"]["column_name"], r["type"]) for r in rows.orderBy("first").collect()]


def schema_changes(files: DataFrame, lines: DataFrame, schema: ExpectedSchema,
                   columns: list[tuple[str, str | None]], version: int) -> DataFrame:
    """What the accepted batches among ``lines`` change, in order of arrival, in a table of ``columns`` at ``version``."""
    heads = feed.headers(lines).where(F.size(missing_required(F.col("columns"), schema)) == 0)
    named = infer.header_positions(heads).groupBy("batch_id", F.lower("column_name").alias("key")).agg(
        F.min_by("column_name", "position").alias("column_name"), F.min("position").alias("position"))
    arrived = files.groupBy("batch_id").agg(F.min("arrived_at").alias("arrived_at"))
    steps = named.join(infer.value_codes(feed.records(lines)), ["batch_id", "position"], "left").join(
        arrived, "batch_id", "left").select("arrived_at", "batch_id", "key", "column_name", "lo", "hi", F.lit(1).alias("new"))
    if columns:
        known = [(None, None, name.lower(), name, casts.TYPE_CODES.get(kind), casts.TYPE_CODES.get(kind), 0) for name, kind in columns]
        steps = steps.unionByName(steps.sparkSession.createDataFrame(known, steps.schema))

    way = Window.partitionBy("key").orderBy("new", "arrived_at", "batch_id")
    so_far = way.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lowest, highest = F.min("lo").over(so_far), F.max("hi").over(so_far)
    typed = steps.select(
        "arrived_at", "batch_id", "new", "key", F.first("column_name").over(so_far).alias("column_name"),
        F.when(highest.isNotNull(), casts.type_of_codes(lowest, highest)).alias("new_type"),
        (F.row_number().over(way) == 1).alias("added"))
    changed = typed.withColumn("old_type", F.lag("new_type").over(way)).where(
        (F.col("new") == 1) & (F.col("added") | ~F.col("new_type").eqNullSafe(F.col("old_type"))))
    # A column is added once and widened at most a few times, so few rows are left to number.
    return changed.select(
        (F.dense_rank().over(Window.orderBy("arrived_at", "batch_id")) + version).cast("int").alias("version"), "batch_id",
        "column_name", F.when(F.col("added"), "added").otherwise("retyped").alias("change"), "old_type", "new_type")


def table_rows(lines: DataFrame, schema: ExpectedSchema, columns: list[tuple[str, str | None]]) -> DataFrame:
    """Data lines of accepted batches: batch_id, line_no, ``fields`` with a typed value for each column
    (NULL where the batch lacks it), and ``spelled``, the delivered text of values usually spelled otherwise."""
    heads = feed.headers(lines).where(F.size(missing_required(F.col("columns"), schema)) == 0)
    lowered = F.transform("columns", F.lower)
    places = heads.select("batch_id", F.transform(
        F.array(*[F.lit(name.lower()) for name, _ in columns]),
        lambda key: F.array_position(lowered, key).cast("int")).alias("places"))
    texts = feed.records(lines).join(places, "batch_id").select("batch_id", "line_no", F.struct(*[
        feed.value_at(F.col("vals"), F.col("places")[n]).alias(f"c{n}") for n in range(len(columns))]).alias("text"))

    def value(n: int) -> Column:
        return casts.inferred_value(F.col(f"text.c{n}"), columns[n][1] or "string")

    odd = [F.when(casts.typed_text(value(n), kind) != F.col(f"text.c{n}"),
                  F.struct(F.lit(name).alias("key"), F.col(f"text.c{n}").alias("value")))
           for n, (name, kind) in enumerate(columns) if kind not in (None, "string")]
    spelled = F.map_from_entries(F.array_compact(F.array(*odd))) if odd else F.create_map().cast("map<string,string>")
    return texts.select("batch_id", "line_no", F.struct(*[value(n).alias(name) for n, (name, _) in enumerate(columns)]).alias("fields"),
                        spelled.alias("spelled"))


def extend_table(spark: SparkSession, files: DataFrame, lines: DataFrame, schema: ExpectedSchema, target: str) -> None:
    """Add all accepted batches that the table at ``target`` doesn't hold yet; its schema grows as they need.

    ``files`` says when each batch arrived.  Batches of a later call count as
    later, whenever they arrived.
    """
    load = uuid.uuid4().hex
    loaded = _stored(spark, f"{target}/loads", LOADS)
    lines = lines.join(loaded.select("batch_id"), "batch_id", "left_anti")
    history = schema_history(spark, target)
    version = history.agg(F.max("version")).first()[0] or 0
    schema_changes(files, lines, schema, current_columns(history), version).withColumn("load", F.lit(load)).write.mode(
        "append").parquet(f"{target}/history")
    history = history.unionByName(spark.read.parquet(f"{target}/history").where(F.col("load") == load).drop("load"))
    columns = current_columns(history)
    if not columns:
        return
    version = history.agg(F.max("version")).first()[0]
    table_rows(lines, schema, columns).write.parquet(f"{target}/rows/version={version}/load={load}")
    accepted = feed.headers(lines).where(F.size(missing_required(F.col("columns"), schema)) == 0)
    accepted.select("batch_id", F.lit(load).alias("load"), F.lit(version).alias("version")).write.mode("append").parquet(f"{target}/loads")


def grown_table(spark: SparkSession, target: str) -> DataFrame:
    """All stored rows with the columns and types of today: batch_id, line_no and the struct ``fields``."""
    columns = current_columns(schema_history(spark, target))
    loads = _stored(spark, f"{target}/loads", LOADS)

    def read(version: int) -> DataFrame:
        rows = spark.read.parquet(f"{target}/rows/version={version}").join(loads.select("load").distinct(), "load", "left_semi")
        stored = {f.name: f.dataType.simpleString() for f in rows.schema["fields"].dataType}

        def today(name: str, kind: str) -> Column:
            if name not in stored:
                return F.lit(None).cast(kind)
            value = F.col("fields")[name]
            if kind == "string" and stored[name] != "string":
                return F.coalesce(F.col("spelled")[name], casts.typed_text(value, stored[name]))
            return value.cast(kind)

        return rows.select("batch_id", "line_no", F.struct(*[today(n, t or "string").alias(n) for n, t in columns]).alias("fields"))

    versions = [r[0] for r in loads.select("version").distinct().orderBy("version").collect()]
    if not versions:
        return spark.createDataFrame([], "batch_id bigint, line_no bigint, fields struct<>")
    return reduce(DataFrame.union, map(read, versions))


def evolving_table_load(spark: SparkSession, root: str) -> DataFrame:
    """Load all delivered batches into one typed table that grows as they arrive; return its schema history."""
    target = new_run_dir(spark, "evolving_table_load")
    extend_table(spark, manifest(spark, root), delivered_lines(spark, root), expected_schema(spark, root), target)
    return schema_history(spark, target)


_CODE = f"""CASE WHEN v IS NULL THEN NULL
    WHEN regexp_matches(v, '^[+-]?[0-9]+$') AND TRY_CAST(v AS INTEGER) IS NOT NULL THEN 0
    WHEN regexp_matches(v, '^[+-]?[0-9]+$') AND TRY_CAST(v AS BIGINT) IS NOT NULL THEN 1
    WHEN regexp_matches(v, '{q.DOUBLE_RE}') THEN 2
    WHEN regexp_matches(v, '{q.INFER_TS_RE}') AND TRY_CAST(replace(v, 'T', ' ') AS TIMESTAMP) IS NOT NULL THEN 10
    WHEN lower(v) IN ('true', 'false') THEN 20 ELSE 30 END"""

EVOLVING_TABLE_LOAD_SQL = f"""
WITH {q.PRELUDE},
acc AS (SELECT batch_id FROM hd WHERE length({q.missing_sql(TRIP_SCHEMA.required)}) = 0),
named AS (SELECT batch_id, lower(column_name) AS key, arg_min(column_name, position) AS column_name, min(position) AS position
          FROM hp JOIN acc USING (batch_id) GROUP BY ALL),
vv AS (SELECT n.batch_id, n.key, n.column_name, r.vals[n.position] AS v FROM named n LEFT JOIN rc r USING (batch_id)),
codes AS (SELECT batch_id, key, column_name, min({_CODE}) AS lo, max({_CODE}) AS hi FROM vv GROUP BY ALL),
arrived AS (SELECT batch_id, min(arrived_at) AS arrived_at FROM feed_files GROUP BY ALL),
so_far AS (SELECT arrived_at, batch_id, key, first(column_name) OVER w AS column_name, min(lo) OVER w AS lo, max(hi) OVER w AS hi
           FROM codes LEFT JOIN arrived USING (batch_id)
           WINDOW w AS (PARTITION BY key ORDER BY arrived_at NULLS FIRST, batch_id)),
typed AS (SELECT *, CASE WHEN hi IS NULL THEN NULL WHEN hi <= 2 THEN ['int', 'bigint', 'double'][hi + 1]
                         WHEN lo = 10 AND hi = 10 THEN 'timestamp' WHEN lo = 20 AND hi = 20 THEN 'boolean' ELSE 'string' END AS new_type
          FROM so_far),
steps AS (SELECT *, lag(new_type) OVER w AS old_type, row_number() OVER w = 1 AS added FROM typed
          WINDOW w AS (PARTITION BY key ORDER BY arrived_at NULLS FIRST, batch_id))
SELECT dense_rank() OVER (ORDER BY arrived_at NULLS FIRST, batch_id)::INTEGER AS version, batch_id, column_name,
       CASE WHEN added THEN 'added' ELSE 'retyped' END AS change, old_type, new_type
FROM steps WHERE added OR new_type IS DISTINCT FROM old_type"""
