"""Loads of delivered batches: typed tables, document collections, outcome reports.

Every load treats the batch as the unit of success: a batch is accepted when
it has lines and its header names every required column (case-insensitively);
otherwise it is reported as unreadable (no lines, file missing or lost) or
rejected (a required column is missing, or the file is empty), and it stores
nothing.  Accepted batches are processed together by one set-based plan; each
batch's rows land in their own partition, and a job's partitions commit
together, so a batch is stored whole or not at all.

Written tables go under the session's shared checkpoint folder (see
:mod:`tripdrift.workspace`); each job returns its stored table read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import casts
from ..functions import time as ftime
from ..operators import conform, enrich, feeddocs
from ..operators.conform import MissingColumnsError
from ..schema import TRIP_SCHEMA, ExpectedSchema
from ..sources import collection, feed
from ..tables import read_table
from ..workspace import new_run_dir
from . import docsql, documents
from . import feedsql as q
from .feeds import delivered_lines, expected_schema, manifest

_NAMES = TRIP_SCHEMA.names
_TYPES = {c.name: c.type_name for c in TRIP_SCHEMA.columns}
_REQUIRED = TRIP_SCHEMA.required


# ---- outcomes -------------------------------------------------------------------

def batch_status(files: DataFrame, lines: DataFrame, schema: ExpectedSchema) -> DataFrame:
    """One row per listed batch: batch_id, status, missing; decided from headers alone.

    ``unreadable``: no lines and a listed size that is unknown or above zero.
    ``rejected``: a required column is missing; an empty file (no lines, size 0)
    is rejected with every required column missing.  ``loaded``: the rest.
    """
    layouts = conform.locate(feed.headers(lines), schema).select("batch_id", "missing")
    j = files.select("batch_id", "byte_size").join(
        layouts.withColumn("__has_lines", F.lit(True)), "batch_id", "left")
    all_required = F.array(*[F.lit(n) for n in schema.required]).cast("array<string>")
    has = F.col("__has_lines").isNotNull()
    status = (
        F.when(~has & (F.col("byte_size").isNull() | (F.col("byte_size") > 0)), F.lit("unreadable"))
        .when(~has, F.lit("rejected"))
        .when(F.size("missing") > 0, F.lit("rejected"))
        .otherwise(F.lit("loaded"))
    )
    missing = (F.when(~has & (F.col("byte_size") == 0), all_required)
               .when(has, F.col("missing"))
               .otherwise(F.array().cast("array<string>")))
    return j.select("batch_id", status.alias("status"), missing.alias("missing"))


def batch_outcomes(files: DataFrame, lines: DataFrame, schema: ExpectedSchema, stored: DataFrame) -> DataFrame:
    """:func:`batch_status` plus rows: how many of a loaded batch's documents are ``stored``
    (a header-only batch loads 0 rows; other statuses store 0)."""
    counts = stored.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
    return batch_status(files, lines, schema).join(counts, "batch_id", "left").select(
        "batch_id", "status", "missing",
        F.when(F.col("status") == "loaded", F.coalesce(F.col("n"), F.lit(0)))
        .otherwise(F.lit(0)).cast("bigint").alias("rows"),
    )


# ---- typed tables ---------------------------------------------------------------

def _write_table(df: DataFrame, path: str, partition: str | None = None) -> None:
    w = df.write.mode("errorifexists")
    if partition:
        w = w.partitionBy(partition)
    w.parquet(path)


def conformed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted batch conformed to the expected schema, written as one typed trip table.

    Rejected batches are written to a side table with the required columns they lack.
    """
    schema = expected_schema(spark, root)
    lines = delivered_lines(spark, root)
    target = new_run_dir(spark, "conformed_ingest")
    rows = conform.conformed_rows(lines, schema)
    rejected = conform.locate(feed.headers(lines), schema).where(F.size("missing") > 0)
    _write_table(rejected.select("batch_id", "missing"), f"{target}/rejected")
    _write_table(rows, f"{target}/trips")
    return spark.read.parquet(f"{target}/trips").select(*rows.columns)


CONFORMED_INGEST_SQL = f"""
WITH {q.PRELUDE}, {q.target_text(_NAMES)},
acc AS (SELECT batch_id FROM hd WHERE length({q.missing_sql(_REQUIRED)}) = 0)
SELECT batch_id, line_no, {", ".join(f"{q.cast_sql(chr(34) + n + chr(34), t)} AS \"{n}\"" for n, t in _TYPES.items())}
FROM tx JOIN acc USING (batch_id)"""


def enriched_rows(lines: DataFrame, schema: ExpectedSchema) -> DataFrame:
    """Conformed rows of every accepted batch with the five derived trip features."""
    rows = conform.conformed_rows(lines, schema)
    d = enrich.derived_columns(F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"),
                               F.col("RatecodeID"))
    return rows.select("*", *[d[n].alias(n) for n in enrich.DERIVED_COLUMNS])


def enriched_feed(spark: SparkSession, root: str) -> DataFrame:
    """Conformed rows of every accepted batch plus duration, rate label and pickup calendar parts."""
    schema = expected_schema(spark, root)
    target = new_run_dir(spark, "enriched_feed")
    rows = enriched_rows(delivered_lines(spark, root), schema)
    _write_table(rows, target)
    return spark.read.parquet(target).select(*rows.columns)


ENRICHED_FEED_SQL = f"""
WITH c AS ({CONFORMED_INGEST_SQL})
SELECT *, {q.DERIVED} FROM c"""


# ---- document collection loads ---------------------------------------------------

def load_batches(spark: SparkSession, lines: DataFrame, schema: ExpectedSchema, target: str,
                 batches: DataFrame | None = None, replace: bool = False) -> None:
    """Store every accepted batch whose ``batch_id`` is in ``batches`` (all when None) in the collection.

    Each batch is its own ``_batch`` partition.  With ``replace``, the write is
    a dynamic partition overwrite, so storing a batch again leaves one copy.
    """
    if batches is not None:
        lines = feed.lines_of(lines, batches)
    layouts = feeddocs.batch_layouts(lines, schema)
    docs = feeddocs.feed_documents(lines, schema, layouts).withColumn(
        collection.BATCH, F.col("batch_id").cast("string"))
    if replace:
        collection.replace_batches(docs, target)
    else:
        collection.append(docs, target)


def _stored_trips(spark: SparkSession, target: str, schema: ExpectedSchema) -> DataFrame:
    return feeddocs.documents_as_trips(_stored(spark, target), schema)


def _stored(spark: SparkSession, target: str) -> DataFrame:
    return collection.read_collection(spark, target, feeddocs.STORED_SCHEMA)


def evolving_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load every delivered batch, whatever its columns, into one document collection and
    read it back with the expected types; unreadable and rejected batches are reported."""
    schema = expected_schema(spark, root)
    target = new_run_dir(spark, "evolving_ingest")
    lines = delivered_lines(spark, root)
    status = batch_status(manifest(spark, root), lines, schema)
    _write_table(status.where(F.col("status") != "loaded"), f"{target}/failed")
    load_batches(spark, lines, schema, f"{target}/collection")
    return _stored_trips(spark, f"{target}/collection", schema)


EVOLVING_INGEST_SQL = f"""
WITH {q.PRELUDE}, {q.target_text(_NAMES)},
acc AS (SELECT batch_id FROM hd WHERE length({q.missing_sql(_REQUIRED)}) = 0),
dn AS (SELECT r.batch_id, r.line_no, r.vals[{q.idx('dispatch_note')}] AS dispatch_note
       FROM rc r JOIN hd USING (batch_id)),
c AS (SELECT batch_id, line_no, {", ".join(f"{q.cast_sql(chr(34) + n + chr(34), t)} AS \"{n}\"" for n, t in _TYPES.items())}
      FROM tx JOIN acc USING (batch_id))
SELECT c.*, dn.dispatch_note, {q.DERIVED} FROM c JOIN dn USING (batch_id, line_no)"""


def guarded_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Load all listed batches and report each one's outcome; failures never stop the others."""
    schema = expected_schema(spark, root)
    target = new_run_dir(spark, "guarded_ingest")
    lines = delivered_lines(spark, root)
    load_batches(spark, lines, schema, f"{target}/collection")
    outcomes = batch_outcomes(manifest(spark, root), lines, schema, _stored(spark, f"{target}/collection"))
    _write_table(outcomes, f"{target}/outcomes")
    return spark.read.parquet(f"{target}/outcomes")


GUARDED_INGEST_SQL = f"""
WITH {q.PRELUDE},
n AS (SELECT batch_id, count(*) AS n FROM rc GROUP BY 1),
h AS (SELECT batch_id, {q.missing_sql(_REQUIRED)} AS missing FROM hd)
SELECT f.batch_id,
       CASE WHEN h.batch_id IS NULL AND (f.byte_size IS NULL OR f.byte_size > 0) THEN 'unreadable'
            WHEN h.batch_id IS NULL OR length(h.missing) > 0 THEN 'rejected' ELSE 'loaded' END AS status,
       CASE WHEN h.batch_id IS NULL AND f.byte_size = 0 THEN [{", ".join(f"'{r}'" for r in _REQUIRED)}]
            WHEN h.batch_id IS NULL THEN []::VARCHAR[] ELSE h.missing END AS missing,
       CASE WHEN h.batch_id IS NOT NULL AND length(h.missing) = 0 THEN coalesce(n.n, 0) ELSE 0 END AS rows
FROM feed_files f LEFT JOIN h USING (batch_id) LEFT JOIN n USING (batch_id)"""


def _read_log(spark: SparkSession, log: str) -> DataFrame | None:
    try:
        return spark.read.parquet(log)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return None


STEP_BYTES = 1 << 38


def ingest_resumable(spark: SparkSession, files: DataFrame, lines: DataFrame, schema: ExpectedSchema,
                     target: str, step_bytes: int = STEP_BYTES, max_steps: int | None = None) -> bool:
    """Restartable load of all listed batches into the collection at ``<target>/collection``.

    Each step takes the earliest-arrived batches not yet in the commit log
    ``<target>/committed``, about ``step_bytes`` of them by their listed sizes,
    writes their documents as a dynamic overwrite of exactly their partitions,
    then appends their ids to the commit log.  A restart skips committed
    batches; a step cut short before its log entry is written again and replaces
    whatever part of it reached storage, so every batch ends up stored exactly
    once.  A batch without lines waits: it is loaded once its lines turn up.

    ``max_steps`` bounds the work of one run.  Returns True when no delivered
    batch is left uncommitted.
    """
    log = f"{target}/committed"
    delivered = lines.where("line_no = 0").select("batch_id")
    arrival = F.coalesce(F.unix_micros("arrived_at"), F.lit(0))
    steps = 0
    while True:
        pending = files.select("batch_id", "arrived_at", "byte_size").join(delivered, "batch_id", "left_semi")
        if (committed := _read_log(spark, log)) is not None:
            pending = pending.join(committed, "batch_id", "left_anti")
        pending = pending.checkpoint()
        size = pending.agg(F.sum(F.coalesce("byte_size", F.lit(1)))).first()[0]
        if size is None:
            return True
        if max_steps is not None and steps >= max_steps:
            return False
        share = min(1.0, step_bytes / max(size, 1))
        until = pending.agg(F.percentile_approx(arrival, F.lit(share), F.lit(10_000))).first()[0]
        step = pending.where(arrival <= until).select("batch_id")
        load_batches(spark, lines, schema, f"{target}/collection", step, replace=True)
        step.write.mode("append").parquet(log)
        steps += 1


def resumable_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Run the restartable load one step per run until nothing is left; report documents per loaded batch,
    0 for one that has only a header."""
    schema = expected_schema(spark, root)
    target = new_run_dir(spark, "resumable_ingest")
    files, lines = manifest(spark, root), delivered_lines(spark, root)
    while not ingest_resumable(spark, files, lines, schema, target, max_steps=1):
        pass
    outcomes = batch_outcomes(files, lines, schema, _stored(spark, f"{target}/collection"))
    return outcomes.where("status = 'loaded'").select("batch_id", "rows")


RESUMABLE_INGEST_SQL = f"SELECT batch_id, rows FROM ({GUARDED_INGEST_SQL}) WHERE status = 'loaded'"


def batch_enrich_load(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """Load delivered batches into the trip collection: require the key columns, add the
    derived fields, append, and return the stored rows of that append.

    With ``batch_id`` that one batch is loaded, and a batch lacking a required
    column raises :class:`MissingColumnsError` naming them, storing nothing.
    Without it every accepted batch is loaded in one append, each into its own
    partition.  Appending the same batch again stores it again.
    """
    schema = expected_schema(spark, root)
    lines = delivered_lines(spark, root)
    target = new_run_dir(spark, "batch_enrich_load")
    if batch_id is not None:
        return append_batch(spark, lines, schema, batch_id, target)
    return _append_and_read(spark, lines, schema, target)


def _append_and_read(spark: SparkSession, lines: DataFrame, schema: ExpectedSchema, target: str,
                     batch_id: int | None = None) -> DataFrame:
    """Append the accepted batches among ``lines`` and return the rows this append stored.

    The read-back keeps only this append's load id (every written file holds one
    load id, so Parquet statistics skip the others) and, for a single batch, only
    that batch's partition.
    """
    load = uuid.uuid4().hex
    layouts = feeddocs.batch_layouts(lines, schema)
    docs = feeddocs.feed_documents(lines, schema, layouts).withColumns({
        collection.BATCH: F.col("batch_id").cast("string"), "_load": F.lit(load)})
    collection.append(docs, target)
    stored = _stored(spark, target)
    if batch_id is not None:
        stored = stored.where(F.col(collection.BATCH) == str(batch_id))
    stored = stored.where(F.col("_load") == load)
    trips = feeddocs.documents_as_trips(stored, schema)
    return trips.select("batch_id", "line_no", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                        "RatecodeID", *enrich.DERIVED_COLUMNS)


def append_batch(spark: SparkSession, lines: DataFrame, schema: ExpectedSchema, batch_id: int,
                 target: str) -> DataFrame:
    """Append one batch to the collection at ``target`` and return the rows it stored."""
    one = lines.where(F.col("batch_id") == batch_id)
    header = feed.headers(one).select("columns").collect()
    if not header:
        raise ValueError(f"batch {batch_id} has no lines")
    names = {c.lower() for c in header[0]["columns"]}
    missing = [n for n in schema.required if n.lower() not in names]
    if missing:
        raise MissingColumnsError(missing)
    return _append_and_read(spark, one, schema, target, batch_id)


BATCH_ENRICH_LOAD_SQL = f"""
SELECT batch_id, line_no, tpep_pickup_datetime, tpep_dropoff_datetime, RatecodeID,
       duration, rate_code_name, month, year, weekday
FROM ({EVOLVING_INGEST_SQL})"""


def redelivery_replace_load(spark: SparkSession, root: str) -> DataFrame:
    """Apply batches in arrival order keyed by file path: an accepted delivery replaces all
    earlier rows of its path; a failed one leaves them in place."""
    schema = expected_schema(spark, root)
    target = new_run_dir(spark, "redelivery_replace_load")
    files, lines = manifest(spark, root), delivered_lines(spark, root)
    replace_by_path(files, lines, schema, target)
    return current_rows(spark, target, schema)


def replace_by_path(files: DataFrame, lines: DataFrame, schema: ExpectedSchema, target: str) -> None:
    """Add the accepted deliveries in ``files``; the last one of each file path becomes current.

    Rows go to ``<target>/rows`` under the id of this run, and then all its
    accepted deliveries to the record ``<target>/deliveries``, which decides what
    :func:`current_rows` returns.  A delivery without data lines so leaves its
    path empty, recorded batches are not stored again, and rows of a run that was
    cut short are never read.
    """
    spark, run = files.sparkSession, uuid.uuid4().hex
    accepted = conform.locate(feed.headers(lines), schema).where(F.size("missing") == 0).select("batch_id")
    new = files.select("file_path", "batch_id", "arrived_at").join(accepted, "batch_id", "left_semi")
    if (record := _read_log(spark, f"{target}/deliveries")) is not None:
        new = new.join(record, "batch_id", "left_anti")
    new = new.withColumn("run", F.lit(run)).checkpoint()
    rows = conform.conformed_rows(lines, schema).join(_latest(new).select("file_path", "batch_id", "run"), "batch_id")
    (rows.select("file_path", "batch_id", "line_no", *schema.names, "run")
     .write.mode("append").partitionBy("run").parquet(f"{target}/rows"))
    new.write.mode("append").parquet(f"{target}/deliveries")


def _latest(deliveries: DataFrame) -> DataFrame:
    """The last delivery of each file path."""
    last = F.max(F.struct("arrived_at", "batch_id", "run")).alias("last")
    return deliveries.groupBy("file_path").agg(last).select("file_path", "last.batch_id", "last.run")


def current_rows(spark: SparkSession, target: str, schema: ExpectedSchema) -> DataFrame:
    """Rows of the last accepted delivery of every file path."""
    stored = f"file_path string, batch_id bigint, line_no bigint, {schema.ddl()}, run string"
    current = _latest(spark.read.parquet(f"{target}/deliveries"))
    return spark.read.schema(stored).parquet(f"{target}/rows").join(
        current, ["file_path", "batch_id", "run"], "left_semi").select("file_path", "batch_id", "line_no", *schema.names)


ACCEPTED_BATCHES_SQL = f"""
WITH {q.PRELUDE}
SELECT batch_id FROM hd WHERE length({q.missing_sql(_REQUIRED)}) = 0"""

REDELIVERY_REPLACE_LOAD_SQL = f"""
WITH w AS (SELECT f.batch_id, f.file_path FROM feed_files f JOIN ({ACCEPTED_BATCHES_SQL}) a USING (batch_id)
           QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY arrived_at DESC, batch_id DESC) = 1)
SELECT w.file_path, c.* FROM ({CONFORMED_INGEST_SQL}) c JOIN w USING (batch_id)"""


def all_trips_union(spark: SparkSession, root: str) -> DataFrame:
    """Landed trips, conformed feed rows and collection documents as one typed set tagged by source."""
    schema = expected_schema(spark, root)
    cols = list(_UNION_COLS)
    types = {c.name: c.type_name for c in schema.columns}
    landed = read_table(spark, root, "trip_records").select(
        F.lit("landed").alias("source"), F.col("trip_id").cast("string").alias("ref"),
        *[F.col(c).cast(types[c]).alias(c) for c in cols])
    fed = conform.conformed_rows(delivered_lines(spark, root), schema).select(
        F.lit("feed").alias("source"),
        F.concat(F.col("batch_id").cast("string"), F.lit(":"), F.col("line_no").cast("string")).alias("ref"),
        *cols)
    wanted = tuple((c, types[c]) for c in cols)
    docs = documents.read_typed(read_table(spark, root, "trip_docs"), ("doc_id",), wanted).select(
        F.lit("collection").alias("source"), F.col("doc_id").alias("ref"), *cols)
    return landed.unionByName(fed).unionByName(docs)


_UNION_COLS = ("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
               "trip_distance", "RatecodeID", "PULocationID", "DOLocationID", "payment_type",
               "fare_amount", "total_amount")


def _all_trips_union_sql() -> str:
    cols = ", ".join(f'"{c}"' for c in _UNION_COLS)
    typed = ", ".join(f'{docsql.typed("d", c, _TYPES[c])} AS "{c}"' for c in _UNION_COLS)
    return f"""
SELECT 'landed' AS source, CAST(trip_id AS VARCHAR) AS ref, {cols} FROM trip_records
UNION ALL
SELECT 'feed', CAST(batch_id AS VARCHAR) || ':' || CAST(line_no AS VARCHAR), {cols}
FROM ({CONFORMED_INGEST_SQL}) c
UNION ALL
SELECT 'collection', doc_id, {typed} FROM (SELECT doc_id, {docsql.CLEAN} AS d FROM trip_docs)"""


ALL_TRIPS_UNION_SQL = _all_trips_union_sql()


def feed_landed_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Per pickup month: distinct landed trips against trip rows delivered in the feed.

    Every accepted delivery counts, re-deliveries included, so a month whose
    feed rows run far above its landed trips points at doubled deliveries and
    one far below at lost ones.  Rows whose pickup does not parse are left out.
    """
    schema = expected_schema(spark, root)
    landed = read_table(spark, root, "trip_records").select("trip_id", "tpep_pickup_datetime")
    landed = landed.dropDuplicates(["trip_id"])
    p = F.col("tpep_pickup_datetime")
    by_landed = landed.groupBy(ftime.pickup_year(p).alias("year"), ftime.pickup_month(p).alias("month")).agg(
        F.count(F.lit(1)).alias("landed_trips"))
    fed = conform.conformed_rows(delivered_lines(spark, root), schema).where(p.isNotNull())
    by_feed = fed.groupBy(ftime.pickup_year(p).alias("year"), ftime.pickup_month(p).alias("month")).agg(
        F.count(F.lit(1)).alias("feed_rows"))
    j = by_landed.join(by_feed, ["year", "month"], "full")
    landed_n = F.coalesce(F.col("landed_trips"), F.lit(0))
    feed_n = F.coalesce(F.col("feed_rows"), F.lit(0))
    return j.select("year", "month", landed_n.alias("landed_trips"), feed_n.alias("feed_rows"),
                    (feed_n - landed_n).alias("difference"))


FEED_LANDED_RECONCILE_SQL = f"""
WITH l AS (SELECT CAST(year(tpep_pickup_datetime AT TIME ZONE 'UTC') AS INTEGER) AS year,
                  CAST(month(tpep_pickup_datetime AT TIME ZONE 'UTC') AS INTEGER) AS month,
                  count(DISTINCT trip_id) AS landed_trips FROM trip_records GROUP BY 1, 2),
c AS ({CONFORMED_INGEST_SQL}),
f AS (SELECT CAST(year(tpep_pickup_datetime AT TIME ZONE 'UTC') AS INTEGER) AS year,
             CAST(month(tpep_pickup_datetime AT TIME ZONE 'UTC') AS INTEGER) AS month,
             count(*) AS feed_rows FROM c WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(l.year, f.year) AS year, coalesce(l.month, f.month) AS month,
       coalesce(l.landed_trips, 0) AS landed_trips, coalesce(f.feed_rows, 0) AS feed_rows,
       coalesce(f.feed_rows, 0) - coalesce(l.landed_trips, 0) AS difference
FROM l FULL JOIN f ON l.year = f.year AND l.month = f.month"""


# ---- faults and copies ------------------------------------------------------------

def checked_lines(lines: DataFrame, schema: ExpectedSchema) -> DataFrame:
    """Data lines of accepted batches with the expected columns, ``text`` as delivered and ``faults``.

    A line's faults are ``fields`` if it has more or fewer fields than its header,
    and every expected column whose value doesn't fit its type.
    """
    rows = conform.located_records(lines, schema, accepted_only=True).withColumn(
        "ragged", F.size("vals") != F.size("columns"))
    delivered = conform.expected_text(rows, schema, keep=("text", "ragged")).withColumn(
        "given", F.array(*[F.col(f"`{c.name}`").isNotNull() for c in schema.columns]))
    typed = conform.expected_values(delivered, schema, keep=("text", "ragged", "given"))
    lost = [F.when(F.col("given")[i] & F.col(f"`{c.name}`").isNull(), F.lit(c.name))
            for i, c in enumerate(schema.columns) if c.type_name != "string"]
    faults = F.array_sort(F.array_distinct(F.array_compact(F.array(F.when(F.col("ragged"), F.lit("fields")), *lost))))
    return typed.select("batch_id", "line_no", "text", faults.alias("faults"), *[f"`{n}`" for n in schema.names])


def quarantine_load(spark: SparkSession, root: str) -> DataFrame:
    """Load delivered lines without faults into the trip table and set all others aside.

    The quarantine keeps a line's text and its faults, so it can be repaired and
    sent again.  Lines are split and checked once, and both tables are written
    from what that stored.  Returns for every line where it went and why.
    """
    schema = expected_schema(spark, root)
    target = new_run_dir(spark, "quarantine_load")
    checked = checked_lines(delivered_lines(spark, root), schema).withColumn("text", F.when(F.size("faults") > 0, F.col("text")))
    _write_table(checked, f"{target}/checked")
    lines = spark.read.schema(checked.schema).parquet(f"{target}/checked")
    _write_table(lines.where(F.size("faults") == 0).drop("text", "faults"), f"{target}/trips")
    _write_table(lines.where(F.size("faults") > 0).select("batch_id", "line_no", "text", "faults"), f"{target}/quarantine")
    loaded = spark.read.parquet(f"{target}/trips").select(
        "batch_id", "line_no", F.lit(True).alias("loaded"), F.array().cast("array<string>").alias("faults"))
    return loaded.union(spark.read.parquet(f"{target}/quarantine").select("batch_id", "line_no", F.lit(False), "faults"))


QUARANTINE_LOAD_SQL = f"""
WITH {q.PRELUDE}, {q.target_text(_NAMES)},
acc AS (SELECT batch_id, length(columns) AS n FROM hd WHERE length({q.missing_sql(_REQUIRED)}) = 0),
found AS (SELECT batch_id, line_no, list_sort(list_distinct(list_filter([CASE WHEN r.nfields <> n THEN 'fields' END,
    {", ".join(f'''CASE WHEN "{n}" IS NOT NULL AND {q.cast_sql(chr(34) + n + chr(34), t)} IS NULL THEN '{n}' END'''
               for n, t in _TYPES.items())}], lambda f: f IS NOT NULL))) AS faults
    FROM tx JOIN acc USING (batch_id) JOIN rc r USING (batch_id, line_no))
SELECT batch_id, line_no, length(faults) = 0 AS loaded, faults FROM found"""


SAME_TRIP = ("tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "fare_amount")


def merge_copies(rows: DataFrame, files: DataFrame, same: tuple[str, ...] = SAME_TRIP) -> DataFrame:
    """One row per trip among conformed rows: the copy delivered first, with ``copies`` and ``batches``.

    Rows are copies when all ``same`` columns are equal; a row with a NULL in any
    of them matches none.  Copies within a batch are merged before the batches
    meet, and both steps start in the tasks that read the rows.
    """
    alone = F.greatest(*[F.col(c).isNull() for c in same])
    key = [*same, "own_batch", "own_line"]
    rest = [c for c in rows.columns if c not in (*same, "batch_id")]
    rows = rows.withColumns({"own_batch": F.when(alone, F.col("batch_id")), "own_line": F.when(alone, F.col("line_no"))})
    by_batch = rows.groupBy(*key, "batch_id").agg(F.count("*").alias("copies"), F.min_by(F.struct(*rest), "line_no").alias("row"))
    arrived = by_batch.join(files.select("batch_id", "arrived_at"), "batch_id", "left")
    trips = arrived.groupBy(*key).agg(
        F.min_by(F.struct("batch_id", "row"), F.struct("arrived_at", "batch_id")).alias("first"),
        F.sum("copies").alias("copies"), F.count("*").alias("batches"))
    columns = {**{c: F.col(f"first.row.{c}") for c in rest}, "batch_id": F.col("first.batch_id")}
    return trips.select(*[columns.get(c, F.col(c)).alias(c) for c in rows.columns if c not in ("own_batch", "own_line")],
                        "copies", "batches")


def conformed_trip_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Conformed delivered trips, each once, with how many rows and batches delivered it."""
    rows = conform.conformed_rows(delivered_lines(spark, root), expected_schema(spark, root))
    return merge_copies(rows, manifest(spark, root))


_SAME_SQL = ", ".join(f'"{c}"' for c in SAME_TRIP)
_ALONE_SQL = " OR ".join(f'"{c}" IS NULL' for c in SAME_TRIP)

CONFORMED_TRIP_DEDUP_SQL = f"""
WITH c AS ({CONFORMED_INGEST_SQL}),
k AS (SELECT c.*, arrived_at, CASE WHEN {_ALONE_SQL} THEN c.batch_id || ':' || line_no END AS own
      FROM c LEFT JOIN feed_files f ON f.batch_id = c.batch_id),
n AS (SELECT {_SAME_SQL}, own, count(*) AS copies, count(DISTINCT batch_id) AS batches FROM k GROUP BY ALL)
SELECT batch_id, line_no, {", ".join(f'k."{n}"' for n in _NAMES)}, copies, batches
FROM k JOIN n ON k.own IS NOT DISTINCT FROM n.own AND {" AND ".join(f'k."{c}" IS NOT DISTINCT FROM n."{c}"' for c in SAME_TRIP)}
QUALIFY row_number() OVER (PARTITION BY {", ".join(f'k."{c}"' for c in SAME_TRIP)}, k.own ORDER BY arrived_at NULLS FIRST, batch_id, line_no) = 1"""
