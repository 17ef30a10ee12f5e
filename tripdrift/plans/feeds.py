"""Jobs over delivered CSV batches: scans, header checks, inference and audits.

Inputs are the delivery manifest (``feed_files``), the delivered text
(``feed_lines``) and the expected schema (``target_columns``).  All batches are
handled together by set-based plans: a batch is a key, never a loop iteration.

Each ``*_SQL`` constant states the job's result in plain SQL over the same
tables, for the expected trip schema; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import casts, time
from ..functions.csvtext import split_fields
from ..operators import conform, feeddocs, infer
from ..schema import TRIP_SCHEMA, ExpectedSchema, column_index, missing_required
from ..sources import feed
from ..tables import read_table
from ..workspace import new_run_dir
from . import feedsql as q

_NAMES = TRIP_SCHEMA.names
_TYPES = {c.name: c.type_name for c in TRIP_SCHEMA.columns}
_REQUIRED = TRIP_SCHEMA.required


def delivered_lines(spark: SparkSession, root: str) -> DataFrame:
    """The delivered text table."""
    return read_table(spark, root, "feed_lines")


def manifest(spark: SparkSession, root: str) -> DataFrame:
    """The delivery manifest table."""
    return read_table(spark, root, "feed_files")


def expected_schema(spark: SparkSession, root: str) -> ExpectedSchema:
    """The expected trip schema, read from the ``target_columns`` table."""
    return ExpectedSchema.from_table(read_table(spark, root, "target_columns"))


# ---- scanning -----------------------------------------------------------------

def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every data line and header column of every batch: the raw field value by name."""
    return feed.scan_long(delivered_lines(spark, root))


CSV_SCAN_SQL = f"""
WITH {q.PRELUDE}
SELECT r.batch_id, r.line_no, CAST(p.position AS INTEGER) AS position, p.column_name,
       r.vals[p.position] AS value
FROM rc r JOIN hp p USING (batch_id)"""


def csv_infer_schema(spark: SparkSession, root: str) -> DataFrame:
    """Each batch's column types, inferred from its own values."""
    return infer.infer_types(delivered_lines(spark, root))


def _fit_sql(t: str) -> str:
    return {
        "int": "regexp_matches(v, '^[+-]?[0-9]+$') AND TRY_CAST(v AS INTEGER) IS NOT NULL",
        "bigint": "regexp_matches(v, '^[+-]?[0-9]+$') AND TRY_CAST(v AS BIGINT) IS NOT NULL",
        "double": f"regexp_matches(v, '{q.DOUBLE_RE}')",
        "timestamp": (f"regexp_matches(v, '{q.INFER_TS_RE}') AND "
                      "TRY_CAST(replace(v, 'T', ' ') AS TIMESTAMP) IS NOT NULL"),
        "boolean": "lower(v) IN ('true', 'false')",
    }[t]


CSV_INFER_SCHEMA_SQL = f"""
WITH {q.PRELUDE},
vv AS (SELECT r.batch_id, p.position, r.vals[p.position] AS v FROM rc r JOIN hp p USING (batch_id)),
ft AS (SELECT batch_id, position, count(v) AS n,
       {", ".join(f"bool_and(CASE WHEN v IS NOT NULL THEN {_fit_sql(t)} END) AS f_{t}" for t in casts.INFERENCE_ORDER)}
       FROM vv GROUP BY 1, 2)
SELECT p.batch_id, CAST(p.position AS INTEGER) AS position, p.column_name,
       CASE WHEN coalesce(n, 0) = 0 THEN 'string'
            {" ".join(f"WHEN f_{t} THEN '{t}'" for t in casts.INFERENCE_ORDER)}
            ELSE 'string' END AS inferred_type
FROM hp p LEFT JOIN ft USING (batch_id, position)"""


def csv_ragged_rows(spark: SparkSession, root: str) -> DataFrame:
    """Data lines whose field count differs from their header's."""
    lines = delivered_lines(spark, root)
    heads = feed.headers(lines).select("batch_id", F.size("columns").alias("header_fields"))
    data = feed.line_text(lines.where(F.col("line_no") > 0)).where(F.col("text") != "")
    counted = data.select("batch_id", "line_no", F.size(split_fields(F.col("text"))).alias("line_fields"))
    return counted.join(heads, "batch_id").where(
        F.col("line_fields") != F.col("header_fields")
    ).select(
        "batch_id", "line_no",
        F.col("header_fields").cast("int").alias("header_fields"),
        F.col("line_fields").cast("int").alias("line_fields"),
    )


CSV_RAGGED_ROWS_SQL = f"""
WITH {q.PRELUDE}
SELECT r.batch_id, r.line_no, CAST(length(h.columns) AS INTEGER) AS header_fields,
       CAST(r.nfields AS INTEGER) AS line_fields
FROM rc r JOIN hd h USING (batch_id) WHERE r.nfields <> length(h.columns)"""


def unreadable_batches(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Listed batches with no lines whose listed size is unknown or above zero."""
    return files.join(feed.batches_with_lines(lines), "batch_id", "left_anti").where(
        F.col("byte_size").isNull() | (F.col("byte_size") > 0)
    )


def csv_scan_guarded(spark: SparkSession, root: str) -> DataFrame:
    """Batches that could not be read (the file is missing or lost), with their paths."""
    return unreadable_batches(manifest(spark, root), delivered_lines(spark, root)).select("batch_id", "file_path")


CSV_SCAN_GUARDED_SQL = """
SELECT batch_id, file_path FROM feed_files f
WHERE NOT EXISTS (SELECT 1 FROM feed_lines l WHERE l.batch_id = f.batch_id)
  AND (byte_size IS NULL OR byte_size > 0)"""


RAW_VIEW = "feed_rows"


def temp_view(spark: SparkSession, root: str, view: str = RAW_VIEW) -> DataFrame:
    """Register the raw rows of all batches as a SQL view and count each batch's rows through it.

    The view has ``batch_id``, ``line_no`` and ``fields``, each batch's values by
    its own header's names: ``fields['RatecodeID']`` is NULL where a batch lacks
    the column.  Names are made unique as in stored documents.
    """
    lines = delivered_lines(spark, root)
    heads = feed.headers(lines)
    names = heads.select("batch_id", feeddocs.document_keys(F.col("columns")).alias("names"))
    feed.records_with(lines, names).select(
        "batch_id", "line_no",
        F.map_from_arrays("names", F.transform(
            F.sequence(F.lit(1), F.size("names")), lambda i: feed.value_at(F.col("vals"), i))).alias("fields"),
    ).createOrReplaceTempView(view)
    heads.createOrReplaceTempView(view + "_headers")
    return spark.sql(
        f"SELECT h.batch_id, coalesce(r.rows, 0) AS rows FROM {view}_headers h "
        f"LEFT JOIN (SELECT batch_id, count(*) AS rows FROM {view} GROUP BY batch_id) r ON r.batch_id = h.batch_id"
    )


TEMP_VIEW_SQL = f"""
WITH {q.PRELUDE}
SELECT h.batch_id, count(r.line_no) AS rows FROM hd h LEFT JOIN rc r USING (batch_id)
GROUP BY h.batch_id"""


# ---- header checks ------------------------------------------------------------------

def required_column_check(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: the required columns its header lacks, and whether none are missing."""
    schema = expected_schema(spark, root)
    heads = feed.headers(delivered_lines(spark, root))
    missing = missing_required(F.col("columns"), schema)
    return heads.select("batch_id", missing.alias("missing")).withColumn(
        "ok", F.size("missing") == 0
    )


REQUIRED_COLUMN_CHECK_SQL = f"""
WITH {q.PRELUDE}
SELECT batch_id, {q.missing_sql(_REQUIRED)} AS missing,
       length({q.missing_sql(_REQUIRED)}) = 0 AS ok
FROM hd"""


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, columns added, removed or retyped against the expected schema."""
    schema = expected_schema(spark, root)
    lines = delivered_lines(spark, root)
    inferred = infer.infer_types(lines)
    expected = F.create_map(*[x for c in schema.columns
                              for x in (F.lit(c.name.lower()),
                                        F.struct(F.lit(c.name).alias("name"),
                                                 F.lit(c.type_name).alias("type")))])
    lname = F.lower("column_name")
    first = Window.partitionBy("batch_id", lname).orderBy("position")
    present = inferred.withColumn(
        "__first", F.row_number().over(first) == 1
    ).withColumn("__exp", F.when(F.col("__first"), F.try_element_at(expected, lname)))
    matched_or_added = present.select(
        "batch_id",
        F.coalesce(F.col("__exp.name"), F.col("column_name")).alias("column_name"),
        F.when(F.col("__exp").isNull(), F.lit("added"))
        .when(F.col("__exp.type") == F.col("inferred_type"), F.lit("same"))
        .otherwise(F.lit("type_changed")).alias("change"),
        "inferred_type",
        F.col("__exp.type").alias("expected_type"),
    )
    targets = F.array(*[F.struct(F.lit(c.name).alias("name"), F.lit(c.type_name).alias("type"))
                        for c in schema.columns])
    heads = feed.headers(lines)
    lowered = F.transform("columns", F.lower)
    removed = heads.select(
        "batch_id",
        F.explode(F.filter(targets, lambda t: ~F.array_contains(lowered, F.lower(t["name"])))).alias("t"),
    ).select(
        "batch_id", F.col("t.name").alias("column_name"), F.lit("removed").alias("change"),
        F.lit(None).cast("string").alias("inferred_type"), F.col("t.type").alias("expected_type"),
    )
    return matched_or_added.unionByName(removed)


def _expected_values_sql() -> str:
    return "(VALUES " + ", ".join(f"('{n}', '{t}')" for n, t in _TYPES.items()) + ") ex(name, type)"


SCHEMA_DRIFT_REPORT_SQL = f"""
WITH {q.PRELUDE},
vv AS (SELECT r.batch_id, p.position, r.vals[p.position] AS v FROM rc r JOIN hp p USING (batch_id)),
ft AS (SELECT batch_id, position, count(v) AS n,
       {", ".join(f"bool_and(CASE WHEN v IS NOT NULL THEN {_fit_sql(t)} END) AS f_{t}" for t in casts.INFERENCE_ORDER)}
       FROM vv GROUP BY 1, 2),
it AS (SELECT p.batch_id, p.position, p.column_name,
       CASE WHEN coalesce(n, 0) = 0 THEN 'string'
            {" ".join(f"WHEN f_{t} THEN '{t}'" for t in casts.INFERENCE_ORDER)}
            ELSE 'string' END AS inferred_type,
       row_number() OVER (PARTITION BY p.batch_id, lower(p.column_name) ORDER BY p.position) AS k
       FROM hp p LEFT JOIN ft USING (batch_id, position)),
ex AS (SELECT * FROM {_expected_values_sql()})
SELECT it.batch_id, coalesce(ex.name, it.column_name) AS column_name,
       CASE WHEN ex.name IS NULL THEN 'added' WHEN ex.type = it.inferred_type THEN 'same'
            ELSE 'type_changed' END AS change,
       it.inferred_type, ex.type AS expected_type
FROM it LEFT JOIN ex ON lower(ex.name) = lower(it.column_name) AND it.k = 1
UNION ALL
SELECT hd.batch_id, ex.name, 'removed', NULL, ex.type FROM hd, ex
WHERE NOT list_contains(list_transform(hd.columns, lambda c: lower(c)), lower(ex.name))"""


def header_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Distinct header shapes, how many batches used each, and the first batch with it."""
    heads = feed.headers(delivered_lines(spark, root))
    return heads.groupBy("columns").agg(
        F.count(F.lit(1)).alias("batches"), F.min("batch_id").alias("first_batch_id")
    )


HEADER_CATALOG_SQL = f"""
WITH {q.PRELUDE}
SELECT columns, count(*) AS batches, min(batch_id) AS first_batch_id FROM hd GROUP BY columns"""


SAMPLE_FRACTION = 0.1


def sampled_schema_inference(spark: SparkSession, root: str,
                             fraction: float = SAMPLE_FRACTION, seed: int = 17) -> DataFrame:
    """Column types inferred from a random sample of each batch's lines."""
    return infer.infer_types(delivered_lines(spark, root), fraction=fraction, seed=seed)


def schema_change_events(spark: SparkSession, root: str) -> DataFrame:
    """Per feed, each delivery whose header shape differs from the feed's previous delivery."""
    heads = feed.headers(delivered_lines(spark, root))
    files = manifest(spark, root).select("batch_id", "feed", "arrived_at")
    w = Window.partitionBy("feed").orderBy("arrived_at", "batch_id")
    seq = heads.join(files, "batch_id").select(
        "feed", "batch_id", "arrived_at", "columns",
        F.lag("batch_id").over(w).alias("previous_batch_id"),
        F.lag("columns").over(w).alias("__prev"),
    )
    return seq.where(F.col("__prev").isNull() | (F.col("__prev") != F.col("columns"))).select(
        "feed", "batch_id", "arrived_at", "previous_batch_id", "columns"
    )


SCHEMA_CHANGE_EVENTS_SQL = f"""
WITH {q.PRELUDE},
s AS (SELECT f.feed, h.batch_id, f.arrived_at, h.columns,
      lag(h.batch_id) OVER (PARTITION BY f.feed ORDER BY f.arrived_at, h.batch_id) AS previous_batch_id,
      lag(h.columns) OVER (PARTITION BY f.feed ORDER BY f.arrived_at, h.batch_id) AS prev
      FROM hd h JOIN feed_files f USING (batch_id))
SELECT feed, batch_id, arrived_at, previous_batch_id, columns FROM s
WHERE prev IS NULL OR prev <> columns"""


# ---- expected columns -------------------------------------------------------------------

def select_expected(spark: SparkSession, root: str) -> DataFrame:
    """Exactly the expected columns of every batch, as delivered text."""
    schema = expected_schema(spark, root)
    rows = conform.located_records(delivered_lines(spark, root), schema, accepted_only=False)
    return conform.expected_text(rows, schema)


SELECT_EXPECTED_SQL = f"""
WITH {q.PRELUDE}, {q.target_text(_NAMES)}
SELECT * FROM tx"""


def cast_expected(spark: SparkSession, root: str) -> DataFrame:
    """The expected columns of every batch cast to their expected types; misfits are NULL."""
    schema = expected_schema(spark, root)
    rows = conform.located_records(delivered_lines(spark, root), schema, accepted_only=False)
    return conform.expected_values(conform.expected_text(rows, schema), schema)


def _cast_all_sql() -> str:
    return ", ".join(f"{q.cast_sql(chr(34) + n + chr(34), t)} AS \"{n}\"" for n, t in _TYPES.items())


CAST_EXPECTED_SQL = f"""
WITH {q.PRELUDE}, {q.target_text(_NAMES)}
SELECT batch_id, line_no, {_cast_all_sql()} FROM tx"""


def parse_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Delivered pickup text and its timestamp for batches whose header has the pickup column."""
    lines = delivered_lines(spark, root)
    heads = feed.headers(lines).select(
        "batch_id", column_index(F.col("columns"), "tpep_pickup_datetime").alias("i")
    ).where(F.col("i").isNotNull())
    text = feed.value_at(F.col("vals"), F.col("i"))
    return feed.records(lines).join(heads, "batch_id").select(
        "batch_id", "line_no", text.alias("text"), casts.text_to_timestamp(text).alias("parsed")
    )


PARSE_TIMESTAMP_SQL = f"""
WITH {q.PRELUDE},
loc AS (SELECT batch_id, {q.idx('tpep_pickup_datetime')} AS i FROM hd)
SELECT r.batch_id, r.line_no, r.vals[loc.i] AS text, {q.cast_sql('r.vals[loc.i]', 'timestamp')} AS parsed
FROM rc r JOIN loc USING (batch_id) WHERE loc.i IS NOT NULL"""


def cast_loss_report(spark: SparkSession, root: str) -> DataFrame:
    """Per batch and expected column its header names: values present and values lost by the cast."""
    schema = expected_schema(spark, root)
    lines = delivered_lines(spark, root)
    loc = conform.locate(feed.headers(lines), schema)
    text = conform.expected_text(feed.records_with(lines, loc), schema)
    aggs = []
    for i, c in enumerate(schema.columns):
        v = F.col(f"`{c.name}`")
        aggs += [F.count(v).alias(f"p{i}"),
                 F.count(F.when(v.isNotNull() & casts.cast_text(v, c.type_name).isNull(), 1)).alias(f"l{i}")]
    counts = text.groupBy("batch_id").agg(*aggs)
    per_col = F.array(*[
        F.struct(F.lit(c.name).alias("column_name"), F.col(f"__idx{i}").alias("idx"),
                 F.coalesce(F.col(f"p{i}"), F.lit(0)).alias("present"),
                 F.coalesce(F.col(f"l{i}"), F.lit(0)).alias("lost"))
        for i, c in enumerate(schema.columns)
    ])
    joined = loc.join(counts, "batch_id", "left")
    return joined.select("batch_id", F.explode(per_col).alias("c")).where(
        F.col("c.idx").isNotNull()
    ).select("batch_id", "c.column_name", F.col("c.present").cast("bigint").alias("present"),
             F.col("c.lost").cast("bigint").alias("lost"))


CAST_LOSS_REPORT_SQL = f"""
WITH {q.PRELUDE}, {q.target_text(_NAMES)},
cols AS (SELECT batch_id, unnest([{", ".join(f"'{n}'" for n in _NAMES)}]) AS column_name,
         unnest([{", ".join(f"i{k}" for k in range(len(_NAMES)))}]) AS i FROM loc),
vals AS ({" UNION ALL ".join(
    f"SELECT batch_id, '{n}' AS column_name, \"{n}\" AS v, {q.cast_sql(chr(34) + n + chr(34), t)} AS c FROM tx"
    for n, t in _TYPES.items())})
SELECT cols.batch_id, cols.column_name, count(v) AS present,
       count(v) FILTER (WHERE v IS NOT NULL AND c IS NULL) AS lost
FROM cols LEFT JOIN vals USING (batch_id, column_name)
WHERE cols.i IS NOT NULL GROUP BY 1, 2"""


QUARANTINED_COLUMNS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")


def quarantine_timestamps(lines: DataFrame, columns=QUARANTINED_COLUMNS) -> DataFrame:
    """Present timestamp values that are not valid timestamp text."""
    heads = feed.headers(lines)
    idx = [column_index(F.col("columns"), n).alias(f"i{k}") for k, n in enumerate(columns)]
    loc = heads.select("batch_id", *idx)
    rows = feed.records(lines).join(loc, "batch_id")
    cells = F.array(*[
        F.struct(F.lit(n).alias("column_name"), feed.value_at(F.col("vals"), F.col(f"i{k}")).alias("value"))
        for k, n in enumerate(columns)
    ])
    exploded = rows.select("batch_id", "line_no", F.explode(cells).alias("c"))
    return exploded.where(
        F.col("c.value").isNotNull() & casts.text_to_timestamp(F.col("c.value")).isNull()
    ).select("batch_id", "line_no", "c.column_name", "c.value")


def timestamp_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write invalid delivered pickup and dropoff values to a quarantine table and return it."""
    path = new_run_dir(spark, "timestamp_quarantine")
    quarantine_timestamps(delivered_lines(spark, root)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


TIMESTAMP_QUARANTINE_SQL = f"""
WITH {q.PRELUDE},
loc AS (SELECT batch_id, {q.idx('tpep_pickup_datetime')} AS i0, {q.idx('tpep_dropoff_datetime')} AS i1 FROM hd),
c AS (SELECT r.batch_id, r.line_no, 'tpep_pickup_datetime' AS column_name, r.vals[loc.i0] AS value
      FROM rc r JOIN loc USING (batch_id) WHERE loc.i0 IS NOT NULL
      UNION ALL
      SELECT r.batch_id, r.line_no, 'tpep_dropoff_datetime', r.vals[loc.i1]
      FROM rc r JOIN loc USING (batch_id) WHERE loc.i1 IS NOT NULL)
SELECT * FROM c WHERE value IS NOT NULL AND {q.cast_sql('value', 'timestamp')} IS NULL"""


# ---- delivery audits ---------------------------------------------------------------------

def duplicate_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Data lines that repeat an earlier line of the same file, with the first line's number."""
    data = feed.line_text(delivered_lines(spark, root).where(F.col("line_no") > 0)).where(F.col("text") != "")
    # Stored first: Spark splits the join of a very common line only if no grouping feeds it.
    first = data.groupBy("batch_id", "text").agg(
        F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n").checkpoint()
    return data.join(first, ["batch_id", "text"]).where(
        F.col("line_no") > F.col("first_line_no")
    ).select("batch_id", "line_no", "first_line_no")


DUPLICATE_LINE_REPORT_SQL = f"""
WITH {q.PRELUDE},
d AS (SELECT batch_id, line_no, text, min(line_no) OVER (PARTITION BY batch_id, text) AS first_line_no
      FROM lt WHERE line_no > 0 AND text <> '')
SELECT batch_id, line_no, first_line_no FROM d WHERE line_no > first_line_no"""


def redelivered_batches(spark: SparkSession, root: str) -> DataFrame:
    """Later deliveries of a file path, their first delivery, and whether the content is the same."""
    files = manifest(spark, root).select("batch_id", "file_path", "arrived_at")
    lines = delivered_lines(spark, root)
    w = Window.partitionBy("file_path").orderBy("arrived_at", "batch_id")
    ordered = files.withColumn("first_batch_id", F.first("batch_id").over(w))
    later = ordered.where(F.col("batch_id") != F.col("first_batch_id")).select("batch_id", "first_batch_id")
    counts = lines.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
    n_mine = counts.select("batch_id", F.col("n").alias("n_mine"))
    n_first = counts.select(F.col("batch_id").alias("first_batch_id"), F.col("n").alias("n_first"))
    # Only deliveries with as many lines as the first one can have its text.
    equal = later.join(n_mine, "batch_id").join(n_first, "first_batch_id").where("n_mine = n_first").select(
        "batch_id", "first_batch_id")
    mine = lines.join(equal, "batch_id").select(
        "batch_id", "first_batch_id", "line_no", F.col("line").alias("mine")
    )
    theirs = lines.join(equal.select(F.col("first_batch_id").alias("batch_id")), "batch_id", "left_semi").select(
        F.col("batch_id").alias("first_batch_id"), "line_no", F.col("line").alias("theirs"))
    matches = mine.join(theirs, ["first_batch_id", "line_no"]).where(
        F.col("mine") == F.col("theirs")
    ).groupBy("batch_id").agg(F.count(F.lit(1)).alias("matched"))
    out = later.join(n_mine, "batch_id", "left").join(n_first, "first_batch_id", "left").join(
        matches, "batch_id", "left")
    same = (F.col("n_mine").isNotNull() & F.col("n_first").isNotNull()
            & (F.col("n_mine") == F.col("n_first"))
            & (F.coalesce(F.col("matched"), F.lit(0)) == F.col("n_mine")))
    return out.select("batch_id", "first_batch_id", F.coalesce(same, F.lit(False)).alias("same_content"))


REDELIVERED_BATCHES_SQL = """
WITH o AS (SELECT batch_id, file_path,
           first_value(batch_id) OVER (PARTITION BY file_path ORDER BY arrived_at, batch_id) AS first_batch_id
           FROM feed_files),
later AS (SELECT batch_id, first_batch_id FROM o WHERE batch_id <> first_batch_id),
a AS (SELECT l.batch_id, count(*) AS n FROM later JOIN feed_lines l USING (batch_id) GROUP BY 1),
b AS (SELECT later.batch_id, count(*) AS n FROM later JOIN feed_lines l ON l.batch_id = later.first_batch_id GROUP BY 1),
m AS (SELECT later.batch_id, count(*) AS n FROM later
      JOIN feed_lines x ON x.batch_id = later.batch_id
      JOIN feed_lines y ON y.batch_id = later.first_batch_id AND y.line_no = x.line_no AND y.line = x.line
      GROUP BY 1)
SELECT later.batch_id, later.first_batch_id,
       coalesce(a.n IS NOT NULL AND b.n IS NOT NULL AND a.n = b.n AND coalesce(m.n, 0) = a.n, false) AS same_content
FROM later LEFT JOIN a USING (batch_id) LEFT JOIN b USING (batch_id) LEFT JOIN m USING (batch_id)"""


def manifest_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Listed byte size against the UTF-8 bytes of the lines received, per delivered file."""
    lines = delivered_lines(spark, root)
    actual = lines.groupBy("batch_id").agg(
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("actual_bytes")
    )
    files = manifest(spark, root).select("batch_id", "byte_size")
    j = files.join(actual, "batch_id", "left")
    state = (
        F.when(F.col("actual_bytes").isNull() & F.col("byte_size").isNull(), F.lit("missing"))
        .when(F.col("actual_bytes").isNull() & (F.col("byte_size") == 0), F.lit("empty"))
        .when(F.col("actual_bytes") == F.col("byte_size"), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return j.select("batch_id", "byte_size", "actual_bytes", state.alias("state"))


MANIFEST_RECONCILE_SQL = """
WITH a AS (SELECT batch_id, CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS actual_bytes
           FROM feed_lines GROUP BY 1)
SELECT f.batch_id, f.byte_size, a.actual_bytes,
       CASE WHEN a.actual_bytes IS NULL AND f.byte_size IS NULL THEN 'missing'
            WHEN a.actual_bytes IS NULL AND f.byte_size = 0 THEN 'empty'
            WHEN a.actual_bytes = f.byte_size THEN 'match' ELSE 'mismatch' END AS state
FROM feed_files f LEFT JOIN a USING (batch_id)"""


def file_month(path: F.Column) -> F.Column:
    """First day of the month a delivered file covers, from ``trips_<yyyy>-<mm>_<nnnn>.csv``."""
    m = F.regexp_extract(path, r"trips_([0-9]{4})-([0-9]{2})_[^/]*$", 0)
    y = F.regexp_extract(path, r"trips_([0-9]{4})-([0-9]{2})_[^/]*$", 1)
    mo = F.regexp_extract(path, r"trips_([0-9]{4})-([0-9]{2})_[^/]*$", 2)
    return F.when(m != "", F.make_date(y.cast("int"), mo.cast("int"), F.lit(1)))


def late_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted batch: rows, rows whose pickup is before the file's month, unparsed pickups."""
    schema = expected_schema(spark, root)
    lines = delivered_lines(spark, root)
    loc = conform.locate(feed.headers(lines), schema).where(F.size("missing") == 0)
    i = [k for k, c in enumerate(schema.columns) if c.name == "tpep_pickup_datetime"][0]
    pickup = casts.text_to_timestamp(feed.value_at(F.col("vals"), F.col(f"__idx{i}")))
    months = manifest(spark, root).select("batch_id", file_month(F.col("file_path")).alias("file_month"))
    dated = loc.select("batch_id", f"__idx{i}").join(months, "batch_id")
    counts = feed.records_with(lines, dated).select("batch_id", "file_month", pickup.alias("pickup")).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(time.utc_date(F.col("pickup")) < F.col("file_month"), 1)).alias("late_rows"),
        F.count(F.when(F.col("pickup").isNull(), 1)).alias("unparsed"),
    )
    base = loc.select("batch_id").join(months, "batch_id")
    return base.join(counts, "batch_id", "left").select(
        "batch_id", "file_month",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"),
        F.coalesce("unparsed", F.lit(0)).cast("bigint").alias("unparsed"),
    )


LATE_ROW_REPORT_SQL = f"""
WITH {q.PRELUDE}, {q.target_text(_NAMES)},
acc AS (SELECT batch_id FROM hd WHERE length({q.missing_sql(_REQUIRED)}) = 0),
fm AS (SELECT batch_id, make_date(CAST(regexp_extract(file_path, 'trips_([0-9]{{4}})-([0-9]{{2}})_[^/]*$', 1) AS INTEGER),
                                  CAST(regexp_extract(file_path, 'trips_([0-9]{{4}})-([0-9]{{2}})_[^/]*$', 2) AS INTEGER), 1) AS file_month
       FROM feed_files),
p AS (SELECT batch_id, {q.cast_sql('tpep_pickup_datetime', 'timestamp')} AS pickup FROM tx)
SELECT acc.batch_id, fm.file_month, count(p.batch_id) AS rows,
       count(*) FILTER (WHERE p.pickup < CAST(fm.file_month AS TIMESTAMP) AT TIME ZONE 'UTC') AS late_rows,
       count(*) FILTER (WHERE p.batch_id IS NOT NULL AND p.pickup IS NULL) AS unparsed
FROM acc JOIN fm USING (batch_id) LEFT JOIN p USING (batch_id) GROUP BY 1, 2"""


# ---- delivery timeliness ----------------------------------------------------------------

SECONDS_PER_DAY = 86400.0


def delivery_lag_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: deliveries listed, deliveries received (with lines), and how many days after
    the end of the covered month files arrive (mean and max over files with a month in their name).

    Used to choose how late a stream of deliveries may run before a month is closed.
    """
    files = manifest(spark, root).select("batch_id", "feed", "arrived_at", "file_path")
    received = feed.batches_with_lines(delivered_lines(spark, root)).withColumn("__received", F.lit(1))
    month_end = F.add_months(file_month(F.col("file_path")), 1)
    lag = (F.unix_micros("arrived_at") / 1e6 - F.unix_date(month_end) * SECONDS_PER_DAY) / SECONDS_PER_DAY
    j = files.join(received, "batch_id", "left").select("feed", "__received", lag.alias("lag"))
    return j.groupBy("feed").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count("__received").alias("received"),
        F.avg("lag").alias("mean_lag_days"),
        F.max("lag").alias("max_lag_days"),
    )


DELIVERY_LAG_REPORT_SQL = """
WITH f AS (SELECT batch_id, feed, arrived_at,
           make_date(CAST(nullif(regexp_extract(file_path, 'trips_([0-9]{4})-([0-9]{2})_[^/]*$', 1), '') AS INTEGER),
                     CAST(nullif(regexp_extract(file_path, 'trips_([0-9]{4})-([0-9]{2})_[^/]*$', 2), '') AS INTEGER), 1) AS m
           FROM feed_files),
r AS (SELECT DISTINCT batch_id FROM feed_lines)
SELECT f.feed, count(*) AS deliveries, count(r.batch_id) AS received,
       avg((epoch(f.arrived_at) - epoch(CAST(f.m + INTERVAL 1 MONTH AS TIMESTAMP) AT TIME ZONE 'UTC')) / 86400.0) AS mean_lag_days,
       max((epoch(f.arrived_at) - epoch(CAST(f.m + INTERVAL 1 MONTH AS TIMESTAMP) AT TIME ZONE 'UTC')) / 86400.0) AS max_lag_days
FROM f LEFT JOIN r USING (batch_id) GROUP BY f.feed"""


def feed_drift_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and column: in how many of the feed's deliveries the column arrived as
    expected, with another type, unexpected (added) or not at all (removed).

    Built on :func:`schema_drift_report`; shows which fleet's exports drift and how.
    """
    drift = schema_drift_report(spark, root)
    files = manifest(spark, root).select("batch_id", "feed")
    j = drift.join(files, "batch_id")
    return j.groupBy("feed", "column_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        *[F.count(F.when(F.col("change") == c, 1)).alias(c) for c in ("same", "type_changed", "added", "removed")],
    )


FEED_DRIFT_SUMMARY_SQL = f"""
WITH d AS ({SCHEMA_DRIFT_REPORT_SQL})
SELECT f.feed, d.column_name, count(*) AS deliveries,
       count(*) FILTER (WHERE change = 'same') AS same,
       count(*) FILTER (WHERE change = 'type_changed') AS type_changed,
       count(*) FILTER (WHERE change = 'added') AS added,
       count(*) FILTER (WHERE change = 'removed') AS removed
FROM d JOIN feed_files f USING (batch_id) GROUP BY 1, 2"""
