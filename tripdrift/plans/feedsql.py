"""SQL building blocks (DuckDB dialect) that state the delivered-text rules in plain SQL.

They are used by the ``*_SQL`` statements beside the feed jobs, which the test
suite runs over the same tables to check the Spark jobs.
"""

from __future__ import annotations

# A field: a quoted run with doubled quotes inside, or anything up to the next comma.
FIELD_RE = r'("(?:[^"]|"")*"|[^,]*),'


def unq(f: str) -> str:
    """SQL unquoting one raw field."""
    return (f"(CASE WHEN length({f}) >= 2 AND starts_with({f}, '\"') AND ends_with({f}, '\"') "
            f"THEN replace({f}[2:length({f}) - 1], '\"\"', '\"') ELSE {f} END)")


INT_RE = r"^[+-]?[0-9]+(\.0*)?$"
DOUBLE_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
INFER_TS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def cast_sql(v: str, type_name: str) -> str:
    """SQL casting delivered text to an expected type."""
    if type_name == "int":
        return (f"(CASE WHEN regexp_matches(trim({v}), '{INT_RE}') THEN "
                f"TRY_CAST(regexp_extract(trim({v}), '^([+-]?[0-9]+)', 1) AS INTEGER) END)")
    if type_name == "double":
        return (f"(CASE WHEN regexp_matches(trim({v}), '{DOUBLE_RE}') THEN "
                f"TRY_CAST(trim({v}) AS DOUBLE) END)")
    if type_name == "timestamp":
        return (f"(CASE WHEN regexp_matches({v}, '{TS_RE}') THEN "
                f"TRY_CAST({v} AS TIMESTAMP) AT TIME ZONE 'UTC' END)")
    return f"CAST({v} AS VARCHAR)"


# Lines as text, headers as name lists, data lines as value lists.
PRELUDE = (
    "lt AS (SELECT batch_id, line_no, CASE WHEN line_no = 0 THEN "
    "regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{FEFF}', '') "
    "ELSE regexp_replace(line, '\\r$', '') END AS text FROM feed_lines),\n"
    "sp AS (SELECT batch_id, line_no, text, CASE WHEN text = '' THEN [''] ELSE "
    f"regexp_extract_all(text || ',', '{FIELD_RE}', 1) END AS raw FROM lt),\n"
    "hd AS (SELECT batch_id, list_transform(raw, lambda f, i: CASE WHEN "
    + unq("f") + " = '' THEN '_c' || (i - 1) ELSE " + unq("f") + " END) AS columns "
    "FROM sp WHERE line_no = 0),\n"
    "rc AS (SELECT batch_id, line_no, text, length(raw) AS nfields, "
    "list_transform(raw, lambda f: nullif(" + unq("f") + ", '')) AS vals "
    "FROM sp WHERE line_no > 0 AND text <> ''),\n"
    "hp AS (SELECT batch_id, unnest(columns) AS column_name, "
    "generate_subscripts(columns, 1) AS position FROM hd)"
)


def idx(name: str) -> str:
    """1-based index of the first header name equal to ``name`` ignoring case, NULL if none."""
    return (f"nullif(list_position(list_transform(columns, lambda c: lower(c)), "
            f"'{name.lower()}'), 0)")


def target_text(columns: list[str]) -> str:
    """CTE ``tx``: batch_id, line_no and each target column as text, for accepted batches."""
    loc = ", ".join(f"{idx(n)} AS i{k}" for k, n in enumerate(columns))
    vals = ", ".join(f"r.vals[h.i{k}] AS \"{n}\"" for k, n in enumerate(columns))
    return (f"loc AS (SELECT batch_id, columns, {loc} FROM hd),\n"
            f"tx AS (SELECT r.batch_id, r.line_no, {vals} FROM rc r JOIN loc h USING (batch_id))")


def missing_sql(required: list[str]) -> str:
    """SQL list of required names a header lacks."""
    arr = "[" + ", ".join(f"'{r}'" for r in sorted(required)) + "]"
    return (f"list_filter({arr}, lambda r: NOT list_contains("
            f"list_transform(columns, lambda c: lower(c)), lower(r)))")


# The derived trip columns, from typed pickup, dropoff and rate code.
_EPOCH = "CAST(floor(epoch_us({c}) / 1000000.0) AS BIGINT)"
DERIVED = (
    f"{_EPOCH.format(c='tpep_dropoff_datetime')} - {_EPOCH.format(c='tpep_pickup_datetime')} AS duration, "
    "CASE RatecodeID WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark' "
    "WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride' END "
    "AS rate_code_name, "
    "CAST(month(tpep_pickup_datetime AT TIME ZONE 'UTC') AS INTEGER) AS month, "
    "CAST(year(tpep_pickup_datetime AT TIME ZONE 'UTC') AS INTEGER) AS year, "
    "CAST(dayofweek(tpep_pickup_datetime AT TIME ZONE 'UTC') + 1 AS INTEGER) AS weekday"
)
