"""SQL building blocks (DuckDB dialect) that state the document typing rules in plain SQL.

Used by the ``*_SQL`` statements beside the document jobs.  The JSON reader
there rejects ``NaN``, so the statements first rewrite a bare ``NaN`` value to
``null``, which the typing rules treat alike.
"""

from __future__ import annotations

from . import feedsql

CLEAN = r"regexp_replace(doc, '(:\s*)NaN(\s*[,}])', '\1null\2', 'g')"

KIND = ("CASE {t} WHEN 'NULL' THEN 'null' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' "
        "WHEN 'DOUBLE' THEN 'decimal' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' "
        "WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' END")


def path(name: str) -> str:
    """JSON path of a top-level field."""
    return f"'$.\"{name}\"'"


def typed(d: str, name: str, type_name: str) -> str:
    """SQL reading field ``name`` of JSON ``d`` as ``type_name`` by the document typing rules."""
    p = path(name)
    t = f"json_type({d}, {p})"
    s = f"json_extract_string({d}, {p})"
    if type_name in ("int", "bigint"):
        sql_t = "INTEGER" if type_name == "int" else "BIGINT"
        x = f"CAST({s} AS DOUBLE)"
        return (f"(CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({s} AS {sql_t}) "
                f"WHEN {t} = 'DOUBLE' THEN (CASE WHEN {x} = round({x}) THEN TRY_CAST({x} AS {sql_t}) END) "
                f"WHEN {t} = 'VARCHAR' THEN (CASE WHEN regexp_matches({s}, '^[+-]?[0-9]+(\\.0+)?$') "
                f"THEN TRY_CAST(regexp_extract({s}, '^([+-]?[0-9]+)', 1) AS {sql_t}) END) END)")
    if type_name == "double":
        return (f"(CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST({s} AS DOUBLE) "
                f"WHEN {t} = 'VARCHAR' AND regexp_matches({s}, '^[+-]?[0-9]+(\\.[0-9]+)?$') "
                f"THEN TRY_CAST({s} AS DOUBLE) END)")
    if type_name == "string":
        return f"(CASE WHEN {t} = 'VARCHAR' THEN {s} END)"
    if type_name == "timestamp":
        dp = f"'$.\"{name}\".\"$date\"'"
        return (f"(CASE WHEN {t} = 'VARCHAR' THEN {feedsql.cast_sql(s, 'timestamp')} "
                f"WHEN {t} = 'OBJECT' AND json_keys({d}, {p}) = ['$date'] "
                f"THEN TRY_CAST(json_extract_string({d}, {dp}) AS TIMESTAMPTZ) END)")
    raise ValueError(type_name)
