"""Removing copies.

Rows sent twice are exact copies sharing a key, so one row per key is kept by a
single aggregation on the key: map-side partial aggregation collapses local
copies before the shuffle, and only the columns the caller selected travel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_copies(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key, for tables where rows sharing a key are copies."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def keep_first(df: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """One row per ``group``: the row smallest by ``order``.

    Written as ``min_by`` over a struct of the order columns and the row, an
    aggregate with partial (map-side) evaluation, so a group holding a large
    share of all rows is reduced in every task before the shuffle instead of
    being sorted in one task.
    """
    others = [c for c in df.columns if c not in group]
    rank = F.struct(*[F.col(c) for c in order])
    picked = df.groupBy(*group).agg(
        F.min_by(F.struct(*[F.col(c) for c in others]), rank).alias("__row")
    )
    return picked.select(*group, *[F.col(f"__row.{c}").alias(c) for c in others]).select(
        *df.columns
    )
