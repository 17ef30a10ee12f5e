"""Contiguous, size-balanced shards of a corpus.

Documents are ordered by id.  Each partition of that order adds up its bytes,
prefix sums over these per-partition totals give every document its global
byte offset, and the offsets are cut at equal targets.  Texts are read once,
for their size and checksum, and are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripdrift.tables import read_table


def shard_by_bytes(documents: DataFrame, shards: int) -> DataFrame:
    """Put every document into one of ``shards`` contiguous shards of near-equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus one; a null text has none),
    ``text_crc32``, ``shard`` and ``slot``, the place within the shard, without
    gaps from 0.  A document belongs to the shard that holds its middle byte,
    so a shard is off its target by less than one document.  Null ids come
    first, repeated rows stay apart as rows of their own, other columns are
    ignored, and an empty table gives no rows.
    """
    sized = documents.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    # The stored copy fixes which partition each row is in, whatever is run again later.
    ordered = (sized.repartitionByRange("doc_id", "text_crc32")
               .withColumn("part", F.spark_partition_id()).checkpoint())
    parts = Window.orderBy("part")
    before = parts.rowsBetween(Window.unboundedPreceding, -1)
    starts = ordered.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(parts.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"),
    )
    inside = Window.partitionBy("part").orderBy("doc_id", "text_crc32", "size")
    placed = (
        ordered
        .withColumn("upto", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("nth", F.row_number().over(inside))
        .join(starts, "part")
        .withColumn("middle", 2 * (F.col("bytes_before") + F.col("upto")) - F.col("size"))
        .withColumn("shard", F.expr(f"int(middle * {int(shards)} div (2 * total))"))
        .withColumn("place", F.col("rows_before") + F.col("nth") - 1)
    )
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))  # a row for each shard
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight byte-balanced shards of all documents."""
    return shard_by_bytes(read_table(spark, tables_dir, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
