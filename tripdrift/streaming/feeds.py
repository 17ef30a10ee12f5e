"""Streaming load of delivered batches: each new manifest row is a delivery to load.

The manifest arrives as a stream; the delivered text is a static table, of which
a micro-batch reads the range that holds its deliveries.  Every micro-batch stores its accepted batches in the
document collection (one partition per batch, overwritten on replay, so a
replayed micro-batch leaves one copy) and records the outcome of every batch
in an outcome log partitioned by micro-batch.  The log survives restarts and
holds one row per delivery; the per-feed audit is read from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.ingest import batch_outcomes, load_batches
from ..schema import ExpectedSchema
from ..sources import feed
from . import sinks

MICRO_BATCH = "_micro_batch"


def read_feed_audit(spark: SparkSession, target: str) -> DataFrame:
    """Per feed, over all deliveries so far: batches, loaded, rejected, unreadable, and rows stored."""
    return spark.read.parquet(f"{target}/outcomes").groupBy("feed").agg(
        F.count(F.lit(1)).alias("batches"),
        F.count(F.when(F.col("status") == "loaded", 1)).alias("loaded"),
        F.count(F.when(F.col("status") == "rejected", 1)).alias("rejected"),
        F.count(F.when(F.col("status") == "unreadable", 1)).alias("unreadable"),
        F.coalesce(F.sum(F.when(F.col("status") == "loaded", F.col("rows"))), F.lit(0)).cast("bigint").alias("rows"),
    )


def start_feed_ingest(spark: SparkSession, manifest: DataFrame, lines: DataFrame, schema: ExpectedSchema,
                      target: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Load each arriving delivery into ``<target>/collection``; outcomes go to ``<target>/outcomes``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The arriving deliveries and their lines feed several writes; keep them
        # for the micro-batch.
        arrived = batch.select("batch_id", "feed", "byte_size").persist()
        mine = feed.lines_of(lines, arrived).persist()
        outcomes = batch_outcomes(arrived, mine, schema, feed.records(mine))
        load_batches(spark, mine, schema, f"{target}/collection", replace=True)
        (outcomes.join(arrived.select("batch_id", "feed"), "batch_id")
         .withColumn(MICRO_BATCH, F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(MICRO_BATCH)
         .parquet(f"{target}/outcomes"))
        mine.unpersist()
        arrived.unpersist()

    return sinks.start_batches(manifest, handle, checkpoint, **trigger)
