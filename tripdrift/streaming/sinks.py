"""Exactly-once sinks for streaming queries.

* :func:`start_append` uses Spark's file sink, whose commit log makes every
  micro-batch visible exactly once.
* :func:`start_snapshot` writes the complete aggregate after every micro-batch;
  :func:`read_snapshot` returns the newest, so readers never meet a missing table.
* :func:`start_batches` hands each micro-batch to a function together with its
  id; the functions in this package write per-micro-batch partitions with
  overwrite, so a micro-batch replayed after a failure replaces its own output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

SNAPSHOT = "_snapshot"


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def start_append(df: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                 interval: str | None = None, name: str | None = None) -> StreamingQuery:
    """Append a stream to Parquet files at ``sink`` through the exactly-once file sink."""
    w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return _trigger(w, available_now, interval).start(sink)


def start_snapshot(df: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                   interval: str | None = None) -> StreamingQuery:
    """After each micro-batch, add the complete aggregate to ``table`` as its newest snapshot."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(SNAPSHOT, F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(SNAPSHOT).parquet(table))

    w = df.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(w, available_now, interval).start()


def read_snapshot(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete aggregate in ``table``."""
    snapshots = spark.read.parquet(table)
    newest = snapshots.agg(F.max(SNAPSHOT)).first()[0]
    return snapshots.where(F.col(SNAPSHOT) == newest).drop(SNAPSHOT)


def start_batches(df: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                  available_now: bool = True, interval: str | None = None,
                  output_mode: str = "append") -> StreamingQuery:
    """Hand each micro-batch and its id to ``handle``."""
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handle)
    return _trigger(w, available_now, interval).start()
