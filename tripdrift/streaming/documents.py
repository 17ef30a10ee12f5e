"""Streaming deduplication of an arriving document export.

The first stored copy of a document (same load label and same text) is the
copy with the smallest (loaded_at, doc_id).  The stream keeps, per load label
and SHA-256 of the text, the smallest such pair seen so far as aggregation
state, so its size does not depend on the length of documents.  In update mode
a key is emitted when first seen and again only if an earlier copy turns up
later.  Each micro-batch's updates are written to their own partition of an
update log (overwritten on replay).  The latest update per key, which is also
the smallest, names the document to keep, and its text is read from the export.
The result therefore does not depend on how copies are spread over micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import dedup
from . import sinks

MICRO_BATCH = "_micro_batch"


def _digest() -> F.Column:
    return F.sha2("doc", 256).alias("digest")


def first_copy_updates(docs: DataFrame) -> DataFrame:
    """Per (batch, digest of doc), the smallest (loaded_at, doc_id) seen so far, as an update-mode aggregation."""
    first = F.min(F.struct("loaded_at", "doc_id")).alias("first")
    return docs.groupBy("batch", _digest()).agg(first).select(
        F.col("first.doc_id").alias("doc_id"), "batch", F.col("first.loaded_at").alias("loaded_at"), "digest")


def start_first_copies(docs: DataFrame, log: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Start the first-copy stream, writing each micro-batch's updates to its own partition of ``log``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(MICRO_BATCH, F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(MICRO_BATCH).parquet(log))

    return sinks.start_batches(first_copy_updates(docs), write, checkpoint, output_mode="update", **trigger)


def read_first_copies(docs: DataFrame, log: str) -> DataFrame:
    """The kept documents among ``docs``, the export read as a table: per (batch, doc) the copy with the
    smallest (loaded_at, doc_id), once even if its row was exported several times."""
    updates = docs.sparkSession.read.parquet(log).drop(MICRO_BATCH)
    kept = dedup.keep_first(updates, ["batch", "digest"], ["loaded_at", "doc_id"])
    key = ["doc_id", "batch", "loaded_at", "digest"]
    mine, other = docs.select("*", _digest()).alias("mine"), kept.alias("kept")
    same = [F.col(f"mine.{c}").eqNullSafe(F.col(f"kept.{c}")) for c in key]
    return mine.join(other, same, "left_semi").dropDuplicates(key).select("doc_id", "batch", "loaded_at", "doc")
