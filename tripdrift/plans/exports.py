"""Exports of delivered trips to document databases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import enrich, feeddocs
from ..sources import collection
from ..workspace import new_run_dir
from .feeds import delivered_lines, expected_schema

MONGODB_URI = "spark.mongodb.write.connection.uri"


def document_store_export(spark: SparkSession, root: str) -> DataFrame:
    """Write every delivered trip as one flat JSON object per line, ready for import by a document database.

    Values have the types inferred for their batch, times are ``{"$date": ...}``
    objects.  If the session names a MongoDB (``spark.mongodb.write.connection.uri``
    and its companions, with the connector on the classpath), the same documents are
    appended there.  Returns each document with its line and its field names.
    """
    schema, lines = expected_schema(spark, root), delivered_lines(spark, root)
    target = new_run_dir(spark, "document_store_export")
    layouts = feeddocs.batch_layouts(lines, schema, infer_all=True)
    fields = F.array_sort(F.concat(F.col(feeddocs.FIELD_ORDER), F.lit(list(enrich.DERIVED_COLUMNS))))
    feeddocs.flat_documents(lines, schema, layouts).select(
        "batch_id", "line_no", fields.alias("fields"), F.to_json("doc").alias("doc")).write.parquet(f"{target}/exported")
    exported = spark.read.parquet(f"{target}/exported")
    exported.select("doc").write.text(f"{target}/json")
    if spark.conf.get(MONGODB_URI, None):
        for rows in feeddocs.flat_frames(lines, schema, layouts):
            collection.append_rows(rows.drop(collection.BATCH), "mongodb", {})
    return exported
