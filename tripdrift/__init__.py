"""tripdrift: schema-drift-tolerant ingestion and enrichment of taxi-trip data on Spark.

The library reads delivered CSV batches whose columns drift from file to file,
checks them against an expected schema, conforms or keeps their fields, derives
trip features (duration, rate-code label, pickup calendar parts) and stores the
result either as a typed trip table or as a document collection whose records
may differ in shape.  Every operator is a plain function over Spark DataFrames
and Columns, so Catalyst plans and distributes all of the work.

Layout:

* ``functions``  Column expressions: strict text casts, CSV field splitting,
  timestamps and calendar parts, rate-code labels, JSON/variant field reads.
* ``sources``    Readers: delivered feed text, CSV files, the document collection.
* ``operators``  DataFrame -> DataFrame steps: conform, enrich, infer, dedup.
* ``plans``      End-to-end jobs over a folder of tables, one per report or load.
* ``streaming``  Structured Streaming versions of the loads and counters.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
