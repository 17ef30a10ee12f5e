"""Benchmark decontamination: finds short test items inside long documents.

An item is contained in a document that holds at least three quarters of its
five-word shingles.  The search is by MinHash sketches: the smallest shingle
hashes of an item, one more than a containing document may lack, so at least
one of them is in every such document.  Items are partitioned by size, which
gives each partition a bound on its sketch hashes; a document only looks up
the shingles below the bounds of the partitions that it is long enough for.
Candidates are confirmed by their exact shingles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdrift.llm.graphs import join_few, sent_if_small
from tripdrift.tables import read_table

CONTAINMENT = 0.75
LOWEST = -(1 << 63)


def with_shingles(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by ``shingles``: the distinct hashes of its five-word runs in lower case.

    Fewer than five words are one run; without words there is none.
    """
    words = F.array_remove(F.split(F.lower("text"), "[ \\t-\\r]+"), "")
    hashed = F.expr("""CASE WHEN size(words) >= 5 THEN transform(sequence(0, size(words) - 5),
            i -> xxhash64(words[i], words[i + 1], words[i + 2], words[i + 3], words[i + 4]))
        WHEN size(words) > 0 THEN array(xxhash64(words)) ELSE array() END""")
    return texts.withColumn("words", words).withColumn("shingles", hashed).drop("text", "words")


def sketch_items(benchmark: DataFrame) -> DataFrame:
    """``item_id``, distinct ``shingles``, their number ``size``, the size class and the MinHash ``sketch``."""
    items = with_shingles(benchmark.select("item_id", "text").distinct()).select(
        "item_id", F.array_sort(F.array_distinct("shingles")).alias("shingles")).where("size(shingles) > 0")
    return items.select(
        "item_id", "shingles", F.size("shingles").alias("size"),
        F.floor(F.log2(F.size("shingles").cast("double"))).cast("int").alias("size_class"),
        F.expr(f"slice(shingles, 1, size(shingles) - int(ceil({CONTAINMENT} * size(shingles))) + 1)").alias("sketch"))


def find_contained(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs ``doc_id``, ``item_id`` with the share ``containment`` of the item's shingles in the document.

    Every whole text is searched.  Null and empty texts contain nothing and
    null items are skipped; items of under five words are found only in
    documents of just those words.  Repeated rows give one pair, and other
    columns are ignored.
    """
    documents = documents.select("doc_id", "text")
    items = sketch_items(benchmark).checkpoint()
    # One row for each power of two that items are as long as.
    bounds = items.groupBy("size_class").agg(
        F.min("size").alias("least"), F.max(F.element_at("sketch", -1)).alias("bound")).collect()
    bound = F.lit(LOWEST)
    for row in bounds:
        enough = F.size("shingles") >= CONTAINMENT * row["least"]
        bound = F.greatest(bound, F.when(enough, F.lit(row["bound"])).otherwise(F.lit(LOWEST)))
    looked_up = with_shingles(documents).withColumn("bound", bound).select(
        "doc_id", F.explode(F.expr("filter(shingles, h -> h <= bound)")).alias("hash"))
    sketches = items.select("item_id", F.explode("sketch").alias("hash"))
    found = looked_up.join(sent_if_small(sketches), "hash").select("doc_id", "item_id").distinct().checkpoint()

    by_document = found.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("item_id").alias("items"))
    held = with_shingles(join_few(documents, by_document)).select(
        "doc_id", F.explode("items").alias("item_id"), F.col("shingles").alias("text_shingles"))
    exact = held.join(sent_if_small(items.select("item_id", "shingles", "size"), 50_000), "item_id").withColumn(
        "containment", F.size(F.array_intersect("shingles", "text_shingles")) / F.col("size"))
    return exact.where(F.col("containment") >= CONTAINMENT).groupBy("doc_id", "item_id").agg(
        F.max("containment").alias("containment"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return find_contained(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
