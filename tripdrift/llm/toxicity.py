"""Toxicity scores from a logistic regression over hashed word n-grams and skip-grams.

The model is trained by FTRL-proximal: every coordinate has its own learning
rate, and an L1 penalty leaves most weights at zero.  What remains is small
enough to send to all tasks, which score whole texts in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdrift.llm.textblocks import mix, release_memory, text_blocks, word_hashes
from tripdrift.tables import read_table

FEATURE_BITS = 20
TRAINING_DOCUMENTS = 12_000  # at most so many labelled documents are learnt from
EPOCHS = 4
THRESHOLD = 0.3

#: Bytes between words: all of ASCII but letters and digits.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def features(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of the words, word pairs and one-word skips of several texts, and each one's text."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    found, owners = [words], [owner]
    for step, salt in ((1, 0x51ED270B), (2, 0x2545F491)):
        if len(words) > step:
            same = owner[step:] == owner[:-step]
            pairs = words[:-step] * np.uint64(3) + words[step:] * np.uint64(salt)
            found.append(mix(pairs[same]))
            owners.append(owner[step:][same])
    return (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(owners)


def ftrl(examples: list[tuple[np.ndarray, int]], alpha: float = 0.5, beta: float = 1.0,
         l1: float = 8.0, l2: float = 1.0, epochs: int = EPOCHS) -> tuple[np.ndarray, float]:
    """FTRL-proximal logistic regression over each example's features and label; returns the weights and the intercept."""
    z, n = np.zeros((1 << FEATURE_BITS) + 1), np.zeros((1 << FEATURE_BITS) + 1)
    penalty = np.full(len(z), l1)
    penalty[-1] = 0  # the intercept

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for found, label in examples:
            at = np.append(found, 1 << FEATURE_BITS)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[at] += gradient - (np.sqrt(n[at] + gradient * gradient) - np.sqrt(n[at])) / alpha * w
            n[at] += gradient * gradient
    step = 1 << 16  # so that no further arrays of full length are needed
    w = np.concatenate([weights(slice(at, at + step)) for at in range(0, len(z), step)])
    return w[:-1], float(w[-1])


def feature_sets(labelled: DataFrame) -> DataFrame:
    """The sorted distinct features of every ``text`` (32-bit integers) with the other columns, ``toxic`` and ``place``."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch["text"]):
                found, owner = features(*word_hashes(block, SEPARATORS))
                keys = np.unique((owner << FEATURE_BITS) | found)
                cuts = np.searchsorted(keys >> FEATURE_BITS, np.arange(1, len(block)))
                sets = np.split((keys & ((1 << FEATURE_BITS) - 1)).astype(np.int32), cuts)
                part = batch.slice(block.first, len(block))
                yield pa.RecordBatch.from_arrays(
                    [part["toxic"], part["place"], pa.array([x.tobytes() for x in sets], pa.binary())], ["toxic", "place", "features"])

    return labelled.mapInArrow(collect, "toxic int, place long, features binary")


def train(labelled: DataFrame) -> DataFrame:
    """Learn from ``text`` and ``toxic`` (0 or 1); returns the non-zero weights as ``feature``, ``weight``.

    One task reads the rows' features, so pass a sample of bounded size.  Feature -1 is
    the intercept; without rows there are no weights and all scores are 0.5.
    """
    def fit(table: pa.Table) -> pa.Table:
        labels, sets = table["toxic"].to_pylist(), [np.frombuffer(x.as_buffer(), np.int32) for x in table["features"]]
        order = pc.sort_indices(table["place"]).to_pylist()
        w, intercept = ftrl([(sets[i], labels[i]) for i in order])
        release_memory()
        kept = np.flatnonzero(w)
        return pa.table({"feature": np.append(kept, -1), "weight": np.append(w[kept], intercept)})

    rows = labelled.select("text", F.col("toxic").cast("int"), F.xxhash64("doc_id", "text").alias("place"))
    return feature_sets(rows).withColumn("all", F.lit(0)).groupBy("all").applyInArrow(fit, "feature long, weight double")


def score(documents: DataFrame, weights: list[tuple[int, float]]) -> DataFrame:
    """Add ``score``, between 0 and 1, to every document; a null text counts as empty.

    All words of a text count, each feature once.  A column of the documents
    named ``score`` is replaced.
    """
    documents = documents.drop("score")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w, intercept = np.zeros(1 << FEATURE_BITS), 0.0
        for feature, weight in weights:
            if feature < 0:
                intercept = weight
            else:
                w[feature] = weight
        for batch in batches:
            total = np.full(len(batch), intercept)
            for block in text_blocks(batch["text"]):
                found, owner = features(*word_hashes(block, SEPARATORS))
                known = w[found] != 0
                keys = np.unique((owner[known] << FEATURE_BITS) | found[known])
                total[block.first : block.first + len(block)] += np.bincount(
                    keys >> FEATURE_BITS, w[keys & ((1 << FEATURE_BITS) - 1)], len(block))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500))))], [*batch.schema.names, "score"])

    return documents.mapInArrow(predict, f"{schema}, score double")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the quarter of ids that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def learn_weights(documents: DataFrame, labels: DataFrame) -> list[tuple[int, float]]:
    """Weights learnt from at most ``TRAINING_DOCUMENTS`` labelled documents outside the held-out quarter.

    Labels without id or mark are skipped; of several marks the highest counts.
    """
    chosen = (labels.where(~held_out() & F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS))
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by the limit
    return [tuple(x) for x in train(sample).collect()]


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every document, learnt from the labelled ones."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    weights = learn_weights(documents, read_table(spark, tables_dir, "labels"))
    return score(documents, weights).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
