"""Quality scores from a naive Bayes support vector machine over word n-grams.

Every n-gram that a text holds counts once, scaled by the logarithm of how much
more often good texts hold it than bad ones.  On these vectors, brought to unit
length, dual coordinate descent fits a linear model with hinge loss: it visits
one text at a time and moves that text's own multiplier to its best value within
its bounds.  Mistakes on the rarer class cost more, so that both weigh the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdrift.llm.textblocks import TextBlock, mix, text_blocks, word_hashes
from tripdrift.tables import read_table

FEATURE_BITS = 19
LONGEST_NGRAM = 3
TRAINING_DOCUMENTS = 12_000  # at most so many labelled documents are learnt from
EPOCHS = 12
COST = 1.0
THRESHOLD = 0.5


def ngram_sets(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Text and number of the distinct features of each text, in order: its runs of one to three words.

    Runs of one word repeated are the same feature for every word, so that
    stuttering is recognised whatever is repeated.
    """
    words, first = word_hashes(block)
    owner = np.repeat(np.arange(len(block)), np.diff(first))
    runs, stutter, found = words, np.ones(len(words), bool), [_numbered(owner, mix(words))]
    for size in range(2, min(LONGEST_NGRAM, len(words)) + 1):
        runs = mix(runs[:-1] * np.uint64(3) + words[size - 1 :])
        stutter = stutter[:-1] & (words[size - 1 :] == words[size - 2 : -1])
        whole = owner[size - 1 :] == owner[: 1 - size]
        found.append(_numbered(owner[size - 1 :][whole], np.where(stutter, mix(np.uint64([size])), runs)[whole]))
    keys = np.unique(np.concatenate(found))
    return keys >> FEATURE_BITS, keys & ((1 << FEATURE_BITS) - 1)


def _numbered(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (text << FEATURE_BITS) | (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


@dataclass
class Model:
    """Class log-count ratio and weight of every feature, and the intercept."""

    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def untrained(cls) -> Model:
        return cls(np.zeros(1 << FEATURE_BITS, np.float32), np.zeros(1 << FEATURE_BITS, np.float32), 0.0)

    def scores(self, block: TextBlock) -> np.ndarray:
        """Between 0 and 1 for each text; above one half on the good side of the margin."""
        text, feature = ngram_sets(block)
        ratio = self.ratios[feature].astype(float)
        length = np.sqrt(np.bincount(text, ratio * ratio, len(block)))
        margin = np.bincount(text, ratio * self.weights[feature], len(block)) / np.maximum(length, 1e-9) + self.intercept
        return 1 / (1 + np.exp(-2 * np.clip(margin, -300, 300)))


def log_count_ratios(examples: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """For every feature, the log of its smoothed share among good texts' features over that among bad ones'."""
    counts = np.ones((2, 1 << FEATURE_BITS))
    for features, label in zip(examples, good):
        counts[int(label), features] += 1
    seen = counts.sum(axis=0) > 2
    shares = np.log(counts / counts.sum(axis=1, keepdims=True))
    return np.where(seen, shares[1] - shares[0], 0).astype(np.float32)


def fit(examples: list[np.ndarray], good: np.ndarray, epochs: int = EPOCHS, cost: float = COST) -> Model:
    """Learn from each text's features and whether it is good."""
    model = Model.untrained()
    if not len(examples):
        return model
    model.ratios = log_count_ratios(examples, good)
    signs = np.where(good, 1.0, -1.0)
    share = np.bincount(good.astype(int), minlength=2) / len(good)
    bounds = cost / (2 * share[good.astype(int)])
    vectors = []
    for features in examples:
        values = model.ratios[features].astype(float)
        vectors.append(values / max(np.sqrt(values @ values), 1e-9))
    weights, multipliers, rng = np.zeros(1 << FEATURE_BITS), np.zeros(len(examples)), np.random.default_rng(1)
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            features, values, sign = examples[i], vectors[i], signs[i]
            slope = sign * (weights[features] @ values + model.intercept) - 1
            moved = min(max(multipliers[i] - slope / 2, 0.0), bounds[i])  # unit length, and 1 for the intercept
            step = (moved - multipliers[i]) * sign
            if step:
                weights[features] += step * values
                model.intercept += step
                multipliers[i] = moved
    model.weights = weights.astype(np.float32)
    return model


def held_out(doc_id: str = "doc_id") -> F.Column:
    """True for the third of ids that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def train(documents: DataFrame, labels: DataFrame) -> Model:
    """Learn from at most ``TRAINING_DOCUMENTS`` labelled documents outside the held-out third, in one task.

    Labels without id or mark are skipped; of several marks of a document the
    highest counts.  Without any labels all scores are one half.
    """
    chosen = (labels.where(~held_out() & F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
              .groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS))
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by the limit

    def learn(table: pa.Table) -> pa.Table:
        table = table.sort_by([("place", "ascending")])
        examples = []
        for batch in table.to_batches():
            for block in text_blocks(batch["text"]):
                text, feature = ngram_sets(block)
                examples += np.split(feature, np.searchsorted(text, np.arange(1, len(block))))
        model = fit(examples, table["quality"].to_numpy() > 0)
        return pa.table({"ratios": [model.ratios.tobytes()], "weights": [model.weights.tobytes()],
                         "intercept": [model.intercept]})

    learnt = (sample.select("text", "quality", F.xxhash64("doc_id", "text").alias("place"), F.lit(0).alias("all"))
              .groupBy("all").applyInArrow(learn, "ratios binary, weights binary, intercept double").first())
    if learnt is None:
        return Model.untrained()
    return Model(np.frombuffer(learnt.ratios, np.float32), np.frombuffer(learnt.weights, np.float32), learnt.intercept)


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score``, between 0 and 1, of every row; a null text counts as empty.

    Whole texts count.  A text without known n-grams gets the score of the
    model's intercept; repeated rows are scored alike.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.scores(block) for block in text_blocks(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.concatenate([np.zeros(0), *scores]))], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(judge, f"doc_id {kind}, score double")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    documents = read_table(spark, tables_dir, "documents")
    model = train(documents, read_table(spark, tables_dir, "labels"))
    return score(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
