"""The quality classifier: its optimum, held-out accuracy and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.made_texts import prose, table
from tripdrift.llm import text_quality
from tripdrift.llm.text_quality import THRESHOLD, fit, held_out, log_count_ratios, score, train


def test_ratios_equal_counting_by_hand():
    ratios = log_count_ratios([np.array([3, 5]), np.array([5]), np.array([5, 9])], np.array([True, False, True]))
    base = 1 << text_quality.FEATURE_BITS
    share = np.log([(2 + 0) / (base + 4), (1 + 0) / (base + 1)])
    assert ratios[3] == pytest.approx(share[0] - share[1])
    assert ratios[5] == pytest.approx(np.log(3 / (base + 4)) - np.log(2 / (base + 1)))
    assert ratios[4] == 0


def test_fit_is_the_optimum_of_the_hinge_loss():
    """Moving the weights in any random direction never lowers the loss."""
    rng = np.random.default_rng(5)
    good = rng.random(60) < 0.7
    examples = [np.unique(rng.integers(0, 12, 5) + 6 * label) for label in good]
    model = fit(examples, good, epochs=3000)
    x = np.zeros((60, 18))
    for row, features in zip(x, examples):
        row[features] = model.ratios[features]
    x = np.column_stack([x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9), np.ones(60)])
    share = np.where(good, good.mean(), 1 - good.mean())

    def loss(w):
        return w @ w / 2 + (np.maximum(0, 1 - np.where(good, 1, -1) * (x @ w)) / (2 * share)).sum()

    best = np.append(model.weights[:18], model.intercept)
    assert all(loss(best) <= loss(best + rng.normal(size=19) * scale) + 1e-4 for scale in (1e-3, 0.1) for _ in range(500))


def made_rows(n: int) -> tuple[list[tuple], list[tuple]]:
    """Random prose, and junk of symbols or of one word repeated."""
    rng = random.Random(3)
    rows, labels = [], []
    for k in range(n):
        bad = rng.random() < 0.2
        words = prose(rng, rng.choice([20, 80, 300]))
        if bad:
            words[5:] = [words[0]] * 40 if rng.random() < 0.5 else [w for x in words[5:] for w in (x, rng.choice(["***", "|"]))]
        rows.append((k, " ".join(words)))
        labels.append((k, int(not bad)))
    return rows, labels


def test_held_out_documents_are_judged_right(spark):
    rows, labels = made_rows(900)
    marks = spark.createDataFrame([*labels, (None, 1), (1, None), (0, 0)], "doc_id long, quality int")
    odd = [(5000, None), (5001, ""), (None, "no id"), (0, rows[0][1]), (5002, "word " * 300_000)]
    docs = table(spark, rows + odd).repartition(3)
    model = train(docs, marks)
    got = score(docs, model).withColumn("held_out", held_out()).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in got)
    empty = {r.score for r in got if r.doc_id in (5000, 5001)}
    assert len(empty) == 1
    truth = dict(labels)
    judged = [(truth[r.doc_id], r.score >= THRESHOLD) for r in got if r.held_out and r.doc_id in truth]
    for label in (0, 1):
        assert np.mean([p == label for t, p in judged if t == label]) > 0.95

    flipped = spark.createDataFrame([(i, 1 - q if r else q) for (i, q), r in zip(labels, (
        x.held for x in marks.limit(len(labels)).select(held_out().alias("held")).collect()))], "doc_id long, quality int")
    other, same = train(docs, flipped), train(docs, marks.where("doc_id IS NOT NULL AND quality IS NOT NULL"))
    assert np.array_equal(other.weights, same.weights)


def test_without_labels_or_documents(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    docs = table(spark, [(1, "a b"), (2, None)])
    assert [r.score for r in score(docs, train(docs, none)).collect()] == [0.5, 0.5]
    assert score(table(spark, []), train(table(spark, []), none)).collect() == []
