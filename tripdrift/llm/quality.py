"""Quality filter by weak supervision: rules vote, and their accuracies are estimated from how they agree.

Each rule calls a text good or bad, or abstains.  Expectation-maximisation
over the counts of all vote patterns estimates, without any labels, how often
each rule is right on good and on bad texts, and every document gets the
posterior probability of being good.  Most rules look for one fault, which most
bad texts don't have, so their approval weighs far less than their objection.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdrift.tables import read_table

SPACE = "[ \\t-\\r]+"
SYMBOLS = "#*$%&|<>"
GOOD, BAD = 1, 0

#: Frequent short words of English, German, French, Spanish, Italian, Portuguese and Dutch.
COMMON_WORDS = sorted(set("""
    the and of to in a is that it was for on with by as this be are at from
    der die und in von den das zu mit sich nicht für des auf ist im dem eine ein als
    de la le et les des en un du une que pour est qui dans par au sur pas avec
    de la que el en y las los se del un no con por para una su es al lo
    di e il la che in un per è non una sono con si da
    de a o que e do da em um para é com não uma os
    de en van het een in is dat op te zijn met voor niet aan
    """.split()))

#: Rule name: SQL of its vote over the measures (1 good, 0 bad, null abstains).
RULES = {
    "words": "CASE WHEN n_words < 50 THEN 0 WHEN n_words >= 80 THEN 1 END",
    "word_length": "CASE WHEN word_chars < 2.5 * n_words OR word_chars > 12 * n_words THEN 0 "
                   "WHEN word_chars BETWEEN 3 * n_words AND 9 * n_words THEN 1 END",
    "symbols": "CASE WHEN n_symbols > 0.1 * n_words THEN 0 WHEN n_symbols <= 0.02 * n_words THEN 1 END",
    "repeated_lines": "CASE WHEN n_dup_lines > 0.3 * n_lines THEN 0 WHEN n_dup_lines <= 0.1 * n_lines THEN 1 END",
    "repeated_words": "CASE WHEN n_repeat_words > 0.3 * n_words THEN 0 WHEN n_repeat_words <= 0.1 * n_words THEN 1 END",
    "capitals": "CASE WHEN n_capitals > 0.4 * word_chars THEN 0 WHEN n_capitals <= 0.1 * word_chars THEN 1 END",
    # Prose is full of common words; lists and garbled text have few.  Other scripts than Latin are not judged.
    "common_words": "CASE WHEN n_beyond_latin > 0.3 * word_chars THEN NULL WHEN n_common < 0.03 * n_words THEN 0 "
                    "WHEN n_common >= 0.1 * n_words THEN 1 END",
}


def measure(documents: DataFrame) -> DataFrame:
    """Counts over every whole text, null counting as empty; other columns than ``doc_id`` are ignored.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_lines`` (with a word), ``n_dup_lines`` (equal to an earlier line),
    ``n_repeat_words`` (words in three-word windows that occur twice or more),
    ``n_capitals`` (A-Z), ``n_beyond_latin`` (characters from U+0250 on) and ``n_common`` (words that are
    in ``COMMON_WORDS`` as they stand).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = documents.select(
        "doc_id",
        F.array_remove(F.split(text, SPACE), "").alias("words"),
        F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long").alias("n_capitals"),
        F.length(F.regexp_replace(text, "[\\x00-\\x{24F}]+", "")).cast("long").alias("n_beyond_latin"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike("[^ \\t-\\r]")).alias("lines"),
    )
    windows = split.select(
        "doc_id", "word_chars", "n_symbols", "n_capitals", "n_beyond_latin",
        F.size(F.filter("words", lambda x: x.isin(COMMON_WORDS))).cast("long").alias("n_common"),
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        # hash and place of each three-word window, in order of the hash
        F.expr("""array_sort(CASE WHEN size(words) >= 3 THEN transform(sequence(0, size(words) - 3),
                  i -> struct(xxhash64(words[i], words[i + 1], words[i + 2]) AS h, i AS i)) ELSE array() END)""").alias("w"),
    )
    repeated = windows.withColumn("w", F.expr("""
        array_sort(transform(filter(w, (x, k) -> x.h = get(w, k - 1).h OR x.h = get(w, k + 1).h), x -> x.i))"""))
    return repeated.withColumn("n_repeat_words", F.expr("""
        aggregate(w, struct(0L AS n, -3 AS last), (a, i) -> struct(a.n + least(3, i - a.last) AS n, i AS last), a -> a.n)
        """)).drop("w")


@dataclass
class VoteModel:
    """Share of good documents, and each rule's chance to vote right on good and on bad ones."""

    good: float
    accuracy: dict[str, tuple[float, float]]


def fit_votes(patterns: list[tuple[tuple[int | None, ...], int]], names: list[str], rounds: int = 100) -> VoteModel:
    """Expectation-maximisation over vote patterns and their counts.

    Starts from documents that are mostly good, and rules that seldom object to
    good ones but overlook half of the bad ones.  A rule that sees one fault
    only may overlook nearly all; its approval then counts for little.  Every
    rule has a few imagined votes like that, so none becomes certain.
    """
    good, start = 0.8, (0.95, 0.5)
    accuracy = {name: start for name in names}
    total = sum(count for _, count in patterns)
    for _ in range(rounds if total else 0):
        expected = 0.0
        right = {name: [10 * p for p in start] for name in names}
        votes = {name: [10.0, 10.0] for name in names}
        for pattern, count in patterns:
            p = posterior(VoteModel(good, accuracy), dict(zip(names, pattern)))
            expected += p * count
            for name, vote in zip(names, pattern):
                if vote is not None:
                    votes[name][0] += p * count
                    votes[name][1] += (1 - p) * count
                    right[name][vote == BAD] += (p if vote == GOOD else 1 - p) * count
        good = (expected + 8) / (total + 10)
        accuracy = {n: (right[n][0] / votes[n][0], right[n][1] / votes[n][1]) for n in names}
    return VoteModel(good, accuracy)


def posterior(model: VoteModel, votes: dict[str, int | None]) -> float:
    """Probability that a document with these votes is good."""
    odds = math.log(model.good / (1 - model.good)) + sum(
        vote_weight(model, name, vote) for name, vote in votes.items() if vote is not None)
    return 1 / (1 + math.exp(-odds))


def vote_weight(model: VoteModel, name: str, vote: int) -> float:
    """Log-odds that one vote adds."""
    on_good, on_bad = model.accuracy[name]
    return math.log(on_good / (1 - on_bad)) if vote == GOOD else math.log((1 - on_good) / on_bad)


def judge(measures: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Add each rule's vote (``vote_`` and its name) and ``quality``, the posterior probability of being good.

    The driver only sees the counts of vote patterns, three to the power of
    the number of rules at most.  An empty table stays empty.
    """
    names = [f"vote_{name}" for name in rules]
    voted = measures.withColumns({f"vote_{name}": F.expr(sql) for name, sql in rules.items()})
    patterns = [(tuple(row[:-1]), row[-1]) for row in voted.groupBy(*names).count().collect()]
    model = fit_votes(patterns, names)
    odds = F.lit(math.log(model.good / (1 - model.good)))
    for name in names:
        odds += (F.when(F.col(name) == GOOD, vote_weight(model, name, GOOD))
                 .when(F.col(name) == BAD, vote_weight(model, name, BAD)).otherwise(0.0))
    return voted.withColumn("quality", 1 / (1 + F.exp(-odds)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures, hard limits and the verdict on every document."""
    measures = measure(read_table(spark, tables_dir, "documents")).checkpoint()  # so texts are measured once
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judge(measures).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")
