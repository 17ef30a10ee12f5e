"""Made-up documents for the tests: random words, and helpers that build small tables of them."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

WORD = re.compile("[^\x20\x09-\x0d]+")


def prose(rng: random.Random, n: int, vocabulary: int = 3000) -> list[str]:
    """``n`` random made-up words."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def table(spark: SparkSession, rows: list[tuple], extra: bool = True) -> DataFrame:
    """Documents of (doc_id, text), with further columns named like those that operators add."""
    if not extra:
        return spark.createDataFrame(rows, "doc_id long, text string")
    return spark.createDataFrame(
        [(*row, "x", 1, None) for row in rows],
        "doc_id long, text string, score string, shard int, size long")


def shingles(text: str | None) -> set[tuple[str, ...]]:
    """Distinct five-word runs with A-Z in lower case; fewer words are one run."""
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
