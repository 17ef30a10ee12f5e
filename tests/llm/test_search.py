"""Ranked search against the same ranking stated in SQL."""

from __future__ import annotations

import random

import duckdb
import pytest

from tests.llm.made_texts import prose, table
from tripdrift.llm import ranked_search
from tripdrift.llm.ranked_search import BENCHMARK_MATCHES_SQL, benchmark_matches, search_documents


def stated(documents: list[tuple], items: list[tuple]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    con.execute("CREATE TABLE benchmark (item_id BIGINT, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", documents)
    con.executemany("INSERT INTO benchmark VALUES (?, ?)", items)
    return sorted(con.execute(BENCHMARK_MATCHES_SQL).fetchall())


def made_corpus(seed: int) -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(seed)
    rows = [(n, rng.choice([" ", "\n", ", "]).join(prose(rng, rng.choice([1, 6, 40, 200]), 150))) for n in range(400)]
    rows += [(n + 400, rows[n][1]) for n in range(30)]  # copies tie with their originals
    rows += [(900, None), (901, ""), (902, "--- !!"), (903, "ÉTÉ été Été w1"), (904, "w5 " * 60_000)]
    items = [(n, " ".join(prose(rng, rng.choice([1, 3, 30]), 200))) for n in range(25)]
    return rows, items + [(50, None), (51, ""), (52, "?!"), (53, "été W1 w1"), (54, "nowhere"), (55, "w5")]


@pytest.mark.parametrize("postings", [50, 1_000_000])
def test_best_documents_equal_scoring_all(spark, monkeypatch, postings):
    monkeypatch.setattr(ranked_search, "INDEXED_POSTINGS", postings)
    rows, items = made_corpus(postings)
    got = search_documents(table(spark, rows).repartition(3), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == stated(rows, items)


def test_many_items_are_searched_for_in_passes(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 1000)
    rows, items = made_corpus(7)
    got = search_documents(table(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == stated(rows, items)


def test_search_stops_before_the_end_of_long_lists():
    import numpy as np
    n = 50_000
    impact = np.arange(n, 0, -1)
    lists = ranked_search.ImpactLists(np.repeat([0, 1], n), np.tile(np.arange(n), 2), np.tile(impact, 2), 2, n)
    docs, scores = lists.search(np.array([0, 1]), 10, np.zeros(0, np.int64))
    assert set(range(10)) <= set(docs.tolist()) and len(docs) < 100 and scores.max() == 2 * n


def test_rows_without_ids_and_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    items = spark.createDataFrame([(None, "a"), (1, "b"), (1, "c")], "item_id long, text string")
    rows = [(None, "a b"), (2, "a"), (3, "b c"), (3, "b c"), (4, "b")]
    assert search_documents(table(spark, rows), none).collect() == []
    assert search_documents(table(spark, []), items).collect() == []
    got = search_documents(table(spark, rows), items).collect()
    assert sorted((r.item_id or 0, r.rank, r.doc_id) for r in got) == [(0, 1, 2), (1, 1, 3), (1, 2, 3), (1, 3, 4)]


def test_corpus_matches(spark, sf0001):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf0001}/{name}.parquet')")
    assert sorted(map(tuple, benchmark_matches(spark, sf0001).collect())) == sorted(con.execute(BENCHMARK_MATCHES_SQL).fetchall())
