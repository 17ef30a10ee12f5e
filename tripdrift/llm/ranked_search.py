"""Ranked lexical search over whole texts by the Best Position Algorithm.

Every task indexes the documents it reads, a few million postings at a time:
each query term has a list of documents by falling impact, and the documents'
impacts can be looked up directly.  A search reads the lists of its terms from
the top.  Whenever it meets a document, it looks that document up in all lists,
which also marks its places there as seen.  The best position of a list is the
last one before the first unseen place; the impacts at the best positions add up
to a bound on the score of every document not met yet.  The search stops when
that bound falls strictly below the k-th best score, as a document of equal
score may still win by its id.

The index is split by documents, so common terms are no burden and no postings
are shuffled: only the best few documents of every task are.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripdrift.llm.textblocks import TextBlock, text_blocks, word_hashes
from tripdrift.tables import read_table

TOP = 10
INDEXED_POSTINGS = 1_000_000  # postings of a task held in memory before they are searched
QUERY_BYTES = 4 << 20  # query texts searched for in one pass over the documents

#: Bytes between terms: all of ASCII but letters and digits.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass
class Queries:
    """Items and, for each one, the places of its distinct terms in a sorted vocabulary of term hashes."""

    ids: list[int | None]
    terms: list[np.ndarray]
    vocabulary: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[int | None, str]]) -> Queries:
        """Texts with the same id are one item."""
        hashes = defaultdict(list)
        for block in text_blocks(pa.array([text for _, text in items], pa.string())):
            words, first = word_hashes(block, SEPARATORS)
            for n in range(len(block)):
                hashes[items[block.first + n][0]].append(words[first[n] : first[n + 1]])
        own = [np.unique(np.concatenate(h)) for h in hashes.values()]
        vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *own]))
        return cls(list(hashes), [np.searchsorted(vocabulary, h) for h in own], vocabulary)


def postings(block: TextBlock, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, term and frequency of all vocabulary terms in a block, and the number of terms of each text."""
    words, first = word_hashes(block, SEPARATORS)
    lengths = np.diff(first)
    at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    known = vocabulary[at] == words
    owner = np.repeat(np.arange(len(block)), lengths)[known]
    found, frequency = np.unique(owner * len(vocabulary) + at[known], return_counts=True)
    return found // len(vocabulary), found % len(vocabulary), frequency, lengths


@dataclass
class Weights:
    """Scoring of a term in a document, in whole numbers, from counts over all documents."""

    documents: int  # that have a term
    words: int  # terms of all documents, with repeats
    terms: np.ndarray  # weight of each vocabulary term

    @classmethod
    def of(cls, documents: DataFrame, vocabulary: np.ndarray) -> Weights:
        """Count terms in every document."""
        size = len(vocabulary)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(size + 2, np.int64)
            for batch in batches:
                for block in text_blocks(batch["text"]):
                    _, term, _, lengths = postings(block, vocabulary)
                    totals[:size] += np.bincount(term, minlength=size)
                    totals[size:] += np.count_nonzero(lengths), lengths.sum()
            some = np.flatnonzero(totals)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(totals[some])], ["term", "n"])

        totals = np.zeros(size + 2, np.int64)
        counted = documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n"))
        for term, n in counted.collect():  # at most one row for each vocabulary term
            totals[term] = n
        n = int(totals[size])
        return cls(n, int(totals[size + 1]),
                   np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(df) + 1))) for df in totals[:size]], np.int64))

    def impacts(self, term: np.ndarray, frequency: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What terms of the given frequencies add to the scores of documents of the given lengths."""
        spread = 10 + 90 * length * self.documents // max(self.words, 1)
        return self.terms[term] * (1_000_000_000 * frequency // (1000 * frequency + 8 * spread))


class ImpactLists:
    """For every term its documents by falling impact, with direct access to the impact of a document."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, n_terms: int, n_docs: int):
        order = np.lexsort((doc, -impact, term))
        self.n_docs, self.doc, self.impact = n_docs, doc[order], impact[order]
        keys = term[order] * n_docs + self.doc
        self.begin = np.searchsorted(term[order], np.arange(n_terms + 1))
        self.place = np.argsort(keys)
        self.keys = keys[self.place]

    def search(self, terms: np.ndarray, k: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All documents that can be among the ``k`` best, with their scores, and some others.

        ``known`` holds the best scores of documents searched earlier.
        """
        terms = terms[self.begin[terms] < self.begin[terms + 1]]
        starts, ends = self.begin[terms], self.begin[terms + 1]
        best = starts.copy()  # the first unseen place of each list
        seen, met = np.zeros(len(self.doc), bool), np.zeros(self.n_docs, bool)
        docs, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        depth, step = 0, 32
        while len(terms):
            read = [self.doc[s + depth : min(s + depth + step, e)] for s, e in zip(starts, ends)]
            new = np.unique(np.concatenate(read))
            new = new[~met[new]]
            met[new] = True
            wanted = terms[:, None] * self.n_docs + new
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            hit, place = self.keys[at] == wanted, self.place[at]
            seen[place[hit]] = True
            docs.append(new)
            scores.append(np.where(hit, self.impact[place], 0).sum(axis=0))

            bound = 0
            for i, end in enumerate(ends):
                if best[i] < end:
                    ahead = seen[best[i] : end]
                    unseen = int(ahead.argmin())
                    best[i] = end if ahead[unseen] else best[i] + unseen
                if best[i] < end:
                    bound += int(self.impact[best[i] - 1])
            known = np.sort(np.concatenate([known, scores[-1]]))[-k:]
            if bound == 0 or (len(known) == k and bound < known[0]):
                break
            depth, step = depth + step, step * 2
        return np.concatenate(docs), np.concatenate(scores)


def _search_all(documents: DataFrame, queries: Queries, weights: Weights, k: int) -> DataFrame:
    """The ``k`` best documents of every task for every item, without ranks."""
    size = len(queries.vocabulary)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.ids]
        parts, ids, n_docs, waiting = [], [], 0, 0

        def settle() -> None:
            doc_ids = np.concatenate(ids)
            lists = ImpactLists(*(np.concatenate(column) for column in zip(*parts)), size, n_docs)
            for i, terms in enumerate(queries.terms):
                docs, scores = lists.search(terms, k, top[i][0])
                scores, found = np.append(top[i][0], scores), np.append(top[i][1], doc_ids[docs])
                order = np.lexsort((found, -scores))[:k]
                order = order[scores[order] > 0]
                top[i] = scores[order], found[order]

        for batch in batches:
            batch_ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for block in text_blocks(batch["text"]):
                doc, term, frequency, lengths = postings(block, queries.vocabulary)
                parts.append((term, doc + n_docs, weights.impacts(term, frequency, lengths[doc])))
                ids.append(batch_ids[block.first : block.first + len(block)])
                n_docs, waiting = n_docs + len(block), waiting + len(doc)
                if waiting >= INDEXED_POSTINGS:
                    settle()
                    parts, ids, n_docs, waiting = [], [], 0, 0
        if waiting:
            settle()
        for item_id, (scores, found) in zip(queries.ids, top):
            yield pa.RecordBatch.from_arrays(
                [pa.array([item_id] * len(found), pa.int64()), pa.array(found), pa.array(scores)], ["item_id", "doc_id", "score"])

    return documents.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(
        search, "item_id long, doc_id long, score long")


def search_documents(documents: DataFrame, items: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Terms are runs of ASCII letters, digits and characters outside ASCII, with
    A-Z in lower case; a rare term counts more, and so does one that fills more
    of its document.  Equal scores rank by ascending ``doc_id``; documents of
    score 0 are left out.  Rows of one ``item_id`` (null included) are one item
    with the terms of all of them.  A null or empty text has no terms, and an
    item without terms or an empty table gives no rows.  Documents without an id
    count in the statistics but are never returned; repeated documents are
    documents of their own.  Very many items are searched for in several passes.
    """
    items = items.where("text IS NOT NULL").select("item_id", "text")
    passes = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES)
    found = []
    for number in range(passes):
        chosen = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number)
        queries = Queries.of([tuple(row) for row in chosen.collect()])  # about QUERY_BYTES of text
        if len(queries.vocabulary):
            found.append(_search_all(documents, queries, Weights.of(documents, queries.vocabulary), k))
    if not found:
        return items.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return reduce(DataFrame.union, found).withColumn("rank", rank).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents of the corpus that match each benchmark item best."""
    return search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


BENCHMARK_MATCHES_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
tf AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM tf GROUP BY ALL),
corpus AS (SELECT count(*) AS docs, sum(n)::BIGINT AS words FROM lengths),
weights AS (SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w
            FROM tf, corpus GROUP BY term),
asked AS (SELECT DISTINCT item_id, unnest(regexp_extract_all(
              translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
scores AS (SELECT item_id, doc_id,
                  sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // words))))::BIGINT AS score
           FROM asked JOIN tf USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), corpus GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10"""
