"""Connected components and size-checked joins over tables of ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMALL_ROWS = 500_000
CHUNK_EDGES = 1_000_000  # edges that a task shortens at once


def sent_if_small(ids: DataFrame, rows: int = SMALL_ROWS) -> DataFrame:
    """Mark a table of ids for broadcasting if it has at most ``rows`` rows; a larger one is joined by shuffling."""
    return F.broadcast(ids) if ids.count() <= rows else ids


def join_few(documents: DataFrame, rows: DataFrame, key: str = "_id") -> DataFrame:
    """Join documents with rows that have a ``key`` for a small part of them, null keys included.

    The other documents are sorted out first, by the ids alone, so that their
    texts are not shuffled.
    """
    same = F.col("doc_id").eqNullSafe(F.col(key))
    return documents.join(sent_if_small(rows.select(key).distinct()), same, "left_semi").join(rows, same)


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of some edges, and the smallest node that these edges connect each with."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


def shortened(edges: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` that connect the same nodes over shorter ways: each chunk of a task's edges becomes stars."""
    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def star_edges() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            nodes, centres = stars(table["a"].to_numpy(), table["b"].to_numpy())
            return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(centres)], ["a", "b"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= CHUNK_EDGES:
                yield star_edges()
                held = []
        if held:
            yield star_edges()

    return edges.mapInArrow(shorten, "a long, b long")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for all nodes of edges ``a``, ``b``.

    Tasks first shorten the ways between the nodes of their own edges, then those
    of as many tasks' edges as make up a chunk.  If one chunk holds all that is
    left, that settles it.  Otherwise rounds connect the chunks: in each, a node takes the smallest component among its neighbours
    and then that component's own, so long chains need few rounds.  Minima are
    taken before shuffling, so a node with very many neighbours is no burden.
    """
    edges = shortened(edges.select("a", "b")).checkpoint()
    chunks = max(1, -(-edges.count() // CHUNK_EDGES))
    edges = shortened(edges.coalesce(chunks)).checkpoint()
    if chunks == 1:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    both = edges.union(edges.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component")).checkpoint()
    while True:
        near = (both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near")))
        met = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        above = labels.select(F.col("node").alias("component"), F.col("component").alias("above"))
        moved = met.join(above, "component").select(
            "node", "old", F.least("component", "above").alias("component")).checkpoint()
        labels = moved.select("node", "component")
        if moved.where("old <> component").isEmpty():
            return labels
