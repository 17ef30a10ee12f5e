"""Removal of passages that repeat earlier text, by winnowing.

Texts wrap their lines at different places, and a passage may begin within
one, so a line here is any run of ``LINE_WORDS`` words.  Of the hashes of all
such lines in a window of ``RUN_WORDS`` words the smallest is kept as a
fingerprint, so a repeated run shares one for certain in each of its windows.

Neighbouring windows mostly have the same fingerprint.  It is extended both
ways to the passage that these windows cover, and joined on its hash with the
same fingerprints elsewhere.  Where the passages are the same, the later one
is a repeat.  Where only the fingerprints are, a run begins or ends nearby,
and the windows are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdrift.llm.graphs import join_few, sent_if_small
from tripdrift.llm.textblocks import TextBlock, distinct, mix, span_hashes, text_blocks, word_hashes, word_spans
from tripdrift.tables import read_table
from tripdrift.workspace import new_run_dir

RUN_WORDS = 50
LINE_WORDS = 12  # shorter lines give wider windows and so fewer fingerprints, but more of them match by chance
WINDOW = RUN_WORDS - LINE_WORDS + 1  # lines that begin within a run of RUN_WORDS
PASSAGES = "passage long, doc_id long, start long, end long, again boolean"
REPEAT = "(doc_id > first_id OR again)"


def window_minima(hashes: np.ndarray) -> np.ndarray:
    """Smallest hash of each window of ``WINDOW`` lines, from the minima of windows half as wide."""
    width = 1
    while 2 * width <= WINDOW:
        hashes, width = np.minimum(hashes[:-width], hashes[width:]), 2 * width
    return np.minimum(hashes[: len(hashes) - (WINDOW - width)], hashes[WINDOW - width :])


def winnow(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of several texts, each one's text, and the first word and the end of the passage it stands for.

    ``first`` has the first word of each text, and the end.  The passage is all
    that the windows with this fingerprint cover.  Very regular text, which has
    one fingerprint all along, is cut after every ``WINDOW`` windows.
    """
    if len(words) < RUN_WORDS:
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    lines = np.arange(len(words) - LINE_WORDS + 1)
    smallest = window_minima(span_hashes(words, lines, lines + LINE_WORDS))
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(smallest)]
    windows = np.flatnonzero(np.arange(len(smallest)) + RUN_WORDS <= first[text + 1])  # those within one text
    smallest, text = smallest[windows], text[windows]
    new = np.ones(len(windows), bool)
    new[1:] = (smallest[1:] != smallest[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    counts = np.diff(np.append(at, len(windows)))
    if (counts > WINDOW).any():
        at = np.concatenate([np.arange(a, a + n, WINDOW) for a, n in zip(at.tolist(), counts.tolist())])
    last = np.append(at, len(windows))[1:] - 1
    return smallest[at], text[at], windows[at], windows[last] + RUN_WORDS


def seen_before(passages: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether the same passage stands before, clear of this one; ``starts`` ascend."""
    if len(distinct(passages)) == len(passages):
        return np.zeros(len(passages), bool)
    _, first, which = np.unique(passages, return_index=True, return_inverse=True)
    return starts >= starts[first][which] + RUN_WORDS


def texts_of_words(block: TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Word hashes, and each word's first and last byte within the text, for each text of a block."""
    data, starts, ends, first = word_spans(block)
    words = span_hashes(data, starts, ends)
    for n, (lo, hi) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        yield words[lo:hi], starts[lo:hi] - block.starts[n], ends[lo:hi] - block.starts[n]


def fingerprints(documents: DataFrame) -> DataFrame:
    """``line`` (hash) of every fingerprint, and ``start``, ``end`` and hash of its ``passage``.

    ``again`` marks passages that the same text has before.
    """
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for block in text_blocks(batch["text"]):
                words, first = word_hashes(block)
                lines, text, starts, ends = winnow(words, first)
                passages = span_hashes(words, starts, ends)
                again = seen_before(mix(passages + mix(text.astype(np.uint64))), starts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (lines.view(np.int64), passages.view(np.int64), ids[block.first + text],
                                           starts - first[text], ends - first[text], again)],
                    ["line", "passage", "doc_id", "start", "end", "again"])

    return documents.mapInArrow(mark, f"line long, {PASSAGES}")


def holding(words: np.ndarray, passages: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the passages that these words have there; others are from another text of the same id."""
    starts, ends, hashes = (passages.values.field(x).to_numpy() for x in ("start", "end", "passage"))
    inside = ends <= len(words)
    starts, ends, hashes = starts[inside], ends[inside], hashes[inside]
    same = span_hashes(words, starts, ends).view(np.int64) == hashes
    return starts[same], ends[same]


def single_windows(requests: DataFrame) -> DataFrame:
    """Every run of ``RUN_WORDS`` words within the ``_passages`` of each text, as a passage of its own."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for block in text_blocks(batch["text"]):
                found = []
                for n, (words, _, _) in enumerate(texts_of_words(block)):
                    starts, ends = holding(words, batch["_passages"][block.first + n])
                    at = np.unique(np.concatenate([np.zeros(0, np.int64), *map(np.arange, starts, ends - RUN_WORDS + 1)]))
                    passages = span_hashes(words, at, at + RUN_WORDS).view(np.int64)
                    found.append((passages, np.full(len(at), ids[block.first + n]), at, at + RUN_WORDS,
                                  seen_before(passages, at)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)],
                                                 ["passage", "doc_id", "start", "end", "again"])

    return requests.mapInArrow(cut, PASSAGES)


def repeated_runs(words: np.ndarray, passages: pa.ListScalar) -> list[tuple[int, int]]:
    """The passages joined to runs where they overlap or touch."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted(zip(*(x.tolist() for x in holding(words, passages)))):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
        else:
            runs.append((start, end))
    return runs


def remove_runs(matched: DataFrame) -> DataFrame:
    """Delete the repeated runs of each text; adds ``removed_words``."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in matched.drop("_passages").schema)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            for block in text_blocks(batch["text"]):
                for n, (words, starts, ends) in enumerate(texts_of_words(block)):
                    data = block.data[block.starts[n] : block.starts[n + 1]]
                    runs = repeated_runs(words, batch["_passages"][block.first + n])
                    kept, done = [], 0
                    for a, b in runs:  # with the white space after a run
                        kept.append(data[done : starts[a]])
                        done = starts[b] if b < len(starts) else len(data)
                    texts.append((b"".join(kept) + data[done:]).decode())
                    removed.append(sum(b - a for a, b in runs))
            columns = {name: batch[name] for name in batch.schema.names if name != "_passages"}
            columns |= {"text": pa.array(texts, pa.string()), "removed_words": pa.array(removed, pa.int64())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return matched.mapInArrow(rewrite, f"{schema}, removed_words long")


def stored(rows: DataFrame) -> DataFrame:
    """Write rows to a table and read them back: as lasting as a checkpoint, and columns take a fraction of its space."""
    path = new_run_dir(rows.sparkSession, "repeated_lines")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def by_document(passages: DataFrame) -> DataFrame:
    """One row for each document with all its ``_passages``."""
    return passages.groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_list(F.struct("start", "end", "passage")).alias("_passages"))


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """Delete every run of 50 words or more that an earlier document, or place, has; adds ``removed_words``.

    The first occurrence in order of ``doc_id`` and place stays, so a later
    exact copy loses its whole text.  Rows that repeat an id are taken for one
    document, whose own copies don't count as repeats.  Documents without id
    or text are left alone, all other columns are kept, and ``removed_words``
    is replaced if there is such a column.
    """
    documents = documents.drop("removed_words", "_passages", "_id")
    keyed = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where(
        "doc_id IS NOT NULL AND text IS NOT NULL")
    marks = fingerprints(keyed)
    # Groupings are stored before they are joined: Spark doesn't split the join of a very common line or passage otherwise.
    lines = stored(marks.groupBy("line").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n"), F.min("passage").alias("low"),
        F.max("passage").alias("high"), F.max(F.col("end") - F.col("start")).alias("longest")).where("n > 1").select(
        "line", "first_id", F.expr(f"low <> high OR longest >= {RUN_WORDS + WINDOW - 1}").alias("differ")))
    shared = stored(marks.join(lines, "line").where(f"differ OR {REPEAT}").drop("line"))

    # Where passages of one fingerprint differ, each is a repeat as a whole, or may still be one in part.
    several = shared.where("differ").drop("first_id", "differ")
    placed = several.join(stored(several.groupBy("passage").agg(F.min("doc_id").alias("first_id"))), "passage")
    in_part = stored(by_document(placed.where(f"NOT {REPEAT}")))
    windows = stored(single_windows(join_few(keyed, in_part)))
    first = stored(windows.groupBy("passage").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where(
        "n > 1").drop("n"))
    again = windows.drop("end").join(first, "passage").where(REPEAT).withColumn("end", F.col("start") + RUN_WORDS)

    columns = ["doc_id", "start", "end", "passage"]
    repeats = stored(by_document(
        shared.where("NOT differ").select(columns).unionByName(placed.where(REPEAT).select(columns)).unionByName(
            again.select(columns))))
    ids = repeats.select("_id")
    touched = remove_runs(join_few(documents.where("text IS NOT NULL"), repeats).drop("_id"))
    rest = documents.join(sent_if_small(ids), F.col("doc_id") == F.col("_id"), "left_anti").unionByName(
        documents.join(sent_if_small(ids), F.col("doc_id") == F.col("_id"), "left_semi").where("text IS NULL"))
    return touched.unionByName(rest.withColumn("removed_words", F.lit(0).cast("long")))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that repeat earlier ones."""
    return remove_repeated_lines(read_table(spark, tables_dir, "documents")).select("doc_id", "text", "removed_words")
