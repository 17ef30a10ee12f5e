"""Packing of tokenised documents into training sequences of a fixed length.

Documents are tokenised and cut into pieces of at most one sequence.  Pieces
are dealt at random into groups of a few thousand, and each group is
packed on its own by first-fit decreasing; a tournament tree over the free
space of the open sequences finds the first one that a piece fits in.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdrift.llm.textblocks import release_memory
from tripdrift.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
GROUP_PIECES = 4096
BYTES_PER_TOKEN = 4  # of usual text; no token is shorter than one byte
CACHED_WORDS = 300_000
#: Python's split() also cuts at these four characters, which tokenizers keep.
NOT_SPACE = re.compile("[\x1c-\x1f]")
PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?")
#: Byte-level vocabularies write a byte as its Latin-1 letter, or as a letter from code point 256 on if that isn't printable.
_printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {b: chr(b) for b in _printable} | {
    b: chr(256 + i) for i, b in enumerate(x for x in range(256) if x not in _printable)}

token_id = attrgetter("id")

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"

#: One for each tokenizer, kept as long as the Python worker runs.
_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Token ids of texts as little-endian 32-bit integers, for tokenizers that drop white space.

    Such a tokenizer never joins words, so the ids of a word are kept and used
    again; the store is emptied whenever it holds ``CACHED_WORDS`` words.
    Plain words go straight to the tokenizer's merges if trial words show that
    this gives the same ids.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.merge = self.tokenizer.model.tokenize
        self.words: dict[str, bytes] = {}
        self.marks = {mark: self._merge(mark) for mark in ".,"}
        trial = ["Word", "word", "PLAIN,", "Größe.", "élan", "a."]
        self.plain = [self._encode_plain(x) for x in trial] == self._encode(trial)

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _merge(self, letters: str) -> bytes:
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(BYTE_LETTERS)
        return array("I", map(token_id, self.merge(letters))).tobytes()

    def _encode_plain(self, word: str) -> bytes:
        """Ids of a run of letters in lower case, and of the mark after it."""
        mark = self.marks.get(word[-1])
        letters = word.lower() if mark is None else word[:-1].lower()
        if (ids := self.words.get(letters)) is None:
            ids = self.words[letters] = self._merge(letters)
        return ids if mark is None else ids + mark

    def _learn(self, new: set[str]) -> None:
        if self.plain:
            simple = set(filter(PLAIN_WORD.fullmatch, new))
            for word in simple:
                self.words[word] = self._encode_plain(word)
            new = new - simple
        if new:
            self.words.update(zip(new, self._encode(list(new))))

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids of each text; null counts as empty."""
        for text in texts:
            if not text:
                yield b""
            elif NOT_SPACE.search(text):
                yield self._encode([text])[0]
            else:
                words = text.split()
                if new := set(words).difference(self.words):
                    if len(self.words) + len(new) > CACHED_WORDS:
                        self.words.clear()
                        new = set(words)
                    self._learn(new)
                yield b"".join(map(self.words.__getitem__, words))


def tokenize(documents: DataFrame, tokenizer_file: str, piece_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``piece_tokens``.

    Each document ends with the id ``END_OF_DOCUMENT``, so an empty or null
    text gives one piece of one id.  Returns ``doc_id``, ``start`` (ids of the
    document before the piece), ``length``, ``doc_tokens`` and ``ids``
    (little-endian 32-bit integers).  The tokenizer must drop white space.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if (encoder := _encoders.get(definition)) is None:
            encoder = _encoders[definition] = WordEncoder(definition)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            for lo in range(0, len(batch), 256):
                part = batch.slice(lo, 256)
                rows: list[tuple] = []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.encode(part["text"].to_pylist())):
                    ids += end
                    n = len(ids) // 4
                    rows += [(doc_id, at, min(piece_tokens, n - at), n, ids[4 * at : 4 * (at + piece_tokens)])
                             for at in range(0, n, piece_tokens)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(),) * 4 + (pa.binary(),))],
                    ["doc_id", "start", "length", "doc_tokens", "ids"])
        encoder.words.clear()  # the worker may next run tasks of another kind
        release_memory()

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: largest first, each into the first bin with room for it.

    A tournament tree holds the free space of the bins, the larger of two at
    each node, so the first bin with room is found in one way down.
    """
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    free = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            if free[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - free[node]
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def pack(pieces: DataFrame, n_pieces: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of at most ``capacity``.

    Pieces are dealt by a hash of their content into groups of about
    ``GROUP_PIECES``, so the memory of a task doesn't grow with the corpus and a
    task that is run again deals them alike.  ``n_pieces`` may be an estimate.
    Every piece gets one place and sequences have no gaps before their end.
    Columns of the pieces named like the results are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset", "_group")
    groups = max(1, -(-n_pieces // GROUP_PIECES))
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)).cast("long"))
    names = pieces.columns

    def place(table: pa.Table) -> pa.Table:
        bins, offsets = first_fit_decreasing(table["length"].to_numpy(), capacity)
        first = table["_group"][0].as_py() << 32
        return table.select(names).append_column("sequence_id", pa.array(bins + first)).append_column(
            "offset", pa.array(offsets))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("_group").applyInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer_file: str, with_ids: bool = False) -> DataFrame:
    """Place of every piece of every document, with a checksum of its ids, and ``with_ids`` the ids themselves.

    ``ids`` are little-endian 32-bit integers.  A null text is empty, repeated
    rows are packed each, and an empty table gives no pieces.
    """
    pieces = tokenize(documents, tokenizer_file)
    size = documents.agg(F.count("*").alias("rows"), F.sum(F.octet_length("text")).alias("bytes")).first()
    ids = ["ids"] if with_ids else []
    return pack(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", *ids),
                size["rows"] + (size["bytes"] or 0) // (BYTES_PER_TOKEN * SEQUENCE_TOKENS))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; the tokenizer lies in ``TOKENIZER_DIR``."""
    return pack_documents(read_table(spark, tables_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
