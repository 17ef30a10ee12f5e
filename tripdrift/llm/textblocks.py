"""Vectorised hashing of words, word shingles and lines inside Arrow tasks.

A task receives Arrow batches of texts.  :func:`text_blocks` cuts them into
blocks of half a megabyte, so memory stays bounded however many texts a batch
holds, and the functions below hash all words or lines of a block at once with
numpy.  A word is a run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; A-Z count as a-z.

Hashes are 64 bits wide: a word is the polynomial of its bytes' random values,
taken from prefix sums, and passed through a bit mixer.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
BLOCK_BYTES = 1 << 19
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64; kept only up to the size of a block."""
    if n <= BLOCK_BYTES + 1 and base in _powers:
        return _powers[base][:n]
    factors = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
    factors[0] = 1
    table = np.cumprod(factors, dtype=np.uint64)
    if len(table) == BLOCK_BYTES + 1:
        _powers[base] = table
    return table[:n]


def release_memory() -> None:
    """Give freed memory back to the system, where the C library can.

    Python workers live on after a task, and would otherwise keep what its arrays took.
    """
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


@dataclass
class TextBlock:
    """Texts ``first`` to ``first + len(starts) - 2`` of a batch as one run of bytes."""

    first: int
    data: bytes
    starts: np.ndarray  # byte offset of each text, and the end of the last

    def __len__(self) -> int:
        return len(self.starts) - 1


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a column of texts (null counts as empty) into blocks; a longer text stands alone.

    After the last one, memory that the blocks took is released.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    begin = 0
    while begin < len(texts):
        end = int(np.searchsorted(offsets, offsets[begin] + block_bytes, side="right")) - 1
        end = min(max(end, begin + 1), len(texts))
        lo, hi = int(offsets[begin]), int(offsets[end])
        yield TextBlock(begin, data.slice(lo, hi - lo).to_pybytes() if hi > lo else b"",
                        offsets[begin : end + 1] - lo)
        begin = end
    release_memory()


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes, or hashes, of each span [start, end)."""
    values = _BYTE_VALUES[values] if values.dtype == np.uint8 else values
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_table(_BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(values) + 1)[starts])


def word_spans(block: TextBlock, separators: np.ndarray = IS_SPACE
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes, starts and ends of all words, and the first word of each text (plus the end).

    ``separators`` tells for each of the 256 byte values whether it stands between words.
    """
    data = np.frombuffer(block.data.translate(LOWER), np.uint8)
    edge = np.zeros(len(data) + 1, bool)
    edge[block.starts] = True
    space = separators[data]
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= space[:-1]
    after[:-1] |= space[1:]
    starts = np.flatnonzero(before & ~space)
    ends = np.flatnonzero(after & ~space) + 1
    return data, starts, ends, np.searchsorted(starts, block.starts)


def word_hashes(block: TextBlock, separators: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block, and the index of the first word of each text (plus the end)."""
    data, starts, ends, first = word_spans(block, separators)
    return span_hashes(data, starts, ends), first


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of ``size`` words; fewer words count as one run."""
    size = min(size, len(words))
    if not size:
        return words
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total += words[k : k + len(total)] * np.uint64((2 * k + 3) * _BASE % (1 << 64) | 1)
    return mix(total)


def shingle_sets(block: TextBlock) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, first = word_hashes(block)
    for lo, hi in zip(first[:-1].tolist(), first[1:].tolist()):
        yield distinct(shingle_hashes(words[lo:hi]))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    if len(values) < 2:
        return values
    values = np.sort(values)
    keep = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]
