"""Vectorised word hashing of Arrow text columns.

A word is a maximal run of bytes other than space and ``\\t \\n \\v \\f \\r``. All words of
a block of texts are found and hashed together with numpy, so no Python code runs per word.
A hash is 64 bits wide; two different words, or two different word sequences, share one
with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Bytes of text hashed at a time; working memory is about 40 times this.
BLOCK_BYTES = 2 << 20

#: Hashes that are compared with each other at a time; working memory is about 60 bytes for each.
GROUP_HASHES = 8 << 20

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)


def hash_groups(spark: SparkSession, n_hashes: int) -> int:
    """Into how many groups to cut hashes by value: one for each shuffle partition, more if they would be too large."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_hashes // GROUP_HASHES + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all their bits (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the byte base and of its inverse modulo 2**64."""
    inverse = pow(_BYTE_BASE, -1, 1 << 64)
    out = []
    for base in (_BYTE_BASE, inverse):
        p = np.full(n, base, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


@dataclass
class Words:
    """The words of consecutive texts: byte ranges in ``data`` and one hash per word."""

    data: np.ndarray  # bytes of the texts, one after another
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    hashes: np.ndarray  # uint64
    doc_offsets: np.ndarray  # words of text i: doc_offsets[i] to doc_offsets[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.doc_offsets)

    def doc_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.doc_offsets) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and its offsets; a null text is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split and hash every text of one block."""
    data, offsets = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(data, none, none, none.astype(np.uint64), np.zeros(len(offsets), dtype=np.int64))
    if lower:
        data = _LOWER[data]
    inside = ~_IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] = inside[cuts]
    stops = np.zeros(len(data), dtype=bool)
    stops[:-1] = inside[:-1] & (~inside[1:] | begins[1:])
    stops[-1] = inside[-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    # One fixed size of power table, but for a text longer than a block.
    size = BLOCK_BYTES + 1 if len(data) <= BLOCK_BYTES else 1 << int(len(data)).bit_length()
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def blocks(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about ``BLOCK_BYTES`` of text; a longer text stands alone."""
    _, offsets = text_bytes(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def extend_windows(half: np.ndarray, length: int, target: int) -> np.ndarray:
    """Hashes of ``target``-word windows from those of ``length`` words, ``target <= 2 * length``.

    The window at i joins the shorter ones at i and at i + target - length; they overlap
    when the target is less than twice the length.
    """
    shift = target - length
    if len(half) <= shift:
        return half[:0]
    return mix(half[: len(half) - shift] * _WORD_BASE + half[shift:])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, over document bounds too; see ``whole_windows``."""
    out, length = words, 1
    while length < size:
        target = min(size, 2 * length)
        out, length = extend_windows(out, length, target), target
    return out


def whole_windows(doc_offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the windows that lie in one document, and each one's document."""
    counts = np.maximum(np.diff(doc_offsets) - size + 1, 0)
    docs = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(docs)) - np.repeat(np.cumsum(counts) - counts, counts)
    return doc_offsets[:-1][docs] + within, docs
