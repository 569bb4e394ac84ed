"""Hashes of the words and word runs of many texts at once, over Arrow string buffers.

Words are found on the UTF-8 bytes: a table of 256 flags says which bytes
belong to words.  A-Z count as a-z.  Texts are handled a few megabytes at a
time, so memory does not depend on the size of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)

SPACES = (0x20, *range(0x09, 0x0E))
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[list(SPACES)] = False

#: ASCII letters and digits, and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches cut into smaller ones, for work that takes several times the memory of its texts."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, base, np.uint64)
    p[0] = 1
    return np.cumprod(p, dtype=np.uint64)


def _first_powers(base: int, n: int) -> np.ndarray:
    """The powers 0 to ``n - 1``; the table for usual chunks is made once."""
    return _powers(base, CHUNK_BYTES)[:n] if n <= CHUNK_BYTES else _powers.__wrapped__(base, n)


def _hash_chunk(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray, heads: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of the texts between ``bounds``, and where each text's words begin in them."""
    each = 1 + len(heads)
    n = len(data)
    if not n:
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    inside = in_word[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = bounds[(bounds > 0) & (bounds < n)]
    starts[edges] = inside[edges]
    ends = np.zeros(n + 1, bool)
    ends[1:] = inside
    ends[1:n] &= ~inside[1:] | starts[1:]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * _first_powers(BASE, n), out=total[1:])
    begins = np.searchsorted(starts, bounds)
    if heads:
        ends = np.stack([ends, *(np.minimum(ends, starts + k) for k in heads)], 1).ravel()
        starts = np.repeat(starts, each)
    value = (total[ends] - total[starts]) * _first_powers(INVERSE, n)[starts]
    return mix(value + (ends - starts).astype(np.uint64)), begins * each


def word_hashes(
    texts: pa.Array, in_word: np.ndarray = NOT_SPACE, heads: tuple[int, ...] = ()
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first, hashes, begins)`` for runs of consecutive texts.

    The words of text ``first + i`` have the hashes ``hashes[begins[i]:begins[i + 1]]``;
    null texts have none.  Each word is followed by its first bytes, once for each
    length in ``heads``.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        bounds = offsets[first : last + 1]
        yield first, *_hash_chunk(data[bounds[0] : bounds[-1]], bounds - bounds[0], in_word, heads)
        first = last


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order."""
    values = np.sort(values)
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    return values[keep]


def shingle_sets(texts: pa.Array, size: int, in_word: np.ndarray = NOT_SPACE) -> Iterator[np.ndarray]:
    """For each text in turn, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has its whole word sequence as its only run, a text
    without words has none.
    """
    for _, hashes, begins in word_hashes(texts, in_word):
        n = len(hashes)
        padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
        until = np.repeat(begins[1:], np.diff(begins)) - np.arange(n)  # words left in the text
        runs = np.zeros(n, np.uint64)
        for j in range(size):
            runs = mix(runs * np.uint64(BASE) + np.where(until > j, padded[j : n + j], np.uint64(0)))
        for a, b in zip(begins[:-1].tolist(), begins[1:].tolist()):
            yield distinct(runs[a : max(b - size + 1, min(a + 1, b))])
