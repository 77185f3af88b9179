"""Hashed word shingles of whole Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from .common import free_caches

SLICE = 1 << 22
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_IS_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that sums and remainders of the results behave as random."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, A-Z lower-cased, and each text's first word as an index."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    letter = ~_IS_BLANK[data]
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    starts = np.flatnonzero(letter & (breaks[:-1] | np.r_[True, ~letter[:-1]]))
    ends = np.flatnonzero(letter & (breaks[1:] | np.r_[~letter[1:], True])) + 1
    eights = np.lib.stride_tricks.sliding_window_view(np.r_[_LOWER[data], np.zeros(8, np.uint8)], 8)
    left = ends - starts
    hashes = left.astype(np.uint64) * _GOLDEN
    word, at = np.arange(len(starts)), starts
    while len(word):  # eight bytes of every word that has them at a time
        chunk = eights[at].view(np.uint64).ravel()
        unused = (8 * (8 - np.minimum(left, 8))).astype(np.uint64)
        hashes[word] = mix(hashes[word] * _GOLDEN ^ (chunk << unused))
        more = left > 8
        word, at, left = word[more], at[more] + 8, left[more] - 8
    return hashes, np.searchsorted(starts, offsets)


def _slices(texts: pa.Array) -> list[tuple[int, int]]:
    """Start and length of consecutive parts of ``SLICE`` bytes or little more, or one longer text."""
    ends = np.cumsum([len(t.as_buffer() or b"") for t in texts])
    cuts = np.flatnonzero(np.diff(ends // SLICE, prepend=0)) + 1
    bounds = [0, *cuts.tolist(), len(texts)]
    return [(a, b - a) for a, b in zip(bounds, bounds[1:]) if b > a]


def text_slices(batches: Iterator[pa.RecordBatch], column: int = 1) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of a few megabytes of text.

    What is derived from a text may need many times its room, and a worker keeps the most it
    ever took. Caches of earlier work are freed first.
    """
    free_caches()
    for batch in batches:
        for start, length in _slices(batch.column(column)):
            yield batch.slice(start, length)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text.

    Shorter texts have their whole word sequence as their one shingle; a text without words
    (or NULL) has none. Shingles are 64-bit hashes: two different ones among a million
    coincide once in about forty million cases. Texts are taken a few megabytes at a time,
    as hashing needs many times their room.
    """
    return [found for part in _slices(texts) for found in _shingle_sets(texts.slice(*part), words)]


def _shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    hashes, first = _words(texts)
    with np.errstate(over="ignore"):
        rolled = np.full(max(len(hashes) - words + 1, 0), words, np.uint64)
        for k in range(words):
            rolled = mix(rolled * _GOLDEN ^ hashes[k : k + len(rolled)])
    out = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= words:
            out.append(np.unique(rolled[a : b - words + 1]))
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for h in hashes[a:b]:
                whole = mix(whole * _GOLDEN ^ h)
            out.append(whole)
        else:
            out.append(np.empty(0, np.uint64))
    return out
