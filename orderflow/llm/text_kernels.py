"""Vectorised text kernels for use inside Spark tasks: word and shingle hashes of Arrow strings.

Words are runs of characters other than ASCII white space, compared after lower-casing
A-Z unless stated. Hashes depend on nothing but the word, so every task and every run agrees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The kernels take some tens of bytes of memory for each byte of text they see at once.
CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scrambler, so that sums and products of hashes stay well spread."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)


def in_chunks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, of at most ``CHUNK_BYTES`` of text or one row each."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + CHUNK_BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of an Arrow string column; a NULL counts as an empty text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): text i has the words ``hashes[bounds[i]:bounds[i + 1]]``, in order.

    ``fold`` hashes A-Z as a-z.
    """
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~_SPACE[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    edges = offsets[:-1][inside[offsets[:-1]]]
    opens[edges] = True
    starts = np.flatnonzero(opens)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    first = starts[0]
    place = np.arange(first, len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    tail, live = data[first:], inside[first:-1]
    powers = np.full(int(place.max()) + 1, _ODD, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    parts = _BYTE_VALUES[_LOWER[tail] if fold else tail] * powers[place] * live
    return mix(np.add.reduceat(parts, starts - first)), bounds


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's n-word shingles.

    A text of fewer than n words has its whole word sequence as its one shingle, and a
    text without words has none.
    """
    words, bounds = word_hashes(texts)
    if not len(words):
        return [np.zeros(0, np.uint64)] * len(texts)
    weights = mix(np.arange(1, n + 1, dtype=np.uint64) * _ODD) | np.uint64(1)
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    runs = np.zeros(len(words), np.uint64)
    for j in range(n):
        runs += padded[j:j + len(words)] * weights[j]
    runs = mix(runs)
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= n:
            own = np.sort(runs[a:b - n + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif b > a:
            sets.append(mix((words[a:b] * weights[:b - a]).sum(dtype=np.uint64, keepdims=True)
                            + np.uint64(b - a)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
