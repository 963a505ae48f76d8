"""Words of UTF-8 text and hashes of runs of words, as numpy arrays.

Text comes as bytes, so that `bytes.split` (white space is space, \\t, \\n, \\v, \\f
and \\r) and `bytes.lower` (A-Z only) do the work without decoding.  The hashes
are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)
ROWS_AT_ONCE = 256


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash for each word of `text`, in order."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def multipliers(n: int, seed: int = 0) -> np.ndarray:
    """`n` fixed odd 64-bit numbers."""
    return np.array([xxhash.xxh3_64_intdigest(f"{seed}:{i}") | 1 for i in range(n)], np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of `length` consecutive words; empty if there are fewer words."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i, factor in enumerate(multipliers(length)):
        total += words[i : i + n] * factor
    return mixed(total)


def covered(starts: np.ndarray, length: int) -> np.ndarray:
    """Which words lie in a run of `length` words that starts where `starts` is true."""
    edge = np.zeros(len(starts) + length, np.int32)
    edge[: len(starts)] += starts
    edge[length:] -= starts
    return np.cumsum(edge)[:-1] > 0


def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as plain tuples, of which a few hundred exist at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, ROWS_AT_ONCE).columns), strict=True)
