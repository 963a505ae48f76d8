"""Stretches of text in which the same few words repeat over and over.

The words of a text arrive one after another.  At every power of two L the text
behind the last word is cut into completed blocks of L words, and each pair of
neighbouring blocks waits as a catcher.  When a word arrives, the last 2L words
are compared with the pair that ended L to 2L words before: if they are equal,
that distance p is a period, and the word has completed a square, a stretch of p
words said twice.  The sizes L = 1, 2, 4, ... cover all distances, each word
costs one comparison of rolling hashes per size, and a run of four periods always
holds a whole pair of blocks, wherever it starts.  Squares of one period that
follow one another merge into one run, whose ends are then compared word by word.

The comparisons of one size depend on earlier words only, so they are done for
many words at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.llm.words import rows, word_hashes

MIN_PERIODS = 4
MIN_WORDS = 6
BASE = np.uint64(0x9E3779B97F4A7C15)


def _caught(sums: np.ndarray, powers: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word count at which each row of squares is complete, and the squares' period.

    `sums` holds the sums of all words so far, weighted by `powers`.
    """
    n = len(sums) - 1
    counts = np.arange(3 * size, n + 1)
    ended = counts // size * size - size
    periods = counts - ended
    last = sums[2 * size :] - sums[: n + 1 - 2 * size]
    equal = last[counts - 2 * size] == last[ended - 2 * size] * powers[periods]
    new = equal.copy()
    new[size:] &= ~equal[:-size]
    return counts[new], periods[new]


def _run(words: np.ndarray, count: int, period: int, size: int) -> tuple[int, int] | None:
    """Start and end of the longest stretch with this period around a square caught after `count` words.

    None if the words differ although their hashes are equal.
    """
    start = count - period - 2 * size
    if (words[start : count - period] != words[start + period : count]).any():
        return None
    first = max(0, start - size)
    other = np.flatnonzero(words[first:start] != words[first + period : start + period])
    start = first + int(other[-1]) + 1 if len(other) else first
    end, step = count, size
    while end < len(words):
        ahead = words[end : end + step]
        other = np.flatnonzero(ahead != words[end - period : end - period + len(ahead)])
        if len(other):
            return start, end + int(other[0])
        end, step = end + len(ahead), 2 * step
    return start, end


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of each run in `words` (64-bit numbers), by start and period.

    A run has its smallest period at least four times and at least six words, and
    no word beside it continues the period.
    """
    n = len(words)
    found: dict[tuple[int, int], int] = {}
    if n < MIN_WORDS:
        return []
    powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, BASE)]))
    # The sums of two equal stretches differ by a factor, the power of their distance.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[:n])])
    known_start, known_period = None, None
    size = 1
    while MIN_PERIODS * size <= n:
        counts, periods = _caught(sums, powers, size)
        if len(counts) and known_start is not None:
            # Multiples of the period of a known run say nothing new.
            old = (known_start[counts - 1] <= counts - periods - 2 * size) & (periods % known_period[counts - 1] == 0)
            counts, periods = counts[~old], periods[~old]
        for count, period in zip(counts.tolist(), periods.tolist(), strict=True):
            if not (run := _run(words, count, period, size)):
                continue
            start, end = run
            found.setdefault(run, period)
            if known_start is None:
                known_start, known_period = np.full(n, n), np.ones(n, np.int64)
            known_start[start:end], known_period[start:end] = start, period
        size *= 2
    long_enough = ((s, e - s, p) for (s, e), p in found.items() if e - s >= max(MIN_WORDS, MIN_PERIODS * p))
    return sorted(long_enough, key=lambda run: (run[0], run[2]))


def _without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    gone = np.zeros(len(words), bool)
    for start, length, period in runs:
        gone[start + period : start + length] = True
    return b" ".join([word for word, out in zip(words, gone.tolist(), strict=True) if not out] if runs else words)


def collapse_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_words, runs and text (as bytes) for each row of `docs`.

    `runs` lists start (a word's number, from 0), length and period, in words, by
    start and period; the text keeps the first period of every run, its words
    joined by one space.  White space separates words, which count as written.  A
    missing or empty text has no words.  Rows are judged one by one, with or
    without an id.  A text is held in memory by one task, at about 100 bytes a word.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = []
            for key, content in rows([batch]):
                words = (content or b"").split()
                runs = find_runs(word_hashes(content or b""))
                listed = [dict(zip(("start", "length", "period"), run, strict=True)) for run in runs]
                done.append({"doc_id": key, "n_words": len(words), "runs": listed, "text": _without_repeats(words, runs)})
            yield pa.RecordBatch.from_pylist(done, schema)

    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(run)), ("text", pa.binary())])
    source = docs.select(F.col(f"`{doc_id}`").cast("long"), F.col(f"`{text}`").cast("binary"))
    return source.mapInArrow(
        collapse, "doc_id long, n_words long, runs array<struct<start long, length long, period long>>, text binary"
    )
