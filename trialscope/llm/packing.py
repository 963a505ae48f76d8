"""Packing of tokenised documents into sequences of fixed length.

Best-fit packing of the pieces, longest first, is the solution to beat.  Unless it
wastes less than one sequence in all, which nothing can improve, bin completion
looks for a better one: the longest piece left opens a sequence, and a
branch-and-bound search finds the fullest set of other pieces beside it.  Longer
pieces are tried first, so a set that a single longer piece could replace never
wins.  As soon as the waste so far rules out fewer sequences than best-fit packing
needs, the attempt ends.  Pieces of one length are alike, so the search runs over
counts per length and a set serves many sequences at once.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.llm.shared import checkpointed
from trialscope.llm.tokens import encoder
from trialscope.llm.words import ROWS_AT_ONCE, rows

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
PIECES_PER_GROUP = 100_000
MOST_BRANCHES = 2000  # of the search for one set; beyond them the fullest so far is taken


def fullest_filling(left: dict[int, int], lengths: list[int], room: int) -> list[int]:
    """The lengths, longest first, that fill `room` best, with `left[n]` pieces of each length n.

    `lengths` holds the lengths of which there are pieces, in ascending order.
    """
    best, waste, branches = [], room, 0

    def extend(chosen: list[int], space: int, top: int) -> None:
        nonlocal best, waste, branches
        if space < waste:
            best, waste = list(chosen), space
        for i in range(min(top, bisect_right(lengths, space)) - 1, -1, -1):
            length = lengths[i]
            spare = left[length] - chosen.count(length)
            if waste == 0 or branches >= MOST_BRANCHES:
                return
            if spare <= 0:
                continue
            branches += 1
            extend([*chosen, length], space - length, i + 1)

    extend([], room, len(lengths))
    return best


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and place of each piece if the longest piece left always goes where it leaves least room."""
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = opened = 0  # the bits of `rooms` tell which lists have sequences
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            place = by_room[room].pop()
            rooms ^= 0 if by_room[room] else 1 << room
        else:
            room, place, opened = capacity, opened, opened + 1
        sequence[piece], offset[piece] = place, capacity - room
        if room > size:
            by_room[room - size].append(place)
            rooms |= 1 << room - size
    return sequence, offset


def pack(sizes: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """For each piece its sequence (from 0) and its place there; no size may exceed `capacity`."""
    sequence, offset = best_fit(sizes, capacity)
    return complete(sizes, capacity, int(sequence.max(initial=-1)) + 1) or (sequence, offset)


def complete(sizes: np.ndarray, capacity: int, most: int) -> tuple[np.ndarray, np.ndarray] | None:
    """A packing by bin completion into fewer than `most` sequences, or None."""
    tokens_left = int(sizes.sum())
    order = np.argsort(sizes, kind="stable")
    values, first, counts = np.unique(sizes[order], return_index=True, return_counts=True)
    left = dict(zip(values.tolist(), counts.tolist(), strict=True))
    waiting = {n: order[i : i + c] for n, i, c in zip(values.tolist(), first, counts, strict=True)}
    lengths = values.tolist()
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    opened = 0
    while lengths:
        if opened - (-tokens_left // capacity) >= most:
            return None
        longest = lengths[-1]
        left[longest] -= 1
        filling = [longest, *fullest_filling(left, lengths, capacity - longest)]
        left[longest] += 1
        each = {n: filling.count(n) for n in filling}
        times = min(left[n] // k for n, k in each.items())
        start = 0
        for n in filling:
            pieces, waiting[n] = waiting[n][:times], waiting[n][times:]
            sequence[pieces], offset[pieces] = opened + np.arange(times), start
            left[n] -= times
            start += n
        opened += times
        tokens_left -= times * start
        lengths = [n for n in lengths if left[n]] if any(not left[n] for n in each) else lengths
    return (sequence, offset) if opened < most else None


def cut(n_tokens: int, capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int]]:
    """Start and length of each piece of a document: whole sequences, after a first piece that may be shorter."""
    first = n_tokens % capacity or min(n_tokens, capacity)
    return [(0, first), *((start, capacity) for start in range(first, n_tokens, capacity))]


def tokenised_pieces(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id, piece, start, length and ids (little-endian 32-bit) for each piece of each document.

    A document is its text's token ids and an end token; a missing text is empty.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer_dir)
        encode = known.encode_special
        end = np.uint32(END_TOKEN).tobytes()
        documents = rows(batches)
        while some := list(islice(documents, ROWS_AT_ONCE)):
            found = []
            for key, content in some:
                ids = encode(content or "") + end
                found += ((key, i, s, n, ids[4 * s : 4 * (s + n)]) for i, (s, n) in enumerate(cut(len(ids) // 4)))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in found], schema)
        known.clear()  # the worker stays, and later stages need the memory

    schema = pa.schema(
        [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
    )
    source = docs.select(F.col(f"`{doc_id}`").cast("long"), F.col(f"`{text}`"))
    return source.mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids binary")


def packed(pieces: DataFrame, length: str = "length") -> DataFrame:
    """`pieces` with sequence_id and offset: the sequence that each piece goes to and its place there.

    Pieces are packed in groups of about 100,000, each by one task; a group
    wastes part of its last sequences only.  Columns of these names are replaced.
    """
    pieces = checkpointed(pieces.drop("sequence_id", "offset"))
    groups = max(1, round(pieces.count() / PIECES_PER_GROUP))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        sequence, offset = pack(table[length].to_numpy())
        first = int(table["_group"][0].as_py()) << 32
        table = table.drop_columns("_group").append_column("sequence_id", pa.array(first + sequence))
        yield from table.append_column("offset", pa.array(offset)).to_batches()

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    spread = pieces.repartition(groups).withColumn("_group", F.spark_partition_id())
    return spread.mapInArrow(place, schema)
