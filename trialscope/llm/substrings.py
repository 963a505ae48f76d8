"""Removal of passages that an earlier document has too, word for word.

1. Anchors: every document's words are cut into blocks of 7 that do not overlap.
   Any 13 equal words contain a whole block of the other document, so looking
   up every run of 7 words among the blocks finds all shared passages.
2. Extension: around the runs that met another document's block, every run of 13
   words is compared with those of the other documents.  Runs that a smaller id
   has too are removed; overlapping runs join to passages of any length.

Hashes travel packed: a task sends one array of them to each shard instead of a
row per word.  A shard answers with one array for each home, a group of documents,
where the answers are put together by document.  Shards and homes follow the
amount of text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.llm.words import covered, mixed, rows, run_hashes, word_hashes

RUN_WORDS = 13
BLOCK_WORDS = 7
BYTES_PER_SHARD = 20_000_000
RUN_BYTES_PER_SHARD = 80_000_000  # only the runs of 13 words near an anchor are sent
HASHES_PER_MESSAGE = 2_000_000

MESSAGE = "place int, ids binary, counts binary, hashes binary"
MESSAGE_ARROW = pa.schema([("place", pa.int32()), ("ids", pa.binary()), ("counts", pa.binary()), ("hashes", pa.binary())])
FOUND = "doc_id long, found binary"
FOUND_ARROW = pa.schema([("doc_id", pa.int64()), ("found", pa.binary())])
RESULT_ARROW = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.binary())])


def anchor_codes(words: np.ndarray) -> np.ndarray:
    """A hash for each run of 7 words, with the last bit set where the run is one of the document's own blocks."""
    codes = run_hashes(words, BLOCK_WORDS) & ~np.uint64(1)
    codes[::BLOCK_WORDS] |= np.uint64(1)
    return codes


def _pack(places: np.ndarray, ids: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """One row for each place, the shard or home that hashes go to; the hashes of a document follow one another."""
    if not len(hashes):
        return pa.RecordBatch.from_pylist([], MESSAGE_ARROW)
    order = np.argsort(places, kind="stable")
    places, ids, hashes = places[order], ids[order], hashes[order]
    edges = np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]) | (places[1:] != places[:-1])])
    counts = np.diff(np.r_[edges, len(hashes)]).astype(np.int32)
    named, at, ends = ids[edges], places[edges], np.cumsum(counts)
    out = []
    for place in np.unique(at):
        low, high = np.searchsorted(at, [place, place + 1])
        part = hashes[ends[low] - counts[low] : ends[high - 1]]
        out.append((int(place), named[low:high].tobytes(), counts[low:high].tobytes(), part.tobytes()))
    columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), MESSAGE_ARROW.types, strict=True)]
    return pa.RecordBatch.from_arrays(columns, schema=MESSAGE_ARROW)


def _place(hashes: np.ndarray, n_places: int) -> np.ndarray:
    return ((hashes >> np.uint64(33)) % np.uint64(n_places)).astype(np.int32)


def messages(documents: Iterator[tuple[int, np.ndarray]], n_shards: int, keep: type) -> Iterator[pa.RecordBatch]:
    """Pack each document's hashes by shard; `keep` is the number type that holds what the shard needs of a hash."""

    def pack(ids: list[int], arrays: list[np.ndarray]) -> pa.RecordBatch:
        hashes = np.concatenate(arrays)
        owners = np.repeat(np.array(ids, np.int64), [len(a) for a in arrays])
        return _pack(_place(hashes, n_shards), owners, hashes.astype(keep))

    ids, arrays, size = [], [], 0
    for doc_id, hashes in documents:
        if len(hashes):
            ids.append(doc_id)
            arrays.append(hashes)
            size += len(hashes)
        if size >= HASHES_PER_MESSAGE:
            yield pack(ids, arrays)
            ids, arrays, size = [], [], 0
    if ids:
        yield pack(ids, arrays)


def _unpack(table: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of a shard in ascending order, and the id of the document of each."""
    ids, counts, hashes = (
        np.concatenate([np.frombuffer(part.as_buffer(), t) for part in table[name]])
        for name, t in (("ids", np.int64), ("counts", np.int32), ("hashes", kind))
    )
    order = np.argsort(hashes, kind="stable")
    return hashes[order], np.repeat(ids, counts)[order]


def _by_home(ids: np.ndarray, hashes: np.ndarray, n_homes: int) -> pa.Table:
    """What a shard found, packed for the homes of the documents."""
    order = np.argsort(ids, kind="stable")
    ids, hashes = ids[order], hashes[order]
    return pa.Table.from_batches([_pack(_place(mixed(ids.view(np.uint64)), n_homes), ids, hashes)])


def _by_document(table: pa.Table, kind: type) -> pa.Table:
    """One row for each document of a home, with all that the shards found of it."""
    hashes, ids = _unpack(table, kind)
    order = np.argsort(ids, kind="stable")
    ids, hashes = ids[order], hashes[order]
    edges = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
    packed = [part.tobytes() for part in np.split(hashes, edges[1:])]
    return pa.Table.from_arrays([pa.array(ids[edges]), pa.array(packed, pa.binary())], schema=FOUND_ARROW)


def _met_anchors(table: pa.Table, n_homes: int) -> pa.Table:
    """Runs of 7 words that are a block in one document and stand in another one as well."""
    codes, ids = _unpack(table, np.uint32)
    runs = codes >> np.uint32(1)
    first = np.flatnonzero(np.r_[True, runs[1:] != runs[:-1]])
    shared = np.minimum.reduceat(ids, first) < np.maximum.reduceat(ids, first)
    shared &= np.bitwise_or.reduceat(codes & np.uint32(1), first) == 1
    hit = np.repeat(shared, np.diff(np.r_[first, len(runs)]))
    return _by_home(ids[hit], runs[hit], n_homes)


def _seen_before(table: pa.Table, n_homes: int) -> pa.Table:
    """Runs of 13 words that a document with a smaller id has too."""
    runs, ids = _unpack(table, np.uint64)
    first = np.flatnonzero(np.r_[True, runs[1:] != runs[:-1]])
    smallest = np.repeat(np.minimum.reduceat(ids, first), np.diff(np.r_[first, len(runs)]))
    return _by_home(ids[ids > smallest], runs[ids > smallest], n_homes)


def drop_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_words, n_removed and the kept words joined by spaces (as bytes), for each row of `docs`.

    A word is removed if it lies in a run of 13 words that a document with a
    smaller id has too.  Words are separated by white space and compared exactly.
    A missing text has no words.  Rows with the same id never count against each
    other, and rows without an id keep all their words and count against nobody.
    """
    source = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").cast("binary").alias("text"))
    n_bytes = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    anchor_shards, run_shards = (-(-n_bytes // size) or 1 for size in (BYTES_PER_SHARD, RUN_BYTES_PER_SHARD))
    spread = source.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "doc_id")

    def exchange(sent: DataFrame, settle: Callable[[pa.Table, int], pa.Table], kind: type) -> DataFrame:
        """Settle each shard's hashes and join what was found to the texts, as `found`."""
        answers = sent.groupBy("place").applyInArrow(lambda table: settle(table, anchor_shards), MESSAGE)
        found = answers.groupBy("place").applyInArrow(lambda table: _by_document(table, kind), FOUND)
        return spread.join(found, "doc_id", "left")

    def send_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        long_enough = ((key, word_hashes(text)) for key, text in rows(batches) if key is not None and text)
        return messages(((key, anchor_codes(w)) for key, w in long_enough if len(w) >= RUN_WORDS), anchor_shards, np.uint32)

    def send_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def near_anchors() -> Iterator[tuple[int, np.ndarray]]:
            for key, text, found in rows(batches):
                if found and text:
                    words = word_hashes(text)
                    met = np.isin(anchor_codes(words).astype(np.uint32) >> np.uint32(1), np.frombuffer(found, np.uint32))
                    runs = run_hashes(words, RUN_WORDS)
                    reach = RUN_WORDS - BLOCK_WORDS + 1
                    yield key, runs[covered(met, reach)[reach - 1 :][: len(runs)]]

        return messages(near_anchors(), run_shards, np.uint64)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for key, text, found in rows([batch]):
                words = (text or b"").split()
                gone = np.zeros(len(words), bool)
                if found and len(words) >= RUN_WORDS:
                    runs = run_hashes(word_hashes(text), RUN_WORDS)
                    gone = covered(np.isin(runs, np.frombuffer(found, np.uint64)), RUN_WORDS)
                kept = [word for word, out_ in zip(words, gone.tolist(), strict=True) if not out_]
                out.append({"doc_id": key, "n_words": len(words), "n_removed": len(words) - len(kept), "text": b" ".join(kept)})
            yield pa.RecordBatch.from_pylist(out, RESULT_ARROW)

    anchored = exchange(source.mapInArrow(send_anchors, MESSAGE), _met_anchors, np.uint32)
    settled = exchange(anchored.mapInArrow(send_runs, MESSAGE), _seen_before, np.uint64)
    return settled.mapInArrow(remove, "doc_id long, n_words long, n_removed long, text binary")
