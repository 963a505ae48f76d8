"""Removal of lines that many documents repeat.

A line's key is the line without white space at its ends, A-Z in lower case.  A
first pass counts the documents of every long enough key.  The keys found in
many documents go into an index in the shared folder: shards of a minimal
perfect hash, which gives each key a place in plain arrays of fingerprints,
counts and last documents.  A second pass looks every line up in these arrays,
so texts are neither shuffled nor joined.  Tasks hold one shard at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialscope.llm.shared import checkpointed, read_rows
from trialscope.llm.words import ROWS_AT_ONCE, mixed, multipliers, rows
from trialscope.session import scratch_path

SPACE = b" \t\n\v\f\r"
MIN_CHARS = 20
MIN_DOCUMENTS = 3
KEYS_PER_SHARD = 1_000_000
NO_ID = -(2**63)  # rows without an id count as one document, the first
LEVEL_SALTS = multipliers(64, seed=8)


class PerfectHash:
    """A minimal perfect hash: each of n distinct keys has its own place from 0 to n - 1.

    Every level is a bitmap of twice as many places as there are keys left; keys
    that are alone at their place stay there, the others go on to the next level.
    A key is a pair of 64-bit numbers.  A key that was not built in gets any place, or -1.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks = [np.cumsum(bits, dtype=np.int64) for bits in levels]

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        salt = LEVEL_SALTS[level % len(LEVEL_SALTS)]
        return (mixed(keys[:, 0] * salt + mixed(keys[:, 1] + salt)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            slots = cls._slots(keys, len(levels), 2 * len(keys))
            alone = np.bincount(slots, minlength=2 * len(keys)) == 1
            levels.append(alone)
            keys = keys[~alone[slots]]
        return cls(levels)

    def places(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, np.int64)
        left, before = np.arange(len(keys)), 0
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks, strict=True)):
            slots = self._slots(keys[left], level, len(bits))
            here = bits[slots]
            found[left[here]] = before + ranks[slots[here]] - 1
            left, before = left[~here], before + int(ranks[-1])
        return found


def line_key(line: bytes) -> bytes | None:
    """What lines are compared by; None for a line too short to count."""
    key = line.strip(SPACE).lower()
    if len(key) < MIN_CHARS or len(key) < 4 * MIN_CHARS and len(key.decode("utf-8", "replace")) < MIN_CHARS:
        return None
    return key


def key_pairs(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)


def _document_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, digests = [], []
        for doc_id, text in rows([batch]):
            keys = {line_key(line) for line in set((text or b"").split(b"\n"))} - {None}
            ids += [doc_id] * len(keys)
            digests += map(xxhash.xxh3_128_digest, keys)
        pairs = key_pairs(digests)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(ids, pa.int64())], ["a", "b", "id"])


def repeated_lines(docs: DataFrame, doc_id: Column, text: Column) -> DataFrame:
    """Keys found in at least MIN_DOCUMENTS documents: two halves of the hash, documents, last document."""
    found = docs.select(F.coalesce(doc_id, F.lit(NO_ID)).alias("id"), text.cast("binary")).mapInArrow(
        _document_keys, "a long, b long, id long"
    )
    once = found.distinct()
    counted = once.groupBy("a", "b").agg(F.count("*").alias("n"), F.max("id").alias("last"))
    return counted.where(F.col("n") >= MIN_DOCUMENTS)


def _build_shard(table: pa.Table) -> pa.Table:
    keys = np.column_stack([table["a"].to_numpy(), table["b"].to_numpy()]).view(np.uint64)
    index = PerfectHash.build(keys)
    order = np.argsort(index.places(keys))
    row = {
        "shard": table["shard"][0].as_py(),
        "sizes": [len(bits) for bits in index.levels],
        "levels": [np.packbits(bits).tobytes() for bits in index.levels],
        "fingerprints": keys[order, 1].tobytes(),
        "counts": table["n"].to_numpy()[order].astype(np.int64).tobytes(),
        "last": table["last"].to_numpy()[order].tobytes(),
    }
    return pa.Table.from_pylist([row], SHARD_ARROW)


SHARD_SCHEMA = "shard int, sizes array<long>, levels array<binary>, fingerprints binary, counts binary, last binary"
SHARD_ARROW = pa.schema(
    [
        ("shard", pa.int32()),
        ("sizes", pa.list_(pa.int64())),
        ("levels", pa.list_(pa.binary())),
        ("fingerprints", pa.binary()),
        ("counts", pa.binary()),
        ("last", pa.binary()),
    ]
)


def build_index(docs: DataFrame, doc_id: Column, text: Column) -> tuple[str, int]:
    """Write the index of repeated lines to a new folder; return its path and number of shards."""
    lines = checkpointed(repeated_lines(docs, doc_id, text))
    n_shards = max(1, -(-lines.count() // KEYS_PER_SHARD))
    path = scratch_path(docs.sparkSession, "line-index")
    sharded = lines.withColumn("shard", F.pmod(F.col("a"), F.lit(n_shards)).cast("int"))
    sharded.groupBy("shard").applyInArrow(_build_shard, SHARD_SCHEMA).write.partitionBy("shard").parquet(path)
    return path, n_shards


@lru_cache(maxsize=1)
def _load_shard(path: str, shard: int) -> tuple | None:
    found = read_rows(f"{path}/shard={shard}")
    if not found:
        return None
    row = found[0]
    levels = [
        np.unpackbits(np.frombuffer(bits, np.uint8), count=size).astype(bool)
        for bits, size in zip(row["levels"], row["sizes"], strict=True)
    ]
    return PerfectHash(levels), *(np.frombuffer(row[name], np.int64) for name in ("fingerprints", "counts", "last"))


def look_up(path: str, n_shards: int, pairs: np.ndarray) -> np.ma.MaskedArray:
    """For each key the last document that holds it, masked where the index lacks the key."""
    last = np.zeros(len(pairs), np.int64)
    known = np.zeros(len(pairs), bool)
    shards = np.mod(pairs[:, 0], n_shards)
    for shard in np.unique(shards):
        if loaded := _load_shard(path, int(shard)):
            index, fingerprints, _, documents = loaded
            mine = np.flatnonzero(shards == shard)
            places = index.places(pairs[mine].view(np.uint64))
            hit = (places >= 0) & (fingerprints[places] == pairs[mine, 1])
            known[mine[hit]] = True
            last[mine[hit]] = documents[places[hit]]
    return np.ma.array(last, mask=~known)


RESULT = T.StructType(
    [T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType()), T.StructField("text", T.BinaryType())]
)


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> Column:
    """A column with n_lines, n_dropped and the remaining text (as bytes) of each document.

    A key of at least 20 characters that at least three documents hold loses all
    its lines except in the document with the largest id.  Other lines stay, in
    order, joined by line breaks.  A missing or empty text is one empty line.
    Rows with the same id count as one document, and so do all rows without an id.
    """
    ids, texts = F.col(f"`{doc_id}`").cast("long"), F.col(f"`{text}`")
    path, n_shards = build_index(docs, ids, texts)

    @F.arrow_udf(RESULT)
    def kept_lines(ids: pa.Array, texts: pa.Array) -> pa.Array:
        parts = range(0, max(1, len(ids)), ROWS_AT_ONCE)
        return pa.concat_arrays([keep(ids.slice(start, ROWS_AT_ONCE), texts.slice(start, ROWS_AT_ONCE)) for start in parts])

    def keep(ids: pa.Array, texts: pa.Array) -> pa.Array:
        split = [(text or b"").split(b"\n") for text in texts.to_pylist()]
        keys = [line_key(line) for lines in split for line in lines]
        pairs = key_pairs([xxhash.xxh3_128_digest(key) for key in keys if key is not None])
        owners = np.repeat(ids.to_numpy(zero_copy_only=False), [len(lines) for lines in split])
        counted = np.array([key is not None for key in keys], bool)
        drop = np.zeros(len(keys), bool)
        drop[counted] = (look_up(path, n_shards, pairs) != owners[counted]).filled(False)
        results, start = [], 0
        for lines in split:
            gone = drop[start : start + len(lines)]
            start += len(lines)
            kept = [line for line, out in zip(lines, gone, strict=True) if not out]
            results.append({"n_lines": len(lines), "n_dropped": len(lines) - len(kept), "text": b"\n".join(kept)})
        return pa.array(results, pa.struct([("n_lines", pa.int64()), ("n_dropped", pa.int64()), ("text", pa.binary())]))

    return kept_lines(F.coalesce(ids, F.lit(NO_ID)), texts.cast("binary"))
