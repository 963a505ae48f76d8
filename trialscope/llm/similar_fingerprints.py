"""Near-duplicate documents by SimHash: fingerprints that differ in at most two bits.

Every fingerprint has eight bytes, each at its position.  Two bits touch two
bytes at most, so similar fingerprints share at least six positional bytes.  An
inverted index finds the pairs:

1. Fingerprints that several documents have count once.
2. The eight positions are four pairs of neighbours, and at least two of these
   pairs are untouched.  So each fingerprint is listed six times, under the bytes
   of every two pairs, and similar ones meet in some list.
3. A list longer than 1,000 is divided by two more positions, in each of the six
   ways.  Six bytes are fixed then, so no list ever holds more than 65,536.
4. In each list the shared positional bytes of every pair are tallied.  Pairs that
   reach six are verified bit by bit, and each fingerprint of the list returns one
   link at most, to the smallest one that it is connected with.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialscope.operators.components import components
from trialscope.llm.shared import checkpointed
from trialscope.operators.lookup import bounded_broadcast

SHINGLE_WORDS = 3
SEED = 42
MOST_BITS = 2
SHARED_BYTES = 8 - MOST_BITS
LONG_LIST = 1000
HASHES_AT_ONCE = 100_000


def fingerprint(text: bytes | None) -> int:
    """The SimHash of a text: each bit is set if over half of its shingles' hashes have it; 0 without words."""
    words = (text or b"").lower().split()
    runs = zip(*(words[i:] for i in range(SHINGLE_WORDS)), strict=False) if len(words) >= SHINGLE_WORDS else iter([words] if words else [])
    ones, n = np.zeros(64, np.int64), 0
    while some := [xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in islice(runs, HASHES_AT_ONCE)]:
        bits = np.unpackbits(np.array(some, "<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
        n += len(some)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


@F.arrow_udf(T.LongType())
def fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array(np.array([fingerprint(text.as_py()) for text in texts], np.uint64).view(np.int64))


def _mask(positions: tuple[int, ...]) -> int:
    """A signed 64-bit number in which the bytes at these positions are set."""
    return int.from_bytes(bytes(255 * (i in positions) for i in range(8)), "little", signed=True)


PAIRS = [(0, 1), (2, 3), (4, 5), (6, 7)]
FOUR_POSITIONS = [a + b for a, b in combinations(PAIRS, 2)]
# For every mask of four positions those that add two more.
DIVISIONS = {
    _mask(four): [_mask(four + more) for more in combinations([i for i in range(8) if i not in four], 2)] for four in FOUR_POSITIONS
}


def _masks(found: list[int]) -> Column:
    return F.array(*(F.lit(mask).cast("long") for mask in found))


def _lists(prints: DataFrame) -> DataFrame:
    """`mask`, `held` and `print`: each fingerprint under the bytes that each of its lists has in common."""
    listed = prints.select("print", F.explode(_masks([*DIVISIONS])).alias("mask"))
    listed = listed.withColumn("held", F.col("print").bitwiseAND(F.col("mask")))
    sizes = listed.groupBy("mask", "held").count().where(F.col("count") > LONG_LIST).select("mask", "held", F.lit(True).alias("long"))
    marked = listed.join(bounded_broadcast(checkpointed(sizes)), ["mask", "held"], "left")
    divided = F.array(F.col("mask"))
    for four, six in DIVISIONS.items():
        divided = F.when(F.col("long") & (F.col("mask") == F.lit(four)), _masks(six)).otherwise(divided)
    found = marked.select("print", F.explode(divided).alias("mask"))
    return found.withColumn("held", F.col("print").bitwiseAND(F.col("mask")))


def similar_pairs(prints: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the fingerprints that differ in at most two bits and stand in the same list; `lists` is sorted."""
    pairs = [np.zeros((2, 0), np.int64)]
    left, ahead = np.arange(len(prints)), 1
    while len(left := left[left + ahead < len(prints)]) and len(left := left[lists[left] == lists[left + ahead]]):
        both = prints[left] ^ prints[left + ahead]
        tally = (both.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        enough = np.flatnonzero(tally >= SHARED_BYTES)
        near = left[enough[np.bitwise_count(both[enough]) <= MOST_BITS]]
        pairs.append(np.stack([near, near + ahead]))
        ahead += 1
    a, b = np.concatenate(pairs, axis=1)
    return a, b


def first_connected(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of `n` places the first one that the links between `a` and `b` connect it with."""
    first, before = np.arange(n), None
    while before is None or (first != before).any():
        before = first.copy()
        least = np.minimum(first[a], first[b])
        np.minimum.at(first, a, least)
        np.minimum.at(first, b, least)
        first = first[first]
    return first


def _link_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within lists; the rows come by list and fingerprint, and the last list of a batch waits for the next."""

    def links(table: np.ndarray) -> pa.RecordBatch:
        lists = np.cumsum((table[1:, :2] != table[:-1, :2]).any(axis=1)) if len(table) else np.zeros(0, np.int64)
        prints = np.ascontiguousarray(table[:, 2])
        first = first_connected(len(prints), *similar_pairs(prints.view(np.uint64), np.concatenate([[0], lists])))
        linked = np.flatnonzero(first != np.arange(len(prints)))
        return pa.RecordBatch.from_arrays([pa.array(prints[first[linked]]), pa.array(prints[linked])], ["a", "b"])

    waiting = np.zeros((0, 3), np.int64)
    for batch in batches:
        waiting = np.concatenate([waiting, np.stack([column.to_numpy() for column in batch.columns], axis=1)])
        if len(waiting):
            last = int(np.argmax((waiting[:, :2] == waiting[-1, :2]).all(axis=1)))
            yield links(waiting[:last])
            waiting = waiting[last:]
    yield links(waiting)


def similar_fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, fingerprint (a signed 64-bit number) and component_id for each row of `docs`.

    White space separates words, A-Z count in lower case, and a shingle is three
    words, or all words of a shorter text.  Texts without words, missing ones
    included, have fingerprint 0 and are linked like any others.  Documents whose
    fingerprints differ in at most two bits are linked; component_id is the
    smallest id that links lead to.  Rows without an id link others too, and get
    the smallest id of their component, which is missing if no row there has one.
    """
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("binary").alias("text"))
    printed = checkpointed(source.select("doc_id", fingerprints("text").alias("fingerprint")))
    prints = checkpointed(printed.groupBy(F.col("fingerprint").alias("print")).agg(F.min("doc_id").alias("least")))
    by_list = _lists(prints).select("mask", "held", "print").repartition("mask", "held").sortWithinPartitions("mask", "held", "print")
    roots = components(by_list.mapInArrow(_link_lists, "a long, b long"), "a", "b")
    labelled = prints.join(roots, F.col("print") == F.col("node"), "left").withColumn("root", F.coalesce("root", "print"))
    least = labelled.groupBy("root").agg(F.min("least").alias("component_id"))
    found = labelled.join(least, "root").select(F.col("print").alias("fingerprint"), "component_id")
    return printed.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")
