"""Near-duplicate documents: MinHash signatures, a Hamming search by chunks, exact confirmation.

1. Every document gets the set of its 5-word shingles and, from it, a signature
   of 32 symbols of 16 bits.  Documents with equal sets become one node.
2. The signature is cut into 8 chunks of 4 symbols.  If two signatures differ in
   at most 15 symbols, some chunk differs in at most one, so each chunk is
   indexed 4 times, each time without one of its symbols.  Nodes that share such
   a key meet; at a similarity of 0.75 fewer than 3 pairs in 100,000 never do.
3. The smallest node of a key is its centre.  The nodes at a centre are dealt into
   parts of bounded size, and the centre itself goes to each.  A node stays in a
   part only if another one there has a signature that differs in at most 19 of
   32 symbols; the full shingle sets of those that stay are compared exactly.
4. Where a centre has several parts, the nodes not linked to it by then are
   compared with the nodes of all parts in the same way.  Of two nodes that are
   both linked to the centre nothing more needs to be known.
5. The links found connect the nodes to components.

No pairs of copies are listed: a group returns only as many links as connect it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialscope.operators.components import components
from trialscope.llm.shared import checkpointed
from trialscope.llm.words import mixed, multipliers, rows, run_hashes, word_hashes
from trialscope.operators.lookup import bounded_broadcast

SHINGLE_WORDS = 5
MIN_PERCENT = 75
CHUNKS, CHUNK_SYMBOLS = 8, 4
FACTORS = multipliers(CHUNKS * CHUNK_SYMBOLS, seed=1)[:, None]
OFFSETS = multipliers(CHUNKS * CHUNK_SYMBOLS, seed=2)[:, None]
MOST_DIFFERENT = 19  # symbols; more differ in 8 of a million pairs with a similarity of 0.75
BLOCK_NODES, BLOCK_BYTES = 4000, 16_000_000  # about the most that a part of a group holds


def shingles(text: bytes | None) -> np.ndarray:
    """The sorted distinct hashes of a text's 5-word shingles; a shorter text is one shingle."""
    words = word_hashes((text or b"").lower())
    return np.unique(run_hashes(words, min(SHINGLE_WORDS, max(1, len(words)))))


def node_of(found: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(found.tobytes())


def signature(found: np.ndarray) -> np.ndarray:
    """For each of 32 hash functions 16 bits of the smallest value over the set.

    The smallest value of a large set starts with zeros, so its bits are mixed first.
    """
    least = np.full(len(FACTORS), 2**64 - 1, np.uint64)
    for start in range(0, len(found), 1024):
        least = np.minimum(least, (found[None, start : start + 1024] * FACTORS + OFFSETS).min(axis=1))
    return mixed(least) >> np.uint64(48)


def search_keys(symbols: np.ndarray) -> np.ndarray:
    """One key for each chunk and each symbol left out: which one, and the three other symbols."""
    chunks = symbols.reshape(CHUNKS, CHUNK_SYMBOLS)
    keys = []
    for out in range(CHUNK_SYMBOLS):
        a, b, c = (chunks[:, i] for i in range(CHUNK_SYMBOLS) if i != out)
        number = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK_SYMBOLS) + np.uint64(out)
        keys.append(number << np.uint64(48) | a << np.uint64(32) | b << np.uint64(16) | c)
    return np.concatenate(keys).view(np.int64)


SKETCH = T.StructType(
    [
        T.StructField("n_shingles", T.LongType()),
        T.StructField("node", T.BinaryType()),
        T.StructField("keys", T.ArrayType(T.LongType())),
        T.StructField("symbols", T.BinaryType()),
    ]
)


@F.arrow_udf(SKETCH)
def sketch(texts: pa.Array) -> pa.Array:
    sketches = []
    for text in texts:
        found = shingles(text.as_py())
        if len(found):
            symbols = signature(found)
            sketches.append((len(found), node_of(found), search_keys(symbols), symbols.astype(np.uint16).tobytes()))
        else:
            sketches.append((0, None, None, None))
    kinds = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary()]
    columns = zip(*sketches, strict=True) if sketches else [()] * len(kinds)
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], SKETCH.names)


def close_ones(symbols: np.ndarray, asks: np.ndarray) -> np.ndarray:
    """Which rows differ in at most MOST_DIFFERENT symbols from some other row, where one of the two asks."""
    close, all_ask = np.zeros(len(symbols), bool), asks.all()
    for i in np.flatnonzero(asks):
        if all_ask and close[i]:
            continue
        near = (symbols != symbols[i]).sum(axis=1) <= MOST_DIFFERENT
        if near.sum() > 1:
            close |= near
    return close


def _keep_close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of each group that have a close one there; the rows of a group follow one another."""

    def close(group: bytes | None, nodes: list[bytes], asks: list[bool], symbols: list[bytes]) -> Iterator[pa.RecordBatch]:
        if len(nodes) > 1:
            mask = close_ones(np.frombuffer(b"".join(symbols), np.uint16).reshape(len(nodes), -1), np.array(asks))
            kept = [node for node, near in zip(nodes, mask.tolist(), strict=True) if near]
            columns = [pa.array([group] * len(kept), pa.binary()), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["group", "node"])

    current, nodes, asks, symbols = None, [], [], []
    for group, node, asking, signed in rows(batches):
        if group != current:
            yield from close(current, nodes, asks, symbols)
            current, nodes, asks, symbols = group, [], [], []
        nodes.append(node)
        asks.append(asking)
        symbols.append(signed)
    yield from close(current, nodes, asks, symbols)


def _send_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node's shingle set for each group that it belongs to."""
    for text, node, groups in rows(batches):
        found = shingles(text)
        if node_of(found) != node:
            continue  # another row with the same id
        at_once = max(1, min(64, BLOCK_BYTES // found.nbytes))
        for start in range(0, len(groups), at_once):
            part = groups[start : start + at_once]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.binary()), pa.array([node] * len(part)), pa.array([found.tobytes()] * len(part))],
                ["group", "node", "found"],
            )


def first_linked(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the first one that pairs with a similarity of at least 0.75 connect it with, by place.

    Counts the elements that a set shares with every other one by way of an index
    from elements to sets.  Sets connected with the first one by then are passed
    over: the others find them.
    """
    sizes = np.array([len(found) for found in sets])
    elements, ids = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(len(sets)), sizes)
    holders = owners[np.argsort(ids, kind="stable")]
    held = np.bincount(ids, minlength=len(elements))
    first = np.cumsum(held) - held
    ends = np.cumsum(sizes)
    group = np.arange(len(sets))
    for i in range(len(sets)):
        if i and group[i] == 0:
            continue
        own = ids[ends[i] - sizes[i] : ends[i]]
        own = own[held[own] > 1]
        many = held[own]
        places = np.repeat(first[own] - np.cumsum(many) + many, many) + np.arange(many.sum())
        common = np.bincount(holders[places], minlength=len(sets))
        near = (100 * common >= MIN_PERCENT * (sizes + sizes[i] - common)) & (group != group[i])
        if near.any():
            joined = np.append(group[near], group[i])
            group[np.isin(group, joined)] = joined.min()
    return group


def _link_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each linked node of a group with the smallest node it is connected with; rows come by group and node."""

    def links(nodes: list[bytes], sets: list[np.ndarray]) -> pa.RecordBatch:
        firsts = first_linked(sets).tolist() if len(sets) > 1 else []
        pairs = [(nodes[first], nodes[i]) for i, first in enumerate(firsts) if first != i]
        return pa.RecordBatch.from_arrays([pa.array([pair[side] for pair in pairs], pa.binary()) for side in (0, 1)], ["a", "b"])

    current, nodes, sets = None, [], []
    for group, node, found in rows(batches):
        if group != current:
            yield links(nodes, sets)
            current, nodes, sets = group, [], []
        nodes.append(node)
        sets.append(np.frombuffer(found, np.uint64))
    yield links(nodes, sets)


def _compared(source: DataFrame, nodes: DataFrame, placed: DataFrame) -> DataFrame:
    """Links (a, b) within the groups of `placed` (centre, part, node, asks)."""
    named = placed.select(F.concat("centre", F.encode("part", "utf-8")).alias("group"), "node", "asks")
    signed = named.join(nodes.select("node", "symbols"), "node").select("group", "node", "asks", "symbols")
    by_group = signed.repartition("group").sortWithinPartitions("group")
    close = by_group.mapInArrow(_keep_close, "group binary, node binary").groupBy("node").agg(F.collect_set("group").alias("groups"))
    wanted = close.join(nodes.select("node", F.col("rep").alias("doc_id")), "node")
    sent = source.join(wanted, "doc_id").select("text", "node", "groups").mapInArrow(_send_sets, "group binary, node binary, found binary")
    grouped = sent.repartition("group").sortWithinPartitions("group", "node")
    return checkpointed(grouped.mapInArrow(_link_groups, "a binary, b binary"))


def _blocks(n: Column, n_bytes: Column) -> Column:
    return F.greatest(F.ceil(n / BLOCK_NODES), F.ceil(n_bytes / BLOCK_BYTES)).cast("int")


def _numbers(n: Column) -> Column:
    return F.sequence(F.lit(0), n - 1)


def links(source: DataFrame, nodes: DataFrame) -> DataFrame:
    """Links (a, b) that connect all nodes which similar pairs connect."""
    keyed = nodes.select("node", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("centre"), F.count("*").alias("n")).where("n > 1")
    met = keyed.join(shared, "key").select("centre", "node").distinct()
    met = checkpointed(met.join(nodes.select("node", (8 * F.col("n_shingles")).alias("bytes")), "node"))
    sizes = met.groupBy("centre").agg(_blocks(F.count("*"), F.sum("bytes")).alias("parts"))
    large = checkpointed(sizes.where("parts > 1"))
    members = met.join(bounded_broadcast(large), "centre", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    members = members.withColumn("own", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    parts = F.when(F.col("node") == F.col("centre"), _numbers(F.col("parts"))).otherwise(F.array("own"))
    placed = members.select("centre", "node", F.explode(parts.cast("array<string>")).alias("part"), F.lit(True).alias("asks"))
    found = _compared(source, nodes, placed)
    if large.isEmpty():
        return found

    linked = found.select(F.col("a").alias("centre"), F.col("b").alias("node"), F.lit(False).alias("asks")).distinct()
    left = members.where("parts > 1").join(linked, ["centre", "node"], "left")
    left = checkpointed(left.withColumn("asks", F.coalesce("asks", F.col("node") != F.col("centre"))))
    asking = left.where("asks").groupBy("centre").agg(_blocks(F.count("*"), F.sum("bytes")).alias("blocks"))
    left = left.join(bounded_broadcast(asking), "centre")
    block = F.pmod(F.xxhash64("node", F.lit(1)), "blocks").cast("int")
    met_by = F.transform(_numbers(F.col("blocks")), lambda i: F.concat_ws("-", i.cast("string"), F.col("own").cast("string")))
    asked = F.transform(_numbers(F.col("parts")), lambda i: F.concat_ws("-", block.cast("string"), i.cast("string")))
    groups = F.when(F.col("asks"), F.array_union(met_by, asked)).otherwise(met_by)
    return found.union(_compared(source, nodes, left.select("centre", "node", F.explode(groups).alias("part"), "asks")))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_shingles, component_id and kept for each row of `docs`.

    Words are separated by white space and compared with A-Z in lower case.
    Documents are linked if their shingle sets have a similarity of at least
    0.75; component_id is the smallest id that links lead to, and the document
    with that id is kept.  Documents without words are linked with nothing.  Rows
    without an id are linked with nothing either, have no component_id and are kept.
    """
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("binary").alias("text"))
    sketched = checkpointed(source.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*"))
    nodes = checkpointed(
        sketched.where("doc_id is not null and node is not null")
        .groupBy("node")
        .agg(F.min("doc_id").alias("rep"), F.first("keys").alias("keys"), F.first("symbols").alias("symbols"), F.first("n_shingles").alias("n_shingles"))
    )
    roots = components(links(source, nodes), "a", "b")
    labelled = nodes.select("node", "rep").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = labelled.groupBy("root").agg(F.min("rep").alias("component_id"))
    found = labelled.join(least, "root").select("node", "component_id")
    return sketched.select("doc_id", "n_shingles", "node").join(found, "node", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(True)).alias("kept"),
    )
