"""The documents that match each of a set of queries best, ranked by their words.

The terms that some query asks for and the documents of a range form a grid; a
cell holds the impact of a term in a document.  A K2-treap stores it: a quadtree
without its empty quarters, in which every square keeps the greatest impact in
it.  A query descends it along the rows of all its terms at once.  Its state is a
range of documents, with the square that each term's row has there, and the
weighted maxima of these squares bound every score in the range.  Ranges with the
greatest bounds are halved first, until nothing left can reach the best k.

1. One pass over the texts counts the queries' terms in each document.
2. The counts, which are much smaller than the texts, give the statistics that
   weights and impacts depend on.
3. Each task cuts its documents into ranges of bounded size, builds the range's
   treap and answers all queries; only the best k of each range are shuffled.

Queries are taken in blocks of bounded size, each with a pass of its own.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialscope.llm.contamination import BETWEEN_WORDS, words
from trialscope.llm.shared import checkpointed
from trialscope.llm.words import rows

TERMS_PER_BLOCK = 200_000  # of all queries of a block together
RANGE_DOCUMENTS = 1 << 14
RANGE_COUNTS = 2_000_000
HALVED_AT_ONCE = 256
TO_WORDS = bytes.maketrans((ascii_uppercase + BETWEEN_WORDS).encode(), (ascii_lowercase + " " * len(BETWEEN_WORDS)).encode())

# By the mask of the quarters that a square has: how many come before each quarter.
BEFORE = np.array([[(mask & ((1 << quarter) - 1)).bit_count() for quarter in range(4)] for mask in range(16)])


def _spread(values: np.ndarray) -> np.ndarray:
    """The bits of 32-bit numbers at the even places of 64-bit numbers."""
    values = values.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        values = (values | values << np.uint64(shift)) & np.uint64(mask)
    return values


class ImpactTreap:
    """A K2-treap over the cells (row, column) of a grid and their positive impacts.

    Squares are numbered level by level, single cells first; the last is the whole
    grid.  `first` and `mask` lead to a square's non-empty quarters, `most` holds maxima.
    """

    def __init__(self, row: np.ndarray, column: np.ndarray, impact: np.ndarray):
        places = _spread(row) << np.uint64(1) | _spread(column)
        order = np.argsort(places)
        places, most = places[order], impact[order]
        self.levels = int(max(row.max(), column.max())).bit_length()
        levels, start = [(np.zeros(len(places), np.int64), np.zeros(len(places), np.uint8), most)], 0
        for _ in range(self.levels):
            quarters, places = np.uint8(1) << (places & np.uint64(3)).astype(np.uint8), places >> np.uint64(2)
            first = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
            most = np.maximum.reduceat(most, first)
            levels.append((start + first, np.bitwise_or.reduceat(quarters, first), most))
            start, places = start + len(quarters), places[first]
        self.first, self.mask, self.most = (np.concatenate(part) for part in zip(*levels, strict=True))

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns and scores of the k columns with the greatest weighted sums over the rows `terms`.

        Greatest first, equal ones by column; sums of 0 are left out.
        """
        squares = np.full((1, len(terms)), len(self.most) - 1)
        begin, level = np.zeros(1, np.int64), np.full(1, self.levels)
        bound = self.most[squares] @ weights
        columns, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while True:
            single = level == 0
            if (scored := single & (bound > 0)).any():
                columns, scores = np.concatenate([columns, begin[scored]]), np.concatenate([scores, bound[scored]])
                top = np.lexsort((columns, -scores))[:k]
                columns, scores = columns[top], scores[top]
            least = max(1, scores[-1]) if len(scores) == k else 1
            open_ones = np.flatnonzero(~single & (bound >= least))
            if not len(open_ones):
                return columns, scores
            if len(open_ones) > HALVED_AT_ONCE:
                at = len(open_ones) - HALVED_AT_ONCE
                open_ones = open_ones[np.argpartition(bound[open_ones], at)]
                waiting, now = open_ones[:at], open_ones[at:]
            else:
                waiting, now = open_ones[:0], open_ones
            below = level[now] - 1
            halves = [self._half(squares[now], terms, below, right) for right in (0, 1)]
            squares = np.concatenate([squares[waiting], *halves])
            begin = np.concatenate([begin[waiting], begin[now], begin[now] + (1 << below)])
            bound = np.concatenate([bound[waiting], *(np.where(half >= 0, self.most[half], 0) @ weights for half in halves)])
            level = np.concatenate([level[waiting], below, below])

    def _half(self, squares: np.ndarray, terms: np.ndarray, below: np.ndarray, right: int) -> np.ndarray:
        """For each square its quarter on the term's row in the left or right half; -1 where that is empty."""
        quarter = 2 * (terms[None, :] >> below[:, None] & 1) + right
        mask = np.where(squares >= 0, self.mask[squares], 0)
        return np.where(mask >> quarter & 1, self.first[squares] + BEFORE[mask, quarter], -1)


def _term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n_terms, and the numbers and counts of the vocabulary's terms, for each row with any term."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        for batch in batches:
            done = []
            for doc_id, text in rows([batch]):
                if found := (text or b"").translate(TO_WORDS).split():
                    counts = Counter(found)
                    asked = counts.keys() & numbers.keys()
                    done.append((doc_id, len(found), [numbers[term] for term in asked], [counts[term] for term in asked]))
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())]
            columns = zip(*done, strict=True) if done else [()] * 4
            arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_terms", "terms", "counts"])

    return docs.mapInArrow(count, "doc_id long, n_terms long, terms array<int>, counts array<int>")


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in tables of at most RANGE_DOCUMENTS rows and about RANGE_COUNTS counts."""
    held, n_counts = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            more = len(part.column("terms").flatten())
            if held and (n_counts + more > RANGE_COUNTS or sum(x.num_rows for x in held) + part.num_rows > RANGE_DOCUMENTS):
                yield pa.Table.from_batches(held)
                held, n_counts = [], 0
            held.append(part)
            n_counts += more
    if held:
        yield pa.Table.from_batches(held)


def _answer_block(docs: DataFrame, asked: list[tuple[object, list[str]]], k: int) -> DataFrame:
    """query (a place in `asked`), doc_id and score: the best k documents of every range."""
    vocabulary = {term: i for i, term in enumerate(sorted({term.encode() for _, terms in asked for term in terms}))}
    counted = checkpointed(_term_counts(docs, vocabulary))
    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    # Terms in order of frequency, so that rare ones share squares that are mostly empty.
    order = sorted(range(len(vocabulary)), key=lambda i: held.get(i, 0))
    row_of = np.argsort(np.array(order, np.int64))
    weight_of = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(i, 0) + 1))) for i in order], np.int64)
    searches = [np.sort(row_of[[vocabulary[term.encode()] for term in terms]]) for _, terms in asked]
    shared = docs.sparkSession.sparkContext.broadcast((row_of, weight_of, searches))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_of, weights, queries = shared.value
        for table in _ranges(batches):
            table = table.sort_by("doc_id").combine_chunks()
            ids, length = table["doc_id"], table["n_terms"].to_numpy()
            column = np.repeat(np.arange(table.num_rows), table["terms"].combine_chunks().value_lengths().to_numpy())
            if not len(column):
                continue
            times = table["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
            norm = 10 + 90 * length * n_docs // n_terms
            treap = ImpactTreap(
                rows_of[table["terms"].combine_chunks().flatten().to_numpy()],
                column,
                1_000_000_000 * times // (1000 * times + 8 * norm[column]),
            )
            for i, terms in enumerate(queries):
                columns, scores = treap.best(terms, weights[terms], k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i] * len(columns), pa.int32()), ids.take(pa.array(columns)).combine_chunks(), pa.array(scores)],
                    ["query", "doc_id", "score"],
                )

    return counted.mapInArrow(answer, "query int, doc_id long, score long")


def best_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """item_id, rank (from 1), doc_id and score: the k documents that match each query best.

    Terms are runs of digits, letters and non-ASCII characters, A-Z in lower case.
    A query's terms count once each, however often it says them; rows with the same
    item_id, or without one, are one query.  Rare terms weigh more, and repeated
    terms and long documents less and less.  Equal scores are ranked by doc_id.
    Documents without a score above 0 are left out, so queries and documents
    without terms, missing texts included, have no rows.  Rows of documents that
    share an id are ranked one by one; those without an id come last among equals.
    """
    source = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").cast("binary").alias("text"))
    split = queries.select(F.col(f"`{item_id}`").alias("item_id"), F.explode_outer(words(F.col(f"`{item_text}`"))).alias("term"))
    asked = checkpointed(split.where("term is not null").groupBy("item_id").agg(F.sort_array(F.collect_set("term")).alias("terms")))
    blocks = math.ceil((asked.agg(F.sum(F.size("terms"))).first()[0] or 0) / TERMS_PER_BLOCK)
    numbered = asked.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(max(1, blocks))))
    found = asked.select("item_id", F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    named = T.StructType([asked.schema["item_id"], T.StructField("query", T.IntegerType())])
    for block in range(blocks):
        mine = [(item, terms) for item, terms, _ in numbered.where(F.col("block") == block).collect()]
        names = docs.sparkSession.createDataFrame([(item, i) for i, (item, _) in enumerate(mine)], named)
        found = found.union(_answer_block(source, mine, k).join(F.broadcast(names), "query").select("item_id", "doc_id", "score"))
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
