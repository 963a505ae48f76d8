"""Benchmark passages inside documents, found by winnowed fingerprints.

A passage counts when 10 consecutive words of a benchmark item occur in a
document.  Both sides hash every run of 5 words and keep the smallest hash of
each 6 neighbouring runs; 10 equal words hold just 6 runs, so they share their
smallest hash.  Documents that share a fingerprint with the benchmark are read
again, and the 10 words around each hit are compared word by word.  Items of
fewer than 10 words are looked up as a whole.

Arrays are opened with `explode_outer`: for `explode` Spark adds a filter on the
array's size, which makes it compute the array's whole expression again.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialscope.llm.shared import checkpointed
from trialscope.operators.lookup import bounded_broadcast, broadcast_lists

WINDOW_WORDS = 10
GRAM_WORDS = 5
WINNOW_GRAMS = WINDOW_WORDS - GRAM_WORDS + 1
BETWEEN_WORDS = "".join(map(chr, [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, A-Z in lower case; none for a missing text."""
    plain = F.translate(text, ascii_uppercase + BETWEEN_WORDS, ascii_lowercase + " " * len(BETWEEN_WORDS))
    return F.coalesce(F.array_remove(F.split(plain, " "), ""), F.array().cast("array<string>"))


def _both(x: Column, y: Column) -> Column:
    return F.xxhash64(x, y)


def _least(x: Column, y: Column) -> Column:
    return F.least(x, y)


def _joined(values: Column, ahead: int, combine) -> Column:
    """`combine` of each value and the one `ahead` places after it."""
    n = F.greatest(F.size(values) - ahead, F.lit(0))
    return F.zip_with(F.slice(values, F.lit(1), n), F.slice(values, F.lit(ahead + 1), n), combine)


def with_fingerprints(df: DataFrame) -> DataFrame:
    """Add `grams`, the hash of each run of 5 words of `words`, and `prints`, the winnowed ones."""
    df = df.withColumn("_1", F.transform("words", lambda word: F.xxhash64(word)))
    df = df.withColumn("_2", _joined(F.col("_1"), 1, _both))
    df = df.withColumn("_4", _joined(F.col("_2"), 2, _both))
    n = F.greatest(F.size("words") - GRAM_WORDS + 1, F.lit(0))
    df = df.withColumn("grams", F.zip_with(F.slice("_4", F.lit(1), n), F.slice("_1", F.lit(5), n), _both))
    df = df.withColumn("_m2", _joined(F.col("grams"), 1, _least))
    df = df.withColumn("_m4", _joined(F.col("_m2"), 2, _least))
    n = F.greatest(F.size("grams") - WINNOW_GRAMS + 1, F.lit(0))
    least_of_six = F.zip_with(F.slice("_m4", F.lit(1), n), F.slice("_m2", F.lit(5), n), _least)
    return df.withColumn("prints", F.array_distinct(least_of_six)).drop("_1", "_2", "_4", "_m2", "_m4")


def _windows(length: Column | int) -> Column:
    """Each run of `length` words of `words`, as its first place (from 1) and the words joined by spaces."""
    last = F.size("words") - length + 1
    starts = F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: _window(i, length))


def _window(start: Column, length: Column | int) -> Column:
    return F.struct(start.alias("start"), F.array_join(F.slice("words", start, length), " ").alias("window"))


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """doc_id, n_words, n_hit, items and contaminated for each row of `docs`.

    n_hit counts the document's words inside any occurrence of 10 consecutive
    words of an item, or of a whole item of 1 to 9 words; items lists the ids of
    the items met, as sorted strings.  Missing texts have no words.  Rows that
    share an id are judged one by one.  An item without an id still counts for
    n_hit but is not listed.
    """
    source = docs.select(
        F.col(f"`{doc_id}`").alias("doc_id"), F.xxhash64(f"`{text}`").alias("version"), F.col(f"`{text}`").alias("text")
    )
    split = source.select("doc_id", "version", words(F.col("text")).alias("words"))
    items = benchmark.select(F.col(f"`{item_id}`").cast("string").alias("item"), words(F.col(f"`{item_text}`")).alias("words"))
    items = checkpointed(items.where(F.size("words") > 0))
    length = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    passages = items.select("item", length.alias("length"), F.explode_outer(_windows(length)).alias("w"))
    passages = passages.select("item", "length", "w.window").distinct()

    prints = with_fingerprints(items).select(F.explode_outer("prints").alias("print")).distinct()
    marked = with_fingerprints(split).select("doc_id", "version", F.explode_outer("prints").alias("print"))
    met = marked.join(bounded_broadcast(prints), "print").groupBy("doc_id", "version").agg(F.collect_set("print").alias("met"))
    met = checkpointed(met.withColumnsRenamed({"doc_id": "met_id", "version": "met_version"}))
    same = F.col("doc_id").eqNullSafe(F.col("met_id")) & (F.col("version") == F.col("met_version"))
    again = source.join(broadcast_lists(met, "met"), same).select("doc_id", "version", "met", words(F.col("text")).alias("words"))
    near = F.filter(
        F.sequence(F.lit(1), F.size("words") - WINDOW_WORDS + 1),
        lambda i: F.arrays_overlap(F.slice("grams", i, WINNOW_GRAMS), F.col("met")),
    )
    spans = with_fingerprints(again).select(
        "doc_id", "version", F.explode_outer(F.transform(near, lambda i: _window(i, WINDOW_WORDS))).alias("w")
    )
    for (short,) in items.where(F.size("words") < WINDOW_WORDS).select(F.size("words")).distinct().collect():
        spans = spans.union(split.select("doc_id", "version", F.explode_outer(_windows(short))))

    hits = spans.select("doc_id", "version", "w.*").join(bounded_broadcast(passages), "window")
    inside = F.flatten(F.collect_set(F.sequence("start", F.col("start") + F.col("length") - 1)))
    found = hits.groupBy("doc_id", "version").agg(
        F.size(F.array_distinct(inside)).cast("long").alias("n_hit"), F.sort_array(F.collect_set("item")).alias("items")
    )
    found = found.withColumnsRenamed({"doc_id": "met_id", "version": "met_version"})
    return split.select("doc_id", "version", F.size("words").cast("long").alias("n_words")).join(found, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
