"""Merging terms that differ by one typing error.

No term is compared with all others.  Two terms that differ in one replaced
character become equal once that character is blanked out, and one that lacks a
character equals the other without it.  Each term is looked up under these
variants, which are about twice as many as it has characters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialscope.operators.components import components

MIN_WORD = 5


def spelling_links(terms: DataFrame) -> DataFrame:
    """Links (a, b) that connect all alike terms in column `term`, whose words single spaces separate.

    Alike terms differ in one word, by one inserted, deleted or replaced character;
    both forms of that word have at least five characters and no digit.
    """
    words = terms.select("term", F.split("term", " ").alias("words")).select("term", "words", F.posexplode("words").alias("i", "word"))
    words = words.where((F.length("word") >= MIN_WORD) & ~F.col("word").rlike("[0-9]"))
    first = F.when(F.col("i") == 0, 1).otherwise(F.length(F.array_join(F.slice("words", F.lit(1), F.col("i")), " ")) + 2)
    length = F.length("word")
    places = words.select("term", length.alias("length"), F.explode(F.sequence(first, first + length - 1)).alias("place"))
    before, after = F.substring("term", F.lit(1), F.col("place") - 1), F.substring("term", F.col("place") + 1, F.length("term"))
    blanked = places.select("term", F.concat(before, F.lit("\0"), after).alias("blanked"))
    replaced = blanked.withColumn("first", F.min("term").over(Window.partitionBy("blanked"))).where("first != term")
    shorter = places.where(F.col("length") > MIN_WORD).select("term", F.concat(before, after).alias("shorter"))
    deleted = shorter.join(terms.select(F.col("term").alias("shorter")), "shorter")
    return replaced.select(F.col("first").alias("a"), F.col("term").alias("b")).union(deleted.select("shorter", "term"))


def merge_spellings(terms: DataFrame) -> DataFrame:
    """`terms` (term, n) in groups that chains of alike terms link: its most frequent term, all spellings, total n.

    Equally frequent terms are taken in code-point order.  Terms must be distinct.
    """
    roots = components(spelling_links(terms), "a", "b")
    grouped = terms.join(roots.withColumnRenamed("node", "term"), "term", "left").groupBy(F.coalesce("root", "term").alias("root"))
    return grouped.agg(
        F.min_by("term", F.struct(-F.col("n"), "term")).alias("term"),
        F.sort_array(F.collect_list("term")).alias("spellings"),
        F.sum("n").alias("n"),
    ).drop("root")
