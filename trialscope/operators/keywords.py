"""Matching texts against a table of keywords (case-insensitive substrings)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialscope.functions.names import by_name

# Keywords that one automaton holds; it takes about 100 bytes a character.
KEYWORDS_AT_ONCE = 100_000


def contained_keywords(text: Column, keywords: list[str], df: DataFrame) -> Column:
    """The distinct `keywords` that a text contains, found in one reading of the text; none for a missing text."""
    shared = df.sparkSession.sparkContext.broadcast(keywords)

    @F.arrow_udf(T.ArrayType(T.StringType()))
    def contained(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for keyword in filter(None, shared.value):
            automaton.add_word(keyword, keyword)
        automaton.make_automaton()
        always = {""} & set(shared.value)
        for texts in batches:
            found = [always | {word for _, word in automaton.iter(text)} if text and len(automaton) else always for text in texts.to_pylist()]
            yield pa.array([sorted(words) for words in found], pa.list_(pa.string()))

    return contained(text)


def keyword_matches(df: DataFrame, text_col: str, keywords: DataFrame, keyword_col: str = "keyword") -> DataFrame:
    """Rows of `df` paired with every keyword their text contains, in any letter case.

    Keywords are lower-cased and de-duplicated; an empty keyword matches every
    non-NULL text.  A row appears once per matching keyword, with the keyword in
    column `keyword_col`.  One automaton finds all keywords in a single reading of
    each text, whatever their number; lists beyond KEYWORDS_AT_ONCE are divided
    among several automata, each with a reading of its own.
    """
    words = keywords.select(F.lower(by_name(keyword_col)).alias("_kw")).where(F.col("_kw").isNotNull()).distinct()
    blocks = max(1, math.ceil(words.count() / KEYWORDS_AT_ONCE))
    texts = df.where(by_name(text_col).isNotNull())
    matched = []
    for block in range(blocks):
        mine = [row[0] for row in words.where(F.pmod(F.xxhash64("_kw"), F.lit(blocks)) == block).collect()]
        found = contained_keywords(F.lower(by_name(text_col)), mine, df)
        matched.append(texts.select("*", F.explode(found).alias(keyword_col)))
    return reduce(DataFrame.union, matched)
