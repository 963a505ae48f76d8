"""Quality rules whose limits follow each language and source.

Every document gets a few text measures.  Mergeable quantile sketches of the
measures, one for each language and source, give the usual range there; a
document far outside the range of its own group fails.  Sources with too few
documents borrow the merged sketch of their language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialscope.llm.shared import checkpointed
from trialscope.llm.words import covered, run_hashes, word_hashes
from trialscope.operators.lookup import bounded_broadcast

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper")
REPEAT_RUN = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SPREAD = 8.0
MIN_DOCUMENTS = 100
SKETCH_SIZE = 1024

# For each ratio: the least distance from the median, however uniform the group is.
RATIOS = {"chars_per_word": 0.2, "symbols_per_word": 0.02, "dup_line_share": 0.02, "upper_share": 0.03}


def _byte_table() -> np.ndarray:
    """For each byte value: does it start a code point of a word, is it a symbol, is it A-Z."""
    table = np.zeros((256, 3), np.int64)
    table[:, 0] = 1
    table[0x80:0xC0, 0] = 0
    table[[0x20, *range(0x09, 0x0E)], 0] = 0
    table[list(b"#*$%&|<>"), 1] = 1
    table[ord("A") : ord("Z") + 1, 2] = 1
    return table


BYTE_TABLE = _byte_table()


def repeated_words(text: bytes) -> tuple[int, int]:
    """The number of words, and of those inside a 5-word run that the text holds twice or more."""
    words = word_hashes(text)
    runs = run_hashes(words, REPEAT_RUN)
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return len(words), 0
    return len(words), int(covered(np.isin(runs, twice), REPEAT_RUN).sum())


def measure(text: bytes | None) -> tuple[int, ...]:
    """The values of MEASURES for one text; all zero for a missing one."""
    if not text:
        return (0,) * len(MEASURES)
    n_words, n_repeat = repeated_words(text)
    chars, symbols, upper = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ BYTE_TABLE
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return n_words, int(chars), int(symbols), len(lines) - len(set(lines)), n_repeat, int(upper)


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
def text_measures(texts: pa.Array) -> pa.Array:
    values = np.array([measure(text.as_py()) for text in texts], np.int64).reshape(-1, len(MEASURES))
    return pa.StructArray.from_arrays([pa.array(column) for column in values.T], MEASURES)


# Spark copies a deterministic function into filters on its result, which would measure each text twice, in two Python workers.
text_measures = text_measures.asNondeterministic()


def _ratio(name: str, m: Column) -> Column:
    words = F.greatest(m["n_words"], F.lit(1))
    return {
        "chars_per_word": m["word_chars"] / words,
        "symbols_per_word": m["n_symbols"] / words,
        "dup_line_share": m["n_dup_lines"] / words,
        "upper_share": m["n_upper"] / F.greatest(m["word_chars"], F.lit(1)),
    }[name]


def _range(sketch: str, name: str, spread: float) -> Column:
    """The accepted range of a ratio: the median and `spread` times the distance to the 10% or 90% point.

    The nearer of the two points counts, so outliers on one side do not widen the range.
    """
    low, middle, high = (F.kll_sketch_get_quantile_double(F.col(sketch), F.lit(q)) for q in (0.1, 0.5, 0.9))
    reach = spread * F.greatest(F.least(middle - low, high - middle), F.lit(RATIOS[name]))
    return F.struct((middle - reach).alias("low"), (middle + reach).alias("high"))


def learned_ranges(measured: DataFrame, spread: float, min_documents: int) -> DataFrame:
    """One row for each language and source: the accepted range of every ratio."""
    ratios = measured.select("lang", "source", *(_ratio(r, F.col("m")).alias(r) for r in RATIOS))
    by_source = checkpointed(
        ratios.groupBy("lang", "source").agg(
            F.count("*").alias("n"), *(F.kll_sketch_agg_double(r, F.lit(SKETCH_SIZE)).alias(r) for r in RATIOS)
        )
    )
    by_lang = by_source.groupBy(F.col("lang").alias("of_lang")).agg(
        *(F.kll_merge_agg_double(r).alias(f"lang_{r}") for r in RATIOS)
    )
    enough = F.col("n") >= min_documents
    return by_source.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang"))).select(
        "of_lang",
        F.col("source").alias("of_source"),
        *(F.when(enough, _range(r, r, spread)).otherwise(_range(f"lang_{r}", r, spread)).alias(r) for r in RATIOS),
    )


def judge(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
    spread: float = SPREAD,
    min_documents: int = MIN_DOCUMENTS,
    verdict: str = "quality",
) -> DataFrame:
    """`docs` with a column named by `verdict`: the measures, base_failed and kept.

    A document fails at once if it has fewer than 10 words or if over 20% of its
    words are in 5-word runs that it repeats.  Of the others, a document is kept
    if each ratio lies in the range learned for its language and source.  A
    missing text has no words; a missing language or source is a group like any
    other.  A column of `docs` with the name of the verdict is replaced.
    """
    measured = docs.withColumn(verdict, text_measures(F.col(f"`{text}`").cast("binary")))
    m = F.col(f"`{verdict}`")
    failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
    group = (F.col(f"`{lang}`").alias("lang"), F.col(f"`{source}`").alias("source"))
    ranges = learned_ranges(measured.where(~failed).select(*group, m.alias("m")), spread, min_documents)
    ranges = bounded_broadcast(ranges.select(F.struct("*").alias("accepted_range")))
    r = ranges["accepted_range"]
    same_group = F.col(f"`{lang}`").eqNullSafe(r["of_lang"]) & F.col(f"`{source}`").eqNullSafe(r["of_source"])
    usual = F.lit(True)
    for name in RATIOS:
        usual &= _ratio(name, m).between(r[name]["low"], r[name]["high"])
    judgement = m.withField("base_failed", failed).withField("kept", ~failed & F.coalesce(usual, F.lit(False)))
    judged = measured.join(ranges, same_group, "left").withColumn(verdict, judgement).drop(r)
    return judged.select(*(f"`{name}`" for name in docs.columns if name != verdict), f"`{verdict}`")
