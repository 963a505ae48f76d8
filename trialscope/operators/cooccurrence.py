"""Pairs of list items that occur together in one row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.functions.lists import LIST_SEPARATOR, drop_empty, split_items
from trialscope.operators.frequency import top_k


def item_pairs(df: DataFrame, col: str, separator: str = LIST_SEPARATOR) -> DataFrame:
    """One row per unordered pair of distinct non-empty items of each row's list.

    Pairs are formed inside each row from its own item set (sorted, so the
    first item of a pair precedes the second in code-point order); no row is
    ever combined with another.
    """
    items = F.array_sort(F.array_distinct(drop_empty(split_items(col, separator))))
    indexed = df.select(items.alias("items")).where(F.size("items") > 1)
    pairs = indexed.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.col("items"),
                    lambda a, i: F.transform(
                        F.slice(F.col("items"), i + 2, F.size(F.col("items"))),
                        lambda b: F.struct(a.alias("item_a"), b.alias("item_b")),
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.select("p.item_a", "p.item_b")


def top_pairs(
    df: DataFrame, col: str, k: int = 20, separator: str = LIST_SEPARATOR
) -> DataFrame:
    """The k pairs listed together by the most rows: item_a, item_b, n_rows."""
    pairs = item_pairs(df, col, separator)
    counts = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("n_rows"))
    return top_k(counts, "n_rows", ["item_a", "item_b"], k)
