"""Category frequencies, list expansion and top-k rankings.

Counting is a hash aggregate with a map-side partial count, so a key that holds
a third of all rows costs its partitions one counter each and never gathers in
one task.  Top-k uses `orderBy(...).limit(k)`, which Spark runs as a per-partition
top-k followed by a merge of at most k rows per partition (no full sort), and
top-k per group filters a rank window, which Spark turns into a per-partition
group limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialscope.functions.lists import LIST_SEPARATOR, drop_empty, split_items
from trialscope.functions.names import by_name


def ranking(count_col: str, keys: Sequence[str]) -> list[Column]:
    """Sort order: count descending, then keys ascending in code-point order, NULL last."""
    return [F.desc(count_col)] + [by_name(k).asc_nulls_last() for k in keys]


def frequency(df: DataFrame, col: str, alias: str = "frequency") -> DataFrame:
    """Rows per distinct value of `col` (NULL is a group), most frequent first."""
    counts = df.groupBy(by_name(col).alias(col)).agg(F.count(F.lit(1)).alias(alias))
    return counts.orderBy(*ranking(alias, [col]))


def explode_items(
    df: DataFrame,
    col: str,
    alias: str,
    keep: Sequence[str] = (),
    separator: str = LIST_SEPARATOR,
    keep_empty: bool = True,
) -> DataFrame:
    """One row per item of a delimited text column, exactly as written.

    NULL text gives no rows; empty items are kept unless `keep_empty` is False.
    The columns in `keep` are carried along.
    """
    items = split_items(col, separator)
    if not keep_empty:
        items = drop_empty(items)
    return df.select(*[by_name(k) for k in keep], F.explode(items).alias(alias))


def top_k(counts: DataFrame, count_col: str, keys: Sequence[str], k: int) -> DataFrame:
    """The k rows with the highest `count_col`, ties by keys ascending."""
    return counts.orderBy(*ranking(count_col, keys)).limit(k)


def top_items(
    df: DataFrame,
    col: str,
    k: int = 10,
    alias: str = "item",
    separator: str = LIST_SEPARATOR,
    keep_empty: bool = True,
) -> DataFrame:
    """The k most frequent items of a delimited column, every occurrence counted."""
    items = explode_items(df, col, alias, separator=separator, keep_empty=keep_empty)
    counts = items.groupBy(by_name(alias).alias(alias)).agg(F.count(F.lit(1)).alias("frequency"))
    return top_k(counts, "frequency", [alias], k)


def top_per_group(
    counts: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    count_col: str,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Ranks 1 to k of items within each group, by count descending then item ascending.

    `counts` must hold one row per (group, item).  The rank has no gaps.
    """
    order = Window.partitionBy(*[by_name(g) for g in group_cols]).orderBy(
        F.desc(count_col), by_name(item_col).asc_nulls_last()
    )
    ranked = counts.withColumn(rank_col, F.row_number().over(order))
    return ranked.where(by_name(rank_col) <= k).select(
        *[by_name(g) for g in group_cols],
        by_name(rank_col).cast("int").alias(rank_col),
        by_name(item_col),
        by_name(count_col),
    )


def roll_up_by_last_words(
    counts: DataFrame, item_col: str, count_col: str, total_col: str, longer_col: str = "n_longer"
) -> DataFrame:
    """`counts` with `total_col`: the item's own count plus those of all longer items that end in it.

    `longer_col` is the number of these longer items.
    `counts` must hold one row per item.  Only whole words count: `stage i prostate
    cancer` adds to `prostate cancer` and `cancer` where these are items themselves.
    Every item offers its endings, which are summed before they meet the items, so
    no item is compared with all others and a frequent last word costs no more.
    """
    words = F.split(by_name(item_col), " ")
    endings = F.transform(
        F.sequence(F.lit(1), F.size(words)), lambda i: F.array_join(F.slice(words, i, F.size(words)), " ")
    )
    offered = counts.select(F.explode(endings).alias(item_col), by_name(count_col).alias("_n"))
    totals = offered.groupBy(by_name(item_col).alias(item_col)).agg(
        (F.count(F.lit(1)) - 1).alias(longer_col), F.sum("_n").alias(total_col)
    )
    return counts.join(totals, item_col)
