"""Joins against lookup tables whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups up to this many rows are shipped whole to every executor.
BROADCAST_ROW_LIMIT = 100_000
# The same for all items together of lookups that hold a list per row.
BROADCAST_ITEM_LIMIT = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """True when `df` has at most `max_rows` rows (default `BROADCAST_ROW_LIMIT`).

    Reads no more than max_rows + 1 rows.
    """
    limit = BROADCAST_ROW_LIMIT if max_rows is None else max_rows
    return df.limit(limit + 1).count() <= limit


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """`df` marked for broadcast when its size is within bounds, else unchanged.

    Beyond the bound the join falls back to a shuffle join chosen by Spark
    (with adaptive skew splitting), so results never depend on the size.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def broadcast_lists(df: DataFrame, lists: str, max_items: int | None = None) -> DataFrame:
    """`bounded_broadcast` for a table whose column `lists` holds arrays of numbers: their items are bounded as well."""
    limit = BROADCAST_ITEM_LIMIT if max_items is None else max_items
    items = df.agg(F.sum(F.size(lists).cast("long"))).first()[0] or 0
    return bounded_broadcast(df) if items <= limit else df
