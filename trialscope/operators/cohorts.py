"""Keyword-defined cohorts and their yearly counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialscope.functions.names import by_name


def mentions(text_col: str | Column, keyword: str) -> Column:
    """True when the text contains `keyword` in any letter case (NULL text never does)."""
    text = by_name(text_col) if isinstance(text_col, str) else text_col
    return F.coalesce(F.lower(text).contains(keyword.lower()), F.lit(False))


def keyword_cohort(
    df: DataFrame,
    text_col: str,
    keyword: str,
    status_col: str,
    status: str,
    date_col: str,
) -> DataFrame:
    """Rows with exactly `status`, a non-NULL `date_col` and `keyword` in `text_col`.

    The keyword is a case-insensitive substring of the whole text, so a row
    counts once however many list items match.
    """
    return df.where(
        (by_name(status_col) == status) & by_name(date_col).isNotNull() & mentions(text_col, keyword)
    )


def yearly_counts(
    df: DataFrame, date_col: str, alias: str = "n_studies", year_alias: str = "year"
) -> DataFrame:
    """Rows per calendar year of a non-NULL date, latest year first; empty years are absent."""
    dated = df.where(by_name(date_col).isNotNull())
    counts = dated.groupBy(F.year(by_name(date_col)).alias(year_alias)).agg(
        F.count(F.lit(1)).alias(alias)
    )
    return counts.orderBy(F.desc(year_alias))
