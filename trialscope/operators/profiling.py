"""Table profiles computed in a single pass.

Each profile is one global aggregate: executors compute partial counts for their
partitions and a single small merge produces the result, so a profile costs one
scan however many columns or patterns it covers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialscope.functions.calendar import half_even_percent
from trialscope.functions.names import by_name


def row_count(df: DataFrame) -> DataFrame:
    """One row: n_rows, every row counted (0 for an empty table)."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def format_conformance(
    df: DataFrame, cols: Sequence[str], patterns: Mapping[str, str]
) -> DataFrame:
    """Per column, the number of values matching each regular expression.

    Returns one row per column: column_name, `n_<pattern name>` for each pattern,
    n_conforming (their sum), n_rows (all rows, NULLs included) and pct, the
    whole percentage of conforming values rounded half to even (NULL on an empty
    table).  NULL never matches.
    """
    names = list(patterns)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(cols):
        for j, name in enumerate(names):
            aggs.append(F.count_if(by_name(c).rlike(patterns[name])).alias(f"m{i}_{j}"))
    counts = df.agg(*aggs)
    per_column = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                *[F.col(f"m{i}_{j}").alias(f"n_{name}") for j, name in enumerate(names)],
            )
            for i, c in enumerate(cols)
        ]
    )
    rows = counts.select("n_rows", F.inline(per_column))
    conforming = sum((F.col(f"n_{name}") for name in names), F.lit(0).cast("bigint"))
    return rows.select(
        "column_name",
        *[f"n_{name}" for name in names],
        conforming.alias("n_conforming"),
        "n_rows",
        half_even_percent(conforming, F.col("n_rows")).alias("pct"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """One row holding, per column and under its name, the number of NULL values."""
    return df.agg(*[F.count_if(by_name(c).isNull()).alias(c) for c in df.columns])


def null_share(df: DataFrame) -> DataFrame:
    """One row per column: column_name, n_null, n_rows and pct_null (NULL share in percent)."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(by_name(c).isNull()).alias(f"c{i}") for i, c in enumerate(df.columns)]
    per_column = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("n_null"))
            for i, c in enumerate(df.columns)
        ]
    )
    rows = df.agg(*aggs).select("n_rows", F.inline(per_column))
    return rows.select(
        "column_name",
        "n_null",
        "n_rows",
        F.when(F.col("n_rows") > 0, F.col("n_null") * 100.0 / F.col("n_rows")).alias("pct_null"),
    )


def checks_by_group(
    df: DataFrame, group_col: str, values: Mapping[str, Column], conforming: Mapping[str, Column]
) -> DataFrame:
    """One row per group and named value: its rows, NULLs and rows that meet a condition.

    `values` gives what must not be NULL, such as typed columns, and `conforming`
    a condition for some of them; n_conforming and pct_conforming (rounded half to
    even) are NULL for the others.  One aggregate over one scan.
    """
    counts = [F.count(F.lit(1)).alias("n_rows")]
    checks = []
    for i, (name, value) in enumerate(values.items()):
        counts.append(F.count_if(value.isNull()).alias(f"null{i}"))
        if name in conforming:
            counts.append(F.count_if(conforming[name]).alias(f"fit{i}"))
        fit = F.col(f"fit{i}") if name in conforming else F.lit(None).cast("bigint")
        checks.append(F.struct(F.lit(name).alias("column_name"), F.col(f"null{i}").alias("n_null"), fit.alias("n_conforming")))
    per_group = df.groupBy(by_name(group_col).alias(group_col)).agg(*counts)
    rows = per_group.select(by_name(group_col), "n_rows", F.inline(F.array(*checks)))
    return rows.select(
        by_name(group_col),
        "column_name",
        "n_rows",
        "n_null",
        "n_conforming",
        half_even_percent("n_conforming", "n_rows").alias("pct_conforming"),
    )


def preview(
    df: DataFrame, n: int = 5, cols: Sequence[str] | None = None, order_by: Sequence[str] | None = None
) -> DataFrame:
    """A first look at a table: n rows of the chosen columns.

    Without `order_by` any n rows are returned and Spark stops reading once it
    has them; with it, the n smallest by those columns (a top-n, not a sort).
    """
    picked = df.select(*[by_name(c) for c in cols]) if cols else df
    if order_by:
        picked = picked.orderBy(*[by_name(c).asc_nulls_last() for c in order_by])
    return picked.limit(n)
