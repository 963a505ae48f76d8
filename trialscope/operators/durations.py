"""Trial lengths in complete calendar months, and their summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.functions.calendar import whole_months_between
from trialscope.functions.names import by_name


def with_duration(
    df: DataFrame, start: str, end: str, alias: str = "duration"
) -> DataFrame:
    """Rows having both dates, with the complete months between them (never negative).

    A completion before the start is kept; its duration counts backwards.
    """
    both = df.where(by_name(start).isNotNull() & by_name(end).isNotNull())
    return both.withColumn(alias, whole_months_between(by_name(start), by_name(end)))


def mean_duration(df: DataFrame, start: str, end: str) -> DataFrame:
    """One row: average_duration, the mean rounded half up to whole months (NULL if no rows)."""
    durations = with_duration(df, start, end)
    return durations.agg(F.round(F.avg("duration"), 0).alias("average_duration"))


def duration_distribution(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows per distinct duration, longest first; no binning."""
    durations = with_duration(df, start, end)
    counts = durations.groupBy("duration").agg(F.count(F.lit(1)).alias("frequency"))
    return counts.orderBy(F.desc("duration"))


def median_duration(df: DataFrame, start: str, end: str) -> DataFrame:
    """One row: n_trials and the exact median duration (mean of the middle two for even counts).

    The exact percentile keeps one counter per distinct duration, and durations
    are whole months, so its buffer stays small at any row count.
    """
    durations = with_duration(df, start, end)
    return durations.agg(
        F.count(F.lit(1)).alias("n_trials"),
        F.median("duration").cast("double").alias("median_duration"),
    )


def duration_quantiles(
    df: DataFrame,
    start: str,
    end: str,
    quantiles: Sequence[float] = (0.25, 0.5, 0.75, 0.9, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles of the duration: one row per q with q and duration.

    Greenwald-Khanna sketches merged across partitions; the rank error is at most
    n / accuracy.  No rows when no row has both dates.
    """
    durations = with_duration(df, start, end)
    sketch = durations.agg(
        F.percentile_approx("duration", list(quantiles), accuracy).alias("values")
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    pairs = sketch.where(F.col("values").isNotNull()).select(
        F.inline(F.arrays_zip(qs.alias("q"), F.col("values").alias("duration")))
    )
    return pairs.select(F.col("q").cast("double"), F.col("duration").cast("bigint"))


def mean_duration_by(
    df: DataFrame, start: str, end: str, keys: Sequence[str]
) -> DataFrame:
    """Per group of `keys`: n_trials (rows with both dates) and the unrounded mean duration."""
    durations = with_duration(df, start, end)
    return durations.groupBy(*[by_name(k) for k in keys]).agg(
        F.count(F.lit(1)).alias("n_trials"), F.avg("duration").alias("mean_duration")
    )
