"""Progress over time: lengths of unfinished runs, events per month, expected completions, intervals of means.

All of these reduce the rows to counts per calendar unit first, with map-side
partial counts.  What follows works on a row per month or year, so it stays small
at any number of rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DRAWS = 5000
DRAWS_AT_ONCE = 250
TAIL = 0.025


def share_running(df: DataFrame, group: str, length: str, completed: str) -> DataFrame:
    """Share still running after each length at which something completes, per group (Kaplan-Meier estimate).

    `df` has a row per run: how long it was followed, and whether it had then
    completed.  A run that had not counts as running up to its length.  Returns
    `group`, `length`, n_running (followed at least so long), n_completed (at
    exactly that length) and share_running.  Rows without a length are left out.
    """
    counts = df.where(F.col(length).isNotNull()).groupBy(group, length).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(completed)).alias("n_completed")
    )
    longest_first = Window.partitionBy(group).orderBy(F.desc(length))
    at_risk = counts.withColumn("n_running", F.sum("n").over(longest_first)).where("n_completed > 0")
    shortest_first = Window.partitionBy(group).orderBy(length).rowsBetween(Window.unboundedPreceding, 0)
    share = F.product(1 - F.col("n_completed") / F.col("n_running")).over(shortest_first)
    return at_risk.select(group, length, "n_running", "n_completed", share.alias("share_running"))


def under_way_by_month(df: DataFrame, start: str, end: str) -> DataFrame:
    """Per calendar month: runs that start in it, that end in it, and that are under way in it.

    A run is under way from the month of `start` to that of `end`, both included.
    Months without any run between the first start and the last end have rows too.
    Rows that lack a date or end before they start are left out.
    """
    whole = df.where(F.col(start) <= F.col(end))
    months = F.array(
        F.struct(F.trunc(start, "month").alias("month"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
        F.struct(F.trunc(end, "month").alias("month"), F.lit(0).alias("starts"), F.lit(1).alias("ends")),
    )
    counts = whole.select(F.inline(months)).groupBy("month").agg(F.sum("starts").alias("n_started"), F.sum("ends").alias("n_ended"))
    every_month = F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH"))
    calendar = counts.agg(every_month.alias("months")).select(F.explode("months").alias("month"))
    filled = calendar.join(counts, "month", "left").na.fill(0, ["n_started", "n_ended"])
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    under_way = F.sum(F.col("n_started") - F.col("n_ended")).over(so_far) + F.col("n_ended")
    return filled.select("month", "n_started", "n_ended", under_way.alias("n_under_way"))


def expected_completions(df: DataFrame, start_year: str, age: str, last_year: Column) -> DataFrame:
    """Per start year: runs started, completed so far, and completed once all have had the time the oldest had.

    `age` is the number of years after which a run completed, NULL if it has not.
    The share that completes at an age is taken from the runs that are old enough.
    """
    by_year = df.groupBy(F.col(start_year).alias("start_year")).agg(
        F.count(F.lit(1)).alias("n_started"), F.count(age).alias("n_completed")
    )
    by_age = df.where(F.col(age).isNotNull()).groupBy(F.col(age).alias("age")).agg(F.count(F.lit(1)).alias("n_at_age"))
    first_to_last = by_year.agg(F.min("start_year").alias("first")).where("first IS NOT NULL")
    years = first_to_last.select(F.explode(F.sequence("first", last_year)).alias("start_year"))
    years = years.join(by_year, "start_year", "left").withColumn("age", last_year - F.col("start_year")).join(by_age, "age", "left")
    started_by = F.sum("n_started").over(Window.orderBy("start_year").rowsBetween(Window.unboundedPreceding, 0))
    shares = years.withColumn("share", F.coalesce("n_at_age", F.lit(0)) / started_by)
    to_come = F.sum("share").over(Window.orderBy("start_year").rowsBetween(Window.unboundedPreceding, -1))
    expected = F.col("n_completed") + F.col("n_started") * F.coalesce(to_come, F.lit(0.0))
    return shares.select("start_year", "n_started", "n_completed", expected.alias("n_expected")).where("n_started IS NOT NULL")


def resampled(values: np.ndarray, counts: np.ndarray, draws: int = DRAWS) -> tuple[np.ndarray, np.ndarray]:
    """Means and medians of samples drawn with replacement; `values` are ascending, each held `counts` times."""
    total, rng = int(counts.sum()), np.random.default_rng(own_seed(values, counts))
    means, medians = [], []
    for _ in range(0, draws, DRAWS_AT_ONCE):
        drawn = rng.multinomial(total, counts / total, DRAWS_AT_ONCE)
        means.append(drawn @ values / total)
        medians.append(middle(values, drawn))
    return np.concatenate(means), np.concatenate(medians)


def own_seed(values: np.ndarray, counts: np.ndarray) -> list[int]:
    """A seed that depends on the data only, so that a task run again gives the same intervals."""
    return [int(counts.sum()), int(values @ counts % 2**32) if len(values) else 0]


def middle(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The median for each row of `counts`, the mean of the middle two where their number is even."""
    upto, total = np.cumsum(counts, axis=1), int(counts[0].sum())
    low, high = ((upto < place).sum(axis=1) for place in ((total + 1) // 2, total // 2 + 1))
    return (values[low] + values[high]) / 2


def mean_intervals(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group the mean and median of a whole-number column, each with the interval that holds 95% of resamples.

    The resamples are drawn from the counts per distinct value, which one task
    holds for each group; the rows themselves are never gathered.
    """

    def intervals(table: pa.Table) -> pa.Table:
        table = table.sort_by("value")
        values, counts = table["value"].to_numpy(), table["n"].to_numpy()
        means, medians = resampled(values, counts)
        found = {"group": table["group"][0].as_py(), "n_rows": int(counts.sum())}
        for name, exact, drawn in (("mean", values @ counts / counts.sum(), means), ("median", middle(values, counts[None])[0], medians)):
            low, high = np.quantile(drawn, [TAIL, 1 - TAIL], method="inverted_cdf")
            found |= {name: float(exact), f"{name}_low": float(low), f"{name}_high": float(high)}
        return pa.Table.from_pylist([found], schema)

    names = [f"{name}{end}" for name in ("mean", "median") for end in ("", "_low", "_high")]
    schema = pa.schema([("group", pa.string()), ("n_rows", pa.int64()), *((name, pa.float64()) for name in names)])
    counts = df.where(F.col(value).isNotNull()).groupBy(F.col(group).cast("string").alias("group"), F.col(value).cast("long").alias("value"))
    found = counts.agg(F.count(F.lit(1)).alias("n")).groupBy("group").applyInArrow(intervals, f"group string, n_rows long, {' double, '.join(names)} double")
    return found.withColumnRenamed("group", group)


def distribution_distance(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group the number of rows, and the greatest gap between its distribution and that of all other groups.

    The gap is that between the shares of values up to any limit (Kolmogorov-Smirnov
    distance).  It is greatest at a value of the group itself or just below one, so
    each group only meets the totals at its own values.  A group alone has no row.
    """
    own = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("n"))
    in_group, in_all = Window.partitionBy(group).orderBy(value), Window.orderBy(value)
    everything = own.groupBy(value).agg(F.sum("n").alias("all_n"))
    everything = everything.select(value, "all_n", F.sum("all_n").over(in_all).alias("all_upto"), F.sum("all_n").over(Window.partitionBy()).alias("all_rows"))
    own = own.withColumn("upto", F.sum("n").over(in_group)).withColumn("n_rows", F.sum("n").over(Window.partitionBy(group)))
    met = own.join(everything, value).where("all_rows > n_rows")

    def gap(upto: Column, all_upto: Column) -> Column:
        return F.abs(upto / F.col("n_rows") - (all_upto - upto) / (F.col("all_rows") - F.col("n_rows")))

    at, below = gap(F.col("upto"), F.col("all_upto")), gap(F.col("upto") - F.col("n"), F.col("all_upto") - F.col("all_n"))
    return met.groupBy(group, "n_rows").agg(F.max(F.greatest(at, below)).alias("distance"))
