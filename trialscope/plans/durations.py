"""Trial lengths: the third question of the analysis and its breakdowns.

A trial's length is the number of complete calendar months between its typed
start and completion dates, counted from the earlier to the later date, so a
completion recorded before the start still gives a positive length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.functions.calendar import months_from
from trialscope.functions.lists import split_items
from trialscope.operators.durations import (
    duration_distribution,
    duration_quantiles,
    mean_duration,
    mean_duration_by,
    median_duration,
    with_duration,
)
from trialscope.plans.common import SQL_DURATIONS, SQL_TYPED, load_typed, sql_months

START, END = "start_date", "completion_date"


def trial_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Every row with both typed dates and its length in whole months."""
    durations = with_duration(load_typed(spark, folder), START, END)
    return durations.select("trial_id", "exported_at", START, END, "duration")


TRIAL_DURATIONS_SQL = f"WITH {SQL_DURATIONS} SELECT trial_id, exported_at, start_date, completion_date, duration FROM durations"


def mean_trial_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Mean length in whole months over rows with both dates, rounded half up."""
    return mean_duration(load_typed(spark, folder), START, END)


MEAN_TRIAL_DURATION_SQL = f"WITH {SQL_DURATIONS} SELECT CAST(ROUND(AVG(duration)) AS DOUBLE) AS average_duration FROM durations"


def trial_duration_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per length in whole months, longest first; no binning."""
    return duration_distribution(load_typed(spark, folder), START, END)


TRIAL_DURATION_DISTRIBUTION_SQL = (
    f"WITH {SQL_DURATIONS} SELECT duration, COUNT(*) AS frequency FROM durations GROUP BY duration ORDER BY duration DESC"
)


def median_trial_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Number of dated rows and their exact median length in months."""
    return median_duration(load_typed(spark, folder), START, END)


MEDIAN_TRIAL_DURATION_SQL = (
    f"WITH {SQL_DURATIONS} SELECT COUNT(*) AS n_trials, CAST(quantile_cont(duration, 0.5) AS DOUBLE) AS median_duration "
    "FROM durations"
)


def mean_duration_forward_only(spark: SparkSession, folder: str) -> DataFrame:
    """Mean length over rows whose completion is not before the start; reversed rows are counted apart."""
    typed = load_typed(spark, folder).where(F.col(START).isNotNull() & F.col(END).isNotNull())
    forward = F.col(END) >= F.col(START)
    return typed.agg(
        F.count_if(forward).alias("n_trials"),
        F.count_if(~forward).alias("n_reversed"),
        F.round(F.avg(F.when(forward, months_from(START, END))), 0).alias("average_duration"),
    )


MEAN_DURATION_FORWARD_ONLY_SQL = f"""
WITH {SQL_TYPED}
SELECT COUNT(*) FILTER (WHERE completion_date >= start_date) AS n_trials,
       COUNT(*) FILTER (WHERE completion_date < start_date) AS n_reversed,
       CAST(ROUND(AVG(CASE WHEN completion_date >= start_date THEN {sql_months('start_date', 'completion_date')} END)) AS DOUBLE)
         AS average_duration
FROM typed WHERE start_date IS NOT NULL AND completion_date IS NOT NULL
"""


def mean_duration_by_study_type(spark: SparkSession, folder: str) -> DataFrame:
    """Dated rows and unrounded mean length per study type as written."""
    return mean_duration_by(load_typed(spark, folder), START, END, ["study_type"])


MEAN_DURATION_BY_STUDY_TYPE_SQL = (
    f"WITH {SQL_DURATIONS} SELECT study_type, COUNT(*) AS n_trials, AVG(duration) AS mean_duration "
    "FROM durations GROUP BY study_type"
)


def mean_duration_by_phase(spark: SparkSession, folder: str) -> DataFrame:
    """Dated rows and mean length per phase code; a row counts once in each of its distinct phases."""
    typed = load_typed(spark, folder)
    phased = typed.select(START, END, F.explode_outer(F.array_distinct(split_items("phases"))).alias("phase"))
    return mean_duration_by(phased, START, END, ["phase"])


MEAN_DURATION_BY_PHASE_SQL = f"""
WITH {SQL_DURATIONS},
phased AS (SELECT duration, unnest(CASE WHEN phases IS NULL THEN [NULL] ELSE list_distinct(string_split(phases, '|')) END) AS phase
           FROM durations)
SELECT phase, COUNT(*) AS n_trials, AVG(duration) AS mean_duration FROM phased GROUP BY phase
"""


def mean_duration_by_completion_year(spark: SparkSession, folder: str) -> DataFrame:
    """Dated rows and unrounded mean length per completion year, latest first."""
    typed = load_typed(spark, folder).withColumn("year", F.year(END))
    return mean_duration_by(typed, START, END, ["year"]).orderBy(F.desc("year"))


MEAN_DURATION_BY_COMPLETION_YEAR_SQL = (
    f"WITH {SQL_DURATIONS} SELECT CAST(year(completion_date) AS INTEGER) AS year, COUNT(*) AS n_trials, "
    "AVG(duration) AS mean_duration FROM durations GROUP BY 1 ORDER BY year DESC"
)


def duration_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles and the 90th and 99th percentiles of trial length."""
    return duration_quantiles(load_typed(spark, folder), START, END)


def reversed_date_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose typed completion date lies strictly before their typed start date."""
    typed = load_typed(spark, folder)
    reversed_rows = typed.where(F.col(END) < F.col(START))
    duration = months_from(END, START).alias("duration")
    return reversed_rows.select("trial_id", "exported_at", START, END, duration)


REVERSED_DATE_TRIALS_SQL = f"""
WITH {SQL_TYPED}
SELECT trial_id, exported_at, start_date, completion_date, {sql_months('start_date', 'completion_date')} AS duration
FROM typed WHERE completion_date < start_date
"""


def sponsor_duration_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Dated rows, mean and exact median length in months per lead sponsor.

    The median sets sponsors with a few very long trials apart from those whose
    typical trial is long.  Each group's exact median keeps one counter per
    distinct duration (whole months), so even the sponsor holding a tenth of all
    rows needs a small buffer, merged map-side before the shuffle.
    """
    durations = with_duration(load_typed(spark, folder), START, END)
    return durations.groupBy("sponsor").agg(
        F.count(F.lit(1)).alias("n_trials"),
        F.avg("duration").alias("mean_duration"),
        F.median("duration").cast("double").alias("median_duration"),
    )


SPONSOR_DURATION_PROFILE_SQL = (
    f"WITH {SQL_DURATIONS} SELECT sponsor, COUNT(*) AS n_trials, AVG(duration) AS mean_duration, "
    "CAST(quantile_cont(duration, 0.5) AS DOUBLE) AS median_duration FROM durations GROUP BY sponsor"
)
