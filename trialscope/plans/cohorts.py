"""Keyword cohorts: the fourth question of the analysis and its variants.

A cohort is the set of rows with status exactly `COMPLETED`, a typed completion
date, and a keyword anywhere in the conditions text in any letter case.  The
keyword is matched against the whole list text, so a row counts once however
many of its items match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.functions.calendar import whole_months_between
from trialscope.functions.parsing import partial_date
from trialscope.operators.cohorts import keyword_cohort as cohort_of
from trialscope.operators.cohorts import mentions, yearly_counts
from trialscope.operators.keywords import keyword_matches
from trialscope.operators.versions import latest_values
from trialscope.plans.common import (
    COMPLETED,
    SQL_TYPED,
    load_typed,
    sql_months,
    sql_partial_date,
    typed_export,
)
from trialscope.sources.tables import condition_synonyms, trial_export
from trialscope.sources.views import define_view, register


def completed_mentioning(typed: DataFrame, keyword: str) -> DataFrame:
    return cohort_of(typed, "conditions", keyword, "study_status", COMPLETED, "completion_date")


def keyword_cohort(spark: SparkSession, folder: str, keyword: str = "diabetes") -> DataFrame:
    """Completed rows with a completion date whose conditions mention the keyword."""
    cohort = completed_mentioning(load_typed(spark, folder), keyword)
    return cohort.select(
        "trial_id", "exported_at", "conditions", "study_status", "start_date", "completion_date"
    )


def _sql_cohort(keyword: str) -> str:
    return (
        f"study_status = 'COMPLETED' AND completion_date IS NOT NULL "
        f"AND contains(lower(conditions), '{keyword}')"
    )


KEYWORD_COHORT_SQL = f"""
WITH {SQL_TYPED}
SELECT trial_id, exported_at, conditions, study_status, start_date, completion_date
FROM typed WHERE {_sql_cohort('diabetes')}
"""


def completions_by_year(spark: SparkSession, folder: str, keyword: str) -> DataFrame:
    """Cohort rows per completion year, latest first."""
    return yearly_counts(completed_mentioning(load_typed(spark, folder), keyword), "completion_date")


def diabetes_completions_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Completed rows mentioning diabetes per completion year, latest first."""
    return completions_by_year(spark, folder, "diabetes")


def cancer_completions_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Completed rows mentioning cancer per completion year, latest first."""
    return completions_by_year(spark, folder, "cancer")


def _sql_yearly(keyword: str) -> str:
    return (
        f"WITH {SQL_TYPED} SELECT CAST(year(completion_date) AS INTEGER) AS year, COUNT(*) AS n_studies "
        f"FROM typed WHERE {_sql_cohort(keyword)} GROUP BY 1 ORDER BY year DESC"
    )


DIABETES_COMPLETIONS_BY_YEAR_SQL = _sql_yearly("diabetes")
CANCER_COMPLETIONS_BY_YEAR_SQL = _sql_yearly("cancer")


def diabetes_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per completion year: completed rows, those mentioning diabetes, and their share."""
    typed = load_typed(spark, folder)
    completed = typed.where((F.col("study_status") == COMPLETED) & F.col("completion_date").isNotNull())
    counts = completed.groupBy(F.year("completion_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_completed"),
        F.count_if(mentions("conditions", "diabetes")).alias("n_diabetes"),
    )
    return counts.withColumn("share", F.col("n_diabetes") / F.col("n_completed")).orderBy(F.desc("year"))


DIABETES_SHARE_BY_YEAR_SQL = f"""
WITH {SQL_TYPED}
SELECT CAST(year(completion_date) AS INTEGER) AS year, COUNT(*) AS n_completed,
       COUNT(*) FILTER (WHERE contains(lower(conditions), 'diabetes')) AS n_diabetes,
       COUNT(*) FILTER (WHERE contains(lower(conditions), 'diabetes')) / COUNT(*) AS share
FROM typed WHERE study_status = 'COMPLETED' AND completion_date IS NOT NULL
GROUP BY 1 ORDER BY year DESC
"""


def cohort_mean_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Size of the completed diabetes cohort and the mean length of its rows with a start date."""
    cohort = completed_mentioning(load_typed(spark, folder), "diabetes")
    return cohort.agg(
        F.count(F.lit(1)).alias("n_studies"),
        F.count("start_date").alias("n_with_start"),
        F.round(F.avg(whole_months_between("start_date", "completion_date")), 0).alias("average_duration"),
    )


COHORT_MEAN_DURATION_SQL = f"""
WITH {SQL_TYPED}
SELECT COUNT(*) AS n_studies, COUNT(start_date) AS n_with_start,
       CAST(ROUND(AVG(CASE WHEN start_date IS NOT NULL THEN {sql_months('start_date', 'completion_date')} END)) AS DOUBLE)
         AS average_duration
FROM typed WHERE {_sql_cohort('diabetes')}
"""


def keyword_cohorts_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Completed rows per completion year for every canonical condition used as a keyword.

    The keyword table is matched against the lower-cased conditions text; a row
    belongs to every keyword it contains.
    """
    typed = load_typed(spark, folder)
    completed = typed.where((F.col("study_status") == COMPLETED) & F.col("completion_date").isNotNull())
    keywords = condition_synonyms(spark, folder).select(F.col("canonical").alias("keyword"))
    matched = keyword_matches(completed.select("conditions", "completion_date"), "conditions", keywords)
    return matched.groupBy("keyword", F.year("completion_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_studies")
    )


KEYWORD_COHORTS_BY_YEAR_SQL = f"""
WITH {SQL_TYPED},
keywords AS (SELECT DISTINCT lower(canonical) AS keyword FROM condition_synonyms WHERE canonical IS NOT NULL)
SELECT k.keyword, CAST(year(t.completion_date) AS INTEGER) AS year, COUNT(*) AS n_studies
FROM typed t JOIN keywords k ON contains(lower(t.conditions), k.keyword)
WHERE t.study_status = 'COMPLETED' AND t.completion_date IS NOT NULL
GROUP BY 1, 2
"""


def sponsor_completions_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Completed rows with a completion date per lead sponsor and completion year."""
    typed = load_typed(spark, folder)
    completed = typed.where((F.col("study_status") == COMPLETED) & F.col("completion_date").isNotNull())
    return completed.groupBy("sponsor", F.year("completion_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_studies")
    )


SPONSOR_COMPLETIONS_BY_YEAR_SQL = f"""
WITH {SQL_TYPED}
SELECT sponsor, CAST(year(completion_date) AS INTEGER) AS year, COUNT(*) AS n_studies
FROM typed WHERE study_status = 'COMPLETED' AND completion_date IS NOT NULL GROUP BY 1, 2
"""


# The diabetes question as a chain of SQL views over the typed export (view ct1).
COMPLETED_WITH_END_VIEW = (
    "SELECT conditions, study_status, start_date, completion_date FROM ct1 "
    "WHERE study_status = 'COMPLETED' AND completion_date IS NOT NULL"
)
MENTIONS_DIABETES_VIEW = "SELECT * FROM ct4 WHERE conditions ILIKE '%diabetes%'"
WITH_COMPLETION_YEAR_VIEW = "SELECT *, YEAR(completion_date) AS year FROM ct5"
DIABETES_TREND_QUERY = (
    "SELECT year, COUNT(*) AS n_studies FROM ct6 GROUP BY year ORDER BY year DESC"
)


def sql_views_diabetes_trend(spark: SparkSession, folder: str) -> DataFrame:
    """The diabetes-per-year answer, reached in SQL through views ct1, ct4, ct5 and ct6."""
    register(typed_export(trial_export(spark, folder)), "ct1")
    define_view(spark, "ct4", COMPLETED_WITH_END_VIEW)
    define_view(spark, "ct5", MENTIONS_DIABETES_VIEW)
    define_view(spark, "ct6", WITH_COMPLETION_YEAR_VIEW)
    return spark.sql(DIABETES_TREND_QUERY)


SQL_VIEWS_DIABETES_TREND_SQL = DIABETES_COMPLETIONS_BY_YEAR_SQL


def diabetes_completions_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Completed diabetes trials per completion year, each trial judged by its latest capture."""
    latest = latest_values(
        trial_export(spark, folder),
        key="trial_id",
        order_col="exported_at",
        cols=["study_status", "completion_date", "conditions"],
    )
    typed = latest.withColumn("completion_date", partial_date("completion_date"))
    cohort = completed_mentioning(typed, "diabetes")
    return yearly_counts(cohort, "completion_date", alias="n_trials")


DIABETES_COMPLETIONS_LATEST_SQL = f"""
WITH latest AS (
  SELECT * FROM trial_export QUALIFY row_number() OVER (PARTITION BY trial_id ORDER BY exported_at DESC) = 1),
typed AS (SELECT * REPLACE ({sql_partial_date('completion_date')} AS completion_date) FROM latest)
SELECT CAST(year(completion_date) AS INTEGER) AS year, COUNT(*) AS n_trials
FROM typed WHERE {_sql_cohort('diabetes')} GROUP BY 1 ORDER BY year DESC
"""


def diabetes_completion_progress(spark: SparkSession, folder: str, keyword: str = "diabetes") -> DataFrame:
    """Share of the trials started in a year that were completed, by years since that start year.

    Tells fewer starts from trials that are still under way.  Each trial is judged by
    its latest capture; years run up to that of the newest capture in the table.
    """
    export = trial_export(spark, folder)
    columns = ["conditions", "study_status", "start_date", "completion_date"]
    latest = latest_values(export, "trial_id", "exported_at", columns)
    end = F.year(partial_date("completion_date"))
    cohort = latest.where(mentions("conditions", keyword)).select(
        F.year(partial_date("start_date")).alias("start_year"),
        F.when(F.col("study_status") == COMPLETED, end).alias("end_year"),
    )
    counts = cohort.where("start_year IS NOT NULL").groupBy("start_year", "end_year").agg(F.count(F.lit(1)).alias("n"))
    # One entry per year of completion, so these lists stay short at any scale.
    years = counts.groupBy("start_year").agg(
        F.sum("n").alias("n_started"), F.collect_list(F.struct("end_year", "n")).alias("ends")
    )
    last_year = export.agg(F.year(F.max("exported_at"))).scalar()
    spans = years.withColumn("span", last_year - F.col("start_year")).where("span >= 0")
    cells = spans.withColumn("years_elapsed", F.explode(F.sequence(F.lit(0), F.col("span"))))
    ended = F.filter("ends", lambda e: e["end_year"] <= F.col("start_year") + F.col("years_elapsed"))
    n_completed = F.aggregate(ended, F.lit(0).cast("long"), lambda total, e: total + e["n"])
    return cells.select("start_year", "years_elapsed", "n_started", n_completed.alias("n_completed")).withColumn(
        "completed_share", F.col("n_completed") / F.col("n_started")
    )


DIABETES_COMPLETION_PROGRESS_SQL = f"""
WITH latest AS (SELECT * FROM trial_export
                QUALIFY row_number() OVER (PARTITION BY trial_id ORDER BY exported_at DESC) = 1),
cohort AS (SELECT year({sql_partial_date('start_date')}) AS start_year,
                  CASE WHEN study_status = 'COMPLETED' THEN year({sql_partial_date('completion_date')}) END AS end_year
           FROM latest WHERE contains(lower(conditions), 'diabetes')),
cells AS (SELECT *, unnest(range(0, (SELECT year(max(exported_at)) FROM trial_export) - start_year + 1)) AS years_elapsed
          FROM cohort WHERE start_year IS NOT NULL)
SELECT CAST(start_year AS INTEGER) AS start_year, CAST(years_elapsed AS INTEGER) AS years_elapsed, COUNT(*) AS n_started,
       COUNT(*) FILTER (end_year <= start_year + years_elapsed) AS n_completed, n_completed / n_started AS completed_share
FROM cells GROUP BY 1, 2
"""
