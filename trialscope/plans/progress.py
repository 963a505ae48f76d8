"""How research moves on: time to completion, trials under way, completions to come, and comparisons of lengths.

A trial counts once, by its latest capture, except where whole export files are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.functions.calendar import months_from, whole_months_between
from trialscope.functions.parsing import partial_date
from trialscope.operators.cohorts import mentions
from trialscope.operators.durations import with_duration
from trialscope.operators.progress import (
    distribution_distance,
    expected_completions,
    mean_intervals,
    share_running,
    under_way_by_month,
)
from trialscope.operators.versions import latest_values
from trialscope.plans.common import COMPLETED, SQL_DURATIONS, load_typed, sql_partial_date
from trialscope.sources.tables import trial_export


def latest_typed(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """trial_id, exported_at, typed start and completion date and other columns of each trial's latest capture."""
    wanted = ["exported_at", "start_date", "completion_date", *columns]
    latest = latest_values(trial_export(spark, folder), "trial_id", "exported_at", wanted)
    return latest.withColumns({c: partial_date(c) for c in ("start_date", "completion_date")})


SQL_LATEST = f"""latest AS (
  SELECT * REPLACE ({sql_partial_date('start_date')} AS start_date, {sql_partial_date('completion_date')} AS completion_date)
  FROM (SELECT * FROM trial_export QUALIFY row_number() OVER (PARTITION BY trial_id ORDER BY exported_at DESC) = 1))"""


def time_to_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the trials of each start year that still run after so many months, unfinished ones included."""
    trials = latest_typed(spark, folder, "study_status").withColumn("completed", F.coalesce(F.col("study_status") == COMPLETED, F.lit(False)))
    end = F.when(F.col("completed"), F.col("completion_date")).otherwise(F.to_date("exported_at"))
    followed = trials.withColumn("end", end).where("end >= start_date")
    lengths = followed.select(
        F.year("start_date").alias("start_year"), months_from("start_date", "end").cast("int").alias("months"), "completed"
    )
    return share_running(lengths, "start_year", "months", "completed")


TIME_TO_COMPLETION_SQL = f"""
WITH {SQL_LATEST},
followed AS (SELECT start_date, coalesce(study_status = 'COMPLETED', false) AS completed,
                    CASE WHEN study_status = 'COMPLETED' THEN completion_date ELSE CAST(exported_at AS DATE) END AS ended FROM latest),
lengths AS (SELECT CAST(year(start_date) AS INTEGER) AS start_year, completed,
                   CAST(12 * (year(ended) - year(start_date)) + month(ended) - month(start_date)
                        - CASE WHEN day(ended) < day(start_date) THEN 1 ELSE 0 END AS INTEGER) AS months
            FROM followed WHERE ended >= start_date),
ended AS (SELECT start_year, months, COUNT(*) AS n_completed FROM lengths WHERE completed GROUP BY 1, 2),
running AS (SELECT e.start_year, e.months, COUNT(*) AS n_running, any_value(n_completed) AS n_completed
            FROM ended e JOIN lengths l ON l.start_year = e.start_year AND l.months >= e.months GROUP BY 1, 2)
SELECT *, product(1 - n_completed / n_running) OVER (PARTITION BY start_year ORDER BY months) AS share_running FROM running
"""


def active_trials_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Trials that start, end and are under way in each calendar month, planned completions included."""
    return under_way_by_month(latest_typed(spark, folder), "start_date", "completion_date")


ACTIVE_TRIALS_BY_MONTH_SQL = f"""
WITH {SQL_LATEST},
spans AS (SELECT date_trunc('month', start_date) AS first, date_trunc('month', completion_date) AS last
          FROM latest WHERE completion_date >= start_date),
months AS (SELECT CAST(unnest(generate_series(min(first), max(last), INTERVAL 1 MONTH)) AS DATE) AS month FROM spans)
SELECT month, COUNT(*) FILTER (first = month) AS n_started, COUNT(*) FILTER (last = month) AS n_ended, COUNT(first) AS n_under_way
FROM months LEFT JOIN spans ON month BETWEEN first AND last GROUP BY month
"""


def diabetes_completions_expected(spark: SparkSession, folder: str, keyword: str = "diabetes") -> DataFrame:
    """Completions to expect per start year once unfinished diabetes trials have had the time that earlier ones had."""
    last_year = trial_export(spark, folder).agg(F.year(F.max("exported_at")) - 1).first()[0]
    trials = latest_typed(spark, folder, "study_status", "conditions").where(mentions("conditions", keyword))
    started, ended = F.year("start_date"), F.year("completion_date")
    completed = (F.col("study_status") == COMPLETED) & (ended <= F.lit(last_year)) & (ended >= started)
    ages = trials.where(started <= F.lit(last_year)).select(started.alias("start_year"), F.when(completed, ended - started).alias("age"))
    return expected_completions(ages, "start_year", "age", F.lit(last_year).cast("int"))


DIABETES_COMPLETIONS_EXPECTED_SQL = f"""
WITH {SQL_LATEST},
clock AS (SELECT year(max(exported_at)) - 1 AS last_year FROM trial_export),
ages AS (SELECT year(start_date) AS y, last_year,
                CASE WHEN study_status = 'COMPLETED' AND year(completion_date) BETWEEN year(start_date) AND last_year
                     THEN year(completion_date) - year(start_date) END AS age
         FROM latest, clock WHERE contains(lower(conditions), 'diabetes') AND year(start_date) <= last_year),
shares AS (SELECT k, (SELECT COUNT(*) FROM ages WHERE age = k) / (SELECT COUNT(*) FROM ages WHERE y <= last_year - k) AS share
           FROM (SELECT unnest(range(0, (SELECT max(last_year) - min(y) + 1 FROM ages))) AS k))
SELECT CAST(y AS INTEGER) AS start_year, COUNT(*) AS n_started, COUNT(age) AS n_completed,
       COUNT(age) + COUNT(*) * coalesce((SELECT sum(share) FROM shares WHERE k > any_value(last_year) - y), 0) AS n_expected
FROM ages GROUP BY y
"""


def duration_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and median trial length per study type, each with a 95% interval."""
    trials = latest_typed(spark, folder, "study_type").where("start_date IS NOT NULL AND completion_date IS NOT NULL")
    lengths = trials.select("study_type", whole_months_between("start_date", "completion_date").alias("duration"))
    found = mean_intervals(lengths, "study_type", "duration").withColumnRenamed("n_rows", "n_trials")
    return found.withColumnsRenamed({"mean": "mean_duration", "median": "median_duration"})


def export_file_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far the trial lengths in each export file are distributed from those in all other files."""
    dated = with_duration(load_typed(spark, folder), "start_date", "completion_date")
    return distribution_distance(dated, "file_id", "duration")


EXPORT_FILE_DRIFT_SQL = f"""
WITH {SQL_DURATIONS},
files AS (SELECT file_id, COUNT(*) AS n_rows FROM durations GROUP BY 1),
steps AS (SELECT DISTINCT duration AS m FROM durations),
shares AS (SELECT f.file_id, m, any_value(n_rows) AS n_rows,
                  COUNT(*) FILTER (d.file_id = f.file_id AND duration <= m) / any_value(n_rows) AS own,
                  COUNT(*) FILTER (d.file_id <> f.file_id AND duration <= m) / nullif(COUNT(*) FILTER (d.file_id <> f.file_id), 0) AS others
           FROM files f, steps, durations d GROUP BY f.file_id, m)
SELECT file_id, any_value(n_rows) AS n_rows, max(abs(own - others)) AS distance FROM shares WHERE others IS NOT NULL GROUP BY file_id
"""
