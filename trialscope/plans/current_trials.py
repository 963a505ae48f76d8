"""Questions about the current record of each trial: contradictions, treatments, and statuses month by month.

A trial counts once, by its latest capture, so copies and older captures add nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.functions.lists import drop_empty, split_items
from trialscope.functions.parsing import partial_date
from trialscope.operators.lookup import bounded_broadcast
from trialscope.operators.versions import latest_values, values_over_time
from trialscope.plans.common import COMPLETED, sql_partial_date
from trialscope.sources.tables import condition_synonyms, trial_export

# Statuses of trials that have not ended.
UNFINISHED = ["RECRUITING", "NOT_YET_RECRUITING", "ENROLLING_BY_INVITATION", "ACTIVE_NOT_RECRUITING"]
# Phase codes, lowest first.
PHASES = ["EARLY_PHASE1", "PHASE1", "PHASE2", "PHASE3", "PHASE4"]

_SQL_LATEST = (
    "latest AS (SELECT * FROM trial_export "
    "QUALIFY row_number() OVER (PARTITION BY trial_id ORDER BY exported_at DESC) = 1)"
)


def _month_number(date: str) -> Column:
    return 12 * F.year(date) + F.month(date)


def trial_record_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Current records whose dates and status contradict each other: the rule broken, and by how many months."""
    dates = ["start_date", "primary_completion_date", "completion_date"]
    latest = latest_values(trial_export(spark, folder), "trial_id", "exported_at", ["exported_at", "study_status", *dates])
    months = latest.withColumns({c: partial_date(c) for c in dates}).select(
        "trial_id", "study_status", *(_month_number(c).alias(c) for c in ["exported_at", *dates])
    )
    start, primary, end, captured = (F.col(c) for c in [*dates, "exported_at"])
    status = F.col("study_status")
    rules = {
        "ends_before_start": start - end,
        "primary_after_end": primary - end,
        "completed_in_future": F.when(status == COMPLETED, end - captured),
        "overdue": F.when(status.isin(UNFINISHED), captured - end),
    }
    checks = F.array(*(F.struct(F.lit(rule).alias("rule"), off.alias("months_off")) for rule, off in rules.items()))
    return months.select("trial_id", F.inline(checks)).where("months_off > 0")


TRIAL_RECORD_AUDIT_SQL = f"""
WITH {_SQL_LATEST},
months AS (SELECT trial_id, study_status, date_trunc('month', exported_at) AS captured,
                  date_trunc('month', {sql_partial_date('start_date')}) AS started,
                  date_trunc('month', {sql_partial_date('primary_completion_date')}) AS primary_end,
                  date_trunc('month', {sql_partial_date('completion_date')}) AS ended FROM latest),
checks AS (SELECT trial_id, 'ends_before_start' AS rule, date_diff('month', ended, started) AS off FROM months
           UNION ALL SELECT trial_id, 'primary_after_end', date_diff('month', ended, primary_end) FROM months
           UNION ALL SELECT trial_id, 'completed_in_future', date_diff('month', captured, ended) FROM months
                     WHERE study_status = 'COMPLETED'
           UNION ALL SELECT trial_id, 'overdue', date_diff('month', ended, captured) FROM months
                     WHERE study_status IN ('RECRUITING', 'NOT_YET_RECRUITING', 'ENROLLING_BY_INVITATION', 'ACTIVE_NOT_RECRUITING'))
SELECT trial_id, rule, CAST(off AS INTEGER) AS months_off FROM checks WHERE off > 0
"""


def treatment_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per condition and treatment: trials, completed trials and the highest phase that either kind reached.

    Conditions are named by their canonical term where the synonym table has one.
    Pairs are formed inside one trial's own lists and counted in each map task first.
    """
    names = F.array(*map(F.lit, PHASES))
    wanted = ["conditions", "interventions", "phases", "study_status"]
    trials = latest_values(trial_export(spark, folder), "trial_id", "exported_at", wanted).select(
        "trial_id",
        F.explode(F.array_distinct(drop_empty(split_items("conditions")))).alias("term"),
        F.array_distinct(drop_empty(split_items("interventions"))).alias("treatments"),
        F.array_max(F.transform(split_items("phases"), lambda phase: F.array_position(names, phase))).alias("phase"),
        (F.col("study_status") == COMPLETED).alias("completed"),
    )
    terms = bounded_broadcast(condition_synonyms(spark, folder).select("term", "canonical"))
    named = trials.join(terms, "term", "left").withColumn("condition", F.coalesce("canonical", "term"))
    # Two spellings of one condition in a trial are one condition.
    pairs = named.dropDuplicates(["trial_id", "condition"]).withColumn("treatment", F.explode("treatments"))
    reached = pairs.groupBy("condition", "treatment").agg(
        F.count("*").alias("n_trials"),
        F.count_if("completed").alias("n_completed"),
        F.max("phase").alias("highest"),
        F.max(F.when(F.col("completed"), F.col("phase"))).alias("completed_highest"),
    )
    phase_name = {c: F.when(F.col(c) > 0, F.get(names, (F.col(c) - 1).cast("int"))) for c in ("highest", "completed_highest")}
    return reached.select(
        "condition",
        "treatment",
        "n_trials",
        "n_completed",
        phase_name["highest"].alias("highest_phase"),
        phase_name["completed_highest"].alias("highest_completed_phase"),
    )


TREATMENT_PROGRESS_SQL = f"""
WITH {_SQL_LATEST},
ranks AS (SELECT unnest(['EARLY_PHASE1', 'PHASE1', 'PHASE2', 'PHASE3', 'PHASE4']) AS phase, unnest([1, 2, 3, 4, 5]) AS rank),
phases AS (SELECT trial_id, max(rank) AS rank FROM (SELECT trial_id, unnest(string_split(phases, '|')) AS phase FROM latest)
           JOIN ranks USING (phase) GROUP BY 1),
conditions AS (SELECT DISTINCT trial_id, coalesce(canonical, item) AS condition
               FROM (SELECT trial_id, unnest(string_split(conditions, '|')) AS item FROM latest)
               LEFT JOIN condition_synonyms ON term = item WHERE item <> ''),
treatments AS (SELECT DISTINCT trial_id, treatment
               FROM (SELECT trial_id, unnest(string_split(interventions, '|')) AS treatment FROM latest) WHERE treatment <> ''),
reached AS (SELECT condition, treatment, COUNT(*) AS n_trials, COUNT(*) FILTER (study_status = 'COMPLETED') AS n_completed,
                   max(rank) AS highest, max(rank) FILTER (study_status = 'COMPLETED') AS completed_highest
            FROM conditions JOIN treatments USING (trial_id) JOIN latest USING (trial_id) LEFT JOIN phases USING (trial_id) GROUP BY 1, 2)
SELECT condition, treatment, n_trials, n_completed, a.phase AS highest_phase, b.phase AS highest_completed_phase
FROM reached LEFT JOIN ranks a ON a.rank = highest LEFT JOIN ranks b ON b.rank = completed_highest
"""


def status_counts_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Trials per status at the end of each month, as captured by then."""
    found = values_over_time(trial_export(spark, folder), "trial_id", "exported_at", "study_status")
    return found.withColumnRenamed("n_keys", "n_trials")


STATUS_COUNTS_BY_MONTH_SQL = """
WITH months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(exported_at)), date_trunc('month', max(exported_at)),
                                                   INTERVAL 1 MONTH)) AS DATE) AS month FROM trial_export),
known AS (SELECT month, trial_id, arg_max(struct_pack(s := study_status), exported_at).s AS study_status
          FROM months JOIN trial_export ON date_trunc('month', exported_at) <= month GROUP BY 1, 2)
SELECT month, study_status, COUNT(*) AS n_trials FROM known GROUP BY 1, 2
"""
