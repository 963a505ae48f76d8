"""Record versions in the export: copies, current records and status changes.

An export carries exact copies of a capture and older captures of the same
trial.  A trial's current record is its most recently captured row, judged by
`exported_at` alone; rows equal in trial_id and exported_at are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.operators.frequency import ranking
from trialscope.operators.versions import change_log, duplicate_rows, latest_values, latest_versions, transitions
from trialscope.schema import EXPORT_COLUMNS, TEXT_COLUMNS
from trialscope.sources.tables import export_files, trial_export

KEY, CAPTURED = "trial_id", "exported_at"


def latest_trial_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The most recently captured row of every trial, with its number of distinct captures."""
    return latest_versions(trial_export(spark, folder), KEY, CAPTURED, count_alias="n_versions")


LATEST_TRIAL_VERSIONS_SQL = (
    "SELECT "
    + ", ".join(EXPORT_COLUMNS)
    + ", COUNT(DISTINCT exported_at) OVER (PARTITION BY trial_id) AS n_versions FROM trial_export "
    "QUALIFY row_number() OVER (PARTITION BY trial_id ORDER BY exported_at DESC) = 1"
)


# The current rows alone, without the version count.
LATEST_TRIAL_ROWS_SQL = (
    "SELECT * FROM trial_export "
    "QUALIFY row_number() OVER (PARTITION BY trial_id ORDER BY exported_at DESC) = 1"
)


def duplicate_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Captures present more than once, with their number of copies."""
    return duplicate_rows(trial_export(spark, folder), [KEY, CAPTURED], alias="n_copies")


DUPLICATE_EXPORT_ROWS_SQL = (
    "SELECT trial_id, exported_at, COUNT(*) AS n_copies FROM trial_export "
    "GROUP BY ALL HAVING COUNT(*) > 1"
)


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of status changes between consecutive captures of a trial."""
    return transitions(
        trial_export(spark, folder),
        KEY,
        CAPTURED,
        "study_status",
        from_alias="from_status",
        to_alias="to_status",
    )


STATUS_TRANSITIONS_SQL = """
WITH versions AS (SELECT DISTINCT trial_id, exported_at, study_status FROM trial_export),
paired AS (SELECT lag(study_status) OVER w AS from_status, study_status AS to_status,
                  row_number() OVER w AS pos
           FROM versions WINDOW w AS (PARTITION BY trial_id ORDER BY exported_at))
SELECT from_status, to_status, COUNT(*) AS n_transitions FROM paired WHERE pos > 1 GROUP BY 1, 2
"""


RECORD_COLUMNS = [c for c in TEXT_COLUMNS if c != KEY]


def trial_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every field that changed between consecutive captures of a trial, with its old and new value."""
    return change_log(trial_export(spark, folder), KEY, CAPTURED, RECORD_COLUMNS)


_SQL_CHANGES = " UNION ALL ".join(
    f"SELECT trial_id, exported_at, '{c}' AS column_name, previous.exported_at AS previous_exported_at, "
    f"previous.{c} AS old_value, {c} AS new_value FROM paired WHERE previous.{c} IS DISTINCT FROM {c}"
    for c in RECORD_COLUMNS
)
TRIAL_CHANGE_LOG_SQL = f"""
WITH versions AS (SELECT DISTINCT ON (trial_id, exported_at) * FROM trial_export),
ordered AS (SELECT *, lag(versions) OVER (PARTITION BY trial_id ORDER BY exported_at) AS previous,
                   row_number() OVER (PARTITION BY trial_id ORDER BY exported_at) AS pos FROM versions),
paired AS (SELECT * FROM ordered WHERE pos > 1)
{_SQL_CHANGES}
"""


def distinct_trial_type_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Trials per study type, each trial judged by its latest capture."""
    latest = latest_values(trial_export(spark, folder), KEY, CAPTURED, ["study_type"])
    counts = latest.groupBy("study_type").agg(F.count(F.lit(1)).alias("n_trials"))
    return counts.orderBy(*ranking("n_trials", ["study_type"]))


DISTINCT_TRIAL_TYPE_FREQUENCY_SQL = """
WITH latest AS (SELECT * FROM trial_export
                QUALIFY row_number() OVER (PARTITION BY trial_id ORDER BY exported_at DESC) = 1)
SELECT study_type, COUNT(*) AS n_trials FROM latest GROUP BY study_type
ORDER BY n_trials DESC, study_type NULLS LAST
"""


def export_file_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct trials carried by each listed export file (0 and 0 for an empty file).

    The export is reduced to one row per file before it meets the file list,
    so a file that carries most rows costs nothing extra in the join.  The
    join strategy is left to adaptive execution, which sees the reduced side's
    actual size; a size check here would compute the reduction twice.
    """
    per_file = trial_export(spark, folder).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(KEY).alias("n_trials")
    )
    files = export_files(spark, folder).select("file_id", "file_name", "pulled_at")
    joined = files.join(per_file, on="file_id", how="left")
    return joined.select(
        "file_id",
        "file_name",
        "pulled_at",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce("n_trials", F.lit(0)).alias("n_trials"),
    )


EXPORT_FILE_ROW_COUNTS_SQL = """
SELECT f.file_id, f.file_name, f.pulled_at, COUNT(t.file_id) AS n_rows, COUNT(DISTINCT t.trial_id) AS n_trials
FROM export_files f LEFT JOIN trial_export t ON t.file_id = f.file_id
GROUP BY f.file_id, f.file_name, f.pulled_at
"""
