"""The whole analysis from an export file in one job.

Ingest the CSV export once and write it to a Parquet table, so the multi-line
CSV (which one task must read per file) is parsed only once and later steps
survive executor loss without re-reading it.  The ingest profile and the
answers to the four questions are then computed from that table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.operators.durations import with_duration
from trialscope.operators.frequency import top_items
from trialscope.plans.cohorts import completed_mentioning
from trialscope.plans.common import typed_export
from trialscope.plans.prepare import ingest_profile
from trialscope.session import scratch_path
from trialscope.sources.csv_files import read_export_csv



def _section(df: DataFrame, section: str, label: Column, value: Column) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        label.cast("string").alias("label"),
        value.cast("double").alias("value"),
    )


def _counts(df: DataFrame, key: Column) -> DataFrame:
    return df.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("n"))


def analysis_report(spark: SparkSession, export: DataFrame, work_path: str) -> DataFrame:
    """Profile and answers for an export, as (section, label, value) rows.

    Sections: `profile` (row count, date conformance counts, NULL counts after
    typing), `study_types` (question 1), `top_conditions` (question 2),
    `mean_duration` and `duration_distribution` (question 3) and
    `diabetes_by_year` (question 4).  `work_path` receives the ingested rows.
    The sections are one union, computed together when the result is read.
    """
    export.write.mode("errorifexists").parquet(work_path)
    raw = spark.read.parquet(work_path)
    typed = typed_export(raw)
    checks = ingest_profile(raw)
    profile = checks.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).alias("v")) for c in checks.columns]))
    )
    durations = with_duration(typed, "start_date", "completion_date")
    cohort = completed_mentioning(typed, "diabetes")
    parts = [
        _section(profile, "profile", F.col("k"), F.col("v")),
        _section(_counts(typed, F.col("study_type")), "study_types", F.col("key"), F.col("n")),
        _section(
            top_items(typed, "conditions", 10, alias="c"), "top_conditions", F.col("c"), F.col("frequency")
        ),
        _section(
            durations.agg(F.round(F.avg("duration"), 0).alias("m")), "mean_duration", F.lit(None), F.col("m")
        ),
        _section(_counts(durations, F.col("duration")), "duration_distribution", F.col("key"), F.col("n")),
        _section(_counts(cohort, F.year("completion_date")), "diabetes_by_year", F.col("key"), F.col("n")),
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


def analysis_report_from_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Run `analysis_report` on the export CSV files at `csv_path`."""
    return analysis_report(spark, read_export_csv(spark, csv_path), scratch_path(spark, "typed-export"))
