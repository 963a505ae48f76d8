"""A continuously updated yearly count of a keyword cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trialscope.plans.cohorts import completed_mentioning
from trialscope.plans.common import typed_export
from trialscope.session import job_path
from trialscope.sources.tables import TRIAL_EXPORT, table_pattern
from trialscope.streaming.snapshots import commit_snapshot, read_current
from trialscope.streaming.source import export_stream


def start_yearly_trend(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    keyword: str = "diabetes",
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep completed-cohort counts per completion year up to date as rows arrive.

    The counts live in the query's state store (one entry per year), so late
    rows are added to their year whenever they come and a restart resumes
    from the checkpointed state without counting a row twice.  After each
    micro-batch the full, small result is committed as a new snapshot.
    """
    typed = typed_export(export_stream(spark, source, files_per_batch))
    cohort = completed_mentioning(typed, keyword)
    counts = cohort.groupBy(F.year("completion_date").alias("year")).agg(F.count(F.lit(1)).alias("n_studies"))
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: commit_snapshot(batch, table, batch_id))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_trend(spark: SparkSession, table: str) -> DataFrame:
    current = read_current(spark, table)
    if current is None:
        return spark.createDataFrame([], "year int, n_studies bigint")
    return current.orderBy(F.desc("year"))


def streaming_diabetes_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the export into the completed-diabetes count per completion year; returns the current counts."""
    base = job_path(spark, "streaming-diabetes-trend", folder)
    source = table_pattern(folder, TRIAL_EXPORT)
    start_yearly_trend(spark, source, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return current_trend(spark, f"{base}/table")
