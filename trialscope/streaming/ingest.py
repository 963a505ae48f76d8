"""Streaming ingest: type export rows as they arrive and append them to a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trialscope.plans.common import typed_export
from trialscope.session import job_path
from trialscope.sources.tables import TRIAL_EXPORT, table_pattern
from trialscope.streaming.source import export_stream


def start_ingest(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append typed export rows from `source` to the Parquet table at `table`.

    The file sink records each committed micro-batch in the table's own log and
    the checkpoint records which input files were consumed, so after a stop or
    a failure the restarted query neither loses nor duplicates rows.
    """
    typed = typed_export(export_stream(spark, source, files_per_batch))
    writer = typed.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table)


def ingest_all(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Consume everything currently at `source` and return the table as read back."""
    start_ingest(spark, source, table, checkpoint, files_per_batch).awaitTermination()
    return spark.read.parquet(table)


def streaming_registry_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the export through typing into a table below the shared folder; returns the table."""
    base = job_path(spark, "streaming-ingest", folder)
    return ingest_all(spark, table_pattern(folder, TRIAL_EXPORT), f"{base}/table", f"{base}/checkpoint")
