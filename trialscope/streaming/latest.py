"""Upserting streamed export rows into a table of current trial records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trialscope.operators.lookup import fits_broadcast
from trialscope.operators.versions import latest_versions
from trialscope.schema import EXPORT_COLUMNS, EXPORT_SCHEMA
from trialscope.session import job_path, shared_root
from trialscope.sources.tables import TRIAL_EXPORT, table_pattern
from trialscope.streaming.buckets import commit_buckets, read_buckets, touched_buckets
from trialscope.streaming.snapshots import is_committed
from trialscope.streaming.source import export_stream

KEY, CAPTURED = "trial_id", "exported_at"


def merge_latest(
    current: DataFrame | None, batch: DataFrame, max_broadcast_rows: int | None = None
) -> DataFrame:
    """Current records after a batch: per trial the row with the greatest capture time.

    An arriving row replaces the stored one only when it was captured later,
    so a late, older version never overwrites a newer one.  The batch is
    reduced to its latest row per trial and checkpointed.  When its keys fit a
    broadcast, the stored table is merged map-side: each stored row is kept
    unless the batch holds a later capture of its trial, and a batch row wins
    when the stored capture of its trial is missing or older.  The stored
    table is then scanned and written but never shuffled.  Larger batches are
    merged with one shuffle of both sides by trial.
    """
    incoming = latest_versions(batch.select(*EXPORT_COLUMNS), KEY, CAPTURED, count_alias=None)
    if current is None:
        return incoming
    current = current.select(*EXPORT_COLUMNS)
    shared_root(batch.sparkSession)
    incoming = incoming.checkpoint(eager=True)
    keys = incoming.select(F.col(KEY).alias("_k"), F.col(CAPTURED).alias("_t"))
    if not fits_broadcast(keys, max_broadcast_rows):
        return latest_versions(current.unionByName(incoming), KEY, CAPTURED, count_alias=None)
    arriving = F.broadcast(keys)
    kept = current.join(arriving, F.col(KEY) == F.col("_k"), "left").where(
        F.col("_t").isNull() | (F.col(CAPTURED) >= F.col("_t"))
    )
    stored_times = current.join(arriving, F.col(KEY) == F.col("_k"), "left_semi").select(
        F.col(KEY).alias("_k"), F.col(CAPTURED).alias("_stored")
    )
    winners = incoming.join(stored_times, F.col(KEY) == F.col("_k"), "left").where(
        F.col("_stored").isNull() | (F.col(CAPTURED) > F.col("_stored"))
    )
    return kept.select(*EXPORT_COLUMNS).unionByName(winners.select(*EXPORT_COLUMNS))


def _upsert(table: str):
    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if is_committed(spark, table, batch_id):
            return
        if touched := touched_buckets(batch, KEY):
            current = read_buckets(spark, table, EXPORT_SCHEMA, batch_id, touched)
            merged = merge_latest(None if current.isEmpty() else current, batch)
            commit_buckets(merged, KEY, table, batch_id)

    return upsert


def start_latest_versions(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge each micro-batch of export rows into the current-trials table at `table`.

    Trials are kept in hash buckets, and a batch reads and rewrites only those of
    its own trials.  A batch replayed after a restart starts again from the same
    buckets, so no row is lost or applied twice.
    """
    stream = export_stream(spark, source, files_per_batch)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_upsert(table))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_trials(spark: SparkSession, table: str) -> DataFrame:
    return read_buckets(spark, table, EXPORT_SCHEMA)


def streaming_latest_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the export into the current-trials table; returns the table as committed."""
    base = job_path(spark, "streaming-latest-versions", folder)
    source = table_pattern(folder, TRIAL_EXPORT)
    start_latest_versions(spark, source, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return current_trials(spark, f"{base}/table")
