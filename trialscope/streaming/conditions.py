"""The number of current trials per condition, kept up to date while new versions of trials arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trialscope.functions.lists import drop_empty, split_items
from trialscope.operators.versions import latest_values
from trialscope.session import job_path, shared_root
from trialscope.sources.tables import TRIAL_EXPORT, table_pattern
from trialscope.streaming.buckets import commit_buckets, read_buckets, touched_buckets
from trialscope.streaming.snapshots import is_committed
from trialscope.streaming.source import export_stream

RECRUITING = "RECRUITING"
VERSIONS = "trial_id string, exported_at timestamp_ntz, conditions string, study_status string"
COUNTS = "condition string, n_trials long, n_recruiting long"


def _items(conditions: str, status: str, sign: int) -> Column:
    """For each distinct item of a version what it adds to the counts, or takes back."""
    recruiting = F.when(F.col(status) == RECRUITING, sign).otherwise(0).cast("long")
    items = F.array_distinct(drop_empty(split_items(conditions)))
    each = F.transform(items, lambda item: F.struct(item.alias("condition"), F.lit(sign).cast("long").alias("n_trials"), recruiting.alias("n_recruiting")))
    return F.coalesce(each, F.array().cast(f"array<struct<{COUNTS.replace(' ', ':').replace(',:', ',')}>>"))


def _update(table: str):
    versions, counts = f"{table}/versions", f"{table}/counts"

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if is_committed(spark, versions, batch_id):
            return
        shared_root(spark)
        newest = latest_values(batch, "trial_id", "exported_at", ["exported_at", "conditions", "study_status"]).checkpoint()
        stored = read_buckets(spark, versions, VERSIONS, batch_id, touched_buckets(newest, "trial_id"))
        old = stored.select("trial_id", *(F.col(c).alias(f"old_{c}") for c in ("exported_at", "conditions", "study_status")))
        newer = F.col("old_exported_at").isNull() | (F.col("exported_at") > F.col("old_exported_at"))
        changed = newest.join(old, "trial_id", "left").where(newer).checkpoint()
        if changed.isEmpty():
            return

        # The counts are committed first: if the job stops in between, the replayed batch sees the same old versions.
        if not is_committed(spark, counts, batch_id):
            steps = F.concat(_items("conditions", "study_status", 1), _items("old_conditions", "old_study_status", -1))
            delta = changed.select(F.inline(steps)).groupBy("condition").agg(
                F.sum("n_trials").alias("n_trials"), F.sum("n_recruiting").alias("n_recruiting")
            )
            delta = delta.checkpoint()
            if touched := touched_buckets(delta, "condition"):
                both = read_buckets(spark, counts, COUNTS, batch_id, touched).union(delta)
                summed = both.groupBy("condition").agg(F.sum("n_trials").alias("n_trials"), F.sum("n_recruiting").alias("n_recruiting"))
                commit_buckets(summed, "condition", counts, batch_id)
        new = changed.select(*newest.columns)
        touched = touched_buckets(new, "trial_id")
        kept = read_buckets(spark, versions, VERSIONS, batch_id, touched).join(new.select("trial_id"), "trial_id", "left_anti")
        commit_buckets(kept.unionByName(new), "trial_id", versions, batch_id)

    return update


def start_current_conditions(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep counts of current trials per condition in the folder `table`.

    A version that replaces another one takes back what that added; one that
    arrives after a newer one changes nothing.  Each micro-batch reads and
    rewrites only the buckets of the trials and conditions that it changes.
    """
    stream = export_stream(spark, source, files_per_batch).select("trial_id", "exported_at", "conditions", "study_status")
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_update(table))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_conditions(spark: SparkSession, table: str) -> DataFrame:
    """Trials and recruiting trials per condition that some current version lists."""
    return read_buckets(spark, f"{table}/counts", COUNTS).where("n_trials > 0")


def streaming_current_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the export into counts of current trials per condition; returns the counts."""
    base = job_path(spark, "streaming-current-conditions", folder)
    source = table_pattern(folder, TRIAL_EXPORT)
    start_current_conditions(spark, source, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return current_conditions(spark, f"{base}/table")


CURRENT_CONDITIONS_SQL = """
WITH latest AS (SELECT trial_id, conditions, study_status FROM trial_export
                QUALIFY row_number() OVER (PARTITION BY trial_id ORDER BY exported_at DESC) = 1),
items AS (SELECT DISTINCT trial_id, study_status, unnest(string_split(conditions, '|')) AS condition FROM latest)
SELECT condition, COUNT(*) AS n_trials, COUNT(*) FILTER (study_status = 'RECRUITING') AS n_recruiting
FROM items WHERE condition <> '' GROUP BY condition
"""
