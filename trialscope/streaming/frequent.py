"""The conditions that make up a notable part of each capture month, kept up to date while export rows arrive.

The state is one frequent-items sketch per month: it holds at most `TRACKED`
conditions, however many there are, and sketches of different batches add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trialscope.functions.lists import drop_empty, split_items
from trialscope.session import job_path, shared_root
from trialscope.sources.tables import TRIAL_EXPORT, table_pattern
from trialscope.streaming.buckets import commit_buckets, read_buckets, touched_buckets
from trialscope.streaming.snapshots import is_committed
from trialscope.streaming.source import export_stream

# Counts are off by less than 4 / TRACKED of a month's items, here 0.04%.
TRACKED = 10_000
# A condition with this share of a month's items is frequent; the error lets in none below 0.8% and misses none above 1%.
FREQUENT = 0.009
STATE = "month date, sketch struct<sketch:binary,maxItemsTracked:int,itemDataType:string,itemDataTypeDDL:string>, n_items long"


def _update(table: str):
    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if is_committed(spark, table, batch_id):
            return
        shared_root(spark)
        items = batch.select(
            F.trunc("exported_at", "month").alias("month"), F.explode(drop_empty(split_items("conditions"))).alias("condition")
        )
        sketch = F.expr(f"approx_top_k_accumulate(condition, {TRACKED})").alias("sketch")
        new = items.groupBy("month").agg(sketch, F.count("*").alias("n_items")).checkpoint()
        if touched := touched_buckets(new, "month"):
            both = read_buckets(spark, table, STATE, batch_id, touched).union(new)
            merged = F.expr(f"approx_top_k_combine(sketch, {TRACKED})").alias("sketch")
            commit_buckets(both.groupBy("month").agg(merged, F.sum("n_items").alias("n_items")), "month", table, batch_id)

    return update


def start_frequent_conditions(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep a sketch of the listed conditions per capture month in the folder `table`.

    Late rows count in their own month.  A batch replayed after a restart counts once.
    """
    stream = export_stream(spark, source, files_per_batch).select("exported_at", "conditions")
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_update(table))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def frequent_conditions(spark: SparkSession, table: str) -> DataFrame:
    """The conditions that make up about 1% or more of a month's items, with their frequency."""
    state = read_buckets(spark, table, STATE)
    # No more than 1 / FREQUENT conditions can have that share.
    top = state.select("month", "n_items", F.expr(f"inline(approx_top_k_estimate(sketch, {round(1 / FREQUENT) + 10}))"))
    return top.where(F.col("count") >= FREQUENT * F.col("n_items")).select(
        "month", F.col("item").alias("condition"), F.col("count").alias("frequency")
    )


def streaming_frequent_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the export into sketches per capture month; returns each month's frequent conditions."""
    base = job_path(spark, "streaming-frequent-conditions", folder)
    source = table_pattern(folder, TRIAL_EXPORT)
    start_frequent_conditions(spark, source, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return frequent_conditions(spark, f"{base}/table")
