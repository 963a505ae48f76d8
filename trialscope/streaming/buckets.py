"""A table kept in hash buckets of its key, of which each micro-batch rewrites only those it touches.

Every bucket is a folder of its own.  A micro-batch writes new folders for the
buckets with changed rows and then appends their names to a small commit log in a
single file, so a batch counts as a whole or not at all.  Readers take the newest
committed folder of each bucket; the untouched ones stay where they are.  A batch
replayed after a restart finds its id committed, or starts again from the same
folders as before.  Nothing is overwritten or deleted: a storage lifecycle rule has
to remove folders that no bucket uses any more.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.streaming.snapshots import commit_log

# A table keeps the number it began with.  One task writes a bucket, so raise it for tables of many GB.
BUCKETS = 16


def bucket_of(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def touched_buckets(df: DataFrame, key: str) -> set[int]:
    """The buckets that rows of `df` belong to, at most BUCKETS of them."""
    return {row[0] for row in df.select(bucket_of(key)).distinct().collect()}


def bucket_folders(spark: SparkSession, path: str, before: int | None = None) -> dict[int, str]:
    """The newest committed folder of each bucket, by batches below `before` if given."""
    log = commit_log(spark, path)
    if log is None:
        return {}
    log = log if before is None else log.where(F.col("batch_id") < before)
    newest = log.groupBy("bucket").agg(F.max_by("folder", "batch_id"))
    return {bucket: f"{path.rstrip('/')}/{folder}" for bucket, folder in newest.collect()}


def read_buckets(
    spark: SparkSession, path: str, schema, before: int | None = None, only: Collection[int] | None = None
) -> DataFrame:
    """The committed rows of the table, or of the buckets `only`; no rows before the first commit."""
    folders = [folder for bucket, folder in bucket_folders(spark, path, before).items() if only is None or bucket in only]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def commit_buckets(df: DataFrame, key: str, path: str, batch_id: int) -> None:
    """Replace the buckets that `df` has rows for by these rows, as the work of `batch_id`.

    `df` holds whole buckets: all rows that they keep, and the new ones.
    """
    folder = f"batch={batch_id}-{uuid.uuid4().hex}"
    by_bucket = df.withColumn("_bucket", bucket_of(key)).repartition("_bucket")
    by_bucket.write.mode("errorifexists").partitionBy("_bucket").parquet(f"{path.rstrip('/')}/{folder}")
    written = df.sparkSession.read.parquet(f"{path.rstrip('/')}/{folder}").select("_bucket").distinct().collect()
    records = [(batch_id, bucket, f"{folder}/_bucket={bucket}") for (bucket,) in written]
    log = df.sparkSession.createDataFrame(records, "batch_id long, bucket int, folder string")
    log.coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/_commits")
