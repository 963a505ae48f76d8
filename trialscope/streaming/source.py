"""Reading export rows as a stream of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialscope.schema import EXPORT_SCHEMA


def export_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Export rows from the Parquet files at `source` (a folder or a file), as a stream.

    The schema is declared, so no file is read to infer it.  Each micro-batch
    takes at most `files_per_batch` new files; files already consumed are
    remembered in the query's checkpoint and never read twice.
    """
    reader = spark.readStream.schema(EXPORT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)
