"""A table kept as numbered snapshots, replaced one micro-batch at a time.

Without a transactional table format, a stream that must replace rows writes
each new version of its table to a fresh snapshot folder and then appends the
batch id and folder name to a small commit log.  Readers take the snapshot of
the highest committed batch.  A micro-batch replayed after a restart either
finds its id committed and does nothing, or writes a new folder of its own;
a folder left by an attempt that never committed is simply never read.
Nothing is overwritten or deleted.  Older snapshots stay in place for readers
still using them; a storage lifecycle rule or a periodic clean-up should
remove those older than the newest few.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def _commits(path: str) -> str:
    return f"{path.rstrip('/')}/_commits"


def last_committed(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """Id of the newest committed snapshot (below `before` if given), or None."""
    entry = _newest(spark, path, before)
    return None if entry is None else entry[0]


def commit_log(spark: SparkSession, path: str) -> DataFrame | None:
    """The table's commits so far, or None before the first."""
    try:
        return spark.read.parquet(_commits(path))
    except AnalysisException:
        return None


def _newest(spark: SparkSession, path: str, before: int | None = None) -> tuple[int, str] | None:
    log = commit_log(spark, path)
    if log is None:
        return None
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    row = log.orderBy(F.desc("batch_id")).select("batch_id", "folder").first()
    return None if row is None else (row.batch_id, row.folder)


def committed_folder(spark: SparkSession, path: str, before: int | None = None) -> str | None:
    """Folder of the newest committed snapshot (below `before` if given), or None."""
    entry = _newest(spark, path, before)
    return None if entry is None else f"{path.rstrip('/')}/{entry[1]}"


def is_committed(spark: SparkSession, path: str, batch_id: int) -> bool:
    log = commit_log(spark, path)
    return log is not None and log.where(F.col("batch_id") == batch_id).limit(1).count() > 0


def commit_snapshot(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write `df` as a new snapshot for `batch_id` and record it; a no-op if already committed."""
    spark = df.sparkSession
    if is_committed(spark, path, batch_id):
        return
    folder = f"batch={batch_id}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{path.rstrip('/')}/{folder}")
    record = spark.createDataFrame([(batch_id, folder)], "batch_id long, folder string")
    record.write.mode("append").parquet(_commits(path))


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest committed snapshot, or None when nothing is committed yet."""
    folder = committed_folder(spark, path)
    return None if folder is None else spark.read.parquet(folder)
