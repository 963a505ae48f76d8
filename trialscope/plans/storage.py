"""Persisting the export: as one typed table by year, and as linked tables without packed lists."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from trialscope.functions.lists import split_items
from trialscope.operators.versions import latest_versions
from trialscope.plans.common import load_typed, sql_partial_date
from trialscope.schema import EXPORT_SCHEMA, TYPED_SCHEMA
from trialscope.session import job_path
from trialscope.sources.tables import trial_export
from trialscope.streaming.snapshots import commit_snapshot, committed_folder, last_committed

PARTITION_COLUMN = "completion_year"


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        return bool(spark.read.format("binaryFile").load(path).columns)
    except AnalysisException:
        return False


def _claim(spark: SparkSession, path: str) -> None:
    """Mark a new folder as a table of this module; fail on a folder that holds something else."""
    marker = f"{path.rstrip('/')}/_typed_table"
    if _exists(spark, marker):
        return
    if _exists(spark, path):
        raise FileExistsError(f"{path} exists and holds no table written by this library")
    spark.range(1).write.parquet(marker)


def _replace_table(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Make `rows` the contents of the table at `path`, as a new version beside the older ones."""
    _claim(rows.sparkSession, path)
    newest = last_committed(rows.sparkSession, path)
    commit_snapshot(rows, path, 0 if newest is None else newest + 1, partition_by=partition_by)


def write_typed_table(typed: DataFrame, path: str) -> None:
    """Write typed export rows as Parquet partitioned by completion year.

    Rows without a typed completion date go to the NULL partition.  Every call,
    from whatever application, writes a new version below `path` and then makes
    it the table's contents; older versions stay until someone removes them.
    A folder that holds anything else is refused.  Rows are gathered by year,
    and a year with a large share of the rows is split across several tasks
    instead of landing in one.
    """
    rows = typed.withColumn(PARTITION_COLUMN, F.year("completion_date")).hint("rebalance", PARTITION_COLUMN)
    _replace_table(rows, path, partition_by=[PARTITION_COLUMN])


# The written table: the typed export plus its partition column.
WRITTEN_SCHEMA = StructType([*TYPED_SCHEMA.fields, StructField(PARTITION_COLUMN, IntegerType())])


def partition_row_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows per partition of a table written by `write_typed_table`, as read back.

    The schema is declared, so a table written from no rows reads as empty.
    """
    table = spark.read.schema(WRITTEN_SCHEMA).parquet(committed_folder(spark, path))
    return table.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("n_rows"))


def persist_clean_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Write the typed export below the session's shared folder and describe its partitions."""
    path = job_path(spark, "clean-trials", folder)
    write_typed_table(load_typed(spark, folder), path)
    return partition_row_counts(spark, path)


PERSIST_CLEAN_TRIALS_SQL = (
    f"SELECT CAST(year({sql_partial_date('completion_date')}) AS INTEGER) AS completion_year, COUNT(*) AS n_rows "
    "FROM trial_export GROUP BY 1"
)


LIST_COLUMNS = ["conditions", "interventions", "collaborators", "phases", "locations"]
ITEM_SCHEMA = "trial_id string, position int, item string"


def write_relational_tables(trials: DataFrame, path: str) -> None:
    """Write `trials` (one row per trial) and a table of items for each of its list columns below `path`.

    The tables are named `trials` and as the list columns.  An item row has
    trial_id, position (from 1) and item as written.  Each call replaces the
    contents of all tables; the items are taken from the written trials.
    """
    spark = trials.sparkSession
    _replace_table(trials, f"{path}/trials")
    written = spark.read.schema(EXPORT_SCHEMA).parquet(committed_folder(spark, f"{path}/trials"))
    for name in LIST_COLUMNS:
        items = written.select("trial_id", F.posexplode(split_items(name)).alias("position", "item"))
        _replace_table(items.withColumn("position", F.col("position") + 1), f"{path}/{name}")


def read_list_items(spark: SparkSession, path: str) -> DataFrame:
    """The item tables written by `write_relational_tables` in one, with list_name in front."""
    tables = [
        spark.read.schema(ITEM_SCHEMA)
        .parquet(committed_folder(spark, f"{path}/{name}"))
        .select(F.lit(name).alias("list_name"), "trial_id", "position", "item")
        for name in LIST_COLUMNS
    ]
    return reduce(DataFrame.unionByName, tables)


def registry_relational_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Split the current trials into a trials table and linked item tables, and read the items back."""
    path = job_path(spark, "relational-trials", folder)
    latest = latest_versions(trial_export(spark, folder), "trial_id", "exported_at", count_alias=None)
    write_relational_tables(latest, path)
    return read_list_items(spark, path)


REGISTRY_RELATIONAL_TABLES_SQL = (
    "WITH latest AS (SELECT * FROM trial_export "
    "QUALIFY row_number() OVER (PARTITION BY trial_id ORDER BY exported_at DESC) = 1) "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS list_name, trial_id, CAST(unnest(range(1, len(string_split({c}, '|')) + 1)) AS INTEGER) AS position, "
        f"unnest(string_split({c}, '|')) AS item FROM latest"
        for c in LIST_COLUMNS
    )
)
