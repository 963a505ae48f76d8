"""Bringing a table of current trials up to date as export files arrive, with a report of what each file did.

All files that are not loaded yet are loaded in one pass, in their order.  A load
writes the new table of trials and the quarantined rows to folders of its own and
then commits the load report, which names these folders.  So a load counts as a whole
or not at all, and a file in the report is never loaded again.  Nothing is
overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialscope.operators.lookup import bounded_broadcast
from trialscope.operators.quality import flag_by_domain
from trialscope.operators.versions import latest_versions
from trialscope.schema import EXPORT_SCHEMA
from trialscope.session import job_path, shared_root
from trialscope.sources.tables import export_files, field_domains, trial_export
from trialscope.streaming.snapshots import commit_snapshot, committed_folder, last_committed

COUNTS = ["n_rows", "n_quarantined", "n_new", "n_renewed", "n_unchanged"]
REPORT = "file_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", load long, folder string"


def load_report(spark: SparkSession, path: str) -> DataFrame:
    """What each loaded file added, renewed or had rejected; `load` and `folder` tell which load took it and where."""
    folder = committed_folder(spark, f"{path}/report")
    return spark.read.schema(REPORT).parquet(folder) if folder else spark.createDataFrame([], REPORT)


def current_trials(spark: SparkSession, path: str) -> DataFrame:
    """The latest accepted row of every trial."""
    newest = load_report(spark, path).agg(F.max_by("folder", "load")).first()[0]
    return spark.read.schema(EXPORT_SCHEMA).parquet(f"{path}/{newest}/trials") if newest else spark.createDataFrame([], EXPORT_SCHEMA)


def quarantined_rows(spark: SparkSession, path: str) -> DataFrame:
    """All rows that were rejected so far."""
    folders = [f"{path}/{row[0]}/quarantined" for row in load_report(spark, path).select("folder").distinct().collect()]
    return spark.read.schema(EXPORT_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], EXPORT_SCHEMA)


def load_files(rows: DataFrame, files: DataFrame, study_types: DataFrame, path: str) -> None:
    """Load the files of `rows` (the export) and `files` (file_id, pulled_at) that the table at `path` does not have.

    Files load in the order of pulled_at, then file_id; those that `files` lacks
    come last.  Rows whose study_type is neither NULL nor a `value` of `study_types`
    are quarantined.  A trial's row is replaced by one with a later exported_at.
    """
    spark = rows.sparkSession
    shared_root(spark)
    loaded = load_report(spark, path)
    arrived = files.select("file_id", "pulled_at").unionByName(rows.select("file_id").distinct(), allowMissingColumns=True)
    arrived = arrived.groupBy("file_id").agg(F.min("pulled_at").alias("pulled_at")).join(loaded, "file_id", "left_anti").checkpoint()
    if arrived.isEmpty():
        return
    number = (last_committed(spark, f"{path}/report") or 0) + 1
    folder = f"load={number}-{uuid.uuid4().hex}"
    stored = current_trials(spark, path)

    new_rows = rows.join(bounded_broadcast(arrived.select("file_id")), "file_id", "left_semi").select(*EXPORT_SCHEMA.names)
    flagged = flag_by_domain(new_rows, "study_type", study_types, flag="rejected")
    flagged.where("rejected").drop("rejected").write.parquet(f"{path}/{folder}/quarantined")
    accepted = flagged.where("NOT rejected").drop("rejected")
    latest_versions(stored.unionByName(accepted), "trial_id", "exported_at", None).write.parquet(f"{path}/{folder}/trials")

    # One row per trial and file, so the windows hold no more rows than there are files.
    captures = accepted.groupBy("trial_id", "file_id").agg(F.max("exported_at").alias("captured"))
    in_order = captures.join(bounded_broadcast(arrived), "file_id").join(
        stored.select("trial_id", F.col("exported_at").alias("stored")), "trial_id", "left"
    )
    earlier = Window.partitionBy("trial_id").orderBy(F.asc_nulls_last("pulled_at"), "file_id").rowsBetween(Window.unboundedPreceding, -1)
    before = in_order.withColumn("before", F.greatest("stored", F.max("captured").over(earlier)))
    steps = before.groupBy("file_id").agg(
        F.count_if(F.col("before").isNull()).alias("n_new"),
        F.count_if(F.col("captured") > F.col("before")).alias("n_renewed"),
        F.count_if(F.col("captured") <= F.col("before")).alias("n_unchanged"),
    )
    sizes = flagged.groupBy("file_id").agg(F.count("*").alias("n_rows"), F.count_if("rejected").alias("n_quarantined"))
    report = arrived.join(sizes, "file_id", "left").join(steps, "file_id", "left").fillna(0, COUNTS)
    report = report.select("file_id", *COUNTS, F.lit(number).cast("long").alias("load"), F.lit(folder).alias("folder"))
    commit_snapshot(loaded.unionByName(report), f"{path}/report", number)


def registry_file_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load all export files into a table of current trials below the shared folder; returns what each file did."""
    path = job_path(spark, "registry-refresh", folder)
    study_types = field_domains(spark, folder).where("field = 'study_type'")
    load_files(trial_export(spark, folder), export_files(spark, folder), study_types, path)
    return load_report(spark, path).select("file_id", *COUNTS)


REGISTRY_FILE_REFRESH_SQL = """
WITH files AS (SELECT file_id, min(pulled_at) AS pulled_at
               FROM (SELECT file_id, pulled_at FROM export_files UNION ALL SELECT file_id, NULL FROM trial_export) GROUP BY 1),
judged AS (SELECT *, study_type IS NOT NULL AND study_type NOT IN (SELECT value FROM field_domains WHERE field = 'study_type') AS rejected
           FROM trial_export),
captures AS (SELECT trial_id, file_id, max(exported_at) AS captured FROM judged WHERE NOT rejected GROUP BY 1, 2),
steps AS (SELECT file_id, captured, max(captured) OVER (PARTITION BY trial_id ORDER BY pulled_at NULLS LAST, file_id
                                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
          FROM captures JOIN files USING (file_id))
SELECT file_id, (SELECT COUNT(*) FROM judged j WHERE j.file_id = f.file_id) AS n_rows,
       (SELECT COUNT(*) FROM judged j WHERE j.file_id = f.file_id AND rejected) AS n_quarantined,
       (SELECT COUNT(*) FROM steps s WHERE s.file_id = f.file_id AND before IS NULL) AS n_new,
       (SELECT COUNT(*) FROM steps s WHERE s.file_id = f.file_id AND captured > before) AS n_renewed,
       (SELECT COUNT(*) FROM steps s WHERE s.file_id = f.file_id AND captured <= before) AS n_unchanged
FROM files f
"""
