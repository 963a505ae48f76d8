"""Coded-field checks against the table of allowed codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from trialscope.operators.quality import domain_violations as violations_of
from trialscope.operators.quality import flag_by_domain
from trialscope.schema import EXPORT_SCHEMA
from trialscope.session import scratch_path
from trialscope.sources.tables import field_domains, trial_export

WHOLE_FIELDS = ["study_type", "study_status", "sex", "funder_type"]
LIST_FIELDS = {"phases": "|", "age": ", "}


def domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Disallowed values of the coded fields with the number of rows holding each."""
    return violations_of(trial_export(spark, folder), field_domains(spark, folder), WHOLE_FIELDS, LIST_FIELDS)


DOMAIN_VIOLATIONS_SQL = """
WITH numbered AS (SELECT row_number() OVER () AS rid, * FROM trial_export),
candidates AS (
  SELECT rid, 'study_type' AS field, study_type AS value FROM numbered
  UNION ALL SELECT rid, 'study_status', study_status FROM numbered
  UNION ALL SELECT rid, 'sex', sex FROM numbered
  UNION ALL SELECT rid, 'funder_type', funder_type FROM numbered
  UNION ALL SELECT rid, 'phases', unnest(string_split(phases, '|')) FROM numbered
  UNION ALL SELECT rid, 'age', unnest(string_split(age, ', ')) FROM numbered)
SELECT c.field, c.value, COUNT(DISTINCT c.rid) AS n_rows
FROM candidates c
WHERE c.value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM field_domains d WHERE d.field = c.field AND d.value = c.value)
GROUP BY 1, 2
"""


def quarantine_shifted_rows(export: DataFrame, domains: DataFrame, path: str) -> tuple[str, str]:
    """Write rows with an allowed (or NULL) study type and the other rows as two tables.

    A study type outside the allowed codes is the mark of a record whose fields
    slid over by one.  One pass writes both tables as partitions of `path`;
    returns the paths of the accepted and the quarantine table.  Each input row
    is written to exactly one of them.
    """
    allowed = domains.where(F.col("field") == "study_type").select("value")
    flagged = flag_by_domain(export, "study_type", allowed, flag="_shifted")
    routed = flagged.withColumn("table", F.when(F.col("_shifted"), "quarantine").otherwise("accepted"))
    routed.drop("_shifted").write.mode("errorifexists").partitionBy("table").parquet(path)
    return f"{path}/table=accepted", f"{path}/table=quarantine"


def shifted_row_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Split the export into accepted and quarantined tables; returns the quarantined rows."""
    path = scratch_path(spark, "shifted-row-quarantine")
    quarantine_shifted_rows(trial_export(spark, folder), field_domains(spark, folder), path)
    # Read through the partitioned folder, so an empty quarantine reads as no rows.
    routed_schema = StructType([*EXPORT_SCHEMA.fields, StructField("table", StringType())])
    tables = spark.read.schema(routed_schema).parquet(path)
    return tables.where(F.col("table") == "quarantine").drop("table")


SHIFTED_ROW_QUARANTINE_SQL = """
SELECT * FROM trial_export
WHERE study_type IS NOT NULL
  AND study_type NOT IN (SELECT value FROM field_domains WHERE field = 'study_type')
"""
