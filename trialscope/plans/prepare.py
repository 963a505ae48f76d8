"""Ingest checks and typing of the registry export.

Before any question is answered the export is counted, its raw date text is
checked for day- and month-precision shape, and it is typed; the NULL profile
after typing shows how many values were missing or failed to convert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.functions.parsing import (
    DAY_SHAPE,
    MONTH_SHAPE,
    WHOLE_FRACTION_TEXT,
    is_day_shaped,
    is_month_shaped,
    lenient_int,
    partial_date,
)
from trialscope.operators.profiling import checks_by_group, format_conformance, null_profile, null_share, row_count
from trialscope.operators.quality import parse_failures
from trialscope.plans.common import (
    SQL_DAY_SHAPE,
    SQL_MONTH_SHAPE,
    SQL_TYPED,
    load_typed,
    sql_half_even_percent,
    sql_lenient_int,
    sql_partial_date,
    typed_export,
)
from trialscope.schema import DATE_TEXT_COLUMNS, EXPORT_COLUMNS, TYPED_DATE_COLUMNS, TYPED_INT_COLUMNS
from trialscope.sources.tables import trial_export
from trialscope.sources.views import register

DATE_SHAPES = {"day": DAY_SHAPE, "month": MONTH_SHAPE}


CHECKS_SCHEMA = "column_name string, n_day long, n_month long, n_null long, n_rows long"


def _typed_expr(c: str):
    if c in TYPED_INT_COLUMNS:
        return lenient_int(c)
    if c in TYPED_DATE_COLUMNS:
        return partial_date(c)
    return F.col(c)


def ingest_profile(export: DataFrame) -> DataFrame:
    """One row with the ingest checks, computed in a single scan of the raw export.

    n_rows; per typed date column the day- and month-shaped raw values; and per
    column the NULL count after typing, so failed conversions count as NULL.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in TYPED_DATE_COLUMNS:
        aggs.append(F.count_if(F.col(c).rlike(DAY_SHAPE)).alias(f"{c}_n_day"))
        aggs.append(F.count_if(F.col(c).rlike(MONTH_SHAPE)).alias(f"{c}_n_month"))
    aggs += [F.count_if(_typed_expr(c).isNull()).alias(f"{c}_n_null") for c in export.columns]
    return export.agg(*aggs)


def prepare(spark: SparkSession, folder: str, view: str = "ct1") -> DataFrame:
    """Count, check and type the export, and register the typed table as SQL view `view`.

    The checks run as one aggregate over the raw export.  Their results are the
    view `<view>_checks`: for each `column_name` the number of values that have day
    or month shape before typing and that are NULL after it, and the number of rows.
    The typed table is returned lazily, so every later query still reads only the
    columns it needs.
    """
    export = trial_export(spark, folder)
    profile = ingest_profile(export).first().asDict()
    checks = [(c, profile.get(f"{c}_n_day"), profile.get(f"{c}_n_month"), profile[f"{c}_n_null"], profile["n_rows"]) for c in export.columns]
    register(spark.createDataFrame(checks, CHECKS_SCHEMA), f"{view}_checks")
    return register(typed_export(export), view)


def registry_prepare(spark: SparkSession, folder: str) -> DataFrame:
    """The typed export, every row and column kept, registered as view `ct1`; its ingest checks are view `ct1_checks`."""
    return prepare(spark, folder)


def export_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of export rows, copies and older versions included."""
    return row_count(trial_export(spark, folder))


EXPORT_ROW_COUNT_SQL = "SELECT COUNT(*) AS n_rows FROM trial_export"


def export_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """All rows of the n smallest registry numbers: trial_id, conditions, interventions."""
    export = trial_export(spark, folder)
    first_ids = export.select("trial_id").distinct().orderBy("trial_id").limit(n)
    return export.join(F.broadcast(first_ids), on="trial_id", how="left_semi").select(
        "trial_id", "conditions", "interventions"
    )


EXPORT_PREVIEW_SQL = """
SELECT trial_id, conditions, interventions FROM trial_export
WHERE trial_id IN (SELECT DISTINCT trial_id FROM trial_export ORDER BY trial_id LIMIT 5)
"""


def partial_date_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Start and completion dates of every row typed from day- or month-precision text."""
    export = trial_export(spark, folder)
    return export.select(
        "trial_id",
        "exported_at",
        partial_date("start_date").alias("start_date"),
        partial_date("completion_date").alias("completion_date"),
    )


PARTIAL_DATE_PARSE_SQL = f"""
SELECT trial_id, exported_at, {sql_partial_date('start_date')} AS start_date,
       {sql_partial_date('completion_date')} AS completion_date
FROM trial_export
"""


def null_profile_query(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count of every column of the typed export, in one row."""
    return null_profile(load_typed(spark, folder))


NULL_PROFILE_SQL = (
    f"WITH {SQL_TYPED} SELECT "
    + ", ".join(f"COUNT(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in EXPORT_COLUMNS)
    + " FROM typed"
)


def null_share_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per column of the typed export: NULL count, row count and NULL share in percent."""
    return null_share(load_typed(spark, folder))


NULL_SHARE_PROFILE_SQL = (
    f"WITH {SQL_TYPED}, counts AS (SELECT COUNT(*) AS n_rows, "
    + ", ".join(f"COUNT(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in EXPORT_COLUMNS)
    + " FROM typed), long AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS n_null, n_rows FROM counts" for c in EXPORT_COLUMNS)
    + ") SELECT column_name, n_null, n_rows, CASE WHEN n_rows > 0 THEN 100.0 * n_null / n_rows END AS pct_null FROM long"
)


def date_format_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """Day- and month-shaped raw start and completion dates and their share of all rows."""
    return format_conformance(trial_export(spark, folder), TYPED_DATE_COLUMNS, DATE_SHAPES)


def date_conformance_all_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Shape conformance of all five raw date columns."""
    return format_conformance(trial_export(spark, folder), DATE_TEXT_COLUMNS, DATE_SHAPES)


def _sql_conformance(cols: list[str]) -> str:
    parts = []
    for c in cols:
        day = f"COUNT(*) FILTER (WHERE regexp_matches({c}, '{SQL_DAY_SHAPE}'))"
        month = f"COUNT(*) FILTER (WHERE regexp_matches({c}, '{SQL_MONTH_SHAPE}'))"
        parts.append(f"SELECT '{c}' AS column_name, {day} AS n_day, {month} AS n_month, COUNT(*) AS n_rows FROM trial_export")
    return (
        "WITH c AS (" + " UNION ALL ".join(parts) + ") SELECT column_name, n_day, n_month, "
        "n_day + n_month AS n_conforming, n_rows, "
        + sql_half_even_percent("n_day + n_month", "n_rows")
        + " AS pct FROM c"
    )


DATE_FORMAT_CONFORMANCE_SQL = _sql_conformance(TYPED_DATE_COLUMNS)
DATE_CONFORMANCE_ALL_COLUMNS_SQL = _sql_conformance(DATE_TEXT_COLUMNS)


def enrollment_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Raw enrollment texts that are no whole number, most frequent first; a point without digits after it counts as a fault."""
    failures = parse_failures(trial_export(spark, folder), ["enrollment"], lambda c: lenient_int(c, WHOLE_FRACTION_TEXT))
    return failures.select(F.col("raw_value").alias("enrollment_text"), "n_rows").orderBy(
        F.desc("n_rows"), F.asc("enrollment_text")
    )


ENROLLMENT_PARSE_FAILURES_SQL = f"""
SELECT enrollment AS enrollment_text, COUNT(*) AS n_rows FROM trial_export
WHERE enrollment IS NOT NULL AND {sql_lenient_int('enrollment', '+')} IS NULL
GROUP BY enrollment ORDER BY n_rows DESC, enrollment_text
"""


def date_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Raw start and completion date texts that do not become dates, with row counts."""
    return parse_failures(trial_export(spark, folder), TYPED_DATE_COLUMNS, partial_date)


DATE_PARSE_FAILURES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS raw_value, COUNT(*) AS n_rows FROM trial_export "
    f"WHERE {c} IS NOT NULL AND {sql_partial_date(c)} IS NULL GROUP BY {c}"
    for c in TYPED_DATE_COLUMNS
)


REGISTRY_PREPARE_SQL = f"WITH {SQL_TYPED} SELECT * FROM typed"


def export_file_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file and column: rows, NULLs after typing and well-shaped dates, to find files with bad data."""
    typed = {c: _typed_expr(c) for c in EXPORT_COLUMNS}
    shaped = {c: is_day_shaped(c) | is_month_shaped(c) for c in TYPED_DATE_COLUMNS}
    return checks_by_group(trial_export(spark, folder), "file_id", typed, shaped)


def _sql_file_check(c: str) -> str:
    fit = "CAST(NULL AS BIGINT)"
    if c in TYPED_DATE_COLUMNS:
        fit = f"COUNT(*) FILTER (regexp_matches(r.{c}, '{SQL_DAY_SHAPE}') OR regexp_matches(r.{c}, '{SQL_MONTH_SHAPE}'))"
    value = {"enrollment": sql_lenient_int, **dict.fromkeys(TYPED_DATE_COLUMNS, sql_partial_date)}.get(c, str)(f"r.{c}")
    return (
        f"SELECT r.file_id, '{c}' AS column_name, COUNT(*) AS n_rows, COUNT_IF({value} IS NULL) AS n_null, "
        f"{fit} AS n_conforming FROM trial_export r GROUP BY r.file_id"
    )


EXPORT_FILE_CHECKS_SQL = (
    f"SELECT *, {sql_half_even_percent('n_conforming', 'n_rows')} AS pct_conforming FROM ("
    + " UNION ALL ".join(map(_sql_file_check, EXPORT_COLUMNS))
    + ")"
)
