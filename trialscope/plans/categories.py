"""Frequencies of categorical fields, list fields and date-derived years.

Study type frequency is the first question of the analysis; the others apply
the same counting to the remaining coded and list fields of the export.  Every
count includes repeated rows and older versions unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.functions.calendar import half_even_percent
from trialscope.functions.lists import intervention_type, item_count, site_country, split_items
from trialscope.functions.parsing import WHOLE_FRACTION_TEXT, lenient_int, strict_date
from trialscope.operators.frequency import explode_items, frequency, ranking, top_items
from trialscope.plans.common import SQL_TYPED, load_typed, sql_half_even_percent, sql_lenient_int, sql_strict_date
from trialscope.operators.lookup import bounded_broadcast
from trialscope.sources.tables import field_domains, trial_export


def study_type_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per study type as written (junk and NULL included), most frequent first."""
    return frequency(trial_export(spark, folder), "study_type")


STUDY_TYPE_FREQUENCY_SQL = """
SELECT study_type, COUNT(*) AS frequency FROM trial_export GROUP BY study_type
ORDER BY frequency DESC, study_type NULLS LAST
"""


def study_type_share(spark: SparkSession, folder: str) -> DataFrame:
    """Study type frequencies with each type's whole percentage of all rows.

    The row total is a scalar subquery: Spark computes it once and inlines it,
    so no step gathers the groups into one task.
    """
    export = trial_export(spark, folder)
    total = export.select(F.count(F.lit(1))).scalar()
    counts = export.groupBy("study_type").agg(F.count(F.lit(1)).alias("frequency"))
    return counts.select(
        "study_type", "frequency", half_even_percent(F.col("frequency"), total).alias("pct")
    ).orderBy(*ranking("frequency", ["study_type"]))


STUDY_TYPE_SHARE_SQL = f"""
SELECT study_type, COUNT(*) AS frequency,
       {sql_half_even_percent('COUNT(*)', '(SELECT COUNT(*) FROM trial_export)')} AS pct
FROM trial_export GROUP BY study_type ORDER BY frequency DESC, study_type NULLS LAST
"""


def study_status_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per study status as written (NULL a group), most frequent first."""
    return frequency(trial_export(spark, folder), "study_status")


STUDY_STATUS_FREQUENCY_SQL = """
SELECT study_status, COUNT(*) AS frequency FROM trial_export GROUP BY study_status
ORDER BY frequency DESC, study_status NULLS LAST
"""


def sponsor_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per lead sponsor; a sponsor with a tenth of all rows is absorbed by map-side counting."""
    return frequency(trial_export(spark, folder), "sponsor")


SPONSOR_FREQUENCY_SQL = """
SELECT sponsor, COUNT(*) AS frequency FROM trial_export GROUP BY sponsor
ORDER BY frequency DESC, sponsor NULLS LAST
"""


def phase_item_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each phase code across all phase lists, most frequent first."""
    items = explode_items(trial_export(spark, folder), "phases", "phase")
    return frequency(items, "phase")


PHASE_ITEM_FREQUENCY_SQL = """
SELECT phase, COUNT(*) AS frequency
FROM (SELECT unnest(string_split(phases, '|')) AS phase FROM trial_export)
GROUP BY phase ORDER BY frequency DESC, phase NULLS LAST
"""


def intervention_type_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Intervention items per type, the code before the first colon (NULL without one)."""
    items = explode_items(trial_export(spark, folder), "interventions", "item")
    typed = items.select(intervention_type(F.col("item")).alias("intervention_type"))
    return frequency(typed, "intervention_type")


INTERVENTION_TYPE_FREQUENCY_SQL = """
SELECT CASE WHEN strpos(item, ':') > 0 THEN split_part(item, ':', 1) END AS intervention_type,
       COUNT(*) AS frequency
FROM (SELECT unnest(string_split(interventions, '|')) AS item FROM trial_export)
GROUP BY intervention_type ORDER BY frequency DESC, intervention_type NULLS LAST
"""


def top_interventions(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most frequent intervention items as written, every occurrence counted."""
    return top_items(trial_export(spark, folder), "interventions", k, alias="intervention")


TOP_INTERVENTIONS_SQL = """
SELECT intervention, COUNT(*) AS frequency
FROM (SELECT unnest(string_split(interventions, '|')) AS intervention FROM trial_export)
GROUP BY intervention ORDER BY frequency DESC, intervention LIMIT 10
"""


def top_location_countries(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The countries named by the most rows; each row counts a country once."""
    export = trial_export(spark, folder)
    countries = F.array_distinct(
        F.filter(F.transform(split_items("locations"), site_country), lambda c: c.isNotNull())
    )
    per_row = export.select(F.explode(countries).alias("country"))
    counts = per_row.groupBy("country").agg(F.count(F.lit(1)).alias("n_trials"))
    return counts.orderBy(*ranking("n_trials", ["country"])).limit(k)


TOP_LOCATION_COUNTRIES_SQL = """
WITH numbered AS (
  SELECT row_number() OVER () AS rid, locations FROM trial_export WHERE locations IS NOT NULL),
sites AS (SELECT rid, unnest(string_split(locations, '|')) AS site FROM numbered),
countries AS (
  SELECT DISTINCT rid,
    CASE WHEN strpos(site, ', ') > 0
          AND strpos(substr(site, strpos(site, ', ') + 2), ', ') > 0
    THEN substr(substr(site, strpos(site, ', ') + 2),
                strpos(substr(site, strpos(site, ', ') + 2), ', ') + 2) END AS country
  FROM sites)
SELECT country, COUNT(*) AS n_trials FROM countries WHERE country IS NOT NULL
GROUP BY country ORDER BY n_trials DESC, country LIMIT 20
"""


def sites_per_trial_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per number of listed sites; NULL locations count as 0 sites."""
    export = trial_export(spark, folder)
    n_sites = F.coalesce(item_count("locations"), F.lit(0)).cast("int")
    counts = export.groupBy(n_sites.alias("n_sites")).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.orderBy("n_sites")


SITES_PER_TRIAL_DISTRIBUTION_SQL = """
SELECT CAST(COALESCE(len(string_split(locations, '|')), 0) AS INTEGER) AS n_sites, COUNT(*) AS n_rows
FROM trial_export GROUP BY n_sites ORDER BY n_sites
"""


def enrollment_by_study_type(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, rows with a typed enrollment, and their total and mean enrollment per study type."""
    export = trial_export(spark, folder).select("study_type", lenient_int("enrollment", WHOLE_FRACTION_TEXT).alias("enrollment"))
    return export.groupBy("study_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("enrollment").alias("n_enrollment"),
        F.sum(F.col("enrollment").cast("bigint")).alias("total_enrollment"),
        F.avg("enrollment").alias("mean_enrollment"),
    )


ENROLLMENT_BY_STUDY_TYPE_SQL = f"""
WITH typed AS (SELECT study_type, {sql_lenient_int('enrollment', '+')} AS enrollment FROM trial_export)
SELECT study_type, COUNT(*) AS n_rows, COUNT(enrollment) AS n_enrollment,
       CAST(SUM(enrollment) AS BIGINT) AS total_enrollment, AVG(enrollment) AS mean_enrollment
FROM typed GROUP BY study_type
"""


def completion_year_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per completion year and status as written, for rows with a typed completion date."""
    typed = load_typed(spark, folder).where(F.col("completion_date").isNotNull())
    return typed.groupBy(F.year("completion_date").alias("year"), "study_status").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


COMPLETION_YEAR_BY_STATUS_SQL = f"""
WITH {SQL_TYPED}
SELECT CAST(year(completion_date) AS INTEGER) AS year, study_status, COUNT(*) AS n_rows
FROM typed WHERE completion_date IS NOT NULL GROUP BY 1, 2
"""


def start_year_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per typed start year, latest first."""
    typed = load_typed(spark, folder).where(F.col("start_date").isNotNull())
    counts = typed.groupBy(F.year("start_date").alias("year")).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.orderBy(F.desc("year"))


START_YEAR_TREND_SQL = f"""
WITH {SQL_TYPED}
SELECT CAST(year(start_date) AS INTEGER) AS year, COUNT(*) AS n_rows
FROM typed WHERE start_date IS NOT NULL GROUP BY 1 ORDER BY year DESC
"""


def first_posted_year_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct trials per year of first posting (a trial counts in each year its versions name)."""
    export = trial_export(spark, folder)
    posted = export.select(F.year(strict_date("first_posted")).alias("year"), "trial_id")
    counts = posted.where(F.col("year").isNotNull()).groupBy("year").agg(
        F.count_distinct("trial_id").alias("n_trials")
    )
    return counts.orderBy(F.desc("year"))


FIRST_POSTED_YEAR_TREND_SQL = f"""
SELECT CAST(year({sql_strict_date('first_posted')}) AS INTEGER) AS year, COUNT(DISTINCT trial_id) AS n_trials
FROM trial_export WHERE {sql_strict_date('first_posted')} IS NOT NULL GROUP BY 1 ORDER BY year DESC
"""


def export_capture_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per whole-day lag from last update date to the capture date (may be negative)."""
    export = trial_export(spark, folder)
    updated = strict_date("last_update_posted")
    lag = F.datediff(F.to_date("exported_at"), updated).cast("int")
    counts = export.where(updated.isNotNull()).groupBy(lag.alias("lag_days")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return counts.orderBy("lag_days")


EXPORT_CAPTURE_LAG_SQL = f"""
SELECT CAST(CAST(exported_at AS DATE) - {sql_strict_date('last_update_posted')} AS INTEGER) AS lag_days,
       COUNT(*) AS n_rows
FROM trial_export WHERE {sql_strict_date('last_update_posted')} IS NOT NULL
GROUP BY 1 ORDER BY lag_days
"""


def funder_type_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per lead sponsor class as written, flagged when the class is not an allowed code.

    The allowed codes come from the domain table; the export is counted first,
    so the lookup meets one row per distinct class.
    """
    counts = trial_export(spark, folder).groupBy("funder_type").agg(F.count(F.lit(1)).alias("frequency"))
    allowed = (
        field_domains(spark, folder)
        .where(F.col("field") == "funder_type")
        .select(F.col("value").alias("funder_type"), F.lit(True).alias("_allowed"))
        .distinct()
    )
    flagged = counts.join(bounded_broadcast(allowed), on="funder_type", how="left").select(
        "funder_type", "frequency", F.coalesce("_allowed", F.col("funder_type").isNull()).alias("allowed")
    )
    return flagged.orderBy(*ranking("frequency", ["funder_type"]))


FUNDER_TYPE_FREQUENCY_SQL = """
SELECT funder_type, COUNT(*) AS frequency,
       funder_type IS NULL OR funder_type IN (SELECT value FROM field_domains WHERE field = 'funder_type') AS allowed
FROM trial_export GROUP BY funder_type ORDER BY frequency DESC, funder_type NULLS LAST
"""


def enrollment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per number of decimal digits of the typed enrollment, to spot placeholders and outliers.

    digits counts the digits of the absolute value (0 has one digit); rows
    whose enrollment is missing or does not convert form the NULL group.
    Each group also reports its smallest and largest enrollment.
    """
    typed = load_typed(spark, folder)
    digits = F.length(F.abs(F.col("enrollment").cast("bigint")).cast("string")).cast("int")
    counts = typed.groupBy(digits.alias("digits")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("enrollment").alias("min_enrollment"),
        F.max("enrollment").alias("max_enrollment"),
    )
    return counts.orderBy(F.asc_nulls_last("digits"))


ENROLLMENT_DISTRIBUTION_SQL = f"""
WITH {SQL_TYPED}
SELECT CAST(length(CAST(abs(CAST(enrollment AS BIGINT)) AS VARCHAR)) AS INTEGER) AS digits, COUNT(*) AS n_rows,
       MIN(enrollment) AS min_enrollment, MAX(enrollment) AS max_enrollment
FROM typed GROUP BY 1 ORDER BY digits NULLS LAST
"""


def late_capture_rows(spark: SparkSession, folder: str, min_lag_days: int = 365) -> DataFrame:
    """Rows captured more than `min_lag_days` days after their last update, longest lag first.

    These late captures are what a streaming consumer must still accept; their
    lags size the lateness allowance.  Rows whose update date is not a strict
    `yyyy-MM-dd` date are left out.
    """
    export = trial_export(spark, folder)
    updated = strict_date("last_update_posted")
    lag = F.datediff(F.to_date("exported_at"), updated).cast("int")
    late = export.select(
        "trial_id", "exported_at", updated.alias("last_update_posted"), lag.alias("lag_days")
    ).where(F.col("lag_days") > min_lag_days)
    return late.orderBy(F.desc("lag_days"), "trial_id", "exported_at")


LATE_CAPTURE_ROWS_SQL = f"""
SELECT trial_id, exported_at, {sql_strict_date('last_update_posted')} AS last_update_posted,
       CAST(CAST(exported_at AS DATE) - {sql_strict_date('last_update_posted')} AS INTEGER) AS lag_days
FROM trial_export
WHERE CAST(exported_at AS DATE) - {sql_strict_date('last_update_posted')} > 365
ORDER BY lag_days DESC, trial_id, exported_at
"""
