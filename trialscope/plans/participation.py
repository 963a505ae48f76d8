"""Who carries the research and where patients can join it.

Both questions are about trials, not export rows: each trial is judged by its
latest capture, so copies and older captures add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.functions.lists import drop_empty, site_country, split_items
from trialscope.operators.frequency import explode_items
from trialscope.operators.lookup import bounded_broadcast
from trialscope.operators.versions import latest_values
from trialscope.sources.tables import condition_synonyms, trial_export

RECRUITING = "RECRUITING"

_SQL_LATEST = (
    "latest AS (SELECT * FROM trial_export "
    "QUALIFY row_number() OVER (PARTITION BY trial_id ORDER BY exported_at DESC) = 1)"
)


def organisation_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Trials each organisation leads, trials it supports as a collaborator, and its distinct partners.

    Pairs of organisations are formed inside one trial's own list only, and become
    distinct in each map task before the shuffle, so a sponsor with very many
    trials sends every partner once per task.
    """
    latest = latest_values(trial_export(spark, folder), "trial_id", "exported_at", ["sponsor", "collaborators"])
    supporters = F.coalesce(drop_empty(split_items("collaborators")), F.array().cast("array<string>"))
    named = latest.select("sponsor", supporters.alias("supporters")).withColumn(
        "named", F.array_distinct(F.array_compact(F.concat(F.array("sponsor"), "supporters")))
    )
    each = named.select(F.explode("named").alias("organisation"), "sponsor", "supporters", "named")
    trials = each.groupBy("organisation").agg(
        F.count_if(F.col("organisation") == F.col("sponsor")).alias("n_led"),
        F.count_if(F.array_contains("supporters", F.col("organisation"))).alias("n_supported"),
    )
    pairs = each.select("organisation", F.explode("named").alias("partner")).where("organisation <> partner")
    partners = pairs.distinct().groupBy("organisation").agg(F.count(F.lit(1)).alias("n_partners"))
    return trials.join(partners, "organisation", "left").fillna(0, ["n_partners"])


ORGANISATION_ACTIVITY_SQL = f"""
WITH {_SQL_LATEST},
named AS (SELECT trial_id, sponsor AS organisation, 1 AS led, 0 AS supported FROM latest WHERE sponsor IS NOT NULL
          UNION ALL
          SELECT trial_id, c, 0, 1 FROM (SELECT trial_id, unnest(string_split(collaborators, '|')) AS c FROM latest)
          WHERE c <> ''),
roles AS (SELECT trial_id, organisation, max(led) AS led, max(supported) AS supported FROM named GROUP BY 1, 2),
partners AS (SELECT a.organisation, COUNT(DISTINCT b.organisation) AS n FROM roles a
             JOIN roles b ON a.trial_id = b.trial_id AND a.organisation <> b.organisation GROUP BY 1)
SELECT r.organisation, CAST(SUM(led) AS BIGINT) AS n_led, CAST(SUM(supported) AS BIGINT) AS n_supported,
       COALESCE(ANY_VALUE(p.n), 0) AS n_partners
FROM roles r LEFT JOIN partners p ON p.organisation = r.organisation GROUP BY r.organisation
"""


def recruiting_trials_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Recruiting trials and their sites per country and condition, conditions mapped to canonical terms."""
    columns = ["study_status", "conditions", "locations"]
    latest = latest_values(trial_export(spark, folder), "trial_id", "exported_at", columns)
    recruiting = latest.where(F.col("study_status") == RECRUITING)
    items = explode_items(recruiting, "conditions", "term", keep=["trial_id"], keep_empty=False)
    synonyms = bounded_broadcast(condition_synonyms(spark, folder).select("term", "canonical"))
    named = items.join(synonyms, "term", "left")
    conditions = named.select("trial_id", F.coalesce("canonical", "term").alias("condition")).distinct()
    sites = explode_items(recruiting, "locations", "site", keep=["trial_id"])
    located = sites.select("trial_id", site_country(F.col("site")).alias("country")).where("country IS NOT NULL")
    countries = located.groupBy("trial_id", "country").agg(F.count(F.lit(1)).alias("sites"))
    return (
        conditions.join(countries, "trial_id")
        .groupBy("country", "condition")
        .agg(F.count(F.lit(1)).alias("n_trials"), F.sum("sites").alias("n_sites"))
    )


RECRUITING_TRIALS_BY_COUNTRY_SQL = f"""
WITH {_SQL_LATEST},
recruiting AS (SELECT * FROM latest WHERE study_status = 'RECRUITING'),
items AS (SELECT trial_id, unnest(string_split(conditions, '|')) AS item FROM recruiting),
named AS (SELECT DISTINCT trial_id, COALESCE(s.canonical, i.item) AS condition
          FROM items i LEFT JOIN condition_synonyms s ON s.term = i.item WHERE i.item <> ''),
sites AS (SELECT trial_id, string_split(unnest(string_split(locations, '|')), ', ') AS parts FROM recruiting),
located AS (SELECT trial_id, array_to_string(parts[3:], ', ') AS country FROM sites WHERE len(parts) > 2)
SELECT country, condition, COUNT(DISTINCT n.trial_id) AS n_trials, COUNT(*) AS n_sites
FROM named n JOIN located l ON l.trial_id = n.trial_id GROUP BY 1, 2
"""
