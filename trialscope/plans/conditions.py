"""Condition lists: items, rankings, spellings, canonical terms and co-occurrence.

The ten most frequent conditions are the second question of the analysis.
Items are counted exactly as the sponsor typed them unless a query maps them
through the caller's synonym table or normalises case and white space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.functions.lists import item_count, normalized_item, spaced_words, split_items
from trialscope.operators.cooccurrence import top_pairs
from trialscope.operators.frequency import explode_items, ranking, roll_up_by_last_words, top_items, top_k, top_per_group
from trialscope.operators.keywords import keyword_matches
from trialscope.operators.lookup import bounded_broadcast
from trialscope.operators.spellings import merge_spellings
from trialscope.functions.parsing import partial_date
from trialscope.operators.versions import latest_values
from trialscope.plans.common import SQL_TYPED, load_typed, sql_partial_date
from trialscope.sources.tables import condition_synonyms, trial_export

# Items of the conditions list, one DuckDB row each, with the source row's columns.
_SQL_ITEMS = "SELECT *, unnest(string_split(conditions, '|')) AS item FROM trial_export"


def condition_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row per item of each row's conditions list, exactly as written."""
    export = trial_export(spark, folder)
    return explode_items(export, "conditions", "condition", keep=["trial_id", "exported_at"])


CONDITION_ITEMS_SQL = """
SELECT trial_id, exported_at, unnest(string_split(conditions, '|')) AS condition FROM trial_export
"""


def top_conditions(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most frequent condition items, every occurrence counted as written."""
    return top_items(trial_export(spark, folder), "conditions", k, alias="condition")


TOP_CONDITIONS_SQL = """
SELECT condition, COUNT(*) AS frequency
FROM (SELECT unnest(string_split(conditions, '|')) AS condition FROM trial_export)
GROUP BY condition ORDER BY frequency DESC, condition LIMIT 10
"""


def top_conditions_normalized(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most frequent items once surrounding blanks and letter case are ignored."""
    items = explode_items(trial_export(spark, folder), "conditions", "raw")
    normalized = items.select(normalized_item(F.col("raw")).alias("condition"))
    normalized = normalized.where(F.col("condition") != "")
    counts = normalized.groupBy("condition").agg(F.count(F.lit(1)).alias("frequency"))
    return top_k(counts, "frequency", ["condition"], k)


_SQL_NORMALIZE = "lower(regexp_replace(item, '^[ \\t\\n\\r\\x{A0}]+|[ \\t\\n\\r\\x{A0}]+$', '', 'g'))"

TOP_CONDITIONS_NORMALIZED_SQL = f"""
SELECT condition, COUNT(*) AS frequency
FROM (SELECT {_SQL_NORMALIZE} AS condition FROM ({_SQL_ITEMS}))
WHERE condition <> '' GROUP BY condition ORDER BY frequency DESC, condition LIMIT 10
"""


def condition_rollup_by_last_words(spark: SparkSession, folder: str) -> DataFrame:
    """Each condition's frequency, alone and with all longer conditions that end in it, such as its stages."""
    items = explode_items(trial_export(spark, folder), "conditions", "raw")
    normalized = items.select(normalized_item(F.col("raw")).alias("condition")).where(F.col("condition") != "")
    counts = normalized.groupBy("condition").agg(F.count(F.lit(1)).alias("frequency"))
    totals = roll_up_by_last_words(counts, "condition", "frequency", "frequency_with_longer").drop("n_longer")
    return totals.orderBy(*ranking("frequency_with_longer", ["condition"]))


CONDITION_ROLLUP_BY_LAST_WORDS_SQL = f"""
WITH counts AS (SELECT condition, COUNT(*) AS frequency
                FROM (SELECT {_SQL_NORMALIZE} AS condition FROM ({_SQL_ITEMS}))
                WHERE condition <> '' GROUP BY condition)
SELECT a.condition, a.frequency, CAST(SUM(b.frequency) AS BIGINT) AS frequency_with_longer
FROM counts a JOIN counts b ON b.condition = a.condition OR ends_with(b.condition, ' ' || a.condition)
GROUP BY a.condition, a.frequency ORDER BY frequency_with_longer DESC, a.condition
"""


def condition_word_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Each condition's frequency and that of all narrower conditions, whatever blanks separate their words.

    A narrower condition has further words in front: `stage i prostate cancer` under `prostate cancer`.
    """
    items = explode_items(trial_export(spark, folder), "conditions", "raw")
    terms = items.groupBy("raw").agg(F.count(F.lit(1)).alias("n")).select(spaced_words("raw").alias("condition"), "n")
    counts = terms.where(F.col("condition") != "").groupBy("condition").agg(F.sum("n").alias("frequency"))
    rolled = roll_up_by_last_words(counts, "condition", "frequency", "rollup_frequency", longer_col="n_narrower")
    return rolled.select("condition", "frequency", "n_narrower", "rollup_frequency")


CONDITION_WORD_ROLLUP_SQL = f"""
WITH terms AS (SELECT trim(regexp_replace(lower(item), '[ \\t\\n\\r\\x{{A0}}]+', ' ', 'g'), ' ') AS condition FROM ({_SQL_ITEMS})),
counts AS (SELECT condition, COUNT(*) AS frequency FROM terms WHERE condition <> '' GROUP BY condition)
SELECT a.condition, a.frequency, COUNT(b.condition) AS n_narrower,
       CAST(a.frequency + COALESCE(SUM(b.frequency), 0) AS BIGINT) AS rollup_frequency
FROM counts a LEFT JOIN counts b ON ends_with(b.condition, ' ' || a.condition) GROUP BY a.condition, a.frequency
"""


def top_conditions_by_study_type(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Ranks 1 to k of condition items within each study type (NULL a type of its own)."""
    items = explode_items(trial_export(spark, folder), "conditions", "condition", keep=["study_type"])
    counts = items.groupBy("study_type", "condition").agg(F.count(F.lit(1)).alias("frequency"))
    return top_per_group(counts, ["study_type"], "condition", "frequency", k)


TOP_CONDITIONS_BY_STUDY_TYPE_SQL = f"""
WITH counts AS (SELECT study_type, item AS condition, COUNT(*) AS frequency
                FROM ({_SQL_ITEMS}) GROUP BY study_type, item),
ranked AS (SELECT *, row_number() OVER (PARTITION BY study_type ORDER BY frequency DESC, condition) AS rank
           FROM counts)
SELECT study_type, CAST(rank AS INTEGER) AS rank, condition, frequency FROM ranked WHERE rank <= 5
"""


def top_conditions_by_trials(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k items listed by the most distinct trials, each trial counted once per item.

    Distinct (item, trial) pairs are formed by a shuffle on both columns, then
    counted per item with map-side partial counts, so a very common item never
    gathers its trials in one task.
    """
    items = explode_items(
        trial_export(spark, folder), "conditions", "condition", keep=["trial_id"], keep_empty=False
    )
    counts = items.groupBy("condition").agg(F.count_distinct("trial_id").alias("n_trials"))
    return top_k(counts, "n_trials", ["condition"], k)


TOP_CONDITIONS_BY_TRIALS_SQL = f"""
SELECT item AS condition, COUNT(DISTINCT trial_id) AS n_trials FROM ({_SQL_ITEMS})
WHERE item <> '' GROUP BY item ORDER BY n_trials DESC, condition LIMIT 10
"""


def condition_pair_frequency(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k pairs of distinct items listed together by the most rows."""
    pairs = top_pairs(trial_export(spark, folder), "conditions", k)
    return pairs.select(
        F.col("item_a").alias("condition_a"), F.col("item_b").alias("condition_b"), "n_rows"
    )


CONDITION_PAIR_FREQUENCY_SQL = """
WITH numbered AS (SELECT row_number() OVER () AS rid, conditions FROM trial_export WHERE conditions IS NOT NULL),
items AS (SELECT DISTINCT rid, unnest(string_split(conditions, '|')) AS item FROM numbered),
kept AS (SELECT * FROM items WHERE item <> '')
SELECT a.item AS condition_a, b.item AS condition_b, COUNT(*) AS n_rows
FROM kept a JOIN kept b ON a.rid = b.rid AND a.item < b.item
GROUP BY 1, 2 ORDER BY n_rows DESC, condition_a, condition_b LIMIT 20
"""


def conditions_per_trial_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per number of condition items (empty items included), NULL lists left out."""
    export = trial_export(spark, folder).where(F.col("conditions").isNotNull())
    counts = export.groupBy(item_count("conditions").cast("int").alias("n_items")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return counts.orderBy("n_items")


CONDITIONS_PER_TRIAL_DISTRIBUTION_SQL = """
SELECT CAST(len(string_split(conditions, '|')) AS INTEGER) AS n_items, COUNT(*) AS n_rows
FROM trial_export WHERE conditions IS NOT NULL GROUP BY 1 ORDER BY n_items
"""


def condition_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of distinct written items that share one case- and blank-insensitive form.

    Items are counted per spelling first, so the second aggregate sees one row
    per distinct spelling, not one per occurrence.
    """
    items = explode_items(trial_export(spark, folder), "conditions", "item")
    spellings = items.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    keyed = spellings.withColumn("normalized", normalized_item(F.col("item")))
    keyed = keyed.where(F.col("normalized") != "")
    groups = keyed.groupBy("normalized").agg(
        F.count(F.lit(1)).alias("n_spellings"),
        F.sort_array(F.collect_list("item")).alias("spellings"),
        F.sum("n").alias("n_occurrences"),
    )
    return groups.where(F.col("n_spellings") >= 2).select("normalized", "spellings", "n_occurrences")


CONDITION_CASE_VARIANTS_SQL = f"""
WITH spellings AS (SELECT item, COUNT(*) AS n FROM ({_SQL_ITEMS}) GROUP BY item),
keyed AS (SELECT *, {_SQL_NORMALIZE} AS normalized FROM spellings)
SELECT normalized, list_sort(list(item)) AS spellings, SUM(n) AS n_occurrences
FROM keyed WHERE normalized <> '' GROUP BY normalized HAVING COUNT(*) >= 2
"""


def _synonyms(spark: SparkSession, folder: str, value_col: str) -> DataFrame:
    """The synonym table as (item, value_col), broadcast when its size is within bounds."""
    lookup = condition_synonyms(spark, folder).select(F.col("term").alias("item"), value_col)
    return bounded_broadcast(lookup)


def _item_counts(export: DataFrame, keep: list[str] | None = None) -> DataFrame:
    keep = keep or []
    items = explode_items(export, "conditions", "item", keep=keep)
    return items.groupBy("item", *keep).agg(F.count(F.lit(1)).alias("n"))


def canonical_condition_top(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most frequent conditions after mapping spellings to canonical terms.

    Items are counted per spelling before the lookup, so the join sees each
    distinct spelling once and a dominant condition cannot skew it.
    """
    counts = _item_counts(trial_export(spark, folder))
    synonyms = _synonyms(spark, folder, "canonical")
    mapped = counts.join(synonyms, on="item", how="left").select(
        F.coalesce("canonical", "item").alias("condition"), "n"
    )
    totals = mapped.groupBy("condition").agg(F.sum("n").alias("frequency"))
    return top_k(totals, "frequency", ["condition"], k)


CANONICAL_CONDITION_TOP_SQL = f"""
SELECT COALESCE(s.canonical, i.item) AS condition, COUNT(*) AS frequency
FROM ({_SQL_ITEMS}) i LEFT JOIN condition_synonyms s ON s.term = i.item
GROUP BY 1 ORDER BY frequency DESC, condition LIMIT 10
"""


def condition_category_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Item occurrences and listing rows per therapeutic area (NULL for unmapped items).

    Identical conditions texts are counted first, so each distinct list is
    split and looked up once and a list shared by a third of all rows is just
    one row with a count.  Categories are then collapsed per distinct text,
    which the first shuffle has already placed together, and weighted by the
    number of rows holding that text.
    """
    export = trial_export(spark, folder).where(F.col("conditions").isNotNull())
    texts = export.groupBy("conditions").agg(F.count(F.lit(1)).alias("n_texts"))
    items = explode_items(texts, "conditions", "item", keep=["conditions", "n_texts"])
    tagged = items.join(_synonyms(spark, folder, "category"), on="item", how="left")
    per_text = tagged.groupBy("conditions", "category").agg(
        F.count(F.lit(1)).alias("occurrences"), F.first("n_texts").alias("n_texts")
    )
    totals = per_text.groupBy("category").agg(
        F.sum(F.col("occurrences") * F.col("n_texts")).alias("frequency"),
        F.sum("n_texts").alias("n_rows"),
    )
    return totals.orderBy(*ranking("frequency", ["category"]))


CONDITION_CATEGORY_FREQUENCY_SQL = """
WITH numbered AS (SELECT row_number() OVER () AS rid, conditions FROM trial_export WHERE conditions IS NOT NULL),
items AS (SELECT rid, unnest(string_split(conditions, '|')) AS item FROM numbered),
tagged AS (SELECT i.rid, s.category FROM items i LEFT JOIN condition_synonyms s ON s.term = i.item)
SELECT category, COUNT(*) AS frequency, COUNT(DISTINCT rid) AS n_rows
FROM tagged GROUP BY category ORDER BY frequency DESC, category NULLS LAST
"""


def canonical_conditions_by_start_year(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each canonical condition per start year; unmapped items are dropped."""
    typed = load_typed(spark, folder).where(F.col("start_date").isNotNull())
    dated = typed.select("conditions", F.year("start_date").alias("year"))
    counts = _item_counts(dated, keep=["year"])
    synonyms = _synonyms(spark, folder, "canonical")
    mapped = counts.join(synonyms, on="item", how="inner")
    return mapped.groupBy("canonical", "year").agg(F.sum("n").alias("frequency"))


CANONICAL_CONDITIONS_BY_START_YEAR_SQL = f"""
WITH {SQL_TYPED},
items AS (SELECT CAST(year(start_date) AS INTEGER) AS year, unnest(string_split(conditions, '|')) AS item
          FROM typed WHERE start_date IS NOT NULL)
SELECT s.canonical, i.year, COUNT(*) AS frequency
FROM items i JOIN condition_synonyms s ON s.term = i.item GROUP BY 1, 2
"""


def sponsor_top_conditions(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Ranks 1 to k of non-empty condition items within each lead sponsor."""
    items = explode_items(
        trial_export(spark, folder), "conditions", "condition", keep=["sponsor"], keep_empty=False
    )
    counts = items.groupBy("sponsor", "condition").agg(F.count(F.lit(1)).alias("frequency"))
    return top_per_group(counts, ["sponsor"], "condition", "frequency", k)


SPONSOR_TOP_CONDITIONS_SQL = f"""
WITH counts AS (SELECT sponsor, item AS condition, COUNT(*) AS frequency
                FROM ({_SQL_ITEMS}) WHERE item <> '' GROUP BY sponsor, item),
ranked AS (SELECT *, row_number() OVER (PARTITION BY sponsor ORDER BY frequency DESC, condition) AS rank
           FROM counts)
SELECT sponsor, CAST(rank AS INTEGER) AS rank, condition, frequency FROM ranked WHERE rank <= 3
"""


def distinct_condition_count_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct items (HyperLogLog++, 1% standard error)."""
    items = explode_items(trial_export(spark, folder), "conditions", "item")
    return items.agg(F.approx_count_distinct("item", rsd=0.01).cast("bigint").alias("n_distinct"))


def condition_rollup_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Trials per canonical condition and completion year, each trial judged by its latest capture.

    The latest capture of every trial is picked on narrow columns first; its
    condition items are mapped to canonical terms through the synonym table
    (unmatched items are dropped) and a trial counts once per canonical term
    however many of its spellings name it.
    """
    export = trial_export(spark, folder)
    latest = latest_values(export, "trial_id", "exported_at", ["conditions", "completion_date"])
    year = F.year(partial_date("completion_date")).alias("year")
    dated = latest.select("trial_id", "conditions", year).where(F.col("year").isNotNull())
    items = explode_items(dated, "conditions", "item", keep=["trial_id", "year"])
    synonyms = _synonyms(spark, folder, "canonical")
    mapped = items.join(synonyms, on="item", how="inner").select("canonical", "year", "trial_id").distinct()
    return mapped.groupBy("canonical", "year").agg(F.count(F.lit(1)).alias("n_trials"))


CONDITION_ROLLUP_TREND_SQL = f"""
WITH latest AS (SELECT * FROM trial_export
                QUALIFY row_number() OVER (PARTITION BY trial_id ORDER BY exported_at DESC) = 1),
dated AS (SELECT trial_id, conditions, CAST(year({sql_partial_date('completion_date')}) AS INTEGER) AS year FROM latest),
items AS (SELECT trial_id, year, unnest(string_split(conditions, '|')) AS item FROM dated WHERE year IS NOT NULL)
SELECT s.canonical, i.year, COUNT(DISTINCT i.trial_id) AS n_trials
FROM items i JOIN condition_synonyms s ON s.term = i.item GROUP BY 1, 2
"""


def condition_misspellings(spark: SparkSession, folder: str) -> DataFrame:
    """Condition frequencies with misspellings and accent variants merged, without a synonym table."""
    items = explode_items(trial_export(spark, folder), "conditions", "condition").select(spaced_words("condition").alias("term"))
    terms = items.where("term != ''").groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    return merge_spellings(terms).select(F.col("term").alias("condition"), "spellings", F.col("n").alias("frequency"))


def search_keyword_reach(spark: SparkSession, folder: str) -> DataFrame:
    """For every listed condition used as a search keyword: trials whose conditions contain it, and trials that list it."""
    latest = latest_values(trial_export(spark, folder), "trial_id", "exported_at", ["conditions"])
    texts = latest.where("conditions IS NOT NULL").groupBy("conditions").agg(F.count(F.lit(1)).alias("n"))
    items = F.array_distinct(F.transform(split_items("conditions"), normalized_item))
    listed = texts.select("n", F.explode(items).alias("keyword")).where("keyword != ''").groupBy("keyword").agg(F.sum("n").alias("n_listed"))
    found = keyword_matches(texts, "conditions", listed).groupBy("keyword").agg(F.sum("n").alias("n_found"))
    return found.join(listed, "keyword").select("keyword", "n_found", "n_listed")


SEARCH_KEYWORD_REACH_SQL = """
WITH latest AS (SELECT trial_id, conditions FROM trial_export
                QUALIFY row_number() OVER (PARTITION BY trial_id ORDER BY exported_at DESC) = 1),
items AS (SELECT DISTINCT trial_id, lower(regexp_replace(item, '^[ \\t\\n\\r\\x{A0}]+|[ \\t\\n\\r\\x{A0}]+$', '', 'g')) AS keyword
          FROM (SELECT trial_id, unnest(string_split(conditions, '|')) AS item FROM latest)),
listed AS (SELECT keyword, COUNT(*) AS n_listed FROM items WHERE keyword <> '' GROUP BY 1)
SELECT keyword, COUNT(*) AS n_found, any_value(n_listed) AS n_listed
FROM listed JOIN latest ON contains(lower(conditions), keyword) GROUP BY keyword
"""
