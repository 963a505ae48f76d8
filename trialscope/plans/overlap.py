"""How many trials concern either or both of two conditions, answered from small stored summaries.

A theta sketch summarises the trials of one condition and start year in at most
128 KB, however many there are.  Sketches of any years and conditions can be united
and intersected afterwards, so new questions do not read the export again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.operators.frequency import explode_items
from trialscope.operators.lookup import bounded_broadcast
from trialscope.plans.common import load_typed
from trialscope.session import scratch_path
from trialscope.sources.tables import condition_synonyms

# 2^14 hashes a sketch: a standard error of 0.8% of the trials that either condition has.
LOG_ENTRIES = 14


def write_condition_summaries(spark: SparkSession, folder: str, path: str) -> None:
    """Write one sketch of the trials per canonical condition and start year to the new folder `path`."""
    dated = load_typed(spark, folder).where("start_date IS NOT NULL").withColumn("start_year", F.year("start_date"))
    items = explode_items(dated, "conditions", "term", keep=["trial_id", "start_year"])
    terms = condition_synonyms(spark, folder).select("term", F.col("canonical").alias("condition"))
    found = items.join(bounded_broadcast(terms), "term").groupBy("condition", "start_year")
    found.agg(F.theta_sketch_agg("trial_id", LOG_ENTRIES).alias("trials")).write.parquet(path)


def condition_overlaps(summaries: DataFrame) -> DataFrame:
    """Estimated trials with either and with both of every two conditions, over all years in `summaries`."""
    whole = summaries.groupBy("condition").agg(F.theta_union_agg("trials", LOG_ENTRIES).alias("trials"))
    a = whole.select(F.col("condition").alias("condition_a"), F.col("trials").alias("a"))
    b = whole.select(F.col("condition").alias("condition_b"), F.col("trials").alias("b"))
    pairs = a.join(b, F.col("condition_a") < F.col("condition_b"))
    return pairs.select(
        "condition_a",
        "condition_b",
        F.theta_sketch_estimate(F.theta_union("a", "b", LOG_ENTRIES)).alias("n_either"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("n_both"),
    )


def condition_overlap_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated trials that concern either or both of two conditions, from stored summaries."""
    path = scratch_path(spark, "condition-summaries")
    write_condition_summaries(spark, folder, path)
    return condition_overlaps(spark.read.parquet(path))
