"""A corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, as a table with the
columns of `documents`, and returns such a table; the last returns the place of
every piece of text in the training sequences.  Between stages the table is
written to the shared folder and read again, so a lost executor never costs more
than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm import contamination, lines, near_duplicates, packing, quality
from trialscope.llm.shared import checkpointed
from trialscope.session import scratch_path
from trialscope.sources.tables import read_table


def unused_name(docs: DataFrame, name: str) -> str:
    """`name`, with as many underscores after it as no column of `docs` has."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    verdict = unused_name(docs, "quality")
    return quality.judge(docs, verdict=verdict).where(f"{verdict}.kept").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that many of them repeat."""
    cleaned = docs.withColumn("text", lines.drop_repeated_lines(docs)["text"].cast("string"))
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def with_row_key(docs: DataFrame, key: str) -> DataFrame:
    """`docs` with `key`, which no two rows share: doc_id if that is so, else a number, kept with a copy of the rows."""
    rows, ids = docs.groupBy("doc_id").count().agg(F.sum("count"), F.count("doc_id")).first()
    if (rows or 0) == ids:
        return docs.withColumn(key, F.col("doc_id"))
    return checkpointed(docs.withColumn(key, F.monotonically_increasing_id()))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    key = unused_name(docs, "row_key")
    keyed = with_row_key(docs, key)
    repeats = near_duplicates.near_duplicates(keyed, key).where("not kept").select(F.col("doc_id").alias(key))
    return keyed.join(repeats, key, "left_anti").select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    key = unused_name(docs, "row_key")
    keyed = with_row_key(docs, key)
    overlap = contamination.benchmark_overlap(keyed, read_table(spark, folder, "benchmark"), key)
    met = overlap.where("contaminated").select(F.col("doc_id").alias(key))
    return keyed.join(met, key, "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sequence and place of each piece of the tokenised documents."""
    return packing.packed(packing.tokenised_pieces(docs).drop("ids"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in `folder`."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus-stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
