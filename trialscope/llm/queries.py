"""Queries that run the corpus operators over the tables of a folder and return one row per document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm import (
    chat,
    contamination,
    html_text,
    lines,
    near_duplicates,
    packing,
    periodic_runs,
    quality,
    ranked_search,
    similar_fingerprints,
    substrings,
    token_files,
    warc,
)
from trialscope.llm.tokens import END_OF_TEXT_ID
from trialscope.sources.tables import read_table


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether it passes the quality rules."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return quality.judge(docs).select("doc_id", "quality.*")


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the lines dropped because others repeat them, and a digest of the remaining text."""
    docs = read_table(spark, folder, "documents")
    cleaned = docs.select("doc_id", lines.drop_repeated_lines(docs).alias("l"))
    return cleaned.select("doc_id", "l.n_lines", "l.n_dropped", F.sha2("l.text", 256).alias("kept_sha256"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the group of near-duplicates it belongs to, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the words that also stand in benchmark items, and a digest of those items' ids."""
    docs, benchmark = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    return contamination.benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """For every piece of every tokenised document its place in a sequence, and a checksum of its token ids."""
    pieces = packing.tokenised_pieces(read_table(spark, folder, "documents"))
    return packing.packed(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what can be read back: all turns, and the text under the loss mask."""
    done = chat.format_conversations(turns)
    read = done.select(
        "conv_id",
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, read these back and list the records."""
    records = warc.read_archives(warc.write_archives(read_table(spark, folder, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the words removed because an earlier document has them, and a digest of the others."""
    found = substrings.drop_repeated_passages(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to flat token files, then count the tokens of each from its files alone."""
    files = token_files.write_token_files(read_table(spark, folder, "documents"), END_OF_TEXT_ID)
    counted = token_files.document_lengths(files.select("path", "tokens"), END_OF_TEXT_ID)
    written = files.select("path", F.posexplode("ids").alias("document", "doc_id"))
    # Both sides grow with the documents, so neither is broadcast, however well it compresses.
    return counted.join(written.hint("merge"), ["path", "document"]).select("doc_id", "n_tokens", "document", "start")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = html_text.main_texts(read_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def run_digests(docs: DataFrame) -> DataFrame:
    """For every document its longest periodic run, and digests of all runs and of the text without their repeats."""
    found = periodic_runs.collapse_runs(docs)
    best = F.array_max(F.transform("runs", lambda run: F.struct(run["length"], -run["start"], -run["period"])))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    longest = found.withColumn("best", best).withColumn("runs_text", F.concat(F.array_join(lines, "\n"), F.lit("\n")))
    length, period = F.col("best.length"), -F.col("best.col3")
    return longest.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.col2")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.col("runs_text")).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    return ranked_search.best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def fingerprint_components(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its SimHash fingerprint and the group of documents with similar ones."""
    found = similar_fingerprints.similar_fingerprints(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
