"""Readers for the registry tables stored as Parquet.

Each table lives at `<folder>/<name>.parquet`.  Reads are lazy: Catalyst prunes
the columns a query needs and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIAL_EXPORT = "trial_export"
EXPORT_FILES = "export_files"
CONDITION_SYNONYMS = "condition_synonyms"
FIELD_DOMAINS = "field_domains"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily read table `name` from `folder`."""
    return spark.read.parquet(table_path(folder, name))


def trial_export(spark: SparkSession, folder: str) -> DataFrame:
    """One exported trial record per row, every field as text."""
    return read_table(spark, folder, TRIAL_EXPORT)


def export_files(spark: SparkSession, folder: str) -> DataFrame:
    """The export files the records came in."""
    return read_table(spark, folder, EXPORT_FILES)


def condition_synonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Mapping from a condition spelling to a canonical term and its therapeutic area."""
    return read_table(spark, folder, CONDITION_SYNONYMS)


def field_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Allowed codes of the coded export fields."""
    return read_table(spark, folder, FIELD_DOMAINS)


def table_pattern(folder: str, name: str) -> str:
    """A path glob matching exactly table `name`, for readers that need a directory or a glob.

    Streaming file sources list a folder; a one-character class turns the table's
    own path into a glob that matches only it.
    """
    return f"{folder.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"
