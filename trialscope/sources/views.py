"""SQL access: register DataFrames and chained SQL definitions as session views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register(df: DataFrame, name: str) -> DataFrame:
    """Make `df` queryable in SQL as `name`; returns `df` unchanged."""
    df.createOrReplaceTempView(name)
    return df


def define_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Define or replace view `name` as a SQL query over other views.

    Nothing runs: the view stores the plan, and a query over it is optimised as a
    whole, so filters of later views still reach the scan.
    """
    view = spark.sql(query)
    view.createOrReplaceTempView(name)
    return view
