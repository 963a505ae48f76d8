"""Connected components of a table of links, by alternating star contractions.

Each step points the neighbours of a node at the smallest node among them, once
towards larger neighbours and once towards smaller ones.  The steps are joins
and grouped minima, so a node with very many links is never gathered in one
place; a few steps are enough, whatever the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.session import shared_root


def _kept(edges: DataFrame) -> DataFrame:
    """`edges`, computed once and written to the shared folder."""
    shared_root(edges.sparkSession)
    return edges.checkpoint()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    smallest = both.groupBy("node").agg(F.min("low").alias("least"))
    return (
        both.join(smallest, "node")
        .where(F.col("low") > F.col("node"))
        .select(F.col("low").alias("node"), F.least("node", "least").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("node").agg(F.min("low").alias("least"))
    moved = edges.join(smallest, "node").where(F.col("low") != F.col("least")).select(F.col("low").alias("node"), "least")
    return moved.union(smallest).distinct().toDF("node", "low")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first())


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """`node` and `root`, the smallest node reachable, for every node with a link to another one.

    Links may repeat and point either way; a link with a null end or from a node to itself counts for nothing.
    """
    whole = links.where(F.col(a) != F.col(b))
    edges = _kept(whole.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct())
    before, now = None, _state(edges)
    while now != before:
        edges = _kept(_small_star(_large_star(edges)))
        before, now = now, _state(edges)
    return edges.toDF("node", "root")
