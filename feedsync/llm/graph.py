"""Connected components of a graph that is kept as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsync.llm.text import settle


def components(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (a, b) but the smallest of its component: node, root.

    Alternating star contraction: every node hands its larger, then its smaller neighbours
    to the smallest node it knows, until nothing moves.  The number of edges never grows.
    """
    stars = settle(_oriented(edges), "stars")
    state = _state(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        handed = _oriented(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")))
        least = handed.groupBy("a").agg(F.min("b").alias("root"))
        moved = handed.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        stars = settle(_oriented(moved.unionByName(least.select("a", F.col("root").alias("b")))), "stars")
        before, state = state, _state(stars)
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _oriented(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller node."""
    return edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(edges: DataFrame) -> tuple:
    """Count and checksum: equal when a step has changed nothing."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
