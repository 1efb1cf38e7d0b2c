"""Connected components of a link table, in a logarithmic number of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from banklens.sources.storage import materialize


def _towards_minimum(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """Replaces each link (a, b) by one from b to the lowest neighbour of a, and links a to it."""
    lowest = materialize(lowest, "lowest")
    moved = links.join(lowest, "a").select(F.col("b").alias("a"), F.col("lowest").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("lowest").alias("b"))).where("a != b").distinct()


def _digest(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """Label linked nodes with the smallest node of their component.

    ``links`` has the columns ``a`` and ``b``. Returns ``node`` and ``component`` for
    every node but the smallest of each component. Each round turns neighbours towards
    the lowest node in reach, first the larger ones, then the smaller ones; it ends when
    every component is a star around its smallest node. Per-node minima are combined
    before they are shuffled and written before they are joined, so the partition of a
    node with very many links can be split.
    """
    links = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (digest := _digest(links)) != before:
        before = digest
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("lowest"))
        large = materialize(_towards_minimum(both.where("b > a"), lowest), "links")
        links = materialize(_towards_minimum(large, large.groupBy("a").agg(F.min("b").alias("lowest"))), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
