"""Groups of linked documents: connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.session import stored


def _is_settled(links: DataFrame) -> bool:
    """Whether every ``a`` has one link only, to an id that has none itself."""
    ends = links.select("a", F.lit(1).alias("up")).union(links.select("b", F.lit(0)))
    counts = ends.groupBy("a").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
    return counts.where("up > 1 OR (up = 1 AND least = 0)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) of every id that ``links`` (a, b) joins with another.

    component_id is the smallest id reachable.  Links are rewired in turns, each
    id's larger neighbours and then its smaller ones to the smallest it knows,
    until every group is a star around its smallest id.  That takes a number of
    turns in the order of the logarithm of the longest path, and none where the
    links are stars already.  Every turn is written as a table; no group is ever
    gathered.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    while not _is_settled(links):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(small.union(least).distinct(), "links")
    smallest = links.select(F.col("b").alias("id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
        smallest.select("id", F.col("id").alias("component_id")))
