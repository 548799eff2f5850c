"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.tables import cut


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select("b", "a"))


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    smallest = links.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("low"))
    return links.join(smallest, F.col("a") == F.col("at")).withColumn("low", F.least("a", "low"))


def components(links: DataFrame) -> DataFrame:
    """Map every linked vertex to the smallest vertex it can reach.

    ``links`` has two long columns, ``a`` and ``b``.  The result has ``vertex``
    and ``component``; vertices without a link are not in it.  Each pass hangs
    larger neighbours, then smaller ones, below the smallest vertex in sight
    (alternating large-star and small-star), so that long chains shrink in a
    logarithmic number of passes and no vertex gathers its neighbours in memory.
    An empty graph gives an empty result.
    """
    links = cut(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        large = _smallest_neighbour(_both_ways(links)).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a != b").distinct()
        low = _smallest_neighbour(large)
        small = low.select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("a", "low"))
        links = cut(small.where("a != b").distinct())
    members = links.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct()
    return members.union(roots)
