"""Connected components by alternating large-star and small-star.

Every round moves links towards the smallest member of each neighbourhood
until every component is a star around its smallest member.  Neighbourhoods
are reduced to their minimum before the shuffle, and adaptive execution can
split the join that hands it out, so a member with very many links doesn't
meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.operators.staging import stage


def large_star(links: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node to the smallest of the node and its
    neighbours."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
    return both.join(least, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()


def small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of these."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.withColumnRenamed("least", "low")).distinct()


def connect(links: DataFrame) -> DataFrame:
    """(high, low): each node of ``links`` with the smallest node it is
    connected to, but for these smallest ones.  ``links`` has high > low."""
    links = stage(links.select("high", "low").distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links
        state = now
        links = stage(small_star(large_star(links)), "links")
