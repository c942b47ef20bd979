"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.llm.store import stored


def _smallest_neighbour(links: DataFrame, key: str, other: str) -> DataFrame:
    return links.groupBy(key).agg(F.min(other).alias("least"))


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every node in ``links`` (a, b).

    Every round ties the larger neighbours of each node to its smallest one, then the smaller
    ones, until only stars around the smallest ids are left.  The rounds grow with the
    logarithm of the longest path.  Nodes linked only with themselves are left out.
    """
    stars = stored(links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("component"))
                   .where("id > component").distinct(), "component-links")
    state = None
    while True:
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "component"))).first()
        if now == state or not now[0]:
            return stars
        state = now
        both = stars.union(stars.select("component", "id")).toDF("id", "other")
        large = (both.join(_smallest_neighbour(both, "id", "other"), "id").where("other > id")
                 .select(F.col("other").alias("id"), F.least("id", "least").alias("other")).distinct())
        small = large.join(_smallest_neighbour(large, "id", "other"), "id")
        stars = stored(
            small.select(F.explode(F.array("id", "other")).alias("id"), F.col("least").alias("component"))
            .where("id > component").distinct(), "component-links")
