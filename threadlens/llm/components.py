"""Connected components of a link table, by alternating star contractions.

Each step replaces links by shorter ones to smaller ids until every component is a star
around its smallest id. Steps grow with the logarithm of a component's diameter. Links
stay on the cluster; the driver sees only their count and a checksum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ordering import frozen


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links every id's larger neighbours to the smallest id among it and its neighbours."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))


def _between_smaller(links: DataFrame) -> DataFrame:
    """Links every id and its smaller neighbours to the smallest of these. ``a`` > ``b`` in all links."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return least.select("a", F.col("least").alias("b")).union(moved)


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every id in a link ``(a, b)``.

    Links to oneself, repeated links and links with a NULL end are ignored.
    """
    now = frozen(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        found = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state or found[0] == 0:
            break
        state = found
        now = frozen(_between_smaller(_to_smallest(now).distinct()).distinct())
    stars = now.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.union(now.select(F.col("b"), F.col("b")).distinct())
