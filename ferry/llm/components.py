"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.session import materialize


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for each linked node.

    ``links`` has two long columns ``u, v`` in any direction.  Returns ``node, root``
    for every node except the roots themselves.  Each round moves every link closer to
    its component's smallest node; the number of rounds grows with the logarithm of
    the longest chain.  Links stay in Spark, cut off from their lineage each round.
    """
    now = materialize(links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                      .distinct())
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        both = now.union(now.select("v", "u"))
        large = (both.join(_lowest(both), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.least("low", "u").alias("v")).distinct())
        small = large.join(_lowest(large), "u").select(
            F.explode(F.array(F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("l"))
        now = materialize(small.select("l.u", "l.v").where("u <> v").distinct())
