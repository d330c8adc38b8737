"""Connected components of a link table, computed with joins and aggregates only.

Links are contracted towards the smallest member: a node is linked to the lowest neighbour of its neighbours (large
step) and its neighbours are linked to each other's lowest one (small step).  The steps alternate until every node has
one link, straight to the smallest node of its component.  The work per step is proportional to the links that are
left, and the number of steps grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_STEPS = 100


def connected_components(links: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(node, component): the smallest node that each linked node reaches, itself included.

    ``links`` has two columns of one comparable type, in any direction; repeats, self-links and links with a null end
    add nothing.  Nodes without a link to another node are not in the result.  ``store`` writes a table to shared
    storage and reads it back, so that a lost executor costs a reread and not all earlier steps.
    """
    a, b = (F.col(c) for c in links.columns)
    current = store(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                    .where(a.isNotNull() & b.isNotNull() & (F.col("high") > F.col("low"))).distinct())
    for step in range(MAX_STEPS):
        # stored on its own, so that the join below can split a node that holds a large share of the links
        lowest = store(current.groupBy("high").agg(F.min("low").alias("lowest"), F.count(F.lit(1)).alias("n")))
        onward = current.join(lowest.select(F.col("high").alias("low"), F.col("lowest").alias("onward")), "low", "left")
        several = lowest.where("n > 1").limit(1).count() > 0
        if not several and onward.where("onward is not null").limit(1).count() == 0:
            return (current.select(F.col("high").alias("node"), F.col("low").alias("component"))
                    .unionByName(current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()))
        if several and step % 2 == 0:
            met = current.join(lowest.where("n > 1").select("high", "lowest"), "high", "left")
            target = F.coalesce("lowest", "low")
            rewritten = met.select(F.explode(F.array(
                F.struct(F.col("high"), target.alias("low")),
                F.struct(F.col("low").alias("high"), target.alias("low")))).alias("link")).select("link.*")
        else:
            rewritten = onward.select("high", F.coalesce("onward", "low").alias("low"))
        current = store(rewritten.where("high > low").distinct())
    raise RuntimeError(f"components did not settle in {MAX_STEPS} steps")
