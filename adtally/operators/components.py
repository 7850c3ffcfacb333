"""Connected components of a graph given as pairs, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.session import stored


def _hook(pairs: DataFrame, everyone: bool) -> DataFrame:
    """Point the neighbours of each node at the smallest node among them and itself.

    With ``everyone`` the neighbours above the node are moved, otherwise those below it and the node.
    """
    near = pairs
    if everyone:
        near = pairs.unionByName(pairs.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = near.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("high", "least"))
    moved = near.join(least, "high")
    if everyone:
        moved = moved.where(F.col("low") > F.col("high")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        moved = moved.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(
            least.select("high", F.col("least").alias("low"))
        )
    return moved.where("high != low").distinct()


def components(pairs: DataFrame) -> DataFrame:
    """``node, root`` for each node of the pairs ``a, b`` but the roots: the component's smallest node.

    Nodes are numbers or texts. Alternates between two kinds of steps until every node points at its
    root, which takes a number of steps that grows with the logarithm of the component's size.
    """
    ordered = pairs.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    now, before = stored(ordered.where("high != low").distinct(), "links"), None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or not state[0]:
            return now.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = state
        now = stored(_hook(_hook(now, everyone=True), everyone=False), "links")
