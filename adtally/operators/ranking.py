"""Exact top-k per group.

``row_number() <= k`` over a window lets Spark cut each group to ``k`` rows before the shuffle
(a partial window group limit), so a busy day never sends all its candidates to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group: str, score: str, tie: str, k: int = 10, rank: str = "rank") -> DataFrame:
    """The ``k`` rows with the highest ``score`` per ``group``, ranked 1 to ``k``; ties go to the lower ``tie``.

    Strings order by code point. A group with fewer rows gets fewer ranks.
    """
    order = Window.partitionBy(group).orderBy(F.col(score).desc(), F.col(tie).asc())
    ranked = df.withColumn(rank, F.row_number().over(order))
    return ranked.where(F.col(rank) <= k).select(group, F.col(rank).cast("int").alias(rank), tie, score)
