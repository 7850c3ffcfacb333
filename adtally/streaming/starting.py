"""Starting streaming queries with a chosen number of state partitions."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def start_with_state_partitions(spark, writer: DataStreamWriter, state_partitions: int | None,
                                path: str | None = None) -> StreamingQuery:
    """Start ``writer``; with ``state_partitions``, a fresh checkpoint gets that many state partitions.

    A query copies the session settings when it starts, and its first checkpoint fixes the number of
    state partitions for good, so the setting is changed only around the start and restored after.
    """
    if not state_partitions:
        return writer.start(path) if path else writer.start()
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(state_partitions))
    try:
        return writer.start(path) if path else writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)
