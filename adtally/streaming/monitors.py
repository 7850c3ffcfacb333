"""Streams that watch the log: zone counts and live distinct devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.labels import default_app
from adtally.functions.payload import decode_strings
from adtally.functions.sketches import DEFAULT_LG_K, distinct_estimate
from adtally.functions.times import day_window_label, plain_time
from adtally.operators.events import timed_events
from adtally.streaming.starting import start_with_state_partitions


def table_keeper(path: str):
    """A foreachBatch function that stores each batch, a whole running table, at ``path`` in place of the last."""

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return keep


def zone_counts(log: DataFrame) -> DataFrame:
    """Messages per zone and UTC day of the payload's own ``create_time``; a null zone is one group.

    Only ``yyyy-MM-dd HH:mm:ss`` creation times count; other messages are dropped.
    """
    decoded = decode_strings(log, ("zone_id", "create_time"))
    timed = decoded.select("zone_id", plain_time(F.col("create_time")).alias("_ts")).where(F.col("_ts").isNotNull())
    per_window = timed.groupBy("zone_id", F.window("_ts", "1 day").alias("_day")).count()
    return per_window.select("zone_id", "count", day_window_label(F.col("_day")).alias("pt"))


def start_zone_counts(counts: DataFrame, checkpoint: str, capture: str,
                      trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Keep the whole running zone table of the latest batch (complete mode) at ``capture``."""
    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(table_keeper(capture)))
    writer = writer.trigger(**(trigger or {"processingTime": "0 seconds"}))
    return start_with_state_partitions(counts.sparkSession, writer, state_partitions)


def live_devices(log: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct devices per app and event day, as a running aggregate of a (streaming) log.

    The state holds one sketch per app and day; estimates are rounded to whole devices.
    """
    events = timed_events(log, ("imei", "app_id", "server_time"))
    return events.groupBy(default_app(F.col("app_id")).alias("app_id"), "pt").agg(
        F.round(distinct_estimate(F.col("imei"), lg_k)).cast("bigint").alias("active_devices_est"),
    )


def start_live_devices(estimates: DataFrame, table, checkpoint: str, trigger: dict | None = None,
                       state_partitions: int | None = None) -> StreamingQuery:
    """Set the changed estimates of each batch in a keyed table (update mode)."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch)

    writer = (estimates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    writer = writer.trigger(**(trigger or {"processingTime": "15 seconds"}))
    return start_with_state_partitions(estimates.sparkSession, writer, state_partitions)
