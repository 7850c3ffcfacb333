"""Streaming jobs over the log: the archive, its backfill and compaction, zones and live devices.

Each job runs the stream until the log is drained (``availableNow``) and returns what it wrote;
run with a processing-time trigger instead, the same code serves the live log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.times import use_utc
from adtally.operators.events import archive_rows, topic_rows
from adtally.plans.common import AVAILABLE_NOW, LOG, log_batch, log_stream, run_to_end, state_partitions
from adtally.session import work_dir
from adtally.sinks.archive import (
    backfill_archive, compact_table_days, folding_archive, start_archive_stream, start_folding_archive,
)
from adtally.sinks.keyed_table import KeyedTable
from adtally.sources.archive import read_archive
from adtally.streaming.monitors import (
    live_devices, start_live_devices, start_zone_counts, zone_counts,
)


def archive_events(spark: SparkSession, data_dir: str, out: str | None = None, checkpoint: str | None = None,
                   starting_offset: int | None = None) -> DataFrame:
    """Archive every message of the log as decoded rows in day-partitioned Parquet, append-only."""
    root = work_dir(spark, "archive_events")
    out = out or f"{root}/archive"
    checkpoint = checkpoint or f"{root}/_checkpoint"
    run_to_end(start_archive_stream(archive_rows(log_stream(spark, data_dir, starting_offset)), out, checkpoint,
                                    AVAILABLE_NOW))
    return read_archive(spark, out)


def self_compacting_archive(spark: SparkSession, data_dir: str, root: str | None = None,
                            files_per_trigger: int | None = None) -> DataFrame:
    """Archive every message of the log, merging the small files of archived days on the way.

    Run it again with the same ``root`` and it goes on after the last message archived.
    """
    archive = folding_archive(spark, f"{root or work_dir(spark, 'self_compacting_archive')}/archive")
    log = log_stream(spark, data_dir, files_per_trigger=files_per_trigger)
    run_to_end(start_folding_archive(archive_rows(log), archive, AVAILABLE_NOW))
    return archive.read().drop("segment")


# What the zone counts need, which the archive of all events does not keep.
ZONE_FIELDS = ("zone_id", "app_id", "ad_id", "event", "imei", "uuid", "create_time")


def archive_topic(spark: SparkSession, data_dir: str, topic: str = LOG, long_fields=(), string_fields=ZONE_FIELDS,
                  int_fields=(), time_field: str = "create_time", root: str | None = None) -> DataFrame:
    """Archive a topic under its own field lists and time field; by default the log by creation time.

    Run it again with the same ``root`` and it goes on after the last message archived.
    """
    root = root or work_dir(spark, "archive_topic")
    rows = topic_rows(log_stream(spark, data_dir, topic=topic), long_fields, string_fields, int_fields, time_field)
    run_to_end(start_archive_stream(rows, f"{root}/archive", f"{root}/_checkpoint", AVAILABLE_NOW))
    return spark.read.schema(rows.schema).parquet(f"{root}/archive")


def archive_backfill(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Batch-write the whole log as archive rows into a backfill folder, replacing only the days written."""
    out = out or f"{work_dir(spark, 'archive_backfill')}/backfill"
    backfill_archive(archive_rows(log_batch(spark, data_dir)), out)
    return read_archive(spark, out)


def compact_archive_table(spark: SparkSession, table: str, days, new_root: str) -> DataFrame:
    """Rewrite the given days of an archive table into fewer files, each day switched atomically."""
    use_utc(spark)
    compact_table_days(spark, table, days, new_root)
    return spark.table(table).where(F.col("pt").isin(list(days)))


def zone_daily_counts(spark: SparkSession, data_dir: str, capture: str | None = None) -> DataFrame:
    """Messages per zone and creation day, stored as a whole running table after each batch."""
    root = work_dir(spark, "zone_daily_counts")
    capture = capture or f"{root}/latest"
    run_to_end(start_zone_counts(zone_counts(log_stream(spark, data_dir)), f"{root}/_checkpoint", capture,
                                 AVAILABLE_NOW, state_partitions(spark)))
    return spark.read.parquet(capture)


def live_active_devices(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Live estimated distinct devices per app and day, set in a keyed table batch by batch."""
    root = root or work_dir(spark, "live_active_devices")
    estimates = KeyedTable(spark, f"{root}/estimates", ("app_id", "pt"), ("active_devices_est",))
    run_to_end(start_live_devices(live_devices(log_stream(spark, data_dir)), estimates, f"{root}/_checkpoint",
                                  AVAILABLE_NOW, state_partitions(spark)))
    est = estimates.read()
    return est.select("app_id", "pt", est["active_devices_est"].cast("double").alias("active_devices_est"))
