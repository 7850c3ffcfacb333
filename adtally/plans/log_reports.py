"""Batch reports over the message log: counts per ad, app, code and day, rankings and log checks.

Every job reads the log table of a data folder, decodes each payload once against the fields it
needs and places events on the UTC day of their server_time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.sketches import distinct_estimate
from adtally.operators import counters as C
from adtally.operators import diagnostics as Q
from adtally.operators.events import counter_view, timed_events, typed_fields, unreadable_messages
from adtally.operators.ranking import top_k
from adtally.plans.common import LIVE_ARCHIVE, log_batch, table
from adtally.schema import ARCHIVE_FIELDS, DIMENSIONS
from adtally.session import work_dir


def _counter_events(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    return C.counter_events(timed_events(log_batch(spark, data_dir), keep=keep))


def daily_event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with a device per ad dimensions, event code and day, groups taken as decoded."""
    events = timed_events(log_batch(spark, data_dir))
    return C.daily_event_count(events).select(*DIMENSIONS, "event", "pt", "count")


def pivot_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide counter rows for every day on the log: one column per known code, null where it never occurs."""
    return C.wide_counts(_counter_events(spark, data_dir))


def app_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted events per app, known code and day; a missing app is labelled ``null``."""
    events = _counter_events(spark, data_dir)
    return events.groupBy("app_id", "event", "pt").agg(F.count("imei").alias("count"))


def daily_event_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted events per day and known code, over all ads."""
    events = _counter_events(spark, data_dir)
    return events.groupBy("pt", "event").agg(F.count("imei").alias("events"))


def top_ads_daily(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` ads with the most counted events per day."""
    per_ad = _counter_events(spark, data_dir).groupBy("pt", "ad_id").agg(F.count("imei").alias("events"))
    return top_k(per_ad, "pt", "events", "ad_id", k)


def top_devices_daily(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` device ids with the most messages per day, any code, to spot shared junk ids and bots."""
    events = timed_events(log_batch(spark, data_dir), ("imei", "server_time"))
    per_device = events.where(F.col("imei").isNotNull()).groupBy("pt", "imei").agg(F.count(F.lit(1)).alias("events"))
    return top_k(per_device, "pt", "events", "imei", k)


def approx_ad_reach(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct devices reached per ad and day, from HyperLogLog sketches."""
    events = _counter_events(spark, data_dir)
    return events.groupBy("ad_id", "pt").agg(distinct_estimate(F.col("imei"), lg_k).alias("reach_est"))


def stale_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted events that reached the log two or more days after their day, so the live counters never publish them."""
    return Q.stale_events(_counter_events(spark, data_dir, keep=("msg_time",)))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counter view of every message, with a flag for payloads that are not one JSON object."""
    return counter_view(log_batch(spark, data_dir))


def quarantine_messages(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write messages whose payload is not one JSON object, with offset, partition, arrival time and
    raw bytes, to ``out`` for inspection and replay, and return them."""
    out = out or f"{work_dir(spark, 'quarantine')}/unreadable"
    unreadable_messages(log_batch(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# The typed decoding of the archive fields: epoch milliseconds as long, two small integers as int.
TYPED_LONG_FIELDS = ("time",)
TYPED_INT_FIELDS = ("intever", "click_effect")


def decode_typed_fields(spark: SparkSession, data_dir: str, long_fields=TYPED_LONG_FIELDS,
                        int_fields=TYPED_INT_FIELDS, string_fields=None) -> DataFrame:
    """Messages decoded against long, string and int field lists; strings default to the other archive fields."""
    if string_fields is None:
        typed = set(long_fields) | set(int_fields)
        string_fields = tuple(f for f in ARCHIVE_FIELDS if f not in typed)
    return typed_fields(log_batch(spark, data_dir), long_fields, string_fields, int_fields)


def message_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: messages, and those the jobs cannot use fully."""
    return Q.message_quality(log_batch(spark, data_dir))


def future_dated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages dated after the day following their arrival."""
    return Q.future_dated(log_batch(spark, data_dir))


def late_event_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of whole days between event day and arrival day."""
    return Q.lag_histogram(log_batch(spark, data_dir))


def late_days_to_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event days that received late messages, whose archive, counters and user reports need a rerun."""
    return Q.late_days(log_batch(spark, data_dir))


def archive_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day, log messages that the streaming archive lacks, to choose the days to backfill."""
    return Q.archive_gaps(log_batch(spark, data_dir), table(spark, data_dir, LIVE_ARCHIVE))


def duplicate_uuids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message ids delivered more than once, with copies and first and last offsets."""
    return Q.duplicate_ids(log_batch(spark, data_dir))
