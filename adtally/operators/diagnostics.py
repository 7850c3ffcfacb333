"""Checks of what the log delivers: unusable messages, late and future events, redelivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.labels import known_event
from adtally.functions.payload import decode_strings
from adtally.functions.times import day_of
from adtally.operators.events import decode_events, timed_events


def _flag_count(cond) -> F.Column:
    return F.sum(cond.cast("long"))


def message_quality(log: DataFrame) -> DataFrame:
    """Per arrival day: all messages, unreadable payloads, and readable ones without a time, code or device."""
    decoded = decode_events(log, ("server_time", "event", "imei"), keep=("msg_time",), flag="payload_ok")
    ok = F.col("payload_ok")
    return decoded.groupBy(day_of(F.col("msg_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        _flag_count(~ok).alias("not_object"),
        _flag_count(ok & F.col("event_time").isNull()).alias("no_time"),
        _flag_count(ok & ~known_event(F.col("event"))).alias("unknown_event"),
        _flag_count(ok & F.col("imei").isNull()).alias("no_device"),
    )


def arrival_day(col: str = "msg_time") -> F.Column:
    return F.to_date(F.col(col))


def late_days(log: DataFrame) -> DataFrame:
    """Event days that received messages after the day ended, with how many and when they arrived."""
    events = timed_events(log, ("server_time",), keep=("msg_time",))
    late = events.where(F.to_date("event_time") < arrival_day())
    return late.groupBy("pt").agg(
        F.count(F.lit(1)).alias("late_messages"),
        F.min("msg_time").alias("first_arrival"),
        F.max("msg_time").alias("last_arrival"),
    )


def future_dated(log: DataFrame) -> DataFrame:
    """Messages dated after the day following their arrival, kept aside with their offsets."""
    events = timed_events(log, ("server_time",), keep=("msg_offset", "msg_time"))
    ahead = events.where(F.to_date("event_time") > F.date_add(arrival_day(), 1))
    return ahead.select("msg_offset", "msg_time", "server_time", "event_time")


def lag_histogram(log: DataFrame) -> DataFrame:
    """Messages per whole-day lag between event day and arrival day; negative for events dated ahead."""
    events = timed_events(log, ("server_time",), keep=("msg_time",))
    lag = F.datediff(arrival_day(), F.to_date("event_time")).cast("int")
    return events.groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("messages"))


def duplicate_ids(log: DataFrame) -> DataFrame:
    """Message ids on two or more messages, with the number of copies and the first and last offsets."""
    decoded = decode_strings(log, ("uuid",), keep=("msg_offset",))
    per_id = decoded.where(F.col("uuid").isNotNull()).groupBy("uuid").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )
    return per_id.where(F.col("copies") >= 2)


def archive_gaps(log: DataFrame, archive: DataFrame) -> DataFrame:
    """Per event day: messages, those whose id no archive row has, and those without an id to look up.

    Messages are counted per id and day before the ids are looked up, so repeats are compared once.
    """
    per_id = decode_events(log, ("uuid", "server_time")).groupBy("uuid", "pt").agg(F.count("*").alias("n"))
    held = archive.select("uuid").distinct().withColumn("held", F.lit(True))
    looked_up = per_id.join(held, "uuid", "left")
    no_id = F.col("uuid").isNull()

    def total(cond) -> F.Column:
        return F.sum(F.when(cond, F.col("n")).otherwise(0))

    return looked_up.groupBy("pt").agg(
        F.sum("n").alias("messages"),
        total(~no_id & F.col("held").isNull()).alias("missing"),
        total(no_id).alias("no_id"),
    )


def stale_events(counter_events: DataFrame) -> DataFrame:
    """Counted events that arrived two or more days after their day, per day and code: never published live."""
    stale = counter_events.where(F.to_date("pt") <= F.date_sub(arrival_day(), 2))
    return stale.groupBy("pt", "event").agg(F.count("imei").alias("missed_count"))


def archive_day_sizes(archive: DataFrame) -> DataFrame:
    """Rows and distinct devices per archive day, the null day being one row."""
    return archive.groupBy("pt").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("imei").alias("devices"),
    )
