"""Decoded views of the message log.

Each view parses the JSON payload once, against only the fields it needs, and works the same on a
batch or a streaming log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.payload import decode_strings, decode_typed
from adtally.functions.times import day_of, event_time
from adtally.schema import ARCHIVE_FIELDS, COUNTER_VIEW_FIELDS, DIMENSIONS, typed_struct


def decode_events(log: DataFrame, fields=COUNTER_VIEW_FIELDS, keep=(), flag: str | None = None) -> DataFrame:
    """``keep`` log columns, the named payload fields, ``event_time`` and its UTC day ``pt``.

    ``fields`` must include ``server_time``. An event time is null unless server_time is a valid
    date-time of an accepted form; ``pt`` is null with it.
    """
    decoded = decode_strings(log, fields, keep=keep, flag=flag)
    with_time = decoded.withColumn("event_time", event_time(F.col("server_time")))
    return with_time.withColumn("pt", day_of(F.col("event_time")))


def timed_events(log: DataFrame, fields=COUNTER_VIEW_FIELDS, keep=()) -> DataFrame:
    """Decoded events that have an event time; the others cannot be placed on a day and are dropped."""
    return decode_events(log, fields, keep).where(F.col("event_time").isNotNull())


def counter_view(log: DataFrame, keep=("msg_offset",)) -> DataFrame:
    """One row per message: whether the payload is readable, device, code, dimensions, event time, day."""
    decoded = decode_events(log, COUNTER_VIEW_FIELDS, keep=keep, flag="payload_ok")
    return decoded.select(
        *keep, "payload_ok", "imei", "event", *DIMENSIONS, "event_time", "pt",
    )


def archive_rows(log: DataFrame, fields=ARCHIVE_FIELDS, time_field: str = "server_time") -> DataFrame:
    """The archive form of each message: the 35 archive fields as text and the day ``pt``.

    No message is dropped or merged: repeats and unreadable payloads give rows too, the latter with
    null fields. server_time keeps its original text. A log of other events gives its own ``fields`` and the
    one among them that holds its event time.
    """
    decoded = decode_strings(log, fields)
    return decoded.withColumn("pt", day_of(event_time(F.col(time_field))))


def topic_rows(log: DataFrame, long_fields, string_fields, int_fields, time_field: str) -> DataFrame:
    """Messages of any topic by its own field lists, in the order long, string, int, and the day ``pt``.

    ``time_field`` is the string field that holds the event time. As in :func:`archive_rows`, every
    message gives a row.
    """
    decoded = decode_typed(log, typed_struct(long_fields, string_fields, int_fields))
    return decoded.withColumn("pt", day_of(event_time(F.col(time_field))))


def typed_fields(log: DataFrame, long_fields, string_fields, int_fields, keep=("msg_offset",)) -> DataFrame:
    """The payload decoded against a schema built from long, string and int field lists, in that order."""
    return decode_typed(log, typed_struct(long_fields, string_fields, int_fields), keep=keep)


def unreadable_messages(log: DataFrame) -> DataFrame:
    """Messages whose payload is not one JSON object, with offset, partition, arrival time and raw bytes."""
    flagged = decode_strings(log, (), keep=("msg_offset", "msg_partition", "msg_time", "value"), flag="payload_ok")
    return flagged.where(~F.col("payload_ok")).drop("payload_ok")
