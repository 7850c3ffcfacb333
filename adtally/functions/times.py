"""Event-time parsing and day labels.

Every job runs with the session time zone set to UTC: event times carry no zone, days are UTC days
and one-day windows start at 00:00 UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Accepted event-time texts: "yyyy-MM-dd HH:mm:ss" with an optional fraction, or "yyyy-MM-ddTHH:mm:ssZ".
EVENT_TIME_FORMS = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?|T[0-9]{2}:[0-9]{2}:[0-9]{2}Z)\z"
)

# The only form the zone counts accept for create_time.
PLAIN_TIME_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

DAY_FORMAT = "yyyy-MM-dd"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, which all day labels and windows assume."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def event_time(text: Column) -> Column:
    """The event time of a server_time text, or null when it is not a valid date-time of an accepted form.

    The pattern check keeps out epoch numbers, bare dates and other texts a cast would accept;
    the cast then rejects impossible dates such as 30 February.
    """
    return F.when(text.rlike(EVENT_TIME_FORMS), text.try_cast("timestamp"))


def plain_time(text: Column) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` text as a timestamp, or null for anything else."""
    return F.when(text.rlike(PLAIN_TIME_FORM), text.try_cast("timestamp"))


def day_of(ts: Column) -> Column:
    """The UTC day of a timestamp as ``yyyy-MM-dd``; null stays null."""
    return F.date_format(ts, DAY_FORMAT)


def day_window_label(window: Column) -> Column:
    """The start day of a one-day event-time window, as ``yyyy-MM-dd``."""
    return F.date_format(window["start"], DAY_FORMAT)


def shift_day(day: str | Column, days: int) -> Column:
    """A ``yyyy-MM-dd`` day moved by a whole number of days, as ``yyyy-MM-dd``."""
    col = F.lit(day) if isinstance(day, str) else day
    return F.date_format(F.date_add(F.to_date(col), days), DAY_FORMAT)
