"""Label rules shared by the counter and user jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtally.schema import EVENT_CODES

# Text a missing dimension is stored as in the counter tables.
NULL_LABEL = "null"

# App a device is counted under in user reports when its event has no app.
NO_APP = "0"


def null_label(col: Column) -> Column:
    """A missing counter dimension as the text ``null``, so it merges with that text."""
    return F.coalesce(col, F.lit(NULL_LABEL))


def default_app(col: Column) -> Column:
    """A missing app of a user report as app ``0``."""
    return F.coalesce(col, F.lit(NO_APP))


def known_event(event: Column) -> Column:
    """True for the eight event codes of the counter tables, compared exactly; null is false."""
    return F.coalesce(event.isin(*EVENT_CODES), F.lit(False))


def counted(imei: Column) -> Column:
    """1 for an event with a device (empty text counts), 0 without; summed it gives ``count(imei)``."""
    return imei.isNotNull().cast("long")
