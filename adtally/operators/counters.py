"""Daily event counters per ad and event code, and the rules of the counter tables.

A counter is the number of events of a group that carry a device (``count(imei)``): not distinct, and
0 for a group whose events all lack one. Wide counter rows carry one column per known event code;
a code that never occurs for a key is null there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.labels import counted, known_event, null_label
from adtally.schema import (
    ALL_ADS_TABLE, APK_TABLE, COUNTER_KEY, DIMENSIONS, EVENT_CODES, GS_TABLE, LINK_TABLE, MEASURES,
)


def default_routes() -> dict:
    """Which rows each counter table receives. Rules overlap: one row may go to several tables."""
    return {
        ALL_ADS_TABLE: F.lit(True),
        APK_TABLE: F.col("ad_type") == "apk",
        LINK_TABLE: F.col("ad_type") == "link",
        GS_TABLE: F.col("data_source") == "gs",
    }


def daily_event_count(events: DataFrame, dims=DIMENSIONS) -> DataFrame:
    """Events with a device per dimensions, event code and day, in long form.

    Groups are taken as decoded: a null dimension or code is its own group and no code is filtered.
    """
    return events.groupBy(*dims, "event", "pt").agg(F.count("imei").alias("count"))


def counter_events(events: DataFrame, rule: Column | None = None) -> DataFrame:
    """Events of the counter tables: known codes only, missing dimensions labelled ``null``.

    ``rule`` is an extra predicate on the raw dimensions, such as an ad type; it is applied before
    the labels, so that a missing value never matches it.
    """
    kept = events.where(known_event(F.col("event")))
    if rule is not None:
        kept = kept.where(rule)
    return kept.select(
        "imei", "event", *[null_label(F.col(d)).alias(d) for d in DIMENSIONS],
        *[c for c in events.columns if c not in ("imei", "event") + DIMENSIONS],
    )


def code_total(code: str) -> Column:
    """The running total of one code in a group: null when the code never occurs, else ``count(imei)``."""
    return F.sum(F.when(F.col("event") == code, counted(F.col("imei"))))


def wide_counts(events: DataFrame, key=COUNTER_KEY) -> DataFrame:
    """One row per key with one column per known event code, from counter events.

    The conditional sums are plain aggregates, so they combine map-side and also run on streams.
    """
    return events.groupBy(*key).agg(*[code_total(code).alias(m) for code, m in zip(EVENT_CODES, MEASURES)])


def fresh_days(rows: DataFrame, as_of: str | None = None) -> DataFrame:
    """Rows the live counters publish: days from the one before ``as_of`` onwards, future days included.

    Without ``as_of`` the current UTC day is used, read again each time the rows are computed.
    """
    today = F.lit(as_of).cast("date") if as_of else F.current_date()
    return rows.where(F.to_date("pt") >= F.date_sub(today, 1))


def route(rows: DataFrame, routes: dict | None = None) -> DataFrame:
    """Each row once per counter table whose rule it meets, with the table in ``target``."""
    routes = routes or default_routes()
    targets = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in routes.items()]))
    return rows.select(F.explode(targets).alias("target"), *rows.columns)


def table_by_ad_type(rows: DataFrame) -> DataFrame:
    """Rows with their table named after the ad type: ``data_<ad_type>_mid_count``."""
    return rows.select(F.concat(F.lit("data_"), F.col("ad_type"), F.lit("_mid_count")).alias("target"), *rows.columns)


def long_form(wide: DataFrame, key=COUNTER_KEY, value: str = "count") -> DataFrame:
    """Wide counter rows as one row per key and code, the code in ``event``; null counts are kept."""
    pairs = ", ".join(f"'{code}', `{m}`" for code, m in zip(EVENT_CODES, MEASURES))
    return wide.select(*key, F.expr(f"stack({len(EVENT_CODES)}, {pairs}) as (event, {value})"))
