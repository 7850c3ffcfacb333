"""Live daily counters: running totals from the log, published into keyed counter tables.

The stream keeps one state row per ad key and day with a running total per event code. Each
micro-batch emits the keys that changed (update mode); the publisher keeps the fresh days and sets
those totals in every counter table whose rule the key meets. Offsets and totals live in the
checkpoint, so a restart resumes without loss or double counting, and a replayed batch sets the
same totals again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.times import day_window_label
from adtally.operators.counters import (
    code_total, counter_events, fresh_days, route, table_by_ad_type,
)
from adtally.operators.events import timed_events
from adtally.schema import DIMENSIONS, EVENT_CODES, MEASURES
from adtally.streaming.starting import start_with_state_partitions


def running_totals(log: DataFrame, rule: Column | None = None, dims=DIMENSIONS) -> DataFrame:
    """Wide running totals per ad key and day from a (streaming) log.

    ``rule`` narrows the ads; ``dims`` chooses the grouping dimensions (all six by default, as the
    counter tables are keyed).
    """
    events = counter_events(timed_events(log), rule)
    return events.groupBy(*dims, "pt").agg(*[code_total(c).alias(m) for c, m in zip(EVENT_CODES, MEASURES)])


def watermarked_totals(log: DataFrame, as_of: str | None = None, delay: str = "2 days") -> DataFrame:
    """Running totals whose state is dropped once the event-time watermark passes their day.

    Events dated after the day following ``as_of`` are rejected first: one far-future event would
    otherwise move the watermark past every current day. Without ``as_of`` the guard follows the
    current UTC day, which Spark reads anew for each micro-batch.
    """
    events = counter_events(timed_events(log))
    today = F.lit(as_of).cast("date") if as_of else F.current_date()
    guarded = events.where(F.to_date("event_time") <= F.date_add(today, 1))
    windows = guarded.withWatermark("event_time", delay).groupBy(
        F.window("event_time", "1 day").alias("_day"), *DIMENSIONS,
    ).agg(*[code_total(c).alias(m) for c, m in zip(EVENT_CODES, MEASURES)])
    return windows.select(*DIMENSIONS, day_window_label(F.col("_day")).alias("pt"), *MEASURES)


def counter_publisher(table, as_of: str | None = None, routes: dict | None = None, by_ad_type: bool = False):
    """A foreachBatch function that publishes fresh totals into the counter tables of one keyed dataset.

    ``table`` is keyed by ``target`` and the counter key. ``as_of`` fixes the freshness day; by
    default it is the current UTC day of each batch. Rows go to every table whose rule in ``routes``
    they meet, or, with ``by_ad_type``, to the table named after their ad type. One merge serves all
    tables. A failed write fails the batch, which then runs again on restart.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        fresh = fresh_days(batch, as_of)
        table.merge(table_by_ad_type(fresh) if by_ad_type else route(fresh, routes))

    return publish


def start_counters(
    totals: DataFrame,
    table,
    checkpoint: str,
    as_of: str | None = None,
    routes: dict | None = None,
    by_ad_type: bool = False,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start publishing running totals into the counter tables; ``trigger`` as for ``DataStreamWriter.trigger``.

    ``state_partitions`` sets the number of state partitions of a fresh checkpoint.
    """
    writer = (totals.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(counter_publisher(table, as_of, routes, by_ad_type)))
    writer = writer.trigger(**(trigger or {"processingTime": "15 seconds"}))
    return start_with_state_partitions(totals.sparkSession, writer, state_partitions)


def state_by_day(spark, checkpoint: str, as_of: str | None = None) -> DataFrame:
    """Live counter state per event day, read from a running-totals checkpoint.

    One row per day held in state: the keys kept for it, the state partitions they sit in, and
    whether the day is still published. Days no longer published hold state that only a watermark
    would release, which is what this measures before a long run.
    """
    state = spark.read.format("statestore").load(checkpoint)
    per_day = state.groupBy(F.col("key.pt").alias("pt")).agg(
        F.count(F.lit(1)).alias("state_rows"),
        F.count_distinct("partition_id").alias("state_partitions"),
    )
    today = F.lit(as_of).cast("date") if as_of else F.current_date()
    return per_day.select(
        "pt", "state_rows", "state_partitions",
        (F.to_date("pt") >= F.date_sub(today, 1)).alias("published"),
    )
