"""Counter table jobs: live counters from the log, batch recounts from the archive, table checks.

Counter tables are keyed by the six ad dimensions and the day, with one measure per known event
code. Each job starts from the tables' current rows, copied below a working folder, and returns the
final tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators import counters as C
from adtally.operators.diagnostics import late_days
from adtally.operators.events import timed_events
from adtally.plans.common import (
    AVAILABLE_NOW, COUNTER_ROWS, archive_batch, log_batch, log_stream, run_to_end, state_partitions, table, with_target,
)
from adtally.schema import (
    ALL_ADS_TABLE, APK_TABLE, COUNTER_KEY, COUNTER_TABLES, DIMENSIONS, EVENT_CODES, GS_TABLE, LINK_TABLE, MEASURES,
)
from adtally.session import work_dir
from adtally.sinks.keyed_table import KeyedTable
from adtally.streaming.counters import running_totals, start_counters, state_by_day, watermarked_totals

# The day the live counters treat as today unless another is given; they publish it and the day before.
AS_OF = "2024-03-30"


def counter_tables(spark: SparkSession, data_dir: str, targets, root: str) -> KeyedTable:
    """The counter tables below ``root`` as one keyed dataset, starting from the current rows of ``targets``.

    The current rows are the dataset's base; merges write only what they change, below ``root``.
    """
    current = table(spark, data_dir, COUNTER_ROWS).where(F.col("target").isin(*targets))
    return KeyedTable(spark, f"{root}/counter_tables", ("target", *COUNTER_KEY), MEASURES, base=current)


def read_counter_tables(keyed: KeyedTable, targets, with_names: bool) -> DataFrame:
    rows = keyed.read().where(F.col("target").isin(*targets))
    return rows if with_names else rows.drop("target")


def _live(spark, data_dir, job, targets, rule=None, routes=None, by_ad_type=False, as_of=AS_OF,
          starting_offset=None, root=None, with_names=False):
    root = root or work_dir(spark, job)
    keyed = counter_tables(spark, data_dir, targets, root)
    totals = running_totals(log_stream(spark, data_dir, starting_offset), rule)
    routes = routes or {name: F.lit(True) for name in targets}
    query = start_counters(totals, keyed, f"{root}/_checkpoint", as_of, routes, by_ad_type, AVAILABLE_NOW,
                           state_partitions(spark))
    run_to_end(query)
    return read_counter_tables(keyed, targets, with_names)


def ad_counters(spark: SparkSession, data_dir: str, as_of: str = AS_OF, starting_offset: int | None = None,
                root: str | None = None) -> DataFrame:
    """Live daily counters for all ads, merged into the all-ads table; returns the final table."""
    return _live(spark, data_dir, "ad_counters", (ALL_ADS_TABLE,), as_of=as_of,
                 starting_offset=starting_offset, root=root)


def apk_link_counters(spark: SparkSession, data_dir: str, as_of: str = AS_OF, starting_offset: int | None = None,
                      root: str | None = None) -> DataFrame:
    """Live counters of apk and link ads, each merged into the table named after its ad type."""
    rule = F.col("ad_type").isin("apk", "link")
    return _live(spark, data_dir, "apk_link_counters", (APK_TABLE, LINK_TABLE), rule=rule, by_ad_type=True,
                 as_of=as_of, starting_offset=starting_offset, root=root, with_names=True)


def gs_counters(spark: SparkSession, data_dir: str, as_of: str = AS_OF, starting_offset: int | None = None,
                root: str | None = None) -> DataFrame:
    """Live counters of events from data source gs, merged into the gs table."""
    rule = F.col("data_source") == "gs"
    return _live(spark, data_dir, "gs_counters", (GS_TABLE,), rule=rule, routes={GS_TABLE: F.lit(True)},
                 as_of=as_of, starting_offset=starting_offset, root=root)


def routed_counters(spark: SparkSession, data_dir: str, as_of: str = AS_OF, starting_offset: int | None = None,
                    root: str | None = None) -> DataFrame:
    """One pass over the log feeding all four counter tables, each row to every table whose rule it meets."""
    return _live(spark, data_dir, "routed_counters", COUNTER_TABLES, routes=C.default_routes(), as_of=as_of,
                 starting_offset=starting_offset, root=root, with_names=True)


def counter_state_size(spark: SparkSession, data_dir: str, as_of: str = AS_OF, root: str | None = None) -> DataFrame:
    """Run the all-ads live counters over the log, then report the state they keep per event day."""
    root = root or work_dir(spark, "counter_state_size")
    ad_counters(spark, data_dir, as_of=as_of, root=root)
    return state_by_day(spark, f"{root}/_checkpoint", as_of)


def watermarked_counters(spark: SparkSession, data_dir: str, as_of: str = AS_OF, delay: str = "2 days",
                         root: str | None = None) -> DataFrame:
    """Opt-in live all-ads counters with bounded state: a two-day event-time watermark, and a guard
    that rejects events dated after the day following ``as_of``."""
    root = root or work_dir(spark, "watermarked_counters")
    keyed = counter_tables(spark, data_dir, (ALL_ADS_TABLE,), root)
    totals = watermarked_totals(log_stream(spark, data_dir), as_of, delay)
    query = start_counters(totals, keyed, f"{root}/_checkpoint", as_of, {ALL_ADS_TABLE: F.lit(True)},
                           False, AVAILABLE_NOW, state_partitions(spark))
    run_to_end(query)
    return read_counter_tables(keyed, (ALL_ADS_TABLE,), False)


def counter_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per counter table and day: the sum of each code's measure, null when all values are null."""
    rows = table(spark, data_dir, COUNTER_ROWS)
    return rows.groupBy("target", "pt").agg(*[F.sum(m).alias(m) for m in MEASURES])


# The day range a recount covers unless another is given.
BACKFILL_FROM = "2024-02-01"
BACKFILL_TO = "2024-02-29"


def recount(spark: SparkSession, data_dir: str, from_day: str, to_day: str) -> DataFrame:
    """Wide counter rows recounted from archive rows of the stored days in range; duplicates count each time."""
    columns = ("imei", "event", *DIMENSIONS, "pt")
    rows = archive_batch(spark, data_dir, columns).where(F.col("pt").between(from_day, to_day))
    return C.wide_counts(C.counter_events(rows))


def counter_backfill(spark: SparkSession, data_dir: str, from_day: str = BACKFILL_FROM, to_day: str = BACKFILL_TO,
                     root: str | None = None) -> DataFrame:
    """Recount a day range from the archive and set the totals in the all-ads table; safe to run again."""
    root = root or work_dir(spark, "counter_backfill")
    keyed = counter_tables(spark, data_dir, (ALL_ADS_TABLE,), root)
    keyed.merge(with_target(recount(spark, data_dir, from_day, to_day), ALL_ADS_TABLE))
    return read_counter_tables(keyed, (ALL_ADS_TABLE,), False)


def late_counter_rerun(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Recount every day that received late messages, from archive and log, and set the totals in all four tables.

    The live counters no longer publish such days. Totals are set, not added, so it is safe to run again.
    """
    root = root or work_dir(spark, "late_counter_rerun")
    log = log_batch(spark, data_dir)
    columns = ("imei", "event", *DIMENSIONS, "pt")
    events = archive_batch(spark, data_dir, columns).unionByName(timed_events(log).select(*columns))
    late = events.join(late_days(log).select("pt"), "pt", "left_semi")
    keyed = counter_tables(spark, data_dir, COUNTER_TABLES, root)
    keyed.merge(C.route(C.wide_counts(C.counter_events(late))))
    return read_counter_tables(keyed, COUNTER_TABLES, with_names=True)


DRIFT_FROM = "2024-01-01"
DRIFT_TO = "2024-02-29"


def counter_drift(spark: SparkSession, data_dir: str, from_day: str = DRIFT_FROM, to_day: str = DRIFT_TO) -> DataFrame:
    """Cells of the all-ads table that disagree with a recount from the archive; null differs from a number."""
    current = table(spark, data_dir, COUNTER_ROWS).where(
        (F.col("target") == ALL_ADS_TABLE) & F.col("pt").between(from_day, to_day)
    )
    # Rows are joined whole and taken apart afterwards, so each key is shuffled once.
    counted = recount(spark, data_dir, from_day, to_day).select(*COUNTER_KEY, *[F.col(m).alias(f"_{m}") for m in MEASURES])
    pairs = ", ".join(f"'{code}', `{m}`, `_{m}`" for code, m in zip(EVENT_CODES, MEASURES))
    cells = current.select(*COUNTER_KEY, *MEASURES).join(counted, on=list(COUNTER_KEY), how="full_outer").select(
        *COUNTER_KEY, F.expr(f"stack({len(EVENT_CODES)}, {pairs}) as (event, table_count, recount)"))
    return cells.where(~F.col("table_count").eqNullSafe(F.col("recount"))).select(
        *COUNTER_KEY, "event", "table_count", "recount",
    )
