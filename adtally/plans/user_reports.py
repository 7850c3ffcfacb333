"""Daily new and active device reports from the archive, their backfills and their publication.

The report day is a parameter; a missing archive folder gives an empty result, so that nothing is
written, not even a zero row.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators import diagnostics as Q
from adtally.operators import users as U
from adtally.operators.events import archive_rows
from adtally.plans.common import (
    APP_REPORT, ARCHIVE, AVAILABLE_NOW, DAY_REPORT, archive_batch, archive_if_exists, empty, log_stream, run_to_end, table,
)
from adtally.schema import APP_REPORT_KEY, DAY_REPORT_KEY, REPORT_MEASURES
from adtally.session import table_path, work_dir
from adtally.sinks.archive import start_archive_stream
from adtally.sinks.keyed_table import KeyedTable
from adtally.sources.archive import read_archive, stream_archive

# The day the daily reports cover unless another is given.
REPORT_DAY = "2024-02-15"

USER_COLUMNS = ("imei", "app_id", "pt")


def _rows(spark: SparkSession, data_dir: str):
    archive = archive_if_exists(spark, data_dir, USER_COLUMNS)
    return None if archive is None else U.user_rows(archive)


def new_users_by_app(spark: SparkSession, data_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """Devices new to each app on ``day``; apps without a new device pair get no row."""
    rows = _rows(spark, data_dir)
    if rows is None:
        return empty(spark, "app_id string, new_user_count bigint, pt string")
    return U.new_users_by_app(rows, day)


def active_users_by_app(spark: SparkSession, data_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """Distinct devices active in each app on ``day``."""
    rows = _rows(spark, data_dir)
    if rows is None:
        return empty(spark, "app_id string, active_user_count bigint, pt string")
    return U.active_users_by_app(rows, day)


def new_users(spark: SparkSession, data_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """One row: devices seen on ``day`` and never before in any app."""
    rows = _rows(spark, data_dir)
    if rows is None:
        return empty(spark, "new_user_count bigint, pt string")
    return U.new_users(rows, day)


def active_users(spark: SparkSession, data_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """One row: distinct devices active on ``day`` over all apps."""
    rows = _rows(spark, data_dir)
    if rows is None:
        return empty(spark, "active_user_count bigint, pt string")
    return U.active_users(rows, day)


def new_device_pairs(spark: SparkSession, data_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """Each (device, app) pair first seen on ``day``, the device possibly null."""
    return U.new_device_pairs(U.user_rows(archive_batch(spark, data_dir, USER_COLUMNS)), day)


def new_devices(spark: SparkSession, data_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """Each device first seen on ``day`` in any app, a null device included."""
    return U.new_devices(U.user_rows(archive_batch(spark, data_dir, USER_COLUMNS)), day)


def device_first_seen(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """First day, last day and active days of every device in every app, written as a table at ``out``.

    Later days extend the table with :func:`adtally.operators.users.extend_first_seen`.
    """
    out = out or f"{work_dir(spark, 'device_first_seen')}/device_first_seen"
    U.first_seen(U.user_rows(archive_batch(spark, data_dir, USER_COLUMNS))).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def app_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-app report for every archived day at once."""
    return U.app_history(U.user_rows(archive_batch(spark, data_dir, USER_COLUMNS)))


def day_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overall report for every archived day at once."""
    return U.day_history(U.user_rows(archive_batch(spark, data_dir, USER_COLUMNS)))


def rolling_active_users(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Distinct devices over the ``days`` days ending on each archived day."""
    return U.rolling_active(U.user_rows(archive_batch(spark, data_dir, USER_COLUMNS)), days)


def new_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: new devices, and how many return one and seven days later."""
    rows = U.user_rows(archive_batch(spark, data_dir, USER_COLUMNS))
    # The latest archived day: one value, read before the report is planned.
    last_day = rows.agg(F.max("pt")).first()[0]
    return U.retention(rows, last_day)


def multi_app_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: distinct devices, and those active in two or more apps."""
    return U.multi_app(U.user_rows(archive_batch(spark, data_dir, USER_COLUMNS)))


def archive_day_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct devices per archive day, the null day included."""
    return Q.archive_day_sizes(archive_batch(spark, data_dir, ("imei", "pt")))


def approx_active_users_by_app(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct devices per app and day over the whole archive."""
    return U.approx_active_by_app(U.user_rows(archive_batch(spark, data_dir, USER_COLUMNS)), lg_k)


def user_report_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the published user reports that break the reports' own laws."""
    return U.report_violations(table(spark, data_dir, APP_REPORT), table(spark, data_dir, DAY_REPORT))


def report_tables(spark: SparkSession, root: str, app_base: DataFrame | None = None,
                  day_base: DataFrame | None = None) -> tuple[KeyedTable, KeyedTable]:
    """The per-app and the overall report tables below ``root``, starting from the given bases."""
    return (
        KeyedTable(spark, f"{root}/{APP_REPORT}", APP_REPORT_KEY, REPORT_MEASURES, base=app_base),
        KeyedTable(spark, f"{root}/{DAY_REPORT}", DAY_REPORT_KEY, REPORT_MEASURES, base=day_base),
    )


def publish_reports(rows: DataFrame, day: str, app_table: KeyedTable, day_table: KeyedTable) -> None:
    """Merge the day's four figures into both report tables; each sets only its own measure.

    The history is reduced once to one row per (app, device) pair, kept for both reports.
    """
    pairs = U.pairs_through(rows, day).persist()
    try:
        app_table.merge(U.app_day_report(rows, day, pairs))
        day_table.merge(U.day_report(rows, day, pairs))
    finally:
        pairs.unpersist()


def read_reports(app_table: KeyedTable, day_table: KeyedTable) -> DataFrame:
    apps = app_table.read().select(F.lit("app").alias("report"), "app_id", "pt", *REPORT_MEASURES)
    days = day_table.read().select(
        F.lit("day").alias("report"), F.lit(None).cast("string").alias("app_id"), "pt", *REPORT_MEASURES,
    )
    return apps.unionByName(days)


def publish_user_reports(spark: SparkSession, data_dir: str, day: str = REPORT_DAY, root: str | None = None) -> DataFrame:
    """The daily user report job: compute the day's figures and merge them into both report tables.

    The tables start from the published reports of the data folder; merged days are written below
    ``root``. Running it again leaves the tables as they are.
    """
    root = root or work_dir(spark, "user_reports")
    app_table, day_table = report_tables(
        spark, root, table(spark, data_dir, APP_REPORT).distinct(), table(spark, data_dir, DAY_REPORT),
    )
    rows = _rows(spark, data_dir)
    if rows is not None:
        publish_reports(rows, day, app_table, day_table)
    return read_reports(app_table, day_table)


# The day the reports over archive and log together cover unless another is given.
LOG_REPORT_DAY = "2024-03-10"


def user_reports_with_log(spark: SparkSession, data_dir: str, day: str = LOG_REPORT_DAY,
                          root: str | None = None) -> DataFrame:
    """New and active devices for a day of the log, with history from the archive and the log together.

    The log is first archived by the streaming archive job into ``root``; the reports then read
    both archives, so they can run again when late rows arrive.
    """
    root = root or work_dir(spark, "user_reports_with_log")
    query = start_archive_stream(
        archive_rows(log_stream(spark, data_dir)), f"{root}/archive", f"{root}/_checkpoint", AVAILABLE_NOW,
    )
    run_to_end(query)
    logged = read_archive(spark, f"{root}/archive", USER_COLUMNS)
    rows = U.user_rows(archive_batch(spark, data_dir, USER_COLUMNS).unionByName(logged))
    # Both halves read the same pair reduction, so Spark shuffles the history once and reuses it.
    pairs = U.pairs_through(rows, day)
    apps = U.app_day_report(rows, day, pairs).select(
        F.lit("app").alias("scope"), "app_id", "pt", "new_user_count", "active_user_count",
    )
    overall = U.day_report(rows, day, pairs).select(
        F.lit("all").alias("scope"), F.lit(None).cast("string").alias("app_id"), "pt",
        "new_user_count", "active_user_count",
    )
    return apps.unionByName(overall)


# Buckets of the kept history: tasks that read it, each its own devices.
HISTORY_BUCKETS = 64


def first_day_history(spark: SparkSession, root: str, buckets: int = HISTORY_BUCKETS) -> str:
    """Name of the table ``device, app_id, first_pt`` below ``root``, bucketed by device and made if missing.

    A pair can have several rows; its earliest day counts.
    """
    location = f"{root}/first-days-{buckets}"
    name = f"first_days_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
    quoted = location.replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (device STRING, app_id STRING, first_pt STRING) USING parquet "
              f"CLUSTERED BY (device) INTO {int(buckets)} BUCKETS LOCATION '{quoted}'")
    spark.catalog.refreshTable(name)  # other sessions and applications add files too
    return name


def incremental_user_reports(spark: SparkSession, data_dir: str, day: str = REPORT_DAY,
                             root: str | None = None, buckets: int = HISTORY_BUCKETS) -> DataFrame:
    """The day's per-app and overall reports from a kept history of first days.

    Each run reads the archive files that no run has read before, whatever their age and the days of their
    rows, and adds the new (device, app) pairs to the history below ``root``. A checkpoint there records the
    files read; one read twice changes nothing. The history is bucketed by device, so neither adding to it
    nor the reports shuffle or rewrite it. Results equal the daily reports read from the whole archive.
    """
    root = root or work_dir(spark, "pair_history")
    if archive_if_exists(spark, data_dir) is None:
        return empty(spark, "scope string, app_id string, pt string, new_user_count bigint, active_user_count bigint")

    def add(batch: DataFrame, number: int) -> None:
        known = first_day_history(batch.sparkSession, root, buckets)
        U.earlier_pairs(U.user_rows(batch), batch.sparkSession.table(known)).write.insertInto(known)

    new_rows = stream_archive(spark, table_path(data_dir, ARCHIVE)).select(*USER_COLUMNS)
    run_to_end(new_rows.writeStream.option("checkpointLocation", f"{root}/_checkpoint").foreachBatch(add)
               .trigger(**AVAILABLE_NOW).start())
    before = spark.table(first_day_history(spark, root, buckets)).where(F.col("first_pt") < F.lit(day))
    apps, overall = U.reports_from_history(before, _rows(spark, data_dir), day)
    return apps.select(F.lit("app").alias("scope"), "app_id", "pt", "new_user_count", "active_user_count").unionByName(
        overall.select(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("app_id"), "pt",
                       "new_user_count", "active_user_count"))


def user_report_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the published user reports that disagree with a recount from the archive.

    Only archived days are compared, as no other day can be recounted. One row per report, app, day
    and measure where the published value and the recount differ, a null differing from a number:
    a missing report row, a stale count, or a count the report never set.
    """
    rows = U.user_rows(archive_batch(spark, data_dir, USER_COLUMNS))
    days = rows.where(F.col("pt").isNotNull()).select("pt").distinct()
    apps = _long(U.app_history(rows).withColumn("report", F.lit("app")), "recount")
    overall = _long(U.day_history(rows).select(F.lit("day").alias("report"), F.lit(None).cast("string").alias("app_id"),
                                               "pt", *REPORT_MEASURES), "recount")
    published = _long(table(spark, data_dir, APP_REPORT).withColumn("report", F.lit("app")), "table_value").unionByName(
        _long(table(spark, data_dir, DAY_REPORT).select(F.lit("day").alias("report"),
                                                        F.lit(None).cast("string").alias("app_id"), "pt",
                                                        *REPORT_MEASURES), "table_value"))
    published = published.join(days, on="pt", how="left_semi")
    key = (F.col("p.report") == F.col("r.report")) & F.col("p.app_id").eqNullSafe(F.col("r.app_id")) & (
        F.col("p.pt") == F.col("r.pt")) & (F.col("p.measure") == F.col("r.measure"))
    cells = published.alias("p").join(apps.unionByName(overall).alias("r"), key, how="full_outer")
    return cells.where(~F.col("p.table_value").eqNullSafe(F.col("r.recount"))).select(
        F.coalesce("p.report", "r.report").alias("report"),
        F.coalesce("p.app_id", "r.app_id").alias("app_id"),
        F.coalesce("p.pt", "r.pt").alias("pt"),
        F.coalesce("p.measure", "r.measure").alias("measure"),
        F.col("p.table_value").alias("table_value"),
        F.col("r.recount").alias("recount"),
    )


def _long(report: DataFrame, value: str) -> DataFrame:
    """A report as one row per report, app, day and measure."""
    return report.select(
        "report", "app_id", "pt",
        F.expr(f"stack(2, 'new_user_count', new_user_count, 'active_user_count', active_user_count) as (measure, {value})"),
    )


def rolling_active_by_app_est(spark: SparkSession, data_dir: str, days: int = 7, out: str | None = None) -> DataFrame:
    """Estimated seven-day active devices per app and day, from daily device sketches kept at ``out``.

    The daily sketches are written once; any day range is then answered by unioning them, without
    reading device rows again.
    """
    out = out or f"{work_dir(spark, 'daily_sketches')}/sketches"
    U.daily_sketches(U.user_rows(archive_batch(spark, data_dir, USER_COLUMNS))).write.mode("overwrite").parquet(out)
    return U.rolling_active_by_app_estimate(spark.read.parquet(out), days)
