"""Inputs shared by the jobs: the tables of a data folder, read with the settings every job needs.

A data folder holds one Parquet table per name: ``adlog_messages`` (the message log),
``adlog_archive`` (the day-partitioned archive), ``live_archive`` (message ids and days that the
streaming archive holds of the log), ``counter_rows`` (the four counter tables),
``app_user_report`` and ``day_user_report`` (the published user reports).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.times import use_utc
from adtally.session import table_path
from adtally.sources.archive import read_archive, read_archive_if_exists, read_table
from adtally.sources.log import read_log, stream_log_files

LOG = "adlog_messages"
ARCHIVE = "adlog_archive"
LIVE_ARCHIVE = "live_archive"
COUNTER_ROWS = "counter_rows"
APP_REPORT = "app_user_report"
DAY_REPORT = "day_user_report"

# Trigger that processes everything available, in as many batches as the source limits allow, then stops.
AVAILABLE_NOW = {"availableNow": True}


def log_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_log(spark, table_path(data_dir, LOG))


def log_stream(spark: SparkSession, data_dir: str, starting_offset: int | None = None,
               files_per_trigger: int | None = None, topic: str = LOG) -> DataFrame:
    use_utc(spark)
    # As a pattern, the path matches a single file as well as a folder of files.
    path = table_path(data_dir, f"{{{topic}") + "}"
    return stream_log_files(spark, path, starting_offset=starting_offset, files_per_trigger=files_per_trigger)


def archive_batch(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    use_utc(spark)
    return read_archive(spark, table_path(data_dir, ARCHIVE), columns)


def archive_if_exists(spark: SparkSession, data_dir: str, columns=None) -> DataFrame | None:
    use_utc(spark)
    return read_archive_if_exists(spark, table_path(data_dir, ARCHIVE), columns)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, table_path(data_dir, name))


def state_partitions(spark: SparkSession) -> int:
    """State partitions for a job's fresh checkpoint: one per core the cluster offers."""
    return spark.sparkContext.defaultParallelism


def run_to_end(query) -> None:
    """Wait for a bounded streaming run to finish; a failed batch raises here."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def empty(spark: SparkSession, ddl: str) -> DataFrame:
    """An empty result with the given schema, for a report whose input is missing."""
    return spark.createDataFrame([], ddl)


def with_target(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.lit(name).alias("target"), *df.columns)
