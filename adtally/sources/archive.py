"""The day-partitioned event archive and the published tables, read as batches."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from adtally.schema import ARCHIVE_SCHEMA
from adtally.sinks.files import is_dir


def read_archive(spark: SparkSession, path: str, columns=None) -> DataFrame:
    """The archive with its 35 string fields and the string day ``pt``.

    The schema is given, so ``pt`` stays a string when the folder is partitioned by it and null days
    come back as null. ``columns`` prunes the scan to the columns a job uses.
    """
    df = spark.read.schema(ARCHIVE_SCHEMA).parquet(path)
    return df.select(*columns) if columns else df


def read_archive_if_exists(spark: SparkSession, path: str, columns=None) -> DataFrame | None:
    """As :func:`read_archive`, but None when the folder does not exist, so that a report writes nothing."""
    try:
        return read_archive(spark, path, columns)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def stream_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive's files as a stream, each read once however old it is when it turns up."""
    # A pattern also matches an archive that is a single file; a folder given plainly keeps its partitions.
    head, name = path.rstrip("/").rsplit("/", 1)
    found = path if is_dir(spark, path) else f"{head}/{{{name}}}"
    return spark.readStream.schema(ARCHIVE_SCHEMA).option("maxFileAge", "36500d").parquet(found)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A published table stored as Parquet."""
    return spark.read.parquet(path)
