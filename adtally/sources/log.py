"""The message log, read as a batch or as a stream.

Every reader returns the same four columns: ``msg_offset``, ``msg_partition``, ``msg_time`` and the
binary ``value`` payload, so one set of transformations serves batches and streams alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.schema import LOG_SCHEMA

LOG_COLUMNS = tuple(f.name for f in LOG_SCHEMA.fields)


def read_log(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """The log as a batch from Parquet files holding the four log columns.

    ``min_partitions`` shares the messages over that many tasks before decoding, for a log kept in a
    few files that can't be split.
    """
    log = spark.read.schema(LOG_SCHEMA).parquet(path)
    return log.repartition(min_partitions) if min_partitions else log


def stream_log_files(
    spark: SparkSession,
    folder: str,
    file_pattern: str | None = None,
    starting_offset: int | None = None,
    files_per_trigger: int | None = None,
    spread: int | None = None,
) -> DataFrame:
    """The log as a stream of Parquet files landing in ``folder``.

    ``file_pattern`` keeps only matching file names; ``starting_offset`` skips messages before that
    log position; ``files_per_trigger`` bounds the files taken per micro-batch; ``spread`` shares
    each micro-batch over that many tasks before decoding, for logs landing in few large files.
    """
    reader = spark.readStream.schema(LOG_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(folder)
    if starting_offset is not None:
        stream = stream.where(F.col("msg_offset") >= F.lit(starting_offset))
    if spread:
        stream = stream.repartition(spread)
    return stream


def stream_json_lines(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """The log as a stream of text files with one JSON message per line.

    Such files carry no log position or arrival time, so those columns are null.
    """
    reader = spark.readStream
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    lines = reader.text(folder)
    return lines.select(
        F.lit(None).cast("bigint").alias("msg_offset"),
        F.lit(None).cast("int").alias("msg_partition"),
        F.lit(None).cast("timestamp").alias("msg_time"),
        F.col("value").cast("binary").alias("value"),
    )


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    fail_on_data_loss: bool = True,
    extra: dict | None = None,
) -> dict:
    """Options of a Kafka subscription to one topic.

    ``starting_offsets`` is ``latest``, ``earliest`` or a JSON map of partition offsets, so that fresh
    days can be replayed after a lost checkpoint.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true" if fail_on_data_loss else "false",
    }
    options.update({k: str(v) for k, v in (extra or {}).items()})
    return options


def stream_log_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    fail_on_data_loss: bool = True,
    extra: dict | None = None,
) -> DataFrame:
    """The log as a Kafka stream, renamed to the four log columns."""
    raw = (
        spark.readStream.format("kafka")
        .options(**kafka_options(bootstrap_servers, topic, starting_offsets, fail_on_data_loss, extra))
        .load()
    )
    return from_kafka_records(raw)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Kafka records (``offset, partition, timestamp, value``, ...) as the four log columns.

    Offsets count per topic partition, so ``msg_offset`` is unique only together with ``msg_partition``.
    """
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        F.col("timestamp").alias("msg_time"),
        F.col("value"),
    )
