"""Writers of the day-partitioned event archive."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.schema import ARCHIVE_SCHEMA
from adtally.sinks import files
from adtally.sinks.segments import Segments

# Batches whose rows are folded together at most: beyond that a day's files are large enough.
WIDEST_FOLD = 4096
# Rows of a compacted day that one task writes, more or less.
ROWS_PER_FILE = 250_000


def start_archive_stream(rows: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append streaming archive rows to Parquet partitioned by ``pt``; rows without a day go to its null partition.

    The sink's commit log and the checkpoint make every message land exactly once across restarts.
    """
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .partitionBy("pt").option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"processingTime": "0 seconds"})).start(out)


def folding_archive(spark: SparkSession, path: str) -> Segments:
    """An archive whose small files are merged, day by day, while a stream appends to it.

    Read it with ``folding_archive(...).read()``: every message archived so far is there exactly once,
    whatever is being written or merged at that moment.
    """
    return Segments(spark, path, ARCHIVE_SCHEMA, lambda rows: rows, WIDEST_FOLD)


def start_folding_archive(rows: DataFrame, archive: Segments, trigger: dict | None = None) -> StreamingQuery:
    """Append streaming archive rows to a :func:`folding_archive`.

    The checkpoint lies in the archive, as batches are told apart by their numbers: one that is run again
    after a stop is not written twice.
    """
    writer = (rows.writeStream.option("checkpointLocation", f"{archive.path}/_checkpoint")
              .foreachBatch(lambda batch, number: archive.append(batch, number)))
    return writer.trigger(**(trigger or {"processingTime": "60 seconds"})).start()


def _piece(rows: DataFrame, pieces):
    """Which of ``pieces`` parts of its day a row belongs to.

    It is a hash of the whole row, not a random number, so a retried task sends every row to the same
    place again and nothing is lost or written twice.
    """
    return F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), pieces)


def day_spread(rows: DataFrame, files_per_day: int) -> DataFrame:
    """Rows grouped into ``files_per_day`` tasks per day, so a busy day is written by many tasks."""
    if files_per_day <= 1:
        return rows.repartition(F.col("pt"))
    return rows.repartition(F.col("pt"), _piece(rows, F.lit(files_per_day)))


def backfill_archive(rows: DataFrame, out: str, files_per_day: int | None = None) -> None:
    """Batch-write archive rows into a folder of their own, replacing only the days written.

    By default each input task writes the days it holds, with no shuffle: the log arrives in time
    order, so a task holds few days, and late stragglers are left to compaction. ``files_per_day``
    instead shuffles the rows into that many files per day. Run it again and the same days are
    rewritten with the same rows. Keep it apart from the streaming archive, whose readers see only
    files its commit log lists.
    """
    spread = rows if files_per_day is None else day_spread(rows, files_per_day)
    (spread.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("pt").parquet(out))


_DAY = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def compact_table_days(spark: SparkSession, table: str, days, new_root: str) -> None:
    """Compact days of an archive registered as a partitioned table, switching each day atomically.

    For days that no stream writes to any more: rows that arrive later for a compacted day land in its
    old folder, which the table no longer reads. A large day is split over several files.

    Each day is written complete below ``new_root``; then the table's partition for that day is
    pointed at the new folder, a single catalog change. Readers that go through the table see the
    old files or the new ones, never both and never none. The old files stay in place for readers
    already holding them.
    """
    days = list(days)
    for day in days:
        if not _DAY.fullmatch(day):
            raise ValueError(f"not a yyyy-MM-dd day: {day!r}")
    target = f"{new_root.rstrip('/')}/_compacted_{uuid.uuid4().hex}"
    rows = spark.table(table).where(F.col("pt").isin(days))
    pieces = rows.groupBy("pt").agg(F.ceil(F.count("*") / ROWS_PER_FILE).alias("pieces"))
    spread = rows.join(F.broadcast(pieces), "pt", "left").withColumn("piece", _piece(rows, F.col("pieces")))
    balanced = spread.drop("pieces").hint("rebalance", "pt", "piece").drop("piece")
    balanced.write.mode("errorifexists").partitionBy("pt").parquet(target)
    quoted = ".".join(f"`{part}`" for part in table.split("."))
    for day in days:
        folder = f"{target}/pt={day}"
        if files.exists(spark, folder):
            spark.sql(f"ALTER TABLE {quoted} PARTITION (pt = '{day}') SET LOCATION '{folder}'")


def register_archive(spark: SparkSession, table: str, location: str) -> None:
    """Register a day-partitioned archive folder as an external table and load its partitions."""
    columns = ", ".join(f"`{f.name}` STRING" for f in ARCHIVE_SCHEMA.fields)
    quoted = ".".join(f"`{part}`" for part in table.split("."))
    spark.sql(f"CREATE TABLE {quoted} ({columns}) USING parquet PARTITIONED BY (pt) LOCATION '{location}'")
    spark.sql(f"MSCK REPAIR TABLE {quoted}")
