"""Keyed tables whose measures are set by merges, stored as a log of changes by day.

A merge sets each measure its update carries, inserts new keys with the other measures null and keeps
every other row and value. Setting totals instead of adding them makes a replayed batch harmless.

Each merge writes its update alone, as a segment of :mod:`adtally.sinks.segments`, laid out by day. A read
takes, for each key and measure, the latest value that is not null, from the changes or else from the base:
the rows the table starts from. Changes are folded by themselves, so a read opens few folders however many
merges there were, and one that asks for certain days opens the files of those days only. Everything is in
the table's folder, so another application goes on where the last one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtally.sinks.segments import Segments


class KeyedTable:
    """A Parquet table with non-null string keys, the day ``pt`` among them and never empty, and nullable
    bigint measures; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, key, measures, base: DataFrame | None = None):
        self.key = tuple(key)
        self.measures = tuple(measures)
        self.schema = T.StructType(
            [T.StructField(k, T.StringType()) for k in self.key]
            + [T.StructField(m, T.LongType()) for m in self.measures]
        )
        self.base = base
        self.changes = Segments(spark, path, self.schema, self._latest)

    @property
    def columns(self) -> list[str]:
        return [*self.key, *self.measures]

    def _rows(self, df: DataFrame) -> DataFrame:
        return df.select(*self.key, *[F.col(m).cast("bigint").alias(m) for m in self.measures])

    def _latest(self, changes: DataFrame) -> DataFrame:
        return changes.groupBy(*self.key).agg(
            *[F.max_by(m, F.when(F.col(m).isNotNull(), F.col("segment"))).alias(m) for m in self.measures]
        )

    def read(self) -> DataFrame:
        """The table's rows, in key-then-measures column order."""
        changes = self.changes.read()
        if self.base is not None:
            changes = changes.unionByName(self._rows(self.base).withColumn("segment", F.lit("")))
        return self._latest(changes).select(*self.columns)

    def merge(self, updates: DataFrame) -> None:
        """Set the measures the update rows carry. A failed write leaves the table as it was."""
        self.changes.append(self._rows(updates))

    def fold(self) -> None:
        """Sum all changes up in one segment at once."""
        self.changes.fold()
