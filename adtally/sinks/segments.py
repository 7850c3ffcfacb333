"""Day-partitioned datasets that grow write by write and fold small writes together while they do.

Each write has a number and a folder of its own, a segment: ``segment=<first>-<last>-<id>/pt=<day>/``. It
counts from the moment its name is put into the folder ``_finished``, which is one step, so a reader sees
a write as a whole or not at all. A fold writes the rows of some neighbouring segments as one that covers
all their numbers. Readers take, for every number, the widest finished segment. So they see either the fold
or what it was made from, whenever they look, and writes go on meanwhile.

Folding happens by itself: as soon as ``FOLD`` segments of one width follow each other, they become one.
Thus a dataset of n writes is read from about ``FOLD * log(n)`` folders, and each row is rewritten once for
every power of ``FOLD``. Folders that a fold has replaced stay for their owner to remove, with
:meth:`Segments.replaced` telling which they are, once no reader uses them any more.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adtally.sinks import files

# Segments of one width that are folded into one.
FOLD = 8


class Segments:
    """A dataset of Parquet segments partitioned by ``pt``, with one writer and any number of readers.

    ``combine`` makes the rows of a fold from those it replaces, which carry their segment's name in the
    column ``segment``; names sort by age. Segments that cover ``widest`` writes are folded no further.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 combine: Callable[[DataFrame], DataFrame], widest: int | None = None):
        self.spark, self.path, self.combine, self.widest = spark, path.rstrip("/"), combine, widest
        self.columns = schema.names
        self.schema = T.StructType([*schema.fields, T.StructField("segment", T.StringType())])

    def _finished(self) -> list[tuple[int, int, str]]:
        names = files.list_files(self.spark, f"{self.path}/_finished")
        found = [(int(first), int(last), f"{first}-{last}-{rest}") for first, last, rest in (name.split("-", 2) for name in names)]
        return sorted(found, key=lambda segment: (segment[0], -segment[1], segment[2]))

    def live(self) -> list[tuple[int, int, str]]:
        """First number, last number and name of the segments that make up the dataset, in order."""
        live: list[tuple[int, int, str]] = []
        for segment in self._finished():
            if not live or segment[0] > live[-1][1]:
                live.append(segment)
        return live

    def replaced(self) -> list[str]:
        """Folders of segments that no new reader opens."""
        live = set(self.live())
        return [f"{self.path}/segment={segment[2]}" for segment in self._finished() if segment not in live]

    def _read(self, segments: list[tuple[int, int, str]]) -> DataFrame:
        if not segments:
            return self.spark.createDataFrame([], self.schema)
        folders = [f"{self.path}/segment={name}" for _, _, name in segments]
        rows = self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*folders)
        return rows.select(*self.columns, "segment")

    def read(self) -> DataFrame:
        """All rows, with the name of the segment that each is read from."""
        return self._read(self.live())

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        name = f"{first:012d}-{last:012d}-{uuid.uuid4().hex[:8]}"
        rows.write.partitionBy("pt").parquet(f"{self.path}/segment={name}")
        files.create_empty(self.spark, f"{self.path}/_finished/{name}")

    def append(self, rows: DataFrame, number: int | None = None) -> None:
        """Add rows as the write with this number, or as the next one; a number already there is not written again."""
        live = self.live()
        newest = live[-1][1] if live else -1
        if number is not None and number <= newest:
            return
        number = newest + 1 if number is None else number
        self._write(rows.select(*self.columns), number, number)
        self.fold_small()

    def fold_small(self) -> None:
        """Fold the newest segments as long as enough of one width follow each other."""
        width = 1
        while self.widest is None or width * FOLD <= self.widest:
            newest = self.live()[-FOLD:]
            if len(newest) < FOLD or any(last - first + 1 != width for first, last, _ in newest):
                return
            self.fold(newest)
            width *= FOLD

    def fold(self, segments: list[tuple[int, int, str]] | None = None) -> None:
        """Fold neighbouring segments, by default all, into one with few files for each day."""
        segments = segments or self.live()
        if len(segments) > 1:
            rows = self.combine(self._read(segments)).select(*self.columns)
            self._write(rows.hint("rebalance", "pt"), segments[0][0], segments[-1][1])
