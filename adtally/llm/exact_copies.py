"""Exact copies of texts, found with a two-pass Bloom filter so that only possible repeats are shuffled.

In the first pass each task marks its texts in two bitmaps, one of bits hit once and one of bits hit
again; the tasks' bitmaps are then merged, slice by slice. The second pass checks each text against the
bits that were hit again: a text that misses one of them is certainly unique and passes straight
through; only the others are grouped by their full hash. A corpus too large for one filter is laid out
by ranges of a hash, each with a filter of its own, so the share of texts shuffled in vain stays the same.

Texts are equal when they are identical after deleting spaces and the control characters tab to
carriage return. A null text counts as empty, so null, empty and blank texts are copies of each
other. Of equal texts the one with the most code points stays, then the smallest ``doc_id`` (a null
id last), then an arbitrary one of rows that repeat the id too.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.frames import fresh_folder, stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
PROBES = 3
BITS_PER_TEXT = 8
# 64 MB for each bitmap of a filter, enough for 67 million texts; a power of two.
MAX_FILTER_BITS = 2**29
# Bits of the pieces in which bitmaps are sent and merged.
SLICE_BITS = 2**22


def text_digest(text: Column) -> Column:
    """Hex SHA-256 of the text without white space."""
    bare = F.coalesce(text, F.lit(""))
    for char in WHITE_SPACE:
        bare = F.replace(bare, F.lit(char), F.lit(""))
    return F.sha2(bare.cast("binary"), 256)


def _bits(hashes: np.ndarray, size: int) -> np.ndarray:
    """The bits of each 64-bit hash, one row for each probe; ``size`` is a power of two up to 2^32."""
    own = hashes.astype(np.int64).view(np.uint64)
    step = (own >> np.uint64(32)) | np.uint64(1)
    return np.stack([(own + np.uint64(probe) * step) & np.uint64(size - 1) for probe in range(PROBES)]).astype(np.int64)


def _packed(bitmap: np.ndarray) -> bytes:
    return pa.compress(bitmap.tobytes(), codec="zstd", asbytes=True)


def _unpacked(packed: bytes, n_bytes: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, n_bytes, codec="zstd", asbytes=True), np.uint8)


def _hit_again(hashes: DataFrame, size: int) -> np.ndarray:
    """The bitmap of all bits that the column ``hash`` hits at least twice."""
    n_bytes = min(size, SLICE_BITS) // 8
    schema = "slice int, once binary, again binary"

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros(size // 8, np.uint8), np.zeros(size // 8, np.uint8)
        for batch in batches:
            bits, hits = np.unique(_bits(batch.column("hash").to_numpy(), size), return_counts=True)
            at, bit = bits >> 3, np.left_shift(1, bits & 7).astype(np.uint8)
            twice = (hits > 1) | (once[at] & bit > 0)
            np.bitwise_or.at(again, at[twice], bit[twice])
            np.bitwise_or.at(once, at, bit)
        for at in range(0, len(once), n_bytes):
            part = slice(at, at + n_bytes)
            if once[part].any():
                row = {"slice": [at // n_bytes], "once": [_packed(once[part])], "again": [_packed(again[part])]}
                yield pa.RecordBatch.from_pydict(row, pa.schema([("slice", pa.int32()), ("once", pa.binary()), ("again", pa.binary())]))

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        once, again = np.zeros(n_bytes, np.uint8), np.zeros(n_bytes, np.uint8)
        for one, two in zip(parts["once"], parts["again"]):
            one = _unpacked(one, n_bytes)
            again |= _unpacked(two, n_bytes) | (once & one)
            once |= one
        return pd.DataFrame({"slice": parts["slice"][:1], "again": [_packed(again)]})

    slices = hashes.mapInArrow(fill, schema).groupBy("slice").applyInPandas(merge, "slice int, again binary")
    bitmap = np.zeros(size // 8, np.uint8)
    for row in slices.collect():  # the compressed filter, of bounded size
        bitmap[row["slice"] * n_bytes : (row["slice"] + 1) * n_bytes] = _unpacked(row["again"], n_bytes)
    return bitmap


def _marked(rows: DataFrame, size: int) -> DataFrame:
    """The rows and whether their ``digest`` may occur twice, by one filter."""
    own = F.xxhash64("digest")
    shared = rows.sparkSession.sparkContext.broadcast(_hit_again(rows.select(own.alias("hash")), size))

    @F.pandas_udf("boolean")
    def all_hit_again(hashes: pd.Series) -> pd.Series:
        bits = _bits(hashes.to_numpy(), size)
        return pd.Series(((shared.value[bits >> 3] >> (bits & 7)) & 1).all(axis=0))

    return rows.withColumn("repeat", all_hit_again(own))


def mark_repeats(rows: DataFrame, n_texts: int, max_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """The rows with a column ``repeat``: true wherever their ``digest`` may occur twice, false only if it doesn't."""
    ranges = -(-BITS_PER_TEXT * n_texts // max_bits)
    if ranges <= 1:
        return _marked(rows, max(64, 1 << (BITS_PER_TEXT * n_texts - 1).bit_length()) if n_texts else 64)
    folder = fresh_folder(rows.sparkSession, "texts-by-hash-range")
    ranged = rows.withColumn("range", F.pmod(F.xxhash64("digest", F.lit(1)), F.lit(ranges)).cast("int"))
    ranged.write.partitionBy("range").parquet(folder)
    laid_out = rows.sparkSession.read.schema(ranged.schema).parquet(folder)
    parts = [_marked(laid_out.where(F.col("range") == k).drop("range"), max_bits) for k in range(ranges)]
    return reduce(DataFrame.unionByName, parts)


def _winners(repeats: DataFrame) -> DataFrame:
    """Per digest, the row that stays and the group's size; combined before the shuffle."""
    best = F.max(F.struct("n_points", (-F.col("doc_id")).alias("id"), "row"))
    return repeats.groupBy("digest").agg(best.alias("best"), F.count("*").alias("size"))


def exact_copies(docs: DataFrame, max_filter_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    text = F.col("text")
    hashes = stored(
        docs.select(
            "doc_id",
            F.char_length(F.coalesce(text, F.lit(""))).alias("n_points"),
            text_digest(text).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "text-hashes",
    )
    marked = mark_repeats(hashes, hashes.count(), max_filter_bits)
    once = marked.where("not repeat").select(
        "doc_id",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("bigint").alias("group_size"),
        F.lit(True).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
    repeats = marked.where("repeat")
    # Read back from storage, the winners get a shuffle of their own, so that Spark can split a large group.
    winners = stored(_winners(repeats), "text-winners")
    grouped = repeats.join(winners, "digest").select(
        "doc_id",
        (-F.col("best.id")).alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
    return once.unionByName(grouped)


def drop_exact_copies(docs: DataFrame, max_filter_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """The documents that stay, with all their columns; unique texts are not shuffled.

    Possible repeats are matched by id and digest, so no task gets a large group of copies. Of rows
    that repeat both id and text, one stays.
    """
    digest = text_digest(F.col("text"))
    row = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("doc"), digest.alias("digest"))
    row = mark_repeats(row, docs.count(), max_filter_bits)
    repeats = row.where("repeat")
    thin = repeats.select(
        "digest", F.char_length(F.coalesce("doc.text", F.lit(""))).alias("n_points"), "doc.doc_id", F.lit(0).alias("row")
    )
    stay = _winners(thin).select((-F.col("best.id")).alias("keep_id"), F.col("digest").alias("keep_digest"))
    matched = repeats.withColumn("id", F.col("doc.doc_id")).join(
        stay, F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("digest") == F.col("keep_digest")), "left_semi"
    )
    one_each = matched.dropDuplicates(["id", "digest"])
    return row.where("not repeat").select("doc.*").unionByName(one_each.select("doc.*"))
