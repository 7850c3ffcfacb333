"""Reading tables, keeping intermediate tables on shared storage, and choosing labelled rows."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally import session
from adtally.session import table_path, work_dir

# Labelled rows whose remainder here is 0 are never learned from, so that they can measure accuracy.
FOLDS = 5
# Ids broadcast to filter documents; more are joined by a shuffle.
MAX_BROADCAST_IDS = 1_000_000


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _name_shared_folder(spark: SparkSession) -> None:
    """Give a local session that names no ``spark.checkpoint.dir`` a temporary one."""
    if not spark.conf.get("spark.checkpoint.dir", None) and spark.sparkContext.master.startswith("local["):
        spark.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="adtally-"))


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new folder below ``spark.checkpoint.dir``."""
    _name_shared_folder(spark)
    return work_dir(spark, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """The frame written to shared storage and read back: computed once, and safe from lost executors."""
    _name_shared_folder(df.sparkSession)
    return session.stored(df, name)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept for measuring accuracy: crc32 of its id's text leaves no remainder."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def learning_sample(rows: DataFrame, by: str, per_value: int, columns: list[str]) -> DataFrame:
    """At most ``per_value`` documents of each value of ``by``, chosen by a hash of the id.

    Held-out documents and null values are left out. The number of values must be small. Only ids
    are ranked; the columns asked for are fetched for the chosen ids alone.
    """
    known = rows.where(F.col(by).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    ids = known.select("doc_id", by)
    values = [row[0] for row in ids.select(by).distinct().collect()]
    chosen = None
    for value in values:
        part = ids.where(F.col(by) == F.lit(value)).select("doc_id").orderBy(F.xxhash64("doc_id")).limit(per_value)
        chosen = part if chosen is None else chosen.unionByName(part)
    if chosen is None:
        return known.select("doc_id", by, *columns).limit(0)
    return known.select("doc_id", by, *columns).join(F.broadcast(chosen.distinct()), "doc_id", "left_semi")


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not among ``ids``; those with a null id stay."""
    gone = stored(ids.select("doc_id").where("doc_id is not null").distinct(), "dropped-ids")
    return docs.join(F.broadcast(gone) if gone.count() <= MAX_BROADCAST_IDS else gone, "doc_id", "left_anti")
