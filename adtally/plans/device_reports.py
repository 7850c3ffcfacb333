"""Jobs over the devices of the archive: identities, conversions, audiences and a copy without real device ids."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from adtally.operators import devices as D
from adtally.plans.common import archive_batch
from adtally.session import work_dir
from adtally.sources.archive import read_archive


def device_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every device id with the device it belongs to, so that a device with several ids is counted once."""
    return D.device_ids(archive_batch(spark, data_dir, D.LINKED_FIELDS))


def last_touch_conversions(spark: SparkSession, data_dir: str, touch: str = "101", outcome: str = "102",
                           days: int = 7) -> DataFrame:
    """Outcome events per day, credited to the ad that their device touched last before them."""
    return D.last_touches(archive_batch(spark, data_dir), touch, outcome, days)


def ad_frequency(spark: SparkSession, data_dir: str, exposure: str = "100") -> DataFrame:
    """How many devices saw each ad once, twice and so on, to set frequency caps."""
    return D.ad_frequencies(archive_batch(spark, data_dir), exposure)


def audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly distinct devices at every level over app, provider, ad type and data source, as they can't be added up."""
    return D.audiences(archive_batch(spark, data_dir, [*D.AUDIENCE_FIELDS, "imei", "pt"]))


def shareable_archive(spark: SparkSession, data_dir: str, key: bytes | None = None, out: str | None = None) -> DataFrame:
    """Write a copy of the archive with pseudonyms for device ids, partitioned by day, and return it.

    The same ``key`` gives the same pseudonyms in every run, so copies of later days fit earlier ones. Without
    one, a random key is used and forgotten. The key is not written. Each task writes the days it reads.
    """
    out = out or f"{work_dir(spark, 'shareable_archive')}/archive"
    rows = D.with_pseudonyms(archive_batch(spark, data_dir), key or secrets.token_bytes(32))
    rows.write.partitionBy("pt").parquet(out)
    return read_archive(spark, out)
