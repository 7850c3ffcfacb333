"""Devices of archived events: their ids, what they did before, how often they saw an ad, audiences, and pseudonyms."""

from __future__ import annotations

import hashlib
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from adtally.functions.labels import default_app, null_label
from adtally.functions.times import day_of, event_time
from adtally.operators.components import components
from adtally.schema import DEVICE_FIELDS, SHARED_IMEIS
from adtally.session import stored

# Columns whose ids are linked into devices.
LINKED_FIELDS = ("android_id", "gaid", "imei", "mid")
# Columns by which audiences are counted.
AUDIENCE_FIELDS = ("app_id", "provider", "ad_type", "data_source")


def device_ids(events: DataFrame) -> DataFrame:
    """``id_type, id, device`` for each id: ids that occur in one row, or are linked by a chain of rows, share a device.

    A device is named ``id_type:id`` after its smallest id. Null and empty texts and the imeis that many
    devices share are no ids.
    """
    def label(name: str) -> Column:
        is_id = F.col(name) != ""
        if name == "imei":
            is_id &= ~F.col(name).isin(*SHARED_IMEIS)
        return F.when(is_id, F.concat(F.lit(f"{name}:"), F.col(name)))

    together = events.select(*[label(name).alias(name) for name in LINKED_FIELDS]).distinct()
    ids = F.array_compact(F.array(*LINKED_FIELDS))
    # Each row's ids are tied to the smallest of them; a row with a single id ties it to itself.
    ties = stored(together.select(F.array_min(ids).alias("a"), F.explode(ids).alias("b")).distinct(), "id-ties")
    roots = components(ties)
    return ties.select(F.col("b").alias("node")).distinct().join(roots, "node", "left").select(
        F.substring_index("node", ":", 1).alias("id_type"),
        F.expr("substring(node, instr(node, ':') + 1)").alias("id"),
        F.coalesce("root", "node").alias("device"),
    )


def _row_hash(events: DataFrame) -> Column:
    """A hash of all columns, equal for copies of a row."""
    # Nulls do not change a hash, so their places are hashed too.
    return F.xxhash64(*events.columns, *[F.col(name).isNull() for name in events.columns])


def last_touches(events: DataFrame, touch: str, outcome: str, days: int) -> DataFrame:
    """``pt, ad_id, conversions``: outcomes per day and the ad their device touched last, at most ``days`` days before.

    Rows that are equal in all columns count once. Outcomes without such a touch have a null ad. Events
    are first summed up per device and moment; a device's moments are then dealt out by spans of
    ``days`` days, each of which also gets the last touch of the span before it.
    """
    span = days * 86_400
    row = _row_hash(events)
    code, device = F.col("event"), F.col("imei")
    known = events.where(code.isin(touch, outcome) & (device != "") & ~device.isin(*SHARED_IMEIS))
    timed = known.select("imei", event_time(F.col("server_time")).alias("at"), "event",
                         null_label(F.col("ad_id")).alias("ad_id"), row.alias("row")).where("at is not null")
    moments = timed.groupBy("imei", "at").agg(
        F.min(F.when(code == touch, F.col("ad_id"))).alias("ad_id"),
        F.count_distinct(F.when(code == outcome, F.col("row"))).alias("outcomes"),
    )
    moments = moments.withColumn("span", F.floor(F.unix_micros("at") / (span * 1_000_000)))
    touched = F.when(F.col("ad_id").isNotNull(), F.struct("at", "ad_id"))
    carried = moments.where("ad_id is not null").groupBy("imei", (F.col("span") + 1).alias("span")).agg(
        F.max(F.struct("at", "ad_id")).alias("touched"))
    both = moments.select("imei", "span", "at", "outcomes", touched.alias("touched")).unionByName(
        carried.select("imei", "span", "touched.at", F.lit(0).cast("bigint").alias("outcomes"), "touched"))
    earlier = Window.partitionBy("imei", "span").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    last = both.withColumn("last", F.last("touched", ignorenulls=True).over(earlier)).where("outcomes > 0")
    in_time = F.unix_micros("at") - F.unix_micros("last.at") <= span * 1_000_000
    return last.groupBy(day_of(F.col("at")).alias("pt"), F.when(in_time, F.col("last.ad_id")).alias("ad_id")).agg(
        F.sum("outcomes").alias("conversions"))


def ad_frequencies(events: DataFrame, exposure: str) -> DataFrame:
    """``ad_id, frequency, devices``: how many devices saw an ad exactly ``frequency`` times.

    Rows that are equal in all columns count once, and imeis that many devices share are left out. Copies are
    removed before the shuffle by device and ad, so a busy device or ad stays spread over the tasks.
    """
    device = F.col("imei")
    shown = events.where((F.col("event") == exposure) & (device != "") & ~device.isin(*SHARED_IMEIS))
    shown = shown.select("imei", null_label(F.col("ad_id")).alias("ad_id"), _row_hash(events).alias("row"))
    seen = shown.groupBy("imei", "ad_id").agg(F.count_distinct("row").alias("frequency"))
    return seen.groupBy("ad_id", "frequency").agg(F.count("*").alias("devices"))


def audiences(events: DataFrame) -> DataFrame:
    """Distinct devices per month for each choice of held values of ``AUDIENCE_FIELDS``; an open field is null.

    Repeated events are removed first, so only one row per month, values and device is counted at all levels.
    """
    labels = {name: null_label(F.col(name)) for name in AUDIENCE_FIELDS} | {"app_id": default_app(F.col("app_id"))}
    month = F.substring("pt", 1, 7).alias("month")
    seen = events.where("pt is not null").select(month, *[label.alias(name) for name, label in labels.items()], "imei").distinct()
    levels = [["month", *held] for n in range(len(labels) + 1) for held in combinations(labels, n)]
    counted = seen.groupingSets(levels, "month", *labels).agg(F.count_distinct("imei").alias("devices"))
    return counted.select("month", *labels, "devices")


def pseudonym(name: str, key: bytes) -> Column:
    """The HMAC-SHA-256 of a column's name and text under a secret key, as hex; null stays null."""
    block = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in block)) for pad in (0x36, 0x5C))
    message = F.concat(F.lit(f"{name}:"), F.col(name)).cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def with_pseudonyms(events: DataFrame, key: bytes) -> DataFrame:
    """The events with each device id replaced by its pseudonym; nobody without the key can test a guessed id."""
    return events.withColumns({name: pseudonym(name, key) for name in DEVICE_FIELDS})
