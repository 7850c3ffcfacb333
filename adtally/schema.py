"""Field lists, codes and table layouts of the ad event log.

Every event field arrives as JSON text and is kept as a nullable string; counts are ``bigint``
and days are ``yyyy-MM-dd`` strings named ``pt``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 32 fields an ad event may carry, in the order the counter jobs declare them.
EVENT_FIELDS = (
    "proversion", "reportTag", "mac", "channel", "ad_type", "android_id", "provider", "model",
    "gaid", "os_version", "event", "imei", "mid", "packageName", "brand", "oper", "location_id",
    "modver", "language", "resolution", "sdk_version", "apn", "app_id", "ad_id", "time",
    "server_time", "platform", "vendor", "value", "data_source", "intever", "click_effect",
)

# The archive keeps the 32 event fields followed by these three.
ARCHIVE_FIELDS = EVENT_FIELDS + ("description", "zone_id", "uuid")

# Fields that can hold an id of the device.
DEVICE_FIELDS = ("mac", "android_id", "gaid", "imei", "mid")

# Device ids that many devices share.
SHARED_IMEIS = ("000000000000000", "111111111111111")

# Ad dimensions of the counter tables, in table column order.
DIMENSIONS = ("location_id", "app_id", "provider", "ad_id", "ad_type", "data_source")

# The eight event codes the counter tables have a column for.
EVENT_CODES = ("100", "101", "102", "103", "801", "802", "803", "804")

# Measure column of each event code: event100 ... event804.
MEASURES = tuple(f"event{code}" for code in EVENT_CODES)

# Key of every counter table.
COUNTER_KEY = DIMENSIONS + ("pt",)

# Fields the counter jobs decode: the device, the event time, the code and the dimensions.
COUNTER_VIEW_FIELDS = ("imei", "server_time", "event") + DIMENSIONS

# Counter tables and the rule that sends a published row to each of them.
ALL_ADS_TABLE = "data_cp_mid_count"
APK_TABLE = "data_apk_mid_count"
LINK_TABLE = "data_link_mid_count"
GS_TABLE = "data_gs_mid_count"
COUNTER_TABLES = (ALL_ADS_TABLE, APK_TABLE, LINK_TABLE, GS_TABLE)

# User report tables: per app and day, and per day over all apps.
APP_REPORT_KEY = ("app_id", "pt")
DAY_REPORT_KEY = ("pt",)
REPORT_MEASURES = ("new_user_count", "active_user_count")

# Columns of the message log, as a stream reader hands them over.
LOG_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_time", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])


def string_struct(fields) -> T.StructType:
    """A struct of nullable string fields, in the given order."""
    return T.StructType([T.StructField(name, T.StringType(), True) for name in fields])


def typed_struct(long_fields=(), string_fields=(), int_fields=()) -> T.StructType:
    """A message schema built from lists of long, string and int fields, in that column order."""
    return T.StructType(
        [T.StructField(name, T.LongType(), True) for name in long_fields]
        + [T.StructField(name, T.StringType(), True) for name in string_fields]
        + [T.StructField(name, T.IntegerType(), True) for name in int_fields]
    )


# The archive as stored: 35 string fields and the day partition.
ARCHIVE_SCHEMA = string_struct(ARCHIVE_FIELDS + ("pt",))

# A counter table row: the key and one nullable bigint per event code.
COUNTER_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in COUNTER_KEY]
    + [T.StructField(name, T.LongType(), True) for name in MEASURES]
)
