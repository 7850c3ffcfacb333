"""Log readers: JSON-lines files, starting offsets and Kafka subscription options."""

from __future__ import annotations

import collections
import os

from pyspark.sql import functions as F

from conftest import data_dir
from adtally.operators.events import archive_rows
from adtally.plans import log_reports as L
from adtally.plans.common import run_to_end
from adtally.sources.log import kafka_options, read_log, stream_json_lines, stream_log_files


def test_json_lines_stream_decodes_like_the_log(spark, scratch):
    log = read_log(spark, os.path.join(data_dir("sf0.01"), "adlog_messages.parquet"))
    # One message per line: payloads holding a line break cannot travel as JSON lines.
    lines = log.where(F.col("value").isNotNull() & ~F.col("value").cast("string").contains("\n"))
    lines.select(F.col("value").cast("string").alias("value")).write.text(f"{scratch}/lines")
    query = (archive_rows(stream_json_lines(spark, f"{scratch}/lines")).writeStream.format("memory")
             .queryName("json_lines_archive").option("checkpointLocation", f"{scratch}/ck")
             .trigger(availableNow=True).start())
    run_to_end(query)
    got = collections.Counter(map(tuple, spark.table("json_lines_archive").select("uuid", "imei", "pt").collect()))
    want = collections.Counter(map(tuple, archive_rows(lines).select("uuid", "imei", "pt").collect()))
    assert got == want


def test_stream_starts_at_the_chosen_offset(spark, scratch):
    folder = data_dir("sf0.01")
    start = read_log(spark, os.path.join(folder, "adlog_messages.parquet")).approxQuantile("msg_offset", [0.5], 0)[0]
    stream = stream_log_files(spark, folder, "adlog_messages.parquet", starting_offset=int(start))
    query = (stream.writeStream.format("memory").queryName("from_offset")
             .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start())
    run_to_end(query)
    got = spark.table("from_offset")
    assert got.agg(F.min("msg_offset")).first()[0] >= start
    assert got.count() == read_log(spark, os.path.join(folder, "adlog_messages.parquet")).where(
        F.col("msg_offset") >= start).count()


def test_kafka_options():
    # Made-up broker addresses and topic for the test.
    options = kafka_options("b1:9092,b2:9092", "ad_events", '{"ad_events":{"0":42}}', True, {"maxOffsetsPerTrigger": 1000})
    assert options == {
        "kafka.bootstrap.servers": "b1:9092,b2:9092", "subscribe": "ad_events",
        "startingOffsets": '{"ad_events":{"0":42}}', "failOnDataLoss": "true", "maxOffsetsPerTrigger": "1000",
    }


def test_quarantine_keeps_unreadable_messages(spark, scratch):
    folder = data_dir("odd")
    kept = L.quarantine_messages(spark, folder, f"{scratch}/q")
    flagged = L.decode_messages(spark, folder).where(~F.col("payload_ok"))
    assert sorted(r[0] for r in kept.select("msg_offset").collect()) == sorted(
        r[0] for r in flagged.select("msg_offset").collect())
    assert kept.columns == ["msg_offset", "msg_partition", "msg_time", "value"]


def test_kafka_records_become_log_rows(spark):
    import datetime as dt

    from adtally.operators.events import counter_view
    from adtally.sources.log import from_kafka_records

    # Made-up Kafka records for the test, in the Kafka source's column layout.
    records = spark.createDataFrame(
        [(None, b'{"imei":"a","event":"100","server_time":"2024-03-01 10:00:00"}', "ad_events", 3, 42,
          dt.datetime(2024, 3, 1, 10, 0, 5), 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    log = from_kafka_records(records)
    assert log.columns == ["msg_offset", "msg_partition", "msg_time", "value"]
    row = counter_view(log).collect()[0]
    assert (row["msg_offset"], row["payload_ok"], row["imei"], row["pt"]) == (42, True, "a", "2024-03-01")
