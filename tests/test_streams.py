"""Streams across restarts: archive exactly once, running totals, watermark and future-date guard."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

import brute
from conftest import data_dir
from adtally.operators.events import archive_rows
from adtally.plans import log_streams as S
from adtally.plans.common import run_to_end
from adtally.schema import LOG_SCHEMA
from adtally.sinks.archive import start_archive_stream
from adtally.sources.archive import read_archive
from adtally.sources.log import stream_log_files
from adtally.streaming.counters import running_totals, watermarked_totals

NOW = {"availableNow": True}

# Made-up arrival steps: the event times each step adds to the log, one file per step.
STEPS = [
    ["2024-01-01 10:00:00", "junk"],
    ["2024-01-05 10:00:00"],
    ["2024-01-01 11:00:00", "2024-01-04 00:00:00"],
    ["2030-01-01 00:00:00"],
    ["2024-01-05 12:00:00"],
]


def add_step(spark, folder, step):
    offset = 100 * step
    rows = []
    for i, time in enumerate(STEPS[step]):
        payload = {"imei": f"d{step}{i}", "event": "100", "server_time": time, "uuid": f"u{step}{i}",
                   "location_id": "L", "app_id": "1", "provider": "p", "ad_id": "a", "ad_type": "apk",
                   "data_source": "cp"}
        rows.append((offset + i, 0, dt.datetime(2024, 1, 5, 12), json.dumps(payload).encode()))
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.parquet(f"{folder}/step-{step}")


def collect_batches(sink):
    def keep(batch, batch_id):
        sink.append(sorted((r["pt"], r["event100"]) for r in batch.collect()))

    return keep


def day_totals(log, sink, checkpoint):
    query = (running_totals(log).writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
             .foreachBatch(collect_batches(sink)).trigger(**NOW).start())
    run_to_end(query)


def test_running_totals_survive_restarts(spark, scratch):
    src, emitted = f"{scratch}/log", []
    for step in range(3):
        add_step(spark, src, step)
        day_totals(stream_log_files(spark, f"{src}/*"), emitted, f"{scratch}/ck")
    assert emitted[0] == [("2024-01-01", 1)]
    assert emitted[1] == [("2024-01-01", 1), ("2024-01-05", 1)]
    assert emitted[2] == [("2024-01-01", 2), ("2024-01-04", 1), ("2024-01-05", 1)]


def test_archive_stream_writes_each_message_once(spark, scratch):
    src, out = f"{scratch}/log", f"{scratch}/archive"
    for step in range(3):
        add_step(spark, src, step)
        run_to_end(start_archive_stream(archive_rows(stream_log_files(spark, f"{src}/*")), out, f"{scratch}/ck", NOW))
        run_to_end(start_archive_stream(archive_rows(stream_log_files(spark, f"{src}/*")), out, f"{scratch}/ck", NOW))
    rows = read_archive(spark, out).select("uuid", "pt").collect()
    assert sorted(r["uuid"] for r in rows) == ["u00", "u01", "u10", "u20", "u21"]
    assert sorted((r["pt"] or "") for r in rows) == ["", "2024-01-01", "2024-01-01", "2024-01-04", "2024-01-05"]


def test_watermark_with_future_guard(spark, scratch):
    src, emitted = f"{scratch}/log", []

    def run():
        totals = watermarked_totals(stream_log_files(spark, f"{src}/*"), as_of="2024-01-05")
        query = (totals.writeStream.outputMode("update").option("checkpointLocation", f"{scratch}/ck")
                 .foreachBatch(collect_batches(emitted)).trigger(**NOW).start())
        run_to_end(query)

    for step in range(5):
        add_step(spark, src, step)
        run()
    final = {}
    for batch in emitted:
        final.update(dict(batch))
    # The late Jan 1 event arrived after the watermark passed its day; the 2030 event was rejected,
    # so the Jan 5 event of the last step still counts.
    assert final == {"2024-01-01": 1, "2024-01-04": 1, "2024-01-05": 2}


@pytest.fixture(scope="module")
def sample():
    return data_dir("sf0.01")


def test_zone_table_equals_a_batch_count(spark, sample):
    from adtally.plans.common import log_batch
    from adtally.streaming.monitors import zone_counts

    counts, once = S.zone_daily_counts(spark, sample), zone_counts(log_batch(spark, sample))
    assert sorted(map(repr, counts.collect())) == sorted(map(repr, once.collect()))


def test_streams_read_a_log_stored_as_a_folder(spark, scratch, sample):
    log = spark.read.parquet(os.path.join(sample, "adlog_messages.parquet"))
    log.repartition(3).write.parquet(f"{scratch}/adlog_messages.parquet")
    for job in (S.archive_events, S.live_active_devices, S.zone_daily_counts):
        whole, parts = (collections.Counter(map(tuple, job(spark, folder).collect())) for folder in (sample, scratch))
        assert whole == parts and whole


def test_archive_holds_all_fields_of_each_message(spark, sample):
    fields = [name for name in S.archive_events(spark, sample).columns if name != "pt"]
    want = collections.Counter(tuple(m["f"].get(name) for name in fields) + (m["pt"],)
                               for m in brute.load_log(os.path.join(sample, "adlog_messages.parquet")))
    for job in (S.archive_events, S.archive_backfill):
        assert collections.Counter(map(tuple, job(spark, sample).select(*fields, "pt").collect())) == want


def test_live_devices_within_tolerance(spark, sample):
    got = {(r["app_id"], r["pt"]): r["active_devices_est"] for r in S.live_active_devices(spark, sample).collect()}
    exact = collections.defaultdict(set)
    for m in brute.load_log(os.path.join(sample, "adlog_messages.parquet")):
        if m["ts"] is None:
            continue
        key = (m["f"].get("app_id") if m["f"].get("app_id") is not None else "0", m["pt"])
        exact[key]
        if m["f"].get("imei") is not None:
            exact[key].add(m["f"]["imei"])
    assert got.keys() == exact.keys()
    for key, devices in exact.items():
        assert abs(got[key] - len(devices)) <= 0.05 * len(devices)


def test_table_compaction_switches_days_in_the_catalog(spark, scratch, sample):
    from adtally.sinks.archive import register_archive

    out = f"{scratch}/archive"
    rows = read_archive(spark, os.path.join(sample, "adlog_archive.parquet"))
    rows.repartition(6).write.partitionBy("pt").parquet(out)
    table = "archive_" + os.path.basename(scratch).replace("-", "_")
    register_archive(spark, table, out)
    days = ["2024-02-01", "2024-02-02"]
    before = collections.Counter(map(tuple, spark.table(table).where(F.col("pt").isin(days)).collect()))
    after = S.compact_archive_table(spark, table, days, f"{scratch}/compacted")
    assert collections.Counter(map(tuple, after.collect())) == before
    assert spark.table(table).count() == rows.count()
    assert spark.table(table).inputFiles().__len__() < spark.read.parquet(out).inputFiles().__len__()


def test_compaction_spreads_a_long_day_over_several_tasks(spark, scratch, monkeypatch):
    from adtally.schema import ARCHIVE_SCHEMA
    from adtally.sinks import archive

    monkeypatch.setattr(archive, "ROWS_PER_FILE", 100, raising=False)
    values = {"uuid": F.col("id").cast("string"), "pt": F.lit("2024-02-03")}
    columns = [values.get(name, F.lit(None).cast("string")).alias(name) for name in ARCHIVE_SCHEMA.names]
    # One file, so that a single task reads the whole day.
    spark.range(1_000).select(*columns).coalesce(1).write.partitionBy("pt").parquet(f"{scratch}/archive")
    table = "archive_" + os.path.basename(scratch).replace("-", "_")
    archive.register_archive(spark, table, f"{scratch}/archive")
    # Spark would write so few rows with one task.
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merge)
    spark.conf.set(merge, "false")
    try:
        after = S.compact_archive_table(spark, table, ["2024-02-03"], f"{scratch}/compacted")
    finally:
        spark.conf.set(merge, before)
    sizes = [row["count"] for row in after.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == after.select("uuid").distinct().count() == 1_000
    assert max(sizes) <= 500


def test_archive_is_whole_while_it_folds_itself(spark, scratch, sample, monkeypatch):
    from adtally.sinks import files
    from adtally.sinks.archive import folding_archive

    messages = spark.read.schema(LOG_SCHEMA).parquet(os.path.join(sample, "adlog_messages.parquet"))
    landing, root = f"{scratch}/landing", f"{scratch}/job"
    path = f"{landing}/adlog_messages.parquet"
    messages.repartitionByRange(20, "msg_offset").write.parquet(path)
    want = collections.Counter(map(tuple, archive_rows(messages).collect()))
    archived = lambda: folding_archive(spark, f"{root}/archive").read().drop("segment")
    seen, finish = [], files.create_empty

    def watched(session, name):
        # Just before and just after a segment counts, be it new or folded.
        before = archived().count()
        if len(seen) == 9:
            seen.append((name, before, before))
            raise OSError("made up: the application stops after writing a fold, before it counts")
        finish(session, name)
        seen.append((name, before, archived().count()))

    monkeypatch.setattr(files, "create_empty", watched)
    with pytest.raises(Exception):
        S.self_compacting_archive(spark, landing, root, files_per_trigger=1)
    got = S.self_compacting_archive(spark, landing, root, files_per_trigger=1)
    assert collections.Counter(map(tuple, got.collect())) == want
    widths = [last - first + 1 for first, last, _ in folding_archive(spark, f"{root}/archive").live()]
    assert sum(widths) == 20 and max(widths) == 8 and len(widths) < 12
    for name, before, after in seen:
        first, last = map(int, name.rsplit("/", 1)[1].split("-")[:2])
        assert (after == before) if last > first else (after >= before)
    # Late messages for days already folded are added to them.
    assert S.self_compacting_archive(spark, landing, root).count() == sum(want.values())
    messages.limit(50).write.mode("append").parquet(path)
    assert S.self_compacting_archive(spark, landing, root).count() == sum(want.values()) + 50


def test_live_devices_resume_across_restarts(spark, scratch, sample):
    from adtally.sinks.keyed_table import KeyedTable
    from adtally.streaming.monitors import live_devices, start_live_devices

    messages = spark.read.schema(LOG_SCHEMA).parquet(os.path.join(sample, "adlog_messages.parquet"))
    ordered = messages.orderBy("msg_offset").collect()
    half = len(ordered) // 2
    landing = f"{scratch}/landing"
    spark.createDataFrame(ordered[:half], LOG_SCHEMA).coalesce(1).write.parquet(f"{landing}/a")
    table = KeyedTable(spark, f"{scratch}/estimates", ("app_id", "pt"), ("active_devices_est",))

    def run():
        query = start_live_devices(live_devices(stream_log_files(spark, f"{landing}/*")), table, f"{scratch}/ck", NOW)
        run_to_end(query)

    run()
    spark.createDataFrame(ordered[half:], LOG_SCHEMA).coalesce(1).write.parquet(f"{landing}/b")
    run()
    resumed = {(r["app_id"], r["pt"]): r["active_devices_est"] for r in table.read().collect()}
    once = {(r["app_id"], r["pt"]): int(r["active_devices_est"]) for r in S.live_active_devices(spark, sample).collect()}
    assert resumed == once


def test_watermarked_counters_reject_far_future_days(spark, sample):
    from adtally.plans import counter_tables as C

    got = C.watermarked_counters(spark, sample)
    assert got.where(F.col("pt") > "2024-03-31").count() == 0
    plain = {tuple(r[:7]): tuple(r[7:]) for r in C.ad_counters(spark, sample).where(F.col("pt") <= "2024-03-31").collect()}
    guarded = {tuple(r[:7]): tuple(r[7:]) for r in got.collect()}
    assert guarded == plain
