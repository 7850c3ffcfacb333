"""Live counters and keyed merges: golden messages, recounts, restarts, replays and failures."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os
import subprocess
import sys

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from conftest import data_dir
from adtally.operators.events import archive_rows
from adtally.operators import users as U
from adtally.plans import counter_tables as P
from adtally.plans.common import run_to_end
from adtally.schema import COUNTER_KEY, LOG_SCHEMA, MEASURES
from adtally.sinks.keyed_table import KeyedTable
from adtally.sources.log import stream_log_files
from adtally.streaming.counters import running_totals, start_counters
from adtally.operators.counters import default_routes

# Made-up messages for the test: (imei, app_id, ad_type, data_source, event, server_time).
GOLDEN = [
    ("A", "1", "apk", "gs", "100", "2024-01-01 10:00:00"),
    ("B", None, "link", "cp", "100", "2024-01-02 00:00:00"),
    ("C", "3", "banner", "cp", "101", "2024-01-02 23:59:59"),
    ("A", "1", "apk", "gs", "100", "2024-01-03 00:00:00"),
    ("A", "1", "apk", "gs", "100", "2024-01-03 08:00:00"),
    ("D", "1", "apk", "gs", "801", "2024-01-03 09:00:00"),
    ("A", "2", "link", "cp", "999", "2024-01-03 10:00:00"),
    ("B", "0", "link", "cp", "102", "2024-01-03 11:00:00"),
    (None, "3", "banner", "gs", "103", "2024-01-03 12:00:00"),
    ("E", "1", "apk", "cp", "804", "2024-01-04 01:00:00"),
    ("F", "1", "apk", "gs", "100", "junk"),
]


def golden_log(spark):
    rows = []
    for n, (imei, app, ad_type, source, event, time) in enumerate(GOLDEN, start=1):
        obj = {"location_id": "L1", "provider": "p1", "ad_id": "a1", "zone_id": "z1", "create_time": time,
               "ad_type": ad_type, "data_source": source, "event": event, "server_time": time}
        if imei is not None:
            obj["imei"] = imei
        if app is not None:
            obj["app_id"] = app
        rows.append((n, 0, dt.datetime(2024, 1, 3, 12), json.dumps(obj).encode()))
    rows.append((12, 0, dt.datetime(2024, 1, 3, 12), b"not json"))
    return spark.createDataFrame(rows, LOG_SCHEMA)


def write_log_files(spark, df, folder, pieces):
    """Write the log as ``pieces`` files in offset order, one subfolder per piece, and return them."""
    paths = []
    ordered = df.orderBy("msg_offset").collect()
    size = -(-len(ordered) // pieces)
    for i in range(pieces):
        part = ordered[i * size:(i + 1) * size]
        path = f"{folder}/piece-{i:03d}"
        spark.createDataFrame(part, LOG_SCHEMA).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def counter_dataset(spark, root):
    return KeyedTable(spark, f"{root}/counters", ("target", *COUNTER_KEY), MEASURES)


def table_dict(df):
    return {tuple(r[c] for c in COUNTER_KEY): tuple(r[m] for m in MEASURES) for r in df.collect()}


def per_target(df):
    return {t: table_dict(df.where(F.col("target") == t)) for t in
            ("data_cp_mid_count", "data_apk_mid_count", "data_link_mid_count", "data_gs_mid_count")}


def test_set_not_add_merge(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", ("k", "pt"), ("a", "b"))
    table.merge(spark.createDataFrame([("x", "d", 1, 7)], "k string, pt string, a bigint, b bigint"))
    update = spark.createDataFrame([("x", "d", 5), ("y", "d", 2)], "k string, pt string, a bigint").withColumn(
        "b", F.lit(None).cast("bigint"))
    for _ in range(2):
        table.merge(update)
        assert sorted(map(tuple, table.read().collect())) == [("x", "d", 5, 7), ("y", "d", 2, None)]


def test_merge_keeps_quotes_and_other_days(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", ("k", "pt"), ("a",))
    table.merge(spark.createDataFrame([("it's", "d1", 1), ("z", "d2", 3)], "k string, pt string, a bigint"))
    table.merge(spark.createDataFrame([("it's", "d1", 4)], "k string, pt string, a bigint"))
    assert sorted(map(tuple, table.read().collect())) == [("it's", "d1", 4), ("z", "d2", 3)]


def test_golden_messages_routed(spark, scratch):
    src = f"{scratch}/log"
    write_log_files(spark, golden_log(spark), src, 1)
    dataset = counter_dataset(spark, scratch)
    totals = running_totals(stream_log_files(spark, f"{src}/*"))
    run_to_end(start_counters(totals, dataset, f"{scratch}/ck", "2024-01-03", default_routes(),
                              trigger={"availableNow": True}))
    got = per_target(dataset.read())

    def key(pt, app, ad_type, source):
        return ("L1", app, "p1", "a1", ad_type, source, pt)

    def codes(**values):
        return tuple(values.get(f"event{c}") for c in brute.CODES)

    rows = {
        key("2024-01-02", "3", "banner", "cp"): codes(event101=1),
        key("2024-01-02", "null", "link", "cp"): codes(event100=1),
        key("2024-01-03", "0", "link", "cp"): codes(event102=1),
        key("2024-01-03", "1", "apk", "gs"): codes(event100=2, event801=1),
        key("2024-01-03", "3", "banner", "gs"): codes(event103=0),
        key("2024-01-04", "1", "apk", "cp"): codes(event804=1),
    }
    assert got["data_cp_mid_count"] == rows
    assert got["data_apk_mid_count"] == {k: v for k, v in rows.items() if k[4] == "apk"}
    assert got["data_link_mid_count"] == {k: v for k, v in rows.items() if k[4] == "link"}
    assert got["data_gs_mid_count"] == {k: v for k, v in rows.items() if k[5] == "gs"}


def test_golden_user_reports(spark):
    rows = U.user_rows(archive_rows(golden_log(spark)))
    day = "2024-01-03"
    apps = {r["app_id"]: (r["new_user_count"], r["active_user_count"]) for r in U.app_day_report(rows, day).collect()}
    assert apps == {"0": (None, 1), "1": (1, 2), "2": (1, 1), "3": (0, 0)}
    overall = U.day_report(rows, day).collect()[0]
    assert (overall["new_user_count"], overall["active_user_count"]) == (1, 3)
    assert archive_rows(golden_log(spark)).groupBy("pt").count().orderBy("pt").collect() == [
        (None, 2), ("2024-01-01", 1), ("2024-01-02", 2), ("2024-01-03", 6), ("2024-01-04", 1)]


def expected_table(folder, target, rule, as_of="2024-03-30"):
    """Starting rows of one table with the fresh recounts of its rows set on top."""
    start = {}
    for r in pq.read_table(os.path.join(folder, "counter_rows.parquet")).to_pylist():
        if r["target"] == target:
            start[tuple(r[c] for c in COUNTER_KEY)] = [r[m] for m in MEASURES]
    log = brute.load_log(os.path.join(folder, "adlog_messages.parquet"))
    fresh = (dt.date.fromisoformat(as_of) - dt.timedelta(days=1)).isoformat()
    kept = [m for m in log if rule(m["f"])]
    for key, codes in brute.wide_counts(kept).items():
        if key[-1] < fresh:
            continue
        row = start.setdefault(key, [None] * len(MEASURES))
        for i, code in enumerate(brute.CODES):
            if codes[code] is not None:
                row[i] = codes[code]
    return {k: tuple(v) for k, v in start.items()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_ad_counters_match_recount(spark, folder):
    assert table_dict(P.ad_counters(spark, folder)) == expected_table(folder, "data_cp_mid_count", lambda f: True)


def test_gs_and_apk_link_counters(spark, folder):
    assert table_dict(P.gs_counters(spark, folder)) == expected_table(
        folder, "data_gs_mid_count", lambda f: f.get("data_source") == "gs")
    both = P.apk_link_counters(spark, folder)
    for target, kind in (("data_apk_mid_count", "apk"), ("data_link_mid_count", "link")):
        got = table_dict(both.where(F.col("target") == target))
        assert got == expected_table(folder, target, lambda f, kind=kind: f.get("ad_type") == kind)


def test_routed_counters_law(spark, folder):
    routed = P.routed_counters(spark, folder)
    cp = table_dict(routed.where(F.col("target") == "data_cp_mid_count"))
    assert cp == expected_table(folder, "data_cp_mid_count", lambda f: True)
    start = {}
    for r in pq.read_table(os.path.join(folder, "counter_rows.parquet")).to_pylist():
        start.setdefault(r["target"], {})[tuple(r[c] for c in COUNTER_KEY)] = tuple(r[m] for m in MEASURES)
    for target in ("data_apk_mid_count", "data_link_mid_count", "data_gs_mid_count"):
        got = table_dict(routed.where(F.col("target") == target))
        changed = {k: v for k, v in got.items() if start.get(target, {}).get(k) != v}
        for k, v in changed.items():
            cp_row = cp[k]
            assert all(x is None or x == y for x, y in zip(v, cp_row))


def test_stream_resumes_without_loss_or_double_count(spark, scratch):
    folder = data_dir("sf0.01")
    log = spark.read.schema(LOG_SCHEMA).parquet(os.path.join(folder, "adlog_messages.parquet"))
    staged = write_log_files(spark, log, f"{scratch}/staged", 4)
    dataset = counter_dataset(spark, scratch)
    dataset.merge(
        spark.read.parquet(os.path.join(folder, "counter_rows.parquet")).where(F.col("target") == "data_cp_mid_count"))
    landing = f"{scratch}/landing"
    routes = {"data_cp_mid_count": F.lit(True)}

    def move(source, target):
        os.renames(source.removeprefix("file:"), target.removeprefix("file:"))

    def run():
        totals = running_totals(stream_log_files(spark, f"{landing}/*", files_per_trigger=1))
        run_to_end(start_counters(totals, dataset, f"{scratch}/ck", "2024-03-30", routes,
                                  trigger={"availableNow": True}))

    move(staged[0], f"{landing}/piece-000")
    move(staged[1], f"{landing}/piece-001")
    run()
    move(staged[2], f"{landing}/piece-002")
    move(staged[3], f"{landing}/piece-003")
    run()
    first = table_dict(dataset.read())
    assert first == expected_table(folder, "data_cp_mid_count", lambda f: True)
    run()
    assert table_dict(dataset.read()) == first


class FailingTable(KeyedTable):
    def merge(self, updates):
        raise OSError("target table is not writable")


def test_sink_error_fails_the_batch(spark, scratch):
    src = f"{scratch}/log"
    write_log_files(spark, golden_log(spark), src, 1)
    table = FailingTable(spark, f"{scratch}/t", ("target", *COUNTER_KEY), MEASURES)
    totals = running_totals(stream_log_files(spark, f"{src}/*"))
    query = start_counters(totals, table, f"{scratch}/ck", "2024-01-03", {"data_cp_mid_count": F.lit(True)},
                           trigger={"availableNow": True})
    with pytest.raises(Exception):
        run_to_end(query)


RUN = """
import sys
from pyspark.sql import SparkSession
from adtally.plans import counter_tables, user_reports
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").config("spark.checkpoint.dir", sys.argv[2]).getOrCreate())
counters = counter_tables.ad_counters(spark, sys.argv[1], root=sys.argv[2] + "/counters")
reports = user_reports.publish_user_reports(spark, sys.argv[1], root=sys.argv[2] + "/reports")
counters.write.parquet(sys.argv[3] + "/counters")
reports.write.parquet(sys.argv[3] + "/reports")
"""


def test_tables_live_on_in_another_application(spark, scratch):
    root = scratch.removeprefix("file:")
    for run in ("first", "second"):
        subprocess.run([sys.executable, "-c", RUN, data_dir("sf0.001"), root, f"{root}/{run}"], check=True,
                       env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}, timeout=300)
    for name in ("counters", "reports"):
        first, second = (sorted(map(repr, spark.read.parquet(f"{scratch}/{run}/{name}").collect())) for run in ("first", "second"))
        assert first == second and first
    assert table_dict(spark.read.parquet(f"{scratch}/second/counters")) == table_dict(P.ad_counters(spark, data_dir("sf0.001")))


def test_unfinished_writes_do_not_count_and_folds_change_nothing(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", ("k", "pt"), ("a", "b"))
    schema = "k string, pt string, a bigint, b bigint"
    table.merge(spark.createDataFrame([("x", "d1", 1, 7), ("z", "d2", 3, None)], schema))
    table.merge(spark.createDataFrame([("x", "d1", 5, None), ("y", "d1", 2, None)], schema))
    spark.createDataFrame([("x", "d1", 9, 9)], schema).write.partitionBy("pt").parquet(
        f"{scratch}/t/segment=000000000009-000000000009-cut")
    rows = [("x", "d1", 5, 7), ("y", "d1", 2, None), ("z", "d2", 3, None)]
    assert sorted(map(tuple, table.read().collect())) == rows
    table.fold()
    assert sorted(map(tuple, table.read().collect())) == rows
    table.merge(spark.createDataFrame([("z", "d2", 4, None)], schema))
    assert sorted(map(tuple, table.read().collect())) == [*rows[:2], ("z", "d2", 4, None)]


def test_many_merges_are_read_from_few_folders(spark, scratch):
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    table, want = KeyedTable(spark, f"{scratch}/t", ("k", "pt"), ("a", "b")), {}
    for number in range(75):
        a, b = (number, None) if number % 3 else (None, number)
        rows = [(f"k{number % 7}", f"2024-01-0{1 + number % 2}", a, b), ("same", "2024-01-03", a, b)]
        table.merge(spark.createDataFrame(rows, "k string, pt string, a bigint, b bigint"))
        for k, pt, a, b in rows:
            old = want.get((k, pt), (None, None))
            want[k, pt] = (old[0] if a is None else a, old[1] if b is None else b)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert {(r.k, r.pt): (r.a, r.b) for r in table.read().collect()} == want
    # 75 is 1 * 64 + 1 * 8 + 3.
    assert [last - first + 1 for first, last, _ in table.changes.live()] == [64, 8, 1, 1, 1]
    assert len(table.changes.replaced()) == 72 + 8
    one_day = table.read().where("pt = '2024-01-03'")
    assert one_day.collect() == [("same", "2024-01-03", *want["same", "2024-01-03"])]
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pt" in plan


def test_counter_state_holds_every_counted_key(spark, folder):
    got = {r["pt"]: (r["state_rows"], r["published"]) for r in P.counter_state_size(spark, folder).collect()}
    keys = collections.Counter(key[-1] for key in brute.wide_counts(
        brute.load_log(os.path.join(folder, "adlog_messages.parquet"))))
    assert {pt: rows for pt, (rows, _) in got.items()} == dict(keys)
    assert all(published == (pt >= "2024-03-29") for pt, (_, published) in got.items())


def test_merges_write_only_their_changes_over_a_base(spark, scratch):
    base = spark.createDataFrame(
        [("t1", "x", "d1", 1, 7), ("t1", "y", "d2", 2, None), ("t2", "x", "d1", 3, 3)],
        "target string, k string, pt string, a bigint, b bigint")
    table = KeyedTable(spark, f"{scratch}/t", ("target", "k", "pt"), ("a", "b"), base=base)
    assert sorted(map(tuple, table.read().collect())) == sorted(map(tuple, base.collect()))
    update = spark.createDataFrame([("t1", "x", "d1", 5), ("t1", "z", "d1", 4)], "target string, k string, pt string, a bigint")
    update = update.withColumn("b", F.lit(None).cast("bigint"))
    for _ in range(2):
        table.merge(update)
        assert sorted(map(tuple, table.read().collect()), key=repr) == sorted([
            ("t1", "x", "d1", 5, 7), ("t1", "z", "d1", 4, None), ("t1", "y", "d2", 2, None), ("t2", "x", "d1", 3, 3),
        ], key=repr)
    assert table.changes.read().count() == 4


def test_live_counters_rerun_on_same_root_changes_nothing(spark, scratch):
    folder = data_dir("sf0.01")
    first = table_dict(P.routed_counters(spark, folder, root=scratch).where(F.col("target") == "data_gs_mid_count"))
    again = table_dict(P.routed_counters(spark, folder, root=scratch).where(F.col("target") == "data_gs_mid_count"))
    assert again == first == expected_table(folder, "data_gs_mid_count", lambda f: f.get("data_source") == "gs")


def test_running_totals_by_chosen_dimensions(spark):
    from adtally.plans.common import log_batch

    folder = data_dir("sf0.01")
    by_app = running_totals(log_batch(spark, folder), dims=("app_id",))
    assert by_app.columns == ["app_id", "pt", *MEASURES]
    totals = {(r["app_id"], r["pt"]): r["event100"] for r in by_app.collect()}
    want = {}
    for (location, app, provider, ad, ad_type, source, pt), codes in brute.wide_counts(
            brute.load_log(os.path.join(folder, "adlog_messages.parquet"))).items():
        value = codes["100"]
        if value is not None:
            want[(app, pt)] = (want.get((app, pt)) or 0) + value
        else:
            want.setdefault((app, pt), None)
    assert totals == want


def test_golden_zone_counts(spark):
    from adtally.streaming.monitors import zone_counts

    got = {(r["zone_id"], r["pt"]): r["count"] for r in zone_counts(golden_log(spark)).collect()}
    assert got == {("z1", "2024-01-01"): 1, ("z1", "2024-01-02"): 2, ("z1", "2024-01-03"): 6, ("z1", "2024-01-04"): 1}
