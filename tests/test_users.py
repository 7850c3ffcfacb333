"""User reports: their laws, publication into the report tables, and the incremental first-seen table."""

from __future__ import annotations

import collections
import glob
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from conftest import data_dir
from adtally.operators import users as U
from adtally.plans import user_reports as P
from adtally.schema import ARCHIVE_SCHEMA
from adtally.sources.archive import read_archive

DAY = "2024-02-15"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def rows(spark, folder):
    return U.user_rows(read_archive(spark, os.path.join(folder, "adlog_archive.parquet"), ("imei", "app_id", "pt")))


def test_report_laws(spark, rows):
    apps = {r["app_id"]: r for r in U.app_day_report(rows, DAY).collect()}
    overall = U.day_report(rows, DAY).collect()[0]
    for r in apps.values():
        assert r["new_user_count"] is None or r["new_user_count"] <= r["active_user_count"]
    assert overall["new_user_count"] <= overall["active_user_count"]
    assert overall["active_user_count"] <= sum(r["active_user_count"] for r in apps.values())
    history = U.day_history(rows).collect()
    distinct = rows.where(F.col("pt").isNotNull() & F.col("imei").isNotNull()).select("imei").distinct().count()
    assert sum(r["new_user_count"] for r in history) == distinct


def test_first_seen_extends_without_rereading(spark, rows):
    cut = "2024-02-10"
    early = U.first_seen(rows.where(F.col("pt") <= cut))
    extended = U.extend_first_seen(early, rows.where(F.col("pt") > cut))
    full = U.first_seen(rows)
    assert sorted(map(tuple, extended.collect()), key=repr) == sorted(map(tuple, full.collect()), key=repr)
    firsts = {(r["imei"], r["app_id"]) for r in full.where(F.col("first_pt") == DAY).collect()}
    pairs = {(r["imei"], r["app_id"]) for r in U.new_device_pairs(rows, DAY).collect() if r["imei"] is not None}
    assert firsts == pairs


def test_missing_archive_writes_nothing(spark, scratch):
    assert P.new_users(spark, scratch).count() == 0
    assert P.active_users_by_app(spark, scratch).count() == 0


def test_publish_sets_own_measures_and_is_idempotent(spark, scratch, folder):
    first = P.publish_user_reports(spark, folder, root=scratch)
    table_once = sorted(map(tuple, first.collect()), key=repr)
    again = sorted(map(tuple, P.publish_user_reports(spark, folder, root=scratch).collect()), key=repr)
    assert again == table_once
    before_app = {(r["app_id"], r["pt"]): (r["new_user_count"], r["active_user_count"])
                  for r in pq.read_table(os.path.join(folder, "app_user_report.parquet")).to_pylist()}
    before_day = {r["pt"]: (r["new_user_count"], r["active_user_count"])
                  for r in pq.read_table(os.path.join(folder, "day_user_report.parquet")).to_pylist()}
    new = {r["app_id"]: r["new_user_count"] for r in P.new_users_by_app(spark, folder).collect()}
    active = {r["app_id"]: r["active_user_count"] for r in P.active_users_by_app(spark, folder).collect()}
    overall_new = P.new_users(spark, folder).collect()[0][0]
    overall_active = P.active_users(spark, folder).collect()[0][0]
    want = {("app", a, p): v for (a, p), v in before_app.items()}
    want.update({("day", None, p): v for p, v in before_day.items()})
    for app in set(new) | set(active):
        old = want.get(("app", app, DAY), (None, None))
        want[("app", app, DAY)] = (new.get(app, old[0]), active.get(app, old[1]))
    want[("day", None, DAY)] = (overall_new, overall_active)
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in table_once}
    assert got == want


def test_reports_with_log(spark, folder):
    got = {(r["scope"], r["app_id"]): (r["pt"], r["new_user_count"], r["active_user_count"])
           for r in P.user_reports_with_log(spark, folder).collect()}
    day = P.LOG_REPORT_DAY
    inputs = [(r["imei"], r["app_id"] if r["app_id"] is not None else "0", r["pt"])
              for r in pq.read_table(os.path.join(folder, "adlog_archive.parquet"),
                                     columns=["imei", "app_id", "pt"]).to_pylist()]
    for m in brute.load_log(os.path.join(folder, "adlog_messages.parquet")):
        f = m["f"] if m["ok"] else {}
        inputs.append((f.get("imei"), f.get("app_id") if f.get("app_id") is not None else "0", m["pt"]))
    hist_pairs = {(i, a) for i, a, p in inputs if p is not None and p < day}
    cur = [(i, a) for i, a, p in inputs if p == day]
    want = {}
    for app in {a for _, a in cur}:
        pairs = {(i, a) for i, a in cur if a == app}
        new_pairs = pairs - hist_pairs
        new = len({i for i, _ in new_pairs if i is not None}) if new_pairs else None
        want[("app", app)] = (day, new, len({i for i, _ in pairs if i is not None}))
    hist_dev = {i for i, a, p in inputs if p is not None and p < day and i is not None}
    cur_dev = {i for i, _ in cur if i is not None}
    want[("all", None)] = (day, len(cur_dev - hist_dev), len(cur_dev))
    assert got == want


def test_approx_active_by_app_within_tolerance(spark, folder, rows):
    got = {(r["app_id"], r["pt"]): r["active_devices_est"] for r in P.approx_active_users_by_app(spark, folder).collect()}
    exact = collections.defaultdict(set)
    for r in rows.where(F.col("pt").isNotNull()).collect():
        exact[(r["app_id"], r["pt"])]
        if r["imei"] is not None:
            exact[(r["app_id"], r["pt"])].add(r["imei"])
    assert got.keys() == exact.keys()
    for key, devices in exact.items():
        assert abs(got[key] - len(devices)) <= 0.05 * len(devices)


def test_incremental_reports_equal_full_scans(spark, scratch, folder, rows):
    first_day, second_day = "2024-02-14", "2024-02-15"
    for day in (first_day, second_day):
        got = {(r["scope"], r["app_id"]): (r["new_user_count"], r["active_user_count"])
               for r in P.incremental_user_reports(spark, folder, day, root=scratch).collect()}
        want = {("app", r["app_id"]): (r["new_user_count"], r["active_user_count"])
                for r in U.app_day_report(rows, day).collect()}
        overall = U.day_report(rows, day).collect()[0]
        want[("all", None)] = (overall["new_user_count"], overall["active_user_count"])
        assert got == want
    # The history kept for the next day holds every pair's first day.
    kept = spark.table(P.first_day_history(spark, scratch))
    want = {(r.device, r.app_id, r.first_pt) for r in U.pair_history(rows).withColumn("device", U.device_key()).collect()}
    assert {(r.device, r.app_id, r.first_pt) for r in kept.collect()} == want and kept.count() == len(want)


def test_reports_from_shared_pairs_equal_direct_reports(spark, rows):
    pairs = U.pairs_through(rows, DAY)
    assert sorted(map(tuple, U.app_day_report(rows, DAY, pairs).collect()), key=repr) == sorted(
        map(tuple, U.app_day_report(rows, DAY).collect()), key=repr)
    assert U.day_report(rows, DAY, pairs).collect() == U.day_report(rows, DAY).collect()


def test_publish_without_archive_leaves_tables_as_given(spark, scratch):
    source = data_dir("sf0.01")
    for name in ("app_user_report", "day_user_report"):
        spark.read.parquet(os.path.join(source, f"{name}.parquet")).write.parquet(f"{scratch}/data/{name}.parquet")
    published = P.publish_user_reports(spark, f"{scratch}/data", root=f"{scratch}/tables")
    given = spark.read.parquet(os.path.join(source, "app_user_report.parquet")).count() + spark.read.parquet(
        os.path.join(source, "day_user_report.parquet")).count()
    assert published.count() == given
    day_rows = {r["pt"]: (r["new_user_count"], r["active_user_count"])
                for r in published.where(F.col("report") == "day").collect()}
    given_days = {r["pt"]: (r["new_user_count"], r["active_user_count"])
                  for r in spark.read.parquet(os.path.join(source, "day_user_report.parquet")).collect()}
    assert day_rows == given_days


def test_user_report_drift(spark, folder, rows):
    got = {(r["report"], r["app_id"], r["pt"], r["measure"]): (r["table_value"], r["recount"])
           for r in P.user_report_drift(spark, folder).collect()}
    recount = {}
    for r in U.app_history(rows).collect():
        for m in ("new_user_count", "active_user_count"):
            recount[("app", r["app_id"], r["pt"], m)] = r[m]
    for r in U.day_history(rows).collect():
        for m in ("new_user_count", "active_user_count"):
            recount[("day", None, r["pt"], m)] = r[m]
    days = {r["pt"] for r in rows.where(F.col("pt").isNotNull()).select("pt").distinct().collect()}
    stored = {}
    for name, report in (("app", "app_user_report"), ("day", "day_user_report")):
        for r in pq.read_table(os.path.join(folder, f"{report}.parquet")).to_pylist():
            if r["pt"] in days:
                for m in ("new_user_count", "active_user_count"):
                    stored[(name, r.get("app_id"), r["pt"], m)] = r[m]
    want = {k: (stored.get(k), recount.get(k)) for k in set(stored) | set(recount) if stored.get(k) != recount.get(k)}
    assert got == want


def test_rolling_active_by_app_estimate_within_tolerance(spark, folder, rows):
    import datetime as dt

    got = {(r["app_id"], r["pt"]): r["active_7d_est"] for r in P.rolling_active_by_app_est(spark, folder).collect()}
    by_app_day = collections.defaultdict(set)
    days_of_app = collections.defaultdict(set)
    for r in rows.where(F.col("pt").isNotNull()).collect():
        days_of_app[r["app_id"]].add(r["pt"])
        if r["imei"] is not None:
            by_app_day[(r["app_id"], r["pt"])].add(r["imei"])
    want = {}
    for app, days in days_of_app.items():
        for day in days:
            end = dt.date.fromisoformat(day)
            devices = set()
            for back in range(7):
                devices |= by_app_day.get((app, (end - dt.timedelta(days=back)).isoformat()), set())
            want[(app, day)] = len(devices)
    assert got.keys() == want.keys()
    for key, exact in want.items():
        assert abs(got[key] - exact) <= 0.05 * exact


def test_incremental_reports_take_late_rows_in(spark, scratch):
    # Made-up archive rows: a device seen on the 15th turns out, a run later, to have been there on the 13th.
    folder, path = f"{scratch}/data", f"{scratch}/data/adlog_archive.parquet"

    def add(imei, day):
        row = spark.createDataFrame([(imei, "app", day)], "imei string, app_id string, pt string")
        blank = [F.lit(None).cast("string").alias(f.name) for f in ARCHIVE_SCHEMA if f.name not in row.columns]
        row.select("*", *blank).select(*ARCHIVE_SCHEMA.names).write.mode("append").parquet(path)

    def reports(day):
        rows = P.incremental_user_reports(spark, folder, day, root=f"{scratch}/history").where("scope = 'all'")
        return rows.first().new_user_count, P.new_users(spark, folder, day=day).first().new_user_count

    add("a", "2024-02-14")
    assert reports("2024-02-14") == (1, 1)
    add("b", "2024-02-15")
    assert reports("2024-02-15") == (1, 1)
    add("b", "2024-02-13")
    assert reports("2024-02-15") == (0, 0)
    # A file that turns up with an old modification time is read too.
    add("c", "2024-02-15")
    assert reports("2024-02-16") == (0, 0)
    add("c", "2024-02-14")
    newest = max(glob.glob(f"{path.removeprefix('file:')}/part-*"), key=os.path.getmtime)
    os.utime(newest, (10**9, 10**9))
    assert reports("2024-02-15") == (0, 0)
    # Only new pairs and earlier days were added.
    history = spark.table(P.first_day_history(spark, f"{scratch}/history"))
    assert sorted((r.device, r.first_pt) for r in history.collect()) == [
        ("=a", "2024-02-14"), ("=b", "2024-02-13"), ("=b", "2024-02-15"), ("=c", "2024-02-14"), ("=c", "2024-02-15")]


def test_kept_history_is_not_shuffled(spark, scratch, rows):
    name = P.first_day_history(spark, scratch, buckets=4)
    U.earlier_pairs(rows, spark.table(name)).write.insertInto(name)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        history = spark.table(name)
        for report in (*U.reports_from_history(history, rows, DAY), U.earlier_pairs(rows, history)):
            plan = report._jdf.queryExecution().executedPlan().toString()
            # The join's right side, which is printed last, holds the history.
            side = plan[plan.rindex("\n", 0, plan.rindex("+- ", 0, plan.index("Aggregate(keys=[device", plan.rindex("Join")))) :]
            assert "Bucketed: true" in side and "first_days" in side
            assert "Exchange" not in side[side.index("collect_set") :], plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
