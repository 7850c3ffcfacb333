"""Jobs against their DuckDB reference SQL, on the sample and the odd tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from conftest import data_dir
from adtally.plans import counter_tables as C
from adtally.plans import device_reports as D
from adtally.plans import sql
from adtally.plans import user_reports as U

JOBS = {
    "new_users_by_app": U.new_users_by_app,
    "active_users_by_app": U.active_users_by_app,
    "new_users": U.new_users,
    "active_users": U.active_users,
    "new_device_pairs": U.new_device_pairs,
    "new_devices": U.new_devices,
    "device_first_seen": U.device_first_seen,
    "app_user_history": U.app_user_history,
    "day_user_history": U.day_user_history,
    "rolling_active_users": U.rolling_active_users,
    "new_user_retention": U.new_user_retention,
    "multi_app_devices": U.multi_app_devices,
    "archive_day_sizes": U.archive_day_sizes,
    "user_report_checks": U.user_report_checks,
    "user_report_drift": U.user_report_drift,
    "counter_day_totals": C.counter_day_totals,
    "counter_backfill": C.counter_backfill,
    "counter_drift": C.counter_drift,
    "last_touch_conversions": D.last_touch_conversions,
    "ad_frequency": D.ad_frequency,
    "audience_cube": D.audience_cube,
}
TABLES = ("adlog_archive", "counter_rows", "app_user_report", "day_user_report")


def duck(folder: str, text: str):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    cur = con.execute(text)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def canon(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    cols, want = duck(path, sql.load(name))
    got_df = JOBS[name](spark, path)
    assert got_df.columns == cols
    got = [tuple(r) for r in got_df.collect()]
    assert canon(got) == canon(want)
