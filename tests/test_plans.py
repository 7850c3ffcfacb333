"""Physical plans: one JSON parse per message, pushed filters, pruned columns, no Python evaluation."""

from __future__ import annotations

import contextlib
import io

from conftest import data_dir
from adtally.plans import counter_tables as C
from adtally.plans import log_reports as L
from adtally.plans import user_reports as U
from adtally.plans.common import log_batch
from adtally.streaming.counters import running_totals


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue().split("== Physical Plan ==", 1)[1]


def test_log_jobs_parse_each_payload_once(spark):
    folder = data_dir("sf0.01")
    for df in (L.daily_event_count(spark, folder), L.top_devices_daily(spark, folder),
               L.message_quality_report(spark, folder), running_totals(log_batch(spark, folder))):
        text = plan_text(df)
        assert text.count("from_json(") == 1, text
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "ReadSchema: struct<value:binary>" in text or "ReadSchema: struct<msg_time:timestamp,value:binary>" in text


def test_report_scans_push_day_filters_and_prune_columns(spark):
    folder = data_dir("sf0.01")
    text = plan_text(U.new_users_by_app(spark, folder))
    assert "PushedFilters: [IsNotNull(pt), LessThanOrEqual(pt,2024-02-15)]" in text
    assert "ReadSchema: struct<imei:string,app_id:string,pt:string>" in text
    assert "SortAggregate" not in text
    active = plan_text(U.active_users(spark, folder))
    assert "EqualTo(pt,2024-02-15)" in active


def test_top_k_limits_before_the_shuffle(spark):
    text = plan_text(L.top_ads_daily(spark, data_dir("sf0.01")))
    assert text.count("WindowGroupLimit") == 2


def test_recount_reads_only_the_range(spark):
    text = plan_text(C.counter_drift(spark, data_dir("sf0.01")))
    assert "GreaterThanOrEqual(pt,2024-01-01)" in text and "LessThanOrEqual(pt,2024-02-29)" in text


BATCH_JOBS = [
    L.daily_event_count, L.pivot_event_counts, L.app_event_counts, L.daily_event_totals, L.top_ads_daily,
    L.top_devices_daily, L.approx_ad_reach, L.stale_late_events, L.decode_messages, L.decode_typed_fields,
    L.message_quality_report, L.future_dated_events, L.late_event_lag, L.late_days_to_rerun, L.duplicate_uuids,
    U.new_users_by_app, U.active_users_by_app, U.new_users, U.active_users, U.new_device_pairs, U.new_devices,
    U.app_user_history, U.day_user_history, U.rolling_active_users, U.multi_app_devices, U.archive_day_sizes,
    U.approx_active_users_by_app, U.user_report_checks, C.counter_day_totals, C.counter_drift,
]


def test_batch_jobs_hash_aggregate_without_python(spark):
    folder = data_dir("sf0.01")
    for job in BATCH_JOBS:
        text = plan_text(job(spark, folder))
        assert "SortAggregate" not in text, job.__name__
        assert "EvalPython" not in text and "PythonUDF" not in text, job.__name__
