"""Property: first-seen reports equal the set differences that define them, on random archives."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adtally.operators import users as U

DAYS = ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04"]
# Made-up device ids and apps for the test, with the empty, spaced and missing values a log carries.
ROWS = st.tuples(
    st.sampled_from(["d1", "d2", "D1", "", " d1", None]),
    st.sampled_from(["1", "2", "0", " 1", None]),
    st.sampled_from(DAYS + [None]),
)


def expected(rows, day):
    rows = [(i, a if a is not None else "0", p) for i, a, p in rows]
    history = {(i, a) for i, a, p in rows if p is not None and p < day}
    today = {(i, a) for i, a, p in rows if p == day}
    apps = {}
    for app in {a for _, a in today}:
        pairs = {(i, a) for i, a in today if a == app}
        new = pairs - history
        apps[app] = (len({i for i, _ in new if i is not None}) if new else None,
                     len({i for i, _ in pairs if i is not None}))
    seen = {i for i, _, p in rows if p is not None and p < day and i is not None}
    devices = {i for i, _ in today if i is not None}
    return apps, (len(devices - seen), len(devices))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROWS, min_size=1, max_size=40), st.sampled_from(DAYS))
def test_reports_equal_set_differences(spark, rows, day):
    frame = U.user_rows(spark.createDataFrame(rows, "imei string, app_id string, pt string"))
    apps = {r["app_id"]: (r["new_user_count"], r["active_user_count"]) for r in U.app_day_report(frame, day).collect()}
    overall = U.day_report(frame, day).collect()[0]
    want_apps, want_overall = expected(rows, day)
    assert apps == want_apps
    assert (overall["new_user_count"], overall["active_user_count"]) == want_overall
    all_days = {r["app_id"]: (r["new_user_count"], r["active_user_count"])
                for r in U.app_history(frame).where(f"pt = '{day}'").collect()}
    assert all_days == want_apps
    kept = U.pair_history(frame.where(f"pt < '{day}'"))
    inc_apps, inc_overall = U.reports_from_history(kept, frame, day)
    assert {r["app_id"]: (r["new_user_count"], r["active_user_count"]) for r in inc_apps.collect()} == want_apps
    row = inc_overall.collect()[0]
    assert (row["new_user_count"], row["active_user_count"]) == want_overall
