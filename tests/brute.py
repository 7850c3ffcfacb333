"""Plain-Python versions of the log jobs, written straight from their definitions.

They decode each payload with the standard json module and walk the rows one by one, so they share
no code with the Spark jobs they check. Fine for test-sized tables only.
"""

from __future__ import annotations

import collections
import datetime as dt
import json
import re

import pyarrow.parquet as pq

CODES = ("100", "101", "102", "103", "801", "802", "803", "804")
DIMS = ("location_id", "app_id", "provider", "ad_id", "ad_type", "data_source")
TIME_FORM = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?|T[0-9]{2}:[0-9]{2}:[0-9]{2}Z)")
PLAIN_FORM = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def as_text(v):
    """A decoded JSON value as the text a string field receives."""
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def decode(value):
    """(ok, dict of fields) for one payload."""
    if value is None:
        return False, {}
    text = value.decode("utf-8", errors="replace")
    try:
        obj = json.loads(text)
    except ValueError:
        return False, {}
    if not isinstance(obj, dict):
        return False, {}
    return True, {k: as_text(v) for k, v in obj.items()}


def parse_time(text):
    if text is None or not TIME_FORM.fullmatch(text):
        return None
    try:
        return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).replace(tzinfo=None)
    except ValueError:
        return None


def parse_plain(text):
    if text is None or not PLAIN_FORM.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def day(ts):
    return None if ts is None else ts.strftime("%Y-%m-%d")


def load_log(path):
    t = pq.read_table(path).to_pylist()
    out = []
    for r in t:
        ok, f = decode(r["value"])
        ts = parse_time(f.get("server_time"))
        mt = r["msg_time"].astimezone(dt.timezone.utc).replace(tzinfo=None) if r["msg_time"] else None
        out.append({"offset": r["msg_offset"], "msg_time": mt, "ok": ok, "f": f, "ts": ts, "pt": day(ts)})
    return out


def daily_event_count(log):
    c = collections.Counter()
    for m in log:
        if m["ts"] is None:
            continue
        f = m["f"]
        key = tuple(f.get(d) for d in DIMS) + (f.get("event"), m["pt"])
        c[key] += 1 if f.get("imei") is not None else 0
        c.setdefault(key, 0)
    return {k: v for k, v in c.items()}


def counted_events(log):
    """Timed events with a known code and labelled dimensions."""
    for m in log:
        f = m["f"]
        if m["ts"] is None or f.get("event") not in CODES:
            continue
        dims = {d: (f.get(d) if f.get(d) is not None else "null") for d in DIMS}
        yield m, f, dims


def wide_counts(log):
    out = {}
    for m, f, dims in counted_events(log):
        key = tuple(dims[d] for d in DIMS) + (m["pt"],)
        row = out.setdefault(key, {c: None for c in CODES})
        row[f["event"]] = (row[f["event"]] or 0) + (1 if f.get("imei") is not None else 0)
    return out


def app_event_counts(log):
    c = {}
    for m, f, dims in counted_events(log):
        key = (dims["app_id"], f["event"], m["pt"])
        c[key] = c.get(key, 0) + (1 if f.get("imei") is not None else 0)
    return c


def daily_event_totals(log):
    c = {}
    for m, f, dims in counted_events(log):
        key = (m["pt"], f["event"])
        c[key] = c.get(key, 0) + (1 if f.get("imei") is not None else 0)
    return c


def top_k(counts, k=10):
    """{(group, rank): (item, score)} from {(group, item): score}."""
    by_group = collections.defaultdict(list)
    for (g, item), score in counts.items():
        by_group[g].append((item, score))
    out = {}
    for g, items in by_group.items():
        items.sort(key=lambda x: (-x[1], x[0].encode("utf-32-be")))
        for i, (item, score) in enumerate(items[:k], start=1):
            out[(g, i)] = (item, score)
    return out


def top_ads(log):
    c = {}
    for m, f, dims in counted_events(log):
        key = (m["pt"], dims["ad_id"])
        c[key] = c.get(key, 0) + (1 if f.get("imei") is not None else 0)
    return top_k(c)


def top_devices(log):
    c = collections.Counter()
    for m in log:
        if m["ts"] is not None and m["f"].get("imei") is not None:
            c[(m["pt"], m["f"]["imei"])] += 1
    return top_k(c)


def reach(log):
    s = collections.defaultdict(set)
    for m, f, dims in counted_events(log):
        s[(dims["ad_id"], m["pt"])]
        if f.get("imei") is not None:
            s[(dims["ad_id"], m["pt"])].add(f["imei"])
    return {k: len(v) for k, v in s.items()}


def stale(log):
    c = {}
    for m, f, dims in counted_events(log):
        if dt.date.fromisoformat(m["pt"]) <= m["msg_time"].date() - dt.timedelta(days=2):
            key = (m["pt"], f["event"])
            c[key] = c.get(key, 0) + (1 if f.get("imei") is not None else 0)
    return c


def quality(log):
    out = {}
    for m in log:
        d = m["msg_time"].strftime("%Y-%m-%d")
        row = out.setdefault(d, [0, 0, 0, 0, 0])
        row[0] += 1
        if not m["ok"]:
            row[1] += 1
            continue
        row[2] += m["ts"] is None
        row[3] += m["f"].get("event") not in CODES
        row[4] += m["f"].get("imei") is None
    return {k: tuple(v) for k, v in out.items()}


def future(log):
    return {
        m["offset"]: (m["f"].get("server_time"), m["ts"])
        for m in log
        if m["ts"] is not None and m["ts"].date() > m["msg_time"].date() + dt.timedelta(days=1)
    }


def lag(log):
    c = collections.Counter()
    for m in log:
        if m["ts"] is not None:
            c[(m["msg_time"].date() - m["ts"].date()).days] += 1
    return dict(c)


def late(log):
    out = {}
    for m in log:
        if m["ts"] is not None and m["ts"].date() < m["msg_time"].date():
            row = out.setdefault(m["pt"], [0, m["msg_time"], m["msg_time"]])
            row[0] += 1
            row[1] = min(row[1], m["msg_time"])
            row[2] = max(row[2], m["msg_time"])
    return {k: tuple(v) for k, v in out.items()}


def duplicates(log):
    g = collections.defaultdict(list)
    for m in log:
        u = m["f"].get("uuid") if m["ok"] else None
        if u is not None:
            g[u].append(m["offset"])
    return {u: (len(o), min(o), max(o)) for u, o in g.items() if len(o) >= 2}


def zones(log_path):
    c = collections.Counter()
    for r in pq.read_table(log_path).to_pylist():
        ok, f = decode(r["value"])
        ts = parse_plain(f.get("create_time"))
        if ts is not None:
            c[(f.get("zone_id"), day(ts))] += 1
    return dict(c)
