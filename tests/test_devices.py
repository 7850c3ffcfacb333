"""Device identities, last touches and pseudonyms, against plain-Python versions of their definitions."""

from __future__ import annotations

import hashlib
import hmac
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from adtally.operators.components import components
from adtally.operators.devices import device_ids, last_touches
from adtally.plans import device_reports as D
from adtally.schema import DEVICE_FIELDS

LINKED = ("android_id", "gaid", "imei", "mid")
SHARED = ("000000000000000", "111111111111111")


def archive(folder):
    return pq.read_table(os.path.join(data_dir(folder), "adlog_archive.parquet")).to_pylist()


def brute_devices(rows):
    parent = {}

    def find(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for row in rows:
        ids = [f"{name}:{row[name]}" for name in LINKED if row[name] and not (name == "imei" and row[name] in SHARED)]
        for one in ids:
            low, high = sorted((find(ids[0]), find(one)))
            parent[high] = low
    return {(*node.split(":", 1), find(node)) for node in parent}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_device_identities(spark, folder):
    got = [tuple(row) for row in D.device_identities(spark, data_dir(folder)).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_devices(archive(folder))


def test_chains_and_odd_ids(spark):
    # Ids made up for this test: a chain over four rows, one id with colons, one shared imei.
    rows = [("a", "g1", None, None), (None, "g1", "i1", ""), (None, None, "i1", "m1"), ("z", None, None, "m1"),
            (None, "x:y", SHARED[0], None), (None, "other", SHARED[0], None), (None, None, "", None)]
    frame = spark.createDataFrame(rows, "android_id string, gaid string, imei string, mid string")
    assert {tuple(row) for row in device_ids(frame).collect()} == brute_devices([row.asDict() for row in frame.collect()])
    assert device_ids(frame.limit(0)).collect() == []


def test_last_touch_at_the_edges(spark):
    rows = [
        ("d", "101", "2024-01-01 00:00:00", "b"), ("d", "101", "2024-01-01 00:00:00", "a"),
        ("d", "102", "2024-01-01 00:00:00", "x"),  # not strictly later than the touch
        ("d", "102", "2024-01-08T00:00:00Z", "x"),  # exactly seven days later
        ("d", "102", "2024-01-08 00:00:00.001", "x"),  # too late
        ("e", "101", "2024-01-02 00:00:00", None), ("e", "102", "2024-01-02 00:00:01", None),
        ("e", "102", "2024-01-02 00:00:01", None), ("e", "102", "2024-01-02 00:00:01", "y"),
    ]
    events = spark.createDataFrame(rows, "imei string, event string, server_time string, ad_id string")
    assert {tuple(row) for row in last_touches(events, "101", "102", 7).collect()} == {
        ("2024-01-01", None, 1), ("2024-01-08", "a", 1), ("2024-01-08", None, 1), ("2024-01-02", "null", 2)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shareable_archive(spark, folder):
    key = b"made up for this test"
    got = [tuple(row) for row in D.shareable_archive(spark, data_dir(folder), key).collect()]
    want = []
    for row in archive(folder):
        for name in DEVICE_FIELDS:
            if row[name] is not None:
                row[name] = hmac.new(key, f"{name}:{row[name]}".encode(), hashlib.sha256).hexdigest()
        want.append(tuple(row.values()))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_components_of_a_long_path_and_a_hub(spark):
    path = [(k, k + 1) for k in range(0, 60)]
    hub = [(1000, k) for k in range(1001, 1200)]
    got = components(spark.createDataFrame([*path, *hub], "a bigint, b bigint").orderBy(F.rand(1)))
    assert {r.node: r.root for r in got.collect()} == {**{k: 0 for k in range(1, 61)}, **{k: 1000 for k in range(1001, 1200)}}
