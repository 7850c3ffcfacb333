"""Payload decoding and event-time rules on hand-made messages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from adtally.functions.payload import decode_strings, is_json_object
from adtally.functions.times import event_time, plain_time
from adtally.operators.events import archive_rows, counter_view, typed_fields, unreadable_messages
from adtally.schema import ARCHIVE_FIELDS, LOG_SCHEMA

# Made-up payloads for the test, covering the shapes a log can deliver.
PAYLOADS = [
    b'{"imei":"a","event":"100","app_id":"7","server_time":"2024-03-01 10:00:00"}',
    b'{"imei":"a","event":100,"app_id":1036,"server_time":"2024-03-01T23:59:59Z"}',
    b'{"IMEI":"a","event":"101","server_time":"2024-03-01 10:00:00.125"}',
    b'[{"imei":"a","event":"100"}]',
    b'not json {"imei":"a"}',
    b'{"imei":"a","event":"100"',
    b"",
    None,
    b'{"imei":"caf\xc3\xa9 \xff","event":"100","server_time":"2024-02-30 10:00:00"}',
    b'{"imei":"a"} trailing',
    b'  {"imei":" a","event":"100 ","server_time":"1709247326127"}  ',
    b'{"imei":"","event":"8O1","server_time":"junk","ext":{"k":1}}',
    b'{"imei":null,"event":"804","server_time":"2024-03-02"}',
]


def log_of(spark, payloads):
    at = dt.datetime(2024, 3, 2, 12)
    return spark.createDataFrame([(i, 0, at, p) for i, p in enumerate(payloads)], LOG_SCHEMA)


def test_counter_view_rules(spark):
    rows = {r["msg_offset"]: r for r in counter_view(log_of(spark, PAYLOADS)).collect()}
    assert [rows[i]["payload_ok"] for i in range(len(PAYLOADS))] == [
        True, True, True, False, False, False, False, False, True, False, True, True, True]
    assert (rows[0]["imei"], rows[0]["event"], rows[0]["app_id"], rows[0]["pt"]) == ("a", "100", "7", "2024-03-01")
    assert (rows[1]["event"], rows[1]["app_id"], rows[1]["pt"]) == ("100", "1036", "2024-03-01")
    assert rows[1]["event_time"] == dt.datetime(2024, 3, 1, 23, 59, 59)
    assert rows[2]["imei"] is None and rows[2]["pt"] == "2024-03-01"
    for bad in (3, 4, 5, 6, 7, 9):
        assert rows[bad]["imei"] is None and rows[bad]["event"] is None
    assert rows[8]["imei"] == "café �" and rows[8]["event_time"] is None
    assert (rows[10]["imei"], rows[10]["event"], rows[10]["pt"]) == (" a", "100 ", None)
    assert (rows[11]["imei"], rows[11]["pt"]) == ("", None)
    assert rows[12]["imei"] is None and rows[12]["event_time"] is None


def test_unreadable_messages_keep_offset_and_bytes(spark):
    kept = {r["msg_offset"]: r["value"] for r in unreadable_messages(log_of(spark, PAYLOADS)).collect()}
    assert sorted(kept) == [3, 4, 5, 6, 7, 9]
    assert bytes(kept[4]) == PAYLOADS[4]


def test_event_time_forms(spark):
    texts = ["2024-03-01 10:00:00", "2024-03-01 10:00:00.5", "2024-03-01T10:00:00Z", "2024-03-01T10:00:00",
             "2024-03-01", " 2024-03-01 10:00:00", "2024-02-29 00:00:00", "2023-02-29 00:00:00",
             "2024-03-01 24:00:00", "0000-00-00 00:00:00", "05/03/2024 10:00:00", "1709247326127", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(event_time(F.col("t"))).collect()]
    assert got == [dt.datetime(2024, 3, 1, 10), dt.datetime(2024, 3, 1, 10, 0, 0, 500000), dt.datetime(2024, 3, 1, 10),
                   None, None, None, dt.datetime(2024, 2, 29), None, None, None, None, None, None]
    plain = [r[0] for r in df.select(plain_time(F.col("t"))).collect()]
    assert plain[0] == dt.datetime(2024, 3, 1, 10) and plain[1] is None and plain[2] is None


def test_typed_fields_fill_only_in_range_integers(spark):
    payloads = [
        b'{"time":1709247326127,"intever":30,"click_effect":"1","imei":"a"}',
        b'{"time":"1709247326127","intever":3000000000,"click_effect":1.5,"imei":"b"}',
        b'[{"time":1}]',
    ]
    strings = tuple(f for f in ARCHIVE_FIELDS if f not in ("time", "intever", "click_effect"))
    df = typed_fields(log_of(spark, payloads), ("time",), strings, ("intever", "click_effect"))
    assert df.columns == ["msg_offset", "time", *strings, "intever", "click_effect"]
    rows = {r["msg_offset"]: r for r in df.collect()}
    assert (rows[0]["time"], rows[0]["intever"], rows[0]["click_effect"], rows[0]["imei"]) == (1709247326127, 30, None, "a")
    assert (rows[1]["time"], rows[1]["intever"], rows[1]["click_effect"], rows[1]["imei"]) == (None, None, None, "b")
    assert rows[2]["time"] is None


def test_archive_rows_keep_every_message(spark):
    df = archive_rows(log_of(spark, PAYLOADS))
    assert df.columns == [*ARCHIVE_FIELDS, "pt"]
    rows = df.collect()
    assert len(rows) == len(PAYLOADS)
    assert sorted((r["server_time"], r["pt"]) for r in rows if r["pt"]) == [
        ("2024-03-01 10:00:00", "2024-03-01"), ("2024-03-01 10:00:00.125", "2024-03-01"),
        ("2024-03-01T23:59:59Z", "2024-03-01")]


def test_text_around_an_object_is_rejected(spark):
    # Deliberately damaged payloads, made up for the test.
    bad = ['{"imei":"a"}{"imei":"b"}', '{"imei":"a"} text}', "{'imei':'a'}", '{"imei":"a"}] x}', '{"imei":"a"},{"imei":"b"}',
           '{"imei":"a"}} x}', '[{"imei":"a"}]', "null", "1", "", '{"imei":NaN}']
    good = ['{"imei":"a"}', ' \t{"imei":"a"}\r\n', "{}", '{"other":{"x":[1]},"imei":"a"}']
    rows = spark.createDataFrame([(text.encode(), text in good) for text in bad + good], "value binary, ok boolean")
    got = decode_strings(rows, ("imei",), keep=("value", "ok"), flag="payload_ok").collect()
    assert [r.value for r in got if r.payload_ok != r.ok] == []
    typed = rows.select("value", "ok", is_json_object(F.col("value")).alias("payload_ok")).collect()
    assert [r.value for r in typed if r.payload_ok != r.ok] == []


def test_times_with_a_line_break_are_rejected(spark):
    rows = spark.createDataFrame([("2024-03-01 10:00:00\n",), ("2024-03-01 10:00:00",)], "t string")
    got = rows.select(event_time(F.col("t")).isNull(), plain_time(F.col("t")).isNull()).collect()
    assert [tuple(r) for r in got] == [(True, True), (False, False)]


def test_other_topics_bring_their_own_fields(spark):
    # A made-up event of another log.
    log = spark.createDataFrame([(b'{"user":"u1","at":"2024-05-06 07:08:09"}',)], "value binary")
    assert [tuple(r) for r in archive_rows(log, ("user", "at"), "at").collect()] == [("u1", "2024-05-06 07:08:09", "2024-05-06")]
