"""Strict reading of texts and numbers; all messages are made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest

from sensorlake.functions.text import decimal_number, looks_like_object, plain_number_text
from sensorlake.operators.ingest import parse_lora, parse_wifi
from sensorlake.operators.monitoring import parse_broker_log
from sensorlake.operators.signals import parse_serial_frames
from sensorlake.plans import report


@pytest.mark.parametrize("text, expected", [
    ('{"i":"101","t":"20"}', True), ('{"i":"101"}\n', True), ('{"a":{"b":[{"c":1}]},"d":"}"}', True),
    ('{"i":"101","t":"20"} x}', False), ('{"a":{}}, {"b":1}', False), ('{"a":{}}] {}', False), ("", False), ("[{}]", False)])
def test_only_one_whole_object(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(looks_like_object("t")).first()[0] is expected


def test_numbers_in_decimal_notation_only(spark):
    texts = ["21", " -2.5e1 ", ".5", "21d", "0x1p3", "nan", "21,4", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", decimal_number("t").alias("v"))
    assert [r.v for r in df.orderBy("i").collect()] == [21.0, -25.0, 0.5] + [None] * 6


def test_numbers_as_plain_text(spark):
    df = spark.createDataFrame([(1e7,), (4e-4,), (4.9,), (52.0,), (None,)], "v double").select(plain_number_text("v").alias("t"))
    assert [r.t for r in df.collect()] == ["10000000.0", "0.0004", "4.9", "52.0", None]


def test_bad_wifi_values_are_rejected(spark):
    t = dt.datetime(2025, 6, 3)
    bodies = ['{"i":"101","t":"21d"}', '{"i":"101","t":"0x1p3"}', '{"i":"101","t":"20"} x}', '{"i":"101","t":"20"}']
    df = spark.createDataFrame([(k, "sensor/101/data", b.encode(), t) for k, b in enumerate(bodies)],
                               "seq long, topic string, payload binary, srv_ts timestamp")
    assert [r.reason for r in parse_wifi(df).orderBy("seq").collect()] == ["bad_number", "bad_number", "malformed", "ok"]


def test_older_uplinks_are_not_unparseable(spark):
    body = '{"dev_eui":"A1","payload":"00","fields":{"op1":1},"metadata":[{"rssi":-100}]}'
    df = spark.createDataFrame([(1, "app/devices/n1/up", body.encode(), dt.datetime(2025, 6, 3))],
                               "seq long, topic string, payload binary, srv_ts timestamp")
    assert parse_lora(df).first().reason == "other_layout"


def test_log_lines_and_frames_with_odd_numbers(spark):
    df = spark.createDataFrame([("broker-1", 1, "99999999999999: x"), ("broker-1", 2, "1748908800: up"),
                                ("serial-101", 1, "--ESP:nan:1d:3:4:5:6#")], "source string, line_no long, line string")
    assert [(r.ts is None, r.text) for r in parse_broker_log(df).orderBy("line_no").collect()] == [
        (True, "99999999999999: x"), (False, "up")]
    frame = parse_serial_frames(df).first()
    assert [frame[c] for c in frame.__fields__[2:]] == [None, None, 3.0, 4.0, 5.0, 6.0]


@pytest.mark.parametrize("job", [ report.hourly_activity])
def test_time_range_reaches_the_scan(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(srv_ts" in plan


def test_concentrations_come_in_order(spark, sf0001):
    rows = [(r.id, r.tm) for r in report.hourly_concentrations(spark, sf0001).select("id", "tm").collect()]
    assert rows == sorted(rows)
