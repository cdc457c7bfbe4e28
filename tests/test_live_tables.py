"""Stored tables that grow batch by batch: families, nightly runs, delivery and silences.

All messages below are made up for the tests.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import json
import tempfile
import time

import pytest
from pyspark.sql import types as T
from sensorlake.plans.common import messages, table
from sensorlake.streaming import alerts, silences

T0 = dt.datetime(2025, 6, 3, 12)


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="live-")


def _landed(spark, rows):
    """Messages from (seq, topic, payload, minutes after noon)."""
    return spark.createDataFrame([(seq, topic, bytearray(payload if isinstance(payload, bytes) else json.dumps(payload).encode()), T0 + dt.timedelta(minutes=at))
                                  for seq, topic, payload, at in rows], "seq long, topic string, payload binary, srv_ts timestamp")


def _same(got, want):
    want = want.select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_silences_alert_once_and_late_readings_split_them(spark, root):
    def heard(*rows):
        silences.watch_batch(_landed(spark, [(k, f"sensor/{i}/data", {"i": str(i), "t": "20"}, at) for k, (i, at) in enumerate(rows)]), root)

    heard((101, 0), (102, 0), (103, 0), (1, 40))
    heard((1, 50), (103, 55))
    heard((102, 20), (1, 60))                       # a late reading: 102 wasn't silent yet, but is now
    heard((1, 130))
    events = [(r.device, r.last_seen, r.event) for r in silences.alerts(spark, root).orderBy("at", "device", "last_seen", "event").collect()]

    def at(minutes):
        return T0 + dt.timedelta(minutes=minutes)

    assert events == [("101", at(0), "silent"), ("102", at(0), "silent"), ("103", at(0), "silent"), ("103", at(0), "resumed"),
                      ("102", at(0), "withdrawn"), ("102", at(20), "silent"), ("103", at(55), "silent")]
    found = {(r.device, r.last_seen): (r.resumed, r.state) for r in silences.silences(spark, root).collect()}
    assert found == {("101", at(0)): (None, "muted"), ("102", at(20)): (None, "alert"), ("103", at(0)): (at(55), "resumed"), ("103", at(55)): (None, "alert")}


def test_a_repeated_batch_raises_no_second_alert(spark, root):
    batches = [[(1, 0), (2, 45), (3, 10)], [(4, 40), (5, 80), (6, 81)], [(7, 200)]]
    for number, rows in [(0, batches[0]), (1, batches[1]), (1, batches[1]), (2, batches[2])]:
        landed = _landed(spark, [(seq, "sensor/101/data", {"i": 101, "t": "20"}, at) for seq, at in rows])
        alerts.alert_batch(landed, number, f"{root}/alerts", f"{root}/newest")
    got = spark.read.parquet(f"{root}/alerts").orderBy("last_seen").collect()
    assert [((r.last_seen - T0).seconds // 60, (r.resumed - T0).seconds // 60) for r in got] == [(0, 45), (45, 80), (81, 200)]
