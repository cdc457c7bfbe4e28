"""Readings recovered from raw text, against a plain-Python reading of the same bytes."""

from __future__ import annotations

import datetime as dt
import re
import tempfile

import pytest

from sensorlake.operators.ingest import recover_readings
from sensorlake.plans.common import table

KEYS = {"rssi": b"r", "temp": b"t", "pm10": b"p10", "pm25": b"p2.5", "no2a": b"a", "no2b": b"b", "humidity": b"h"}
NUMBER = rb"-?\d+(?:[.,]\d+)?"


def _reading(payload: bytes, name: str):
    """Try every place where the key stands, in order."""
    key = KEYS[name]
    for m in re.finditer(rb"([\"'])" + re.escape(key) + rb"\1\s*:\s*", payload):
        rest = payload[m.end():]
        if name in ("pm10", "pm25") and rest[:5] in (b'"ovf"', b"'ovf'"):
            return -1.0
        found = re.match(rb"([\"'])(" + NUMBER + rb")\1", rest) or re.match(rb"()(" + NUMBER + rb")(?=[,}])", rest)
        if found:
            text = found[2].decode().replace(",", ".")
            if name == "rssi":
                return int(text) if "." not in text and -32768 <= int(text) <= 32767 else None
            return float(text) if abs(float(text)) < float("inf") else None
    return None


def _expected(messages, stored):
    seqs, keys = {r.seq for r in stored if r.id != -1}, {(r.id, r.srv_ts) for r in stored}
    want = {}
    for m in sorted(messages, key=lambda m: m.seq):
        device = re.fullmatch(r"sensor/([0-9]{1,18})/data", m.topic)
        if device and m.seq not in seqs and (key := (int(device[1]), m.srv_ts)) not in keys and key not in want:
            readings = [_reading(bytes(m.payload), name) for name in KEYS]
            if any(v is not None for v in readings):
                want[key] = (*key, m.seq, *readings)
    return set(want.values())


def test_numbers_in_damaged_text(spark):
    """Payloads that are damaged on purpose."""
    cases = [
        (b"{'t':'21,4','r':-70,'h':\"5\"", (-70, 21.4, None, None, None, None, 5.0)),
        (b'{"t" : "warm", "t": 7} \xff{"p10":"ovf","t":9}', (None, 7.0, -1.0, None, None, None, None)),
        (b'{"r":"40000","a":"12.5.6","b":"1\'}', None),
        (b'{"r":"-70.0","a":12', None),
        (b'{"r":1,2,"p2.5":\'ovf\',"p215":"3"', (None, None, None, -1.0, None, None, None)),
        (b'{"h":"' + b"9" * 400 + b'"', None),
        (b"", None),
    ]
    at = dt.datetime(2025, 6, 3)
    rows = [(k, f"sensor/{200 + k}/data", bytearray(payload), at) for k, (payload, _) in enumerate(cases)]
    rows += [(90, "sensor/x/data", bytearray(b"{'t':'1'"), at), (91, "sensor/200/data", bytearray(b"{'t':'1'"), at)]
    got = recover_readings(spark.createDataFrame(rows, "seq long, topic string, payload binary, srv_ts timestamp")).collect()
    assert {r.seq: tuple(r)[3:] for r in got} == {k: want for k, (_, want) in enumerate(cases) if want}
