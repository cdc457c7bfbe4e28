"""Operators on small hand-made inputs, including the boundary cases of each rule.

All payloads, ids and log lines below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions.text import topic_matches
from sensorlake.operators import correlation, ingest, monitoring, report, signals
from sensorlake.schemas import MEASURES

T0 = dt.datetime(2025, 6, 3, 6, 30)
MESSAGES = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("topic", T.StringType()),
    T.StructField("payload", T.BinaryType()), T.StructField("srv_ts", T.TimestampType()),
])


def _messages(spark, rows):
    data = [(i + 1, topic, payload if isinstance(payload, bytes) else payload.encode(), ts)
            for i, (topic, payload, ts) in enumerate(rows)]
    return spark.createDataFrame(data, MESSAGES)


@pytest.mark.parametrize("topic, filt, expected", [
    ("sensor/101/data", "sensor/+/data", True),
    ("sensor//data", "sensor/+/data", True),
    ("sensor/101/data/extra", "sensor/+/data", False),
    ("sensor/101/status", "sensor/+/data", False),
    ("Sensor/101/data", "sensor/+/data", False),
    ("app/devices", "+/devices/#", True),
    ("app/devices/node-1/up", "+/devices/#", True),
    ("$SYS/devices/x", "+/devices/#", False),
    ("$SYS/broker/load", "$SYS/#", True),
])
def test_topic_filter(spark, topic, filt, expected):
    df = spark.createDataFrame([(topic,)], "topic string")
    assert df.select(topic_matches("topic", filt).alias("m")).first().m is expected


def test_wifi_parse_reasons_and_typing(spark):
    ts = T0
    rows = [
        ("sensor/101/data", '{"i":"101","r":-70,"t":"21.5","a":"1200","b":"1100","p10":"ovf","p2.5":"nan","h":"55"}', ts),
        ("sensor/101/data", "{'i':'101','t':'20'}", ts),                       # single quotes
        ("sensor/101/data", '{"i":"101","t":"20"} trailing', ts),              # trailing text
        ("sensor/101/data", "", ts),                                           # empty
        ("sensor/101/data", '[{"i":"101"}]', ts),                              # array
        ("sensor/102/data", '{"t":"20"}', ts),                                 # no id
        ("sensor/103/data", '{"i":"103","t":"1e400"}', ts),                    # not finite
        ("sensor/103/data", '{"i":"103","t":"warm"}', ts),                     # not a number
        ("sensor/104/data", '{"i":"104","r":40000,"t":"20"}', ts),             # rssi out of range
        ("sensor/105/data", b'{"i":"105","message":"\xff\xfe"}', ts),          # invalid UTF-8
        ("sensor/106/data", '{"id":"107","i":"106","t":"19"}', ts),            # legacy id wins
        ("sensor/108/data", '{"i":"108","t":"18"}\n', ts),                     # trailing newline
    ]
    got = {r.seq: r for r in ingest.parse_wifi(_messages(spark, rows)).collect()}
    assert got[1].reason == "ok" and got[1].id == 101 and got[1].rssi == -70
    assert got[1].pm10 == -1.0 and math.isnan(got[1].pm25) and got[1].temp == 21.5
    assert [got[i].reason for i in (2, 3, 4, 5)] == ["malformed"] * 4
    assert got[2].id == -1 and got[2].message == "{'i':'101','t':'20'}"
    assert got[6].reason == "no_id" and got[6].id == -1
    assert got[7].reason == "bad_number" and got[8].reason == "bad_number"
    assert got[9].reason == "rssi_range"
    assert got[10].reason == "encoding"
    assert got[11].id == 107
    assert got[12].reason == "ok" and got[12].id == 108


def test_first_arrival_wins_and_rekeying_keeps_keys_unique(spark):
    ts = T0
    rows = [
        ("sensor/101/data", '{"i":"101","t":"20"}', ts),
        ("sensor/101/data", '{"i":"101","t":"21"}', ts),   # same key, later arrival
        ("sensor/101/data", '{"i":"101","t":"20"}', ts),   # redelivery
        ("sensor/102/data", "not json", ts),               # quarantined
    ]
    m = _messages(spark, rows)
    stored = ingest.ingest_wifi(m).orderBy("seq").collect()
    assert [(r.seq, r.id) for r in stored] == [(1, 101), (4, -1)]
    rek = ingest.rekey_duplicates(m).orderBy("seq").collect()
    assert [r.new_id for r in rek] == [101, -1, -2, -3]
    assert rek[1].message == "duplicate of 101"
    counts = ingest.count_redeliveries(m).collect()
    assert [(r.seq, r.msgcount, r.distinct_payloads) for r in counts] == [(1, 3, 2)]


def test_cadence_boundaries(spark):
    hours = [29, 30, 90, 91, 60, 0, 60, 60]
    grid = spark.createDataFrame([(101, k, n) for k, n in enumerate(hours)], "id long, slot long, full long")
    r = report.cadence_violations(grid).first()
    # 29, 91 and the empty hour violate: 3 of 8 = 37.5 %, rounded half to even
    assert (r.violating_hours, r.total_hours, r.percent) == (3, 8, 38.0)
    grid2 = spark.createDataFrame([(102, k, 29 if k == 0 else 60) for k in range(8)],
                                  "id long, slot long, full long")
    assert report.cadence_violations(grid2).first().percent == 12.0  # 12.5 rounds to 12


def test_hourly_grid_is_dense_and_anchored(spark):
    base = dict(seq=1, id=101, rssi=-60, temp=20.0, humidity=50.0, pm25=1.0, pm10=2.0,
                no2a=1200.0, no2b=1100.0, message=None, topic="sensor/101/data")
    rows = [dict(base, seq=1, srv_ts=T0),                                      # slot 0, full
            dict(base, seq=2, srv_ts=T0 + dt.timedelta(minutes=59, seconds=59)),  # slot 0
            dict(base, seq=3, srv_ts=T0 + dt.timedelta(hours=1), temp=None),      # slot 1, partial
            dict(base, seq=4, srv_ts=T0 + dt.timedelta(hours=2), message="Sensor startup")]
    schema = ("seq long, id long, srv_ts timestamp, topic string, rssi smallint, temp double, pm10 double, "
              "pm25 double, no2a double, no2b double, humidity double, message string")
    cols = [c.split()[0] for c in schema.split(", ")]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)
    end = T0 + dt.timedelta(hours=4, minutes=-1)
    grid = report.hourly_activity(df, T0, end).orderBy("slot_start").collect()
    assert len(grid) == 4
    assert [(g.full, g.partial, g.startup) for g in grid] == [(2, 0, 0), (0, 1, 0), (0, 0, 1), (0, 0, 0)]
    assert grid[0].temp == 20.0 and grid[1].temp == 0.0


def test_pairwise_correlation_example(spark):
    base = dt.datetime(2025, 6, 3)
    rows = []
    for k, (a, b) in enumerate(zip((1, 2, 3, 4), (2, 1, 4, 3))):
        t = base + dt.timedelta(minutes=5 * k)
        rows += [(1, t, float(a)), (2, t, float(b)), (3, t, 7.0)]        # sensor 3 is constant
    rows.append((4, base + dt.timedelta(days=1), 1.0))                   # never overlaps
    slots = spark.createDataFrame(rows, "id long, slot_start timestamp, temp double")
    got = {(r.id_a, r.id_b): r for r in correlation.pairwise_correlation(slots, measures=["temp"]).collect()}
    r12 = got[(1, 2)]
    assert r12.n == 4 and abs(r12.r - 0.6) < 1e-12 and abs(r12.p - 0.4) < 1e-9
    assert r12.too_few and r12.not_significant
    assert got[(1, 3)].r is None and got[(1, 3)].n == 4 and got[(1, 3)].p is None
    assert got[(1, 4)].n == 0 and got[(1, 4)].r is None
    assert len(got) == 6


def test_correlation_over_blocks_and_days_shuffles_no_statistics(spark):
    base, draw = dt.datetime(2025, 6, 3), np.random.default_rng(5)
    series = {i: draw.normal(50, 9, 40) for i in range(9)} | {9: np.full(40, 7.3)}
    present = {i: draw.random(40) < 0.8 for i in series}
    rows = [(i, base + dt.timedelta(minutes=5 * k), float(v)) for i, x in series.items() for k, v in enumerate(x) if present[i][k]]
    slots = spark.createDataFrame(rows, "id long, slot_start timestamp, temp double").localCheckpoint()
    pairs = correlation.pairwise_correlation(slots, measures=["temp"], block_size=3, chunk_slots=7)
    got = {(r.id_a, r.id_b): (r.r, r.n) for r in pairs.collect()}
    assert len(got) == 45
    for (a, b), (r, n) in got.items():
        both = present[a] & present[b]
        assert a < b and n == both.sum()
        assert r is None if b == 9 else abs(r - np.corrcoef(series[a][both], series[b][both])[0, 1]) < 1e-9
    plan = correlation.correlation_matrix(pairs, slots, measures=["temp"])._jdf.queryExecution().optimizedPlan().toString()
    # the pairs are computed once, and nothing is grouped by pair afterwards
    assert plan.count("MapInPandas") == 1 and "id_a" not in "".join(line for line in plan.splitlines() if "Aggregate" in line)


def test_correlation_matrix_mirrors_and_fills(spark):
    pairs = spark.createDataFrame([("temp", 1, 2, 0.6, 4), ("temp", 1, 3, None, 4)],
                                  "measure string, id_a long, id_b long, r double, n long")
    slots = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, None)], "id long, temp double")
    got = {(r.id_x, r.id_y): (r.r, r.n) for r in
           correlation.correlation_matrix(pairs, slots, measures=["temp"]).collect()}
    assert got[(2, 1)] == (0.6, 4) and got[(3, 1)] == (-1.0, 4)
    assert got[(1, 1)] == (1.0, 1) and got[(3, 3)] == (1.0, 0)


def test_stale_thresholds(spark):
    as_of = dt.datetime(2025, 6, 12, 12)
    ages = {"a": 30, "b": 31, "c": 119, "d": 120}
    rows = [("wifi", k, as_of - dt.timedelta(minutes=m, seconds=30 if k == "b" else 0), 1)
            for k, m in ages.items()]
    devices = spark.createDataFrame(rows, "kind string, device string, ts timestamp, seq long")
    got = {r.device: (r.age_min, r.alert) for r in monitoring.stale_devices(devices, as_of).collect()}
    assert got == {"a": (30, False), "b": (31, True), "c": (119, True), "d": (120, False)}


def test_particle_mass_of_one_count(spark):
    grid = spark.createDataFrame([(101, T0, 1.0, 1.0)], "id long, slot_start timestamp, pm25 double, pm10 double")
    r = signals.hourly_pm_mass(grid).first()
    assert abs(r.pm25_mass - 0.00207917) < 1e-8 and abs(r.pm10_mass - 0.42899458) < 1e-8


def test_block_average_integer_means(spark):
    rows = [(7, s, 1000 + (s % 3), 900) for s in range(1, 33)]          # complete block 0
    rows += [(7, s, None if s == 40 else 5, 6) for s in range(33, 65)]   # block 1: one NULL op1
    rows += [(7, s, 1, 1) for s in range(65, 70)]                        # incomplete block 2
    rows += [(7, 1, 1000 + 1, 900)]                                      # copied row
    adc = spark.createDataFrame(rows, "id long, seq long, op1 smallint, op2 smallint")
    got = {r.block: (r.no2a, r.no2b) for r in signals.block_average(adc).collect()}
    total = sum(1000 + (s % 3) for s in range(1, 33))
    assert got == {0: (total // 32, 900), 1: (None, 6)}


def test_pulse_occupancy_counts_low_time_where_it_ends(spark):
    # LOW from 1.0 s to 1.5 s, repeated samples in between; LOW from 29.9 s to 30.2 s
    samples = [(1, "P1", 0, 1), (1, "P1", 1_000_000, 0), (1, "P1", 1_200_000, 0),
               (1, "P1", 1_500_000, 1), (1, "P1", 2_000_000, 1),
               (1, "P1", 29_900_000, 0), (1, "P1", 30_200_000, 1)]
    df = spark.createDataFrame(samples, "id long, channel string, t_us long, level int")
    got = {r.window: (r.low_us, r.ratio) for r in signals.pulse_occupancy(df).collect()}
    assert got == {0: (500_000, 500_000 / 300_000.0), 1: (300_000, 1.0)}


def test_error_context_and_changes(spark):
    lines = [("agent-1", i, "ERROR disk full" if i in (3, 30) else f"line {i}") for i in range(1, 41)]
    lines += [("agent-1", 3, "ERROR disk full")]                          # copied row
    df = spark.createDataFrame(lines, "source string, line_no long, line string")
    ctx = sorted(r.line_no for r in monitoring.error_context(df).collect())
    assert ctx == list(range(3, 14)) + list(range(30, 41))
    changes = monitoring.error_changes(df).collect()
    # previous check saw lines up to 24 (60 % of 40): one copy then, two now
    assert [(r.change, r.line, r.copies) for r in changes] == [("added", "ERROR disk full", 1)]


def test_outlier_bounds_are_inside(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 20.0, 21.0, -13.0, None]
    rows = [(i, 101, T0, *([v] * len(MEASURES)), None) for i, v in enumerate(vals)]
    schema = "seq long, id long, srv_ts timestamp, " + ", ".join(f"{m} double" for m in MEASURES) + ", message string"
    df = spark.createDataFrame(rows, schema)
    got = {r.measure: r for r in report.outlier_share(df).collect()}
    t = got["temp"]
    # median 3.0, band [-12, 18]: 20 and 21 above, -13 below, NULL in the denominator
    assert (t.median, t.low, t.high) == (3.0, -12.0, 18.0)
    assert t.above_pct == round(200 / 8, 3) and t.below_pct == round(100 / 8, 3)


@pytest.mark.parametrize("r, n", [(0.99, 3), (0.7, 4)])
def test_p_value_matches_closed_forms(r, n):
    import pandas as pd

    from sensorlake.functions.stats import correlation_p_values

    df = n - 2
    t = abs(r) * math.sqrt(df / (1 - r * r))
    # Student t tails with one and two degrees of freedom have closed forms
    want = 1 - 2 / math.pi * math.atan(t) if df == 1 else 1 - t / math.sqrt(2 + t * t)
    got = correlation_p_values(pd.Series([r]), pd.Series([n]))[0]
    assert abs(got - want) < 1e-12


@pytest.mark.parametrize("r, n", [(0.5, 10), (-0.3, 40), (0.9, 5), (0.05, 200)])
def test_p_value_matches_integrated_t_density(r, n):
    import numpy as np
    import pandas as pd

    from sensorlake.functions.stats import correlation_p_values

    df = n - 2
    t = abs(r) * math.sqrt(df / (1 - r * r))
    # two-sided tail of Student t by integrating its density on a fine grid
    x = np.linspace(t, t + 2000.0, 4_000_001)
    dens = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi) \
        * (1 + x * x / df) ** (-(df + 1) / 2)
    want = 2 * np.trapezoid(dens, x)
    got = correlation_p_values(pd.Series([r]), pd.Series([n]))[0]
    assert abs(got - want) < 1e-6


def test_row_selections(spark):
    from sensorlake.operators.filters import (active_only, drop_status_rows, real_devices, time_range,
                                              validate_rows)

    rows = [(99, T0, None), (100, T0, "Sensor startup"), (101, T0 + dt.timedelta(hours=1), "reboot"),
            (-1, T0 + dt.timedelta(hours=2), "garbage")]
    df = spark.createDataFrame(rows, "id long, srv_ts timestamp, message string")
    assert sorted(r.id for r in real_devices(df).collect()) == [101]
    assert sorted(r.id for r in real_devices(df, inclusive=True).collect()) == [100, 101]
    end = T0 + dt.timedelta(hours=1)
    assert sorted(r.id for r in time_range(df, T0, end).collect()) == [99, 100, 101]
    assert sorted(r.id for r in time_range(df, T0, end, closed="right").collect()) == [101]
    assert sorted(r.id for r in time_range(df, T0, end, closed="left").collect()) == [99, 100]
    assert [r.id for r in drop_status_rows(df).collect()] == [99]
    assert sorted(r.id for r in drop_status_rows(df, "Sensor startup").collect()) == [-1, 99, 101]
    active = spark.createDataFrame([(101,), (101,)], "id long")
    assert [r.id for r in active_only(df, active).collect()] == [101]
    checked = validate_rows(df, [("no_message", F.col("message").isNull()), ("negative", F.col("id") < 0)])
    assert {r.id: r.reject_reason for r in checked.collect()} == {
        99: "no_message", 100: None, 101: None, -1: "negative"}
    serials = spark.createDataFrame([("0004A30B001C2E91",), ("-0004A30B",)], "id string")
    assert [r.id for r in real_devices(serials).collect()] == ["0004A30B001C2E91"]


def test_scan_measures_prunes_dates(spark):
    import tempfile

    from sensorlake.sources.tables import scan_measures

    rows = [(k, T0 + dt.timedelta(hours=12 * k)) for k in range(6)]
    df = spark.createDataFrame(rows, "seq long, srv_ts timestamp").withColumn("date", F.to_date("srv_ts"))
    path = tempfile.mkdtemp(prefix="scan-") + "/measures"
    df.write.partitionBy("date").parquet(path)
    got = scan_measures(spark, path, T0 + dt.timedelta(hours=12), T0 + dt.timedelta(hours=36))
    assert sorted(r.seq for r in got.collect()) == [1, 2, 3]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "date" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_user_defined_device_family(spark):
    from sensorlake.operators.ingest import Dialect, ingest_dialect

    # a made-up family: thermometers that send their own clock and a reading
    family = Dialect(
        name="thermo", topic_filter="thermo/+/reading",
        schema=T.StructType([T.StructField("dev", T.StringType()), T.StructField("at", T.StringType()),
                             T.StructField("celsius", T.StringType())]),
        columns={"device": ("dev", "string"), "temp": ("celsius", "double")},
        keys=("device", "ts"), time_field="at", error_column="raw")
    rows = [("thermo/a/reading", '{"dev":"a","at":"2025-06-03T10:00:00Z","celsius":"21.5"}', T0),
            ("thermo/a/reading", '{"dev":"a","at":"2025-06-03T10:00:00Z","celsius":"99"}', T0),   # repeat
            ("thermo/b/reading", '{"dev":"b","celsius":"19"}', T0),                              # no clock
            ("thermo/c/reading", "{broken", T0),
            ("sensor/101/data", '{"i":"101"}', T0)]                                              # other family
    got = {r.seq: r for r in ingest_dialect(_messages(spark, rows), family).collect()}
    assert sorted(got) == [1, 3, 4]
    assert (got[1].device, got[1].temp, got[1].ts) == ("a", 21.5, dt.datetime(2025, 6, 3, 10))
    assert (got[3].device, got[3].ts) == ("b", T0)
    assert got[4].raw == "{broken" and got[4].device is None
