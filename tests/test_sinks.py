"""Writers: every test writes into a fresh temporary folder and reads back."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F
from sensorlake.plans import report
from sensorlake.plans.common import  messages
from sensorlake.plans.traffic import import_traffic
from sensorlake.schemas import MEASURES
from sensorlake.sources import sinks
from sensorlake.sources.sinks import append_unique, archive_then_trim, write_ordered_csv
from sensorlake.streaming.ingest import IngestTables, ingest_batch
from sensorlake.streaming import windows
from sensorlake.streaming.windows import _write_partials


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="sinks-")


def test_one_pass_per_family_finds_the_days_of_a_batch(spark, monkeypatch):
    monkeypatch.setattr(sinks, "touched_days", None)    # no table looks for its own days
    noon = dt.datetime(2025, 6, 3, 12)
    uplink = b'{"hardware_serial": "s1", "payload_fields": {"temp": 20.0}, "metadata": {"time": "2025-06-01T12:00:00Z"}}'
    # made-up messages: a reading, a bad number, an unreadable text, an uplink that was two days on its way
    rows = [("sensor/101/data", b'{"i": "101", "t": "20"}', noon), ("sensor/101/data", b'{"i": "101", "t": "warm"}', noon + dt.timedelta(days=1)),
            ("sensor/102/data", b"{", noon), ("a/devices/n1/up", uplink, noon)]
    batch = spark.createDataFrame([(seq, topic, bytearray(payload), at) for seq, (topic, payload, at) in enumerate(rows)],
                                  "seq long, topic string, payload binary, srv_ts timestamp")
    tables = IngestTables(_fresh())
    for _ in range(2):
        ingest_batch(batch, tables)
        stored = [sorted((r.seq, r.date.day) for r in spark.read.parquet(t).collect()) for t in (tables.wifi, tables.wifi_rejects, tables.lora)]
        assert stored == [[(0, 3), (2, 3)], [(1, 4)], [(3, 1)]]


def test_stored_row_wins_over_a_later_arrival(spark):
    target = os.path.join(_fresh(), "t")
    t0 = dt.datetime(2025, 6, 3, 12)
    first = spark.createDataFrame([(1, 101, t0, 20.0)], "seq long, id long, srv_ts timestamp, temp double")
    later = spark.createDataFrame([(9, 101, t0, 99.0), (10, 102, t0, 5.0)],
                                  "seq long, id long, srv_ts timestamp, temp double")
    assert append_unique(first, target, ["id", "srv_ts"], "srv_ts") == 1
    assert append_unique(later, target, ["id", "srv_ts"], "srv_ts") == 1
    rows = {r.id: (r.seq, r.temp) for r in spark.read.parquet(target).collect()}
    assert rows == {101: (1, 20.0), 102: (10, 5.0)}


def test_a_day_gains_one_file_however_many_tasks_write(spark):
    target = os.path.join(_fresh(), "t")
    rows = spark.range(0, 4000, 1, 8).select(
        F.col("id").alias("seq"), "id", (F.lit("2025-06-03").cast("timestamp") + F.make_dt_interval(F.col("id") % 5)).alias("srv_ts"))
    assert append_unique(rows, target, ["id", "srv_ts"], "srv_ts") == 4000
    files = glob.glob(f"{target}/date=*/part-*")
    assert len(files) == len({os.path.dirname(f) for f in files}) == 5
    assert append_unique(rows, target, ["id", "srv_ts"], "srv_ts") == 0
    assert spark.read.parquet(target).count() == 4000


def test_archive_rerun_after_new_rows_loses_none(spark):
    schema = "id string, timestmp timestamp"
    old, new = dt.datetime(2025, 6, 8), dt.datetime(2025, 6, 10)
    root = _fresh()
    for rows in ([("a", old), ("b", new)], [("a", old), ("c", old), ("b", new), ("d", new)]):
        table = spark.createDataFrame(rows, schema)
        plan = table.withColumn("archived", F.col("timestmp") < F.lit("2025-06-09").cast("timestamp")).withColumn(
            "archive", F.lit("traveltime_20250609"))
        archive, remaining = archive_then_trim(table, plan, f"{root}/archive", f"{root}/live")
    assert sorted(r.id for r in spark.read.parquet(archive).collect()) == ["a", "c"]
    assert sorted(r.id for r in spark.read.parquet(remaining).collect()) == ["b", "d"]


def test_replay_completes_a_half_written_batch(spark):
    target = os.path.join(_fresh(), "t")
    t0 = dt.datetime(2025, 6, 3, 12)
    batch = spark.createDataFrame([(k, 101 if k else -1, t0 + dt.timedelta(minutes=k), 20.0) for k in range(4)],
                                  "seq long, id long, srv_ts timestamp, temp double")
    batch.filter("seq = 1").withColumn("date", F.to_date("srv_ts")).write.partitionBy("date").parquet(target)
    for written in (3, 0):
        assert append_unique(batch, target, ["id", "srv_ts"], "srv_ts", keyed=F.col("id") >= 0) == written
    assert sorted(r.seq for r in spark.read.parquet(target).collect()) == [0, 1, 2, 3]


def test_partials_survive_a_replay_and_a_fresh_checkpoint(spark):
    path = os.path.join(_fresh(), "partials")
    rows = spark.createDataFrame([(101, 2)], "id long, full long")
    for run, batch in (("first", 0), ("first", 0), ("first", 1), ("second", 0)):
        _write_partials(rows, path, run, batch)
    assert spark.read.parquet(path).agg(F.sum("full")).first()[0] == 6


def test_merged_partials_count_every_batch_once(spark, monkeypatch):
    """Ten batches, two of them repeated after their merge, the last ones by a second process."""
    monkeypatch.setattr(windows, "MERGED", 4)
    path = os.path.join(_fresh(), "partials")
    made = set()
    for batch in [*range(4), 3, *range(4, 8), 7, 8, 9]:
        if batch == 6:
            made = set()
        rows = spark.createDataFrame([(101, batch // 5, 1), (102, 0, 2)], "id long, window_start int, full long").coalesce(1)
        made.add(windows.Part(batch, batch, windows._write_partials(rows, path, "one", batch)))
        windows.merge_partials(spark, path, "one", batch, made)
    windows._write_partials(rows, path, "two", 0)
    got = windows.read_partials(spark, path).groupBy("id", "window_start").agg(F.sum("full")).collect()
    assert {tuple(r) for r in got} == {(101, 0, 5), (101, 1, 6), (102, 0, 22)}
    assert sum(map(len, windows._finished(spark, path).values())) == 2 + 2 + 1
    assert [windows._merge_width(k) for k in (14, 15, 31, 63)] == [1, 16, 16, 64]


def test_concentrations_csv_is_ordered(spark, sf0001):
    conc = report.hourly_concentrations(spark, sf0001)
    path = write_ordered_csv(conc, os.path.join(_fresh(), "concentrations"))
    lines = []
    for f in sorted(glob.glob(f"{path}/part-*")):
        body = open(f).read().splitlines()
        assert body[0].startswith("id,tm,")
        lines += body[1:]
    keys = [(int(ln.split(",")[0]), ln.split(",")[1]) for ln in lines]
    assert len(keys) == conc.count()
    assert keys == sorted(keys, key=lambda k: (k[0], k[1] == "", k[1]))


def test_a_reading_is_kept_once_for_all_sliding_windows(spark):
    schema = "id long, srv_ts timestamp, " + ", ".join(f"{c} double" for c in MEASURES)
    rows = spark.createDataFrame([(101, dt.datetime(2025, 6, 3, 12, minute), *[value] * len(MEASURES)) for minute, value in ((5, 1.0), (6, 4.0))], schema)
    slots = windows.trailing_partials(rows)
    assert slots.count() == 2
    means = {r.window_end: (r.n, r.temp) for r in windows.trailing_from_partials(slots).collect()}
    noon = dt.datetime(2025, 6, 3, 12)
    want = {5: (1, 1.0), 65: (1, 4.0)} | {minute: (2, 2.5) for minute in range(10, 65, 5)}
    assert means == {noon + dt.timedelta(minutes=minute): mean for minute, mean in want.items()}
