"""Monitoring rounds: reports, stored error lines, and checks that can't be made."""

from __future__ import annotations

import glob
import os
import tempfile

from sensorlake.plans import service


def _link_tables(base: str, folder: str, leave_out: tuple[str, ...]) -> str:
    for path in glob.glob(f"{base}/*.parquet"):
        if os.path.basename(path).removesuffix(".parquet") not in leave_out:
            os.symlink(path, f"{folder}/{os.path.basename(path)}")
    return folder


def test_a_round_reports_what_is_new_and_goes_on_after_a_failed_check(spark, sf0001):
    root, base = (tempfile.mkdtemp(prefix="service-") for _ in range(2))
    _link_tables(sf0001, base, ("traffic_snapshots", "log_lines"))
    lines = [("agent-1", n, f"{'ERROR' if n in (2, 9) else 'INFO'} made-up line {n}") for n in range(1, 11)]
    schema = "source string, line_no long, line string"
    logs = f"{base}/log_lines.parquet"
    spark.createDataFrame(lines, schema).write.parquet(logs)

    def round_results():
        found = {(r.kind, r.subject): r.failed for r in service.check_service(spark, base, root).collect()}
        reports = sorted(glob.glob(f"{root}/reports/*"), key=lambda p: int(p.rsplit("/", 1)[1].split("_")[1]))
        return found, spark.read.option("header", True).csv(reports[-1]).collect(), len(reports)

    found, report, _ = round_results()
    assert found["traffic", "travel_times"] and found["log", "agent-1"]
    assert {"probe", "wifi", "lora"} <= {kind for kind, _ in found}
    assert [r.text for r in report if r.part == "new error"] == ["ERROR made-up line 9"]
    assert any("silent" in r.text for r in report if r.part == "devices")

    found, report, _ = round_results()
    assert not found["log", "agent-1"] and not [r for r in report if r.part == "new error"]

    spark.createDataFrame([("agent-1", 11, "ERROR made-up line 2"), ("agent-2", 1, "INFO")], schema).write.mode("append").parquet(logs)
    spark.catalog.refreshByPath(logs)
    found, report, count = round_results()
    assert found["log", "agent-1"] and not found["log", "agent-2"] and count == 3
    assert [(r.subject, r.text) for r in report if r.part == "new error"] == [("agent-1", "ERROR made-up line 2")]


def test_no_report_if_nothing_failed(spark):
    root, base = (tempfile.mkdtemp(prefix="service-") for _ in range(2))
    day = "timestamp'2025-06-12 11:59:00'"
    body = ('{"features":[{"geometry":{"type":"LineString","coordinates":[[4.0,51.0],[4.1,51.1]]},"properties":{"Id":"road","Name":"Road",'
            '"Type":"H","Timestamp":"2025-06-12T11:58:00Z","Length":"100","Traveltime":"9","Velocity":"40"}}]}')
    for name, sql in {
            "messages": f"""SELECT 1L AS seq, 'sensor/0/data' AS topic, cast('{{"i":0,"message":"here"}}' AS binary) AS payload, {day} AS srv_ts""",
            "probes": f"SELECT 'here' AS token, {day} AS sent_ts",
            "traffic_snapshots": f"SELECT 1L AS snapshot_id, {day} AS fetched_ts, '{body}' AS body",
            "log_lines": "SELECT 'agent-1' AS source, 1L AS line_no, 'INFO' AS line"}.items():
        spark.sql(sql).write.parquet(f"{base}/{name}.parquet")
    results = service.check_service(spark, base, root).collect()
    assert {(r.kind, r.failed) for r in results} == {("probe", False), ("traffic", False), ("log", False)}
    assert not os.path.exists(f"{root}/reports")
