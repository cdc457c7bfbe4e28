"""One monitoring round over the whole service."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from functools import reduce
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import monitoring as ops
from sensorlake.plans import monitoring, traffic
from sensorlake.plans.common import AS_OF, stored_wifi, table
from sensorlake.session import cut_lineage, fresh_subdir
from sensorlake.sources.progress import advance, progress
from sensorlake.sources.sinks import path_exists, write_ordered_csv

log = logging.getLogger(__name__)

ROUNDS = "service checks"
# The first round takes this share of each log as seen before.
SEEN_SHARE = 0.6


def _outcome(found: DataFrame, kind: Column, subject: Column, failed: str, age: Column | None = None) -> DataFrame:
    age = F.lit(None) if age is None else age
    return found.select(kind.alias("kind"), subject.alias("subject"), age.cast("long").alias("age_min"), F.col(failed).alias("failed"))


def _attempt(spark: SparkSession, kind: str, subject: str, check: Callable[[], DataFrame]) -> DataFrame:
    """The outcome of one check; one that can't be made has failed and doesn't stop the others."""
    try:
        return cut_lineage(check())
    except (PySparkException, Py4JError) as error:
        log.warning("The check of %s (%s) can't be made: %s", kind, subject, error)
        return _outcome(spark.range(0, 1, 1, 1).withColumn("failed", F.lit(True)), F.lit(kind), F.lit(subject), "failed")


def _report(results: DataFrame, changes: DataFrame | None) -> DataFrame:
    """``part, subject, text``: whether devices are silent, what failed, and new error lines."""
    silent, all_devices = F.count_if("failed"), F.count("*")
    text = F.when(silent > 0, F.concat_ws(" ", silent, F.lit("of"), all_devices, F.lit("devices are silent"))).otherwise("no device is silent")
    parts = [results.filter(F.col("kind").isin("wifi", "lora")).agg(text.alias("text")).select(F.lit("devices").alias("part"), F.lit("all").alias("subject"), "text"),
             results.filter("failed").select(F.lit("failed check"), F.concat_ws(" ", "kind", "subject"),
                                             F.coalesce(F.concat("age_min", F.lit(" minutes old")), F.lit("failed")))]
    if changes is not None:
        parts.append(changes.filter("change = 'added'").select(F.lit("new error"), "source", "line"))
    return reduce(DataFrame.union, parts)


def check_service(spark: SparkSession, base: str, root: str | None = None, as_of: str = AS_OF) -> DataFrame:
    """Check the latest probe, all devices, the traffic feed and the logs: one row per subject, passed ones included.

    If anything failed, a report is written to a new folder under ``<root>/reports``.
    Error lines are stored under ``root``, and the next round reports what has changed
    since.  ``root`` defaults to a new folder in the shared one.
    """
    root = (root or fresh_subdir(spark, "service")).rstrip("/")
    rounds, last = progress(spark, root, ROUNDS)
    now = time.time_ns() // 1000
    changes = f"{root}/error_changes/taken={now}"

    def probes() -> DataFrame:
        sent = ops.latest_probes(table(spark, base, "probes"), as_of)
        return _outcome(ops.canary_check(sent, stored_wifi(spark, base)), F.lit("probe"), F.col("token"), "lost")

    def devices() -> DataFrame:
        return _outcome(monitoring.stale_devices(spark, base, as_of), F.col("kind"), F.col("device"), "alert", F.col("age_min"))

    def feed() -> DataFrame:
        return _outcome(traffic.feed_freshness(spark, base, as_of), F.lit("traffic"), F.lit("travel_times"), "alert", F.col("age_min"))

    def logs() -> DataFrame:
        lines, stored = table(spark, base, "log_lines"), f"{root}/error_lines/taken="
        ops.error_lines(lines).write.parquet(f"{stored}{now}")
        before = spark.read.parquet(f"{stored}{last}") if rounds else ops.error_lines(lines, SEEN_SHARE)
        ops.changed_errors(spark.read.parquet(f"{stored}{now}"), before).write.parquet(changes)
        changed = spark.read.parquet(changes).select("source", F.lit(True).alias("changed")).distinct()
        found = lines.select("source").distinct().join(changed, "source", "left").fillna(False, "changed")
        return _outcome(found, F.lit("log"), F.col("source"), "changed")

    results = reduce(DataFrame.unionByName, [
        _attempt(spark, "probe", "all", probes), _attempt(spark, "devices", "all", devices),
        _attempt(spark, "traffic", "travel_times", feed), _attempt(spark, "log", "all", logs)])
    compared = path_exists(spark, changes)
    if not results.filter("failed").isEmpty():
        report = _report(results, spark.read.parquet(changes) if compared else None)
        write_ordered_csv(report, f"{root}/reports/round_{rounds + 1}_{uuid4().hex[:12]}", ["part", "subject", "text"])
    if compared:
        advance(spark, root, ROUNDS, rounds + 1, now)
    return results


# One row per checked subject, for the first round.
CHECK_SERVICE_SQL = f"""
SELECT 'probe' AS kind, token AS subject, CAST(NULL AS BIGINT) AS age_min, lost AS failed FROM ({monitoring.CANARY_CHECK_SQL})
WHERE sent_ts = (SELECT max(sent_ts) FROM probes WHERE sent_ts <= TIMESTAMPTZ '2025-06-12 12:00:00+00')
UNION ALL SELECT kind, device, age_min, alert FROM ({monitoring.STALE_DEVICES_SQL})
UNION ALL SELECT 'traffic', 'travel_times', age_min, coalesce(alert, true) FROM ({traffic.FEED_FRESHNESS_SQL})
UNION ALL SELECT DISTINCT 'log', source, CAST(NULL AS BIGINT), source IN (SELECT source FROM ({monitoring.ERROR_CHANGES_SQL})) FROM log_lines
"""
