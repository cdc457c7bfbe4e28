"""Alerts while a device is still silent, and the history of all silences.

For every device and half hour, the earliest and latest time are kept.  These merge in
any order and a repeated batch changes nothing, so late readings and restarts need no
care.  A silence of more than half an hour can't lie within one half hour, so it shows
between the latest time in one and the earliest in the next that has any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.operators import ingest as ops
from sensorlake.operators.monitoring import device_times
from sensorlake.sources.progress import read_or_empty
from sensorlake.streaming.jobs import DRAIN

#: Microseconds of silence after which an alert is due, and after which no more are raised.
AFTER, UNTIL = 30 * 60_000_000, 120 * 60_000_000
PRESENCE = "kind string, device string, slot long, first long, last long, date date"
ALERTS = "kind string, device string, last_seen timestamp, event string, at timestamp"
#: The row that tells how late it is: the highest arrival time of any message.
CLOCK = "clock"


def presence_rows(messages: DataFrame) -> DataFrame:
    """Earliest and latest time per device and half hour, and of all messages."""
    wifi = ops.parse_wifi(messages).filter(F.col("reason").isin(*ops.STORED_REASONS))
    lora = ops.parse_lora(messages).filter("reason = 'ok'")
    clock = messages.select(F.lit(CLOCK).alias("kind"), F.lit("").alias("device"), F.col("srv_ts").alias("ts"))
    rows = device_times(wifi, lora, strict=True).drop("seq").unionByName(clock)
    at = F.unix_micros("ts")
    return rows.groupBy("kind", "device", F.floor(at / AFTER).alias("slot")).agg(F.min(at).alias("first"), F.max(at).alias("last")).withColumn(
        "date", F.to_date(F.timestamp_micros("first")))


def _presence(spark: SparkSession, root: str, since: int | None = None) -> DataFrame:
    rows = read_or_empty(spark, f"{root}/presence", PRESENCE)
    if since is not None:
        rows = rows.filter((F.col("date") >= F.to_date(F.timestamp_micros(F.lit(since)))) & (F.col("slot") >= since // AFTER))
    return rows.groupBy("kind", "device", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def _silences(presence: DataFrame, clock: int) -> DataFrame:
    following = F.lead("first").over(Window.partitionBy("kind", "device").orderBy("slot"))
    rows = presence.filter(F.col("kind") != CLOCK).withColumn("next", following)
    length = F.coalesce("next", F.lit(clock)) - F.col("last")
    state = F.when(F.col("next").isNotNull(), "resumed").when(length < UNTIL, "alert").otherwise("muted")
    return rows.filter(length > AFTER).select("kind", "device", F.timestamp_micros("last").alias("last_seen"), F.timestamp_micros("next").alias("resumed"),
                                              state.alias("state"))


def silences(spark: SparkSession, root: str) -> DataFrame:
    """Every silence of more than 30 minutes: when it began and ended, or ``alert`` or ``muted`` if it goes on."""
    clock = read_or_empty(spark, f"{root}/presence", PRESENCE).filter(F.col("kind") == CLOCK).agg(F.max("last")).first()[0]
    return _silences(_presence(spark, root), clock or 0)


def alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts as they were written: ``silent``, and later ``resumed`` or ``withdrawn``."""
    return read_or_empty(spark, f"{root}/alerts", ALERTS)


def watch_batch(messages: DataFrame, root: str) -> None:
    """Note who was heard, alert once for each device that has gone quiet, and close alerts that ended.

    An alert is withdrawn if a late reading shows that the device wasn't silent then.
    """
    spark = messages.sparkSession
    presence_rows(messages).hint("rebalance").write.mode("append").partitionBy("date").parquet(f"{root}/presence")
    clock = read_or_empty(spark, f"{root}/presence", PRESENCE).filter(F.col("kind") == CLOCK).agg(F.max("last")).first()[0]
    if clock is None:
        return
    written = alerts(spark, root).groupBy("kind", "device", "last_seen").agg(F.max(F.when(F.col("event") != "silent", 1)).alias("closed"))
    open_alerts = written.filter("closed IS NULL").drop("closed")
    oldest = open_alerts.agg(F.min(F.unix_micros("last_seen"))).first()[0]
    recent = _presence(spark, root, min(clock - UNTIL, clock if oldest is None else oldest))
    at = F.timestamp_micros(F.lit(clock)).alias("at")
    new = _silences(recent, clock).filter("state = 'alert'").join(written, ["kind", "device", "last_seen"], "left_anti").select(
        "kind", "device", "last_seen", F.lit("silent").alias("event"), at)
    # the first half hour in which the device was heard after the alert's last time
    begin = F.unix_micros("last_seen")
    heard = open_alerts.join(recent, ["kind", "device"]).filter(F.col("last") > begin).groupBy("kind", "device", "last_seen").agg(
        F.min(F.greatest("first", begin)).alias("next"))
    ended = heard.select("kind", "device", "last_seen", F.when(F.col("next") - begin > AFTER, "resumed").otherwise("withdrawn").alias("event"), at)
    new.unionByName(ended).coalesce(1).write.mode("append").parquet(f"{root}/alerts")


def start_watch(messages: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Watch the live messages for devices that go quiet."""
    return (messages.writeStream.foreachBatch(lambda df, bid: watch_batch(df, root)).option("checkpointLocation", checkpoint)
            .queryName("quiet-devices").trigger(**(trigger or DRAIN)).start())
