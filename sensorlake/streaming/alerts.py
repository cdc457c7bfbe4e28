"""Continuous stale-device alerts with the newest time of every device as state.

A row newer than all earlier ones of its kit by more than the threshold raises one
alert for the gap it closes; older (late) rows raise nothing.  Rows count in landing
order (``seq``), so the alerts do not depend on where batches begin and end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.operators import ingest as ops
from sensorlake.operators.monitoring import stale_gaps
from sensorlake.sources.progress import read_or_empty
from sensorlake.sources.sinks import insert_if_absent

ALERTS = "id long, last_seen timestamp, resumed timestamp"
NEWEST = "id long, srv_ts timestamp"
#: Order of the times known before a batch: ahead of every message.
BEFORE = -(1 << 63)


def alert_batch(messages: DataFrame, number: int, sink: str, newest: str, after_minutes: int = 30, min_id: int = 100) -> None:
    """Add the alerts of one batch to ``sink``, and the newest time of every kit after it to ``newest``.

    Each batch has a folder of its own there and starts from the one before, so a
    batch that is repeated after a failure finds the same times and adds only what is missing.
    """
    spark = messages.sparkSession
    rows = ops.parse_wifi(messages).filter(
        F.col("reason").isin(*ops.STORED_REASONS) & (F.col("id") > min_id) & F.col("srv_ts").isNotNull())
    known = read_or_empty(spark, f"{newest}/{number - 1}", NEWEST).select("id", "srv_ts", F.lit(BEFORE).alias("seq"))
    rows = rows.select("id", "srv_ts", "seq").unionByName(known).persist()
    found = stale_gaps(rows, after_minutes, min_id)
    insert_if_absent(found, read_or_empty(spark, sink, ALERTS), ["id", "last_seen"]).hint("rebalance").write.mode("append").parquet(sink)
    rows.groupBy("id").agg(F.max("srv_ts").alias("srv_ts")).write.mode("append").parquet(f"{newest}/{number}")
    rows.unpersist()


def start_stale_alerts(messages: DataFrame, sink: str, checkpoint: str,
                       after_minutes: int = 30, trigger: dict | None = None) -> StreamingQuery:
    """Write one alert (id, last_seen, resumed) for each silence longer than ``after_minutes`` to a Parquet table."""
    return (messages.writeStream.foreachBatch(lambda df, number: alert_batch(df, number, sink, f"{checkpoint}-newest", after_minutes))
            .option("checkpointLocation", checkpoint).queryName("stale-alerts").trigger(**(trigger or {"availableNow": True})).start())
