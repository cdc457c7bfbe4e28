"""Continuous ingest of landed messages into the WiFi and LoRa measure tables.

Each micro-batch runs the batch ingest chain, keeps the first arrival per key,
drops keys already stored (the stored row wins, however late the new one is)
and appends.  Writes are keyed by batch id, so a batch replayed after a failure
finds its committed output and adds nothing; stored rows are never removed.  A
bad message is a row with a reason, never an exception, so it cannot stop the
stream.
"""

from __future__ import annotations

from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.operators import ingest as ops
from sensorlake.sources.sinks import append_rows, append_unique


@dataclass(frozen=True)
class IngestTables:
    """Folders of the tables the ingest stream writes."""

    root: str

    @property
    def wifi(self) -> str:
        return f"{self.root}/wifi_measures"

    @property
    def wifi_rejects(self) -> str:
        return f"{self.root}/wifi_rejects"

    @property
    def lora(self) -> str:
        return f"{self.root}/lora_measures"

    @property
    def lora_rejects(self) -> str:
        return f"{self.root}/lora_rejects"


def ingest_batch(batch: DataFrame, tables: IngestTables) -> None:
    """Store one batch of messages (also usable as a plain batch job); a replay adds only what is missing."""
    # neither family waits for the other
    with ThreadPool(2) as pool:
        pool.map(lambda store: store(batch, tables), (_store_wifi, _store_lora))


def _days(rows: DataFrame, good: Column, bad: Column, time: str) -> tuple[list, list]:
    """Dates of the good rows by ``time`` and of the bad ones by arrival, found in one pass."""
    dates = [F.collect_set(F.when(kind, F.to_date(ts))) for kind, ts in ((good, time), (bad, "srv_ts"))]
    return tuple(rows.agg(*dates).first())


def _store_wifi(batch: DataFrame, tables: IngestTables) -> None:
    accepted = F.col("reason").isin(*ops.STORED_REASONS)
    # only rejects need their payload, so the others are held without it
    wifi = ops.parse_wifi(batch).withColumn("payload", F.when(~accepted, F.col("payload"))).persist()
    days, reject_days = _days(wifi, accepted, ~accepted, "srv_ts")
    # quarantined rows (id -1) are all kept; real ids follow the key rule
    append_unique(wifi.filter(accepted).select(*ops.WIFI_COLUMNS), tables.wifi, ["id", "srv_ts"], "srv_ts", keyed=F.col("id") >= 0, days=days)
    append_rows(wifi.filter(~accepted).select("seq", "topic", "srv_ts", "id", "reason", "payload"), tables.wifi_rejects, "srv_ts", days=reject_days)
    wifi.unpersist()


def _store_lora(batch: DataFrame, tables: IngestTables) -> None:
    bad = F.col("reason").isin("too_long", "unparseable")
    lora = ops.parse_lora(batch).withColumn("payload", F.when(bad, F.col("payload"))).persist()
    good = F.col("reason") == "ok"
    days, reject_days = _days(lora, good, bad, "server_time")
    append_unique(lora.filter(good).select(*ops.LORA_COLUMNS), tables.lora, ["hardware_serial", "server_time"], "server_time", days=days)
    append_rows(lora.filter(bad).select("seq", "topic", "srv_ts", "reason", "payload"), tables.lora_rejects, "srv_ts", days=reject_days)
    lora.unpersist()


def start_ingest(messages: DataFrame, tables: IngestTables, checkpoint: str,
                 available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the ingest stream; ``available_now`` drains what has landed and stops."""
    w = messages.writeStream.foreachBatch(lambda df, bid: ingest_batch(df, tables)) \
        .option("checkpointLocation", checkpoint).queryName("sensor-ingest")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    return w.start()


def stored_rows(spark, tables: IngestTables) -> DataFrame:
    """Union of stored WiFi and LoRa rows as (kind, device, ts, seq)."""
    wifi = spark.read.parquet(tables.wifi).select(
        F.lit("wifi").alias("kind"), F.col("id").cast("string").alias("device"),
        F.col("srv_ts").alias("ts"), "seq")
    lora = spark.read.parquet(tables.lora).select(
        F.lit("lora").alias("kind"), F.col("hardware_serial").alias("device"),
        F.col("server_time").alias("ts"), "seq")
    return wifi.unionByName(lora)
