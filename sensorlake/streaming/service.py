"""The live service: ingest, forwarding and traffic import side by side until stopped.

Each part is a streaming query with its own checkpoint, so it resumes from its own
progress and none waits for another.  Forwarding follows the stored tables, which
keeps a slow or failing portal away from ingest.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sensorlake.operators import ingest as ops
from sensorlake.sources.progress import live_travel_times
from sensorlake.sources.sinks import make_folder, path_exists
from sensorlake.streaming.ingest import IngestTables, start_ingest
from sensorlake.streaming.jobs import start_forward, start_traffic
from sensorlake.streaming.sources import MESSAGES, file_stream


@dataclass
class LiveService:
    """The running parts by name, in the order in which data flows through them."""

    starters: dict[str, Callable[[], StreamingQuery]]
    parts: dict[str, StreamingQuery] = field(default_factory=dict)

    def start(self) -> LiveService:
        """Start every part that isn't running, also one that stopped with an error."""
        for name, starter in self.starters.items():
            if name not in self.parts or not self.parts[name].isActive:
                self.parts[name] = starter()
        return self

    def catch_up(self) -> None:
        """Wait until everything that has landed went through all parts."""
        for query in self.parts.values():
            query.processAllAvailable()

    def stop(self) -> None:
        for query in self.parts.values():
            query.stop()


def _stored_stream(spark: SparkSession, path: str, ingest: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """A stored table as a stream, also before its first row is written."""
    schema = ingest(spark.createDataFrame([], MESSAGES)).schema
    return file_stream(spark, make_folder(spark, path), T.StructType([*schema.fields, T.StructField("date", T.DateType())]), 1000)


def live_service(messages: DataFrame, snapshots: DataFrame, registry: DataFrame, coefficients: DataFrame, root: str,
                 every: str = "1 minute") -> LiveService:
    """The service over the streams of landed messages and traffic snapshots, storing under ``root``.

    Call ``start()`` to run it, and again at any time to revive a part that failed.
    """
    spark, tables, trigger = registry.sparkSession, IngestTables(root), {"processingTime": every}
    return LiveService({
        "ingest": lambda: start_ingest(messages, tables, f"{root}/progress/ingest", available_now=False, processing_time=every),
        "traffic": lambda: start_traffic(snapshots, f"{root}/travel_times", f"{root}/progress/traffic", trigger),
        "forward": lambda: start_forward(
            _stored_stream(spark, tables.wifi, ops.ingest_wifi), _stored_stream(spark, tables.lora, ops.ingest_lora),
            registry, coefficients, f"{root}/outbox", f"{root}/progress/forward", trigger),
    })


def service_state(spark: SparkSession, root: str) -> DataFrame:
    """Rows, devices, first and last time of each table that the service stores; zeros for an empty one."""
    recorded = F.get_json_object("body", "$.data[0].recorded_at").cast("timestamp")
    tables = {"wifi_measures": (F.col("id"), F.col("srv_ts")), "lora_measures": (F.col("hardware_serial"), F.col("server_time")),
              "outbox": (F.col("device_id"), recorded), "travel_times": (F.col("id"), F.col("timestmp"))}
    found = None
    for name, (device, time) in tables.items():
        if path_exists(spark, f"{root}/{name}"):
            table = live_travel_times(spark, root) if name == "travel_times" else spark.read.parquet(f"{root}/{name}")
            rows = table.select(device.alias("device"), time.alias("ts"))
        else:
            rows = spark.createDataFrame([], "device string, ts timestamp")
        part = rows.agg(F.count("*").alias("rows"), F.count_distinct("device").alias("devices"), F.min("ts").alias("first_ts"),
                        F.max("ts").alias("last_ts")).select(F.lit(name).alias("product"), "*")
        found = part if found is None else found.unionByName(part)
    return found
