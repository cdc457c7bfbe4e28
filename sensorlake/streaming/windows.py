"""Windowed aggregates over the live stream that never drop late rows.

Structured Streaming's own windowed state drops rows behind the watermark, and
without a watermark keeps every window in memory forever.  Here each
micro-batch aggregates its rows into mergeable partials (counts and sums per
key and window), one folder per stream run and batch.  The
current result is the sum of partials per key and window, so a row of any age
lands in its window and the state lives in files, not executor memory.

Every sixteenth batch merges the partials of the last sixteen, every 256th those of
the last 256, and so on, so that readers open a number of folders that grows only
with the logarithm of the number of batches.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.calibration import nan_to_null
from sensorlake.operators.report import message_class
from sensorlake.schemas import MEASURES, READINGS
from sensorlake.sources.sinks import fs_path

HOURLY_COUNTS = ("full", "partial", "startup")


def _write_partials(df: DataFrame, path: str, run: str, batch_id: int) -> str:
    """Write one batch's partials to the folder of its stream run and number.

    A replayed batch replaces its own partials, finished or not; a stream with a
    fresh checkpoint is another run and adds to what is there.  Returns the folder.
    """
    folder = f"{path.rstrip('/')}/run={run}/batch={int(batch_id)}"
    df.write.mode("overwrite").parquet(folder)
    return folder


MERGED = 16


def _merge_width(batch_id: int) -> int:
    """Number of batches up to this one whose partials it merges: the largest power of ``MERGED`` that divides its position."""
    width = 1
    while (batch_id + 1) % (width * MERGED) == 0:
        width *= MERGED
    return width


class Part(NamedTuple):
    """A folder with the partials of a stream run's batches ``first`` to ``last``."""

    first: int
    last: int
    folder: str

    def covers(self, other: Part) -> bool:
        return self.first <= other.first and other.last <= self.last


def _finished(spark: SparkSession, path: str) -> dict[str, list[Part]]:
    """The finished folders of each stream run, without those that a merged one covers."""
    fs, pattern = fs_path(spark, f"{path.rstrip('/')}/run=*/batch=*/_SUCCESS")
    runs: dict[str, list[Part]] = {}
    for found in fs.globStatus(pattern) or []:
        folder = found.getPath().getParent()
        last, _, width = folder.getName().removeprefix("batch=").partition("_merges_")
        runs.setdefault(folder.getParent().getName(), []).append(Part(int(last) - int(width or 1) + 1, int(last), folder.toString()))
    return {run: [p for p in parts if not any(o != p and o.covers(p) for o in parts)] for run, parts in runs.items()}


def read_partials(spark: SparkSession, path: str) -> DataFrame:
    """The partials of all finished batches, each counted once."""
    return spark.read.parquet(*[p.folder for parts in _finished(spark, path).values() for p in parts])


def merge_partials(spark: SparkSession, path: str, run: str, batch_id: int, made: set[Part]) -> None:
    """Merge the partials of the batches that end with this one, if it is their turn.

    The merged folder counts once it is finished, and covers the others from then on, so
    a crash before or after that loses and doubles nothing.  Covered folders in ``made``,
    which this process wrote, are removed; those of an earlier process stay unread.
    """
    width = _merge_width(batch_id)
    if width == 1:
        return
    merged = Part(batch_id - width + 1, batch_id, f"{path.rstrip('/')}/run={run}/batch={batch_id}_merges_{width}")
    parts = [p for p in _finished(spark, path)[f"run={run}"] if merged.covers(p)]
    if merged[:2] not in [p[:2] for p in parts]:
        rows = spark.read.parquet(*[p.folder for p in parts])
        keys, sums = rows.columns[:2], rows.columns[2:]
        rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums]).write.mode("overwrite").parquet(merged.folder)
    for old in [p for p in made if p != merged and merged.covers(p)]:
        fs, folder = fs_path(spark, old.folder)
        fs.delete(folder, True)
        made.remove(old)
    made.add(merged)


def hourly_partials(rows: DataFrame, offset: str = "30 minutes") -> DataFrame:
    """Per (id, hour window): class counts and sums of readings over full rows."""
    r = rows.filter(F.col("id") > 100).select(
        "id", "srv_ts", "message", *[nan_to_null(c).alias(c) for c in MEASURES])
    r = r.withColumn("_cls", message_class())
    full = F.col("_cls") == "full"
    return r.groupBy("id", F.window("srv_ts", "1 hour", "1 hour", offset).start.alias("window_start")).agg(
        *[F.count_if(F.col("_cls") == c).alias(c) for c in HOURLY_COUNTS],
        *[F.sum(F.when(full, F.col(c))).alias(f"s_{c}") for c in READINGS])


def hourly_from_partials(partials: DataFrame, missing: str = "zero") -> DataFrame:
    """Merge partials into one row per (id, window).

    As in the batch report, a window without full rows has means of 0
    (``missing="zero"``) or NULL (``"null"``).
    """
    agg = partials.groupBy("id", "window_start").agg(
        *[F.sum(c).alias(c) for c in HOURLY_COUNTS], *[F.sum(f"s_{c}").alias(f"s_{c}") for c in READINGS])
    fill = F.lit(0.0) if missing == "zero" else F.lit(None).cast("double")

    def mean(c):
        return F.when(F.col("full") > 0, F.col(f"s_{c}") / F.col("full")).otherwise(fill)

    return agg.select("id", "window_start", *[F.col(c).cast("long").alias(c) for c in HOURLY_COUNTS],
                      *[mean(c).alias(c) for c in READINGS])


def trailing_partials(rows: DataFrame, slide: str = "5 minutes") -> DataFrame:
    """Per (id, slot end): counts and sums for slots ``(end - slide, end]``, of which every sliding window consists.

    Spark windows are ``[start, end)``; shifting the time back by one microsecond
    turns them into ``(start, end]``.
    """
    r = rows.select("id", "srv_ts", *[nan_to_null(c).alias(c) for c in MEASURES]).filter(
        F.col("temp").isNotNull())
    shifted = F.col("srv_ts") - F.expr("INTERVAL 1 MICROSECOND")
    return r.groupBy("id", F.window(shifted, slide).end.alias("slot_end")).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(c).alias(f"s_{c}") for c in MEASURES], *[F.count(c).alias(f"n_{c}") for c in MEASURES])


def trailing_from_partials(partials: DataFrame, span: str = "1 hour", slide: str = "5 minutes") -> DataFrame:
    """Means per (id, window end) for windows ``(end - span, end]``; ``span`` is a multiple of the slots' ``slide``."""
    # the slots of a day lie together, so that most windows are summed before they are shuffled
    slots = partials.repartition("id", F.to_date("slot_end"))
    ends = F.expr(f"sequence(slot_end, slot_end + INTERVAL {span} - INTERVAL {slide}, INTERVAL {slide})")
    agg = slots.withColumn("window_end", F.explode(ends)).groupBy("id", "window_end").agg(
        F.sum("n").alias("n"), *[F.sum(f"s_{c}").alias(f"s_{c}") for c in MEASURES],
        *[F.sum(f"n_{c}").alias(f"n_{c}") for c in MEASURES])
    return agg.select("id", "window_end", F.col("n").cast("long").alias("n"),
                      *[(F.col(f"s_{c}") / F.when(F.col(f"n_{c}") > 0, F.col(f"n_{c}"))).alias(c)
                        for c in ("rssi", "temp", "humidity", "pm10", "pm25", "no2a", "no2b")])


def start_partials(stored: DataFrame, partial_fn, path: str, checkpoint: str,
                   name: str, trigger: dict | None = None) -> StreamingQuery:
    """Aggregate each batch of newly stored rows with ``partial_fn`` into ``path``.

    ``stored`` is a stream over the measures table the ingest stream writes, so
    the rows already follow the ingest rules (typed, first arrival per key).
    ``read_partials`` reads the result; its first two columns are the key.
    """
    made: set[Part] = set()

    def run(batch: DataFrame, batch_id: int) -> None:
        stream = batch.sparkSession.read.json(f"{checkpoint.rstrip('/')}/metadata").first().id
        made.add(Part(batch_id, batch_id, _write_partials(partial_fn(batch), path, stream, batch_id)))
        merge_partials(batch.sparkSession, path, stream, batch_id, made)

    return (stored.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
            .queryName(name).trigger(**(trigger or {"availableNow": True})).start())
