"""Raw signal reduction done on the kits, re-expressed as table jobs over
captured samples: serial frames, dust-sensor pulse occupancy and electrode
block averages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.text import decimal_number
from sensorlake.functions.calibration import dust_curve, particle_mass
from sensorlake.operators.sequences import previous_row

FRAME_FIELDS = ("temp", "humidity", "no2a", "no2b", "pm10", "pm25")
FRAME_PATTERN = r"^--ESP:([^:#]*):([^:#]*):([^:#]*):([^:#]*):([^:#]*):([^:#]*)#$"

DUST_WINDOW_US = 30_000_000
# A 30 s window holds 30,000 ms; ratio = LOW time / (window_ms * 10), in percent.
DUST_WINDOW_MS = 30_000


def parse_serial_frames(log_lines: DataFrame, prefix: str = "serial-") -> DataFrame:
    """Readings from captured ``--ESP:temp:hum:no2a:no2b:pm10:pm25#`` lines; other
    lines are skipped and a field that is not a number is NULL."""
    lines = log_lines.filter(F.col("source").startswith(prefix) & F.col("line").rlike(FRAME_PATTERN))
    fields = [decimal_number(F.regexp_extract("line", FRAME_PATTERN, i + 1)).alias(name)
              for i, name in enumerate(FRAME_FIELDS)]
    kit = F.substring(F.col("source"), len(prefix) + 1, 1 << 20).try_cast("long")
    return lines.select(kit.alias("id"), "line_no", *fields)


def pulse_occupancy(samples: DataFrame, window_us: int = DUST_WINDOW_US,
                    window_ms: int = DUST_WINDOW_MS) -> DataFrame:
    """LOW-pulse time per kit, channel and window, and its ratio in percent.

    Repeated samples of one level are collapsed to the level changes; a LOW
    pulse runs from a change to 0 up to the next change to 1 and counts in the
    window where it ends.
    """
    s = samples.select("id", "channel", "t_us", "level").dropDuplicates(["id", "channel", "t_us"])
    s = s.withColumn("_chunk", F.floor(F.col("t_us") / F.lit(window_us * 10)).cast("long"))
    s = previous_row(s, ["id", "channel"], ["t_us"], "_chunk", ["level"])
    edges = s.filter(F.col("prev_level").isNull() | (F.col("prev_level") != F.col("level")))
    edges = edges.select("id", "channel", "t_us", "level", "_chunk")
    edges = previous_row(edges, ["id", "channel"], ["t_us"], "_chunk", ["t_us", "level"], prefix="start_")
    pulses = edges.filter((F.col("level") == 1) & (F.col("start_level") == 0))
    pulses = pulses.select("id", "channel", (F.col("t_us") - F.col("start_t_us")).alias("d"),
                           F.floor(F.col("t_us") / F.lit(window_us)).cast("long").alias("window"))
    agg = pulses.groupBy("id", "channel", "window").agg(F.sum("d").cast("long").alias("low_us"))
    return agg.select("id", "channel", "window", "low_us",
                      (F.col("low_us") / F.lit(float(window_ms * 10))).alias("ratio"))


def dust_counts(occupancy: DataFrame) -> DataFrame:
    """Particle counts per kit and window from the two channels' occupancy ratios
    (a channel without pulses in the window reads 0)."""
    agg = occupancy.groupBy("id", "window").agg(
        F.coalesce(F.max(F.when(F.col("channel") == "P1", F.col("ratio"))), F.lit(0.0)).alias("r1"),
        F.coalesce(F.max(F.when(F.col("channel") == "P2", F.col("ratio"))), F.lit(0.0)).alias("r2"))
    return agg.select("id", "window", dust_curve("r2").alias("pm10"),
                      (dust_curve("r1") - dust_curve("r2")).alias("pm25"))


def block_average(adc: DataFrame, n: int = 32) -> DataFrame:
    """Integer mean of each complete block of ``n`` samples per kit and electrode;
    NULL when a sample of the block is missing."""
    s = adc.select("id", "seq", "op1", "op2").dropDuplicates(["id", "seq"])
    s = s.withColumn("block", F.floor((F.col("seq") - 1) / F.lit(n)).cast("long"))
    agg = s.groupBy("id", "block").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("op1").alias("_n1"), F.count("op2").alias("_n2"),
        F.sum("op1").alias("_s1"), F.sum("op2").alias("_s2"))
    agg = agg.filter(F.col("_rows") == n)

    def mean(s, k):
        return F.when(F.col(k) == n, F.floor(F.col(s) / F.lit(n)).cast("long"))

    return agg.select("id", "block", mean("_s1", "_n1").alias("no2a"), mean("_s2", "_n2").alias("no2b"))


def hourly_pm_mass(grid: DataFrame) -> DataFrame:
    """Hourly particle mass per kit from the grid's mean particle counts."""
    return grid.select("id", "slot_start", particle_mass("pm25", "pm25").alias("pm25_mass"),
                       particle_mass("pm10", "pm10").alias("pm10_mass"))
