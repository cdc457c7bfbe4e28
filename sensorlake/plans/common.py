"""Shared inputs and standard parameters of the scheduled jobs.

Each job in ``sensorlake.plans`` takes ``(spark, base)`` where ``base`` is the
folder holding the deployment's tables, and returns a DataFrame.  The constants
below are the parameters the jobs run with for the 2025 field campaign; every
operator underneath takes them as arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators.current import ts_lit
from sensorlake.operators.ingest import ingest_lora, ingest_wifi
from sensorlake.sources.tables import read_table

# Clock of the current-conditions, staleness and hourly-feed jobs (UTC).
AS_OF = "2025-06-12 12:00:00"
# Activity report window (UTC, both ends inclusive).
REPORT_START = "2025-06-03 06:30:00"
REPORT_END = "2025-06-10 06:29:59"
# Daily feed: run at 03:00 local time on this day.
DAILY_AS_OF_LOCAL = "2025-06-10 03:00:00"
LOCAL_TZ = "Europe/Amsterdam"
# Traffic archival run time (UTC).
ARCHIVE_AS_OF = "2025-06-10 08:00:00"
# Side-by-side calibration periods: (period, start, end), half-open.
CALIBRATION_PERIODS = (
    (1, "2025-06-02 00:00:00", "2025-06-09 00:00:00"),
    (2, "2025-06-09 00:00:00", "2025-06-16 00:00:00"),
)


def messages(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    """Landed broker messages, optionally of an arrival time range (both ends inclusive).

    The range is applied before any payload is parsed and reaches the Parquet scan.
    """
    landed = read_table(spark, base, "messages")
    if start is not None:
        landed = landed.filter(F.col("srv_ts") >= ts_lit(start))
    if end is not None:
        landed = landed.filter(F.col("srv_ts") <= ts_lit(end))
    return landed


def stored_wifi(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    """The WiFi measures table as batch ingest stores it, optionally of a time range.

    The arrival time is part of the primary key, so a range doesn't change which
    of several deliveries is stored.
    """
    return ingest_wifi(messages(spark, base, start, end))


def stored_lora(spark: SparkSession, base: str) -> DataFrame:
    """The LoRa measures table as batch ingest stores it."""
    return ingest_lora(messages(spark, base))


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)
