"""Readers for the stored tables of a deployment.

A deployment folder holds one Parquet dataset per table, named ``<table>.parquet``
(a single file for small installations, a partitioned directory for large ones).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.session import use_utc

TABLES = (
    "messages",
    "probes",
    "coefficients",
    "factory_constants",
    "registry",
    "locations",
    "placements",
    "station_hourly",
    "exclusions",
    "traffic_snapshots",
    "log_lines",
    "dust_pulses",
    "adc_samples",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table; the session is pinned to UTC first."""
    use_utc(spark)
    return spark.read.parquet(table_path(base, name))


def scan_measures(spark: SparkSession, path: str, start=None, end=None, ts_col: str = "srv_ts",
                  date_col: str = "date") -> DataFrame:
    """A time range of a stored measures table partitioned by UTC date.

    The date predicate prunes partitions before any file is opened; the time
    predicate is pushed into the Parquet scan.  Both bounds are inclusive.
    """
    use_utc(spark)
    from pyspark.sql import functions as F

    df = spark.read.parquet(path)
    if start is not None:
        s = F.lit(str(start)).cast("timestamp")
        df = df.filter((F.col(date_col) >= F.to_date(s)) & (F.col(ts_col) >= s))
    if end is not None:
        e = F.lit(str(end)).cast("timestamp")
        df = df.filter((F.col(date_col) <= F.to_date(e)) & (F.col(ts_col) <= e))
    return df
