"""Readers for the published CSV files: the measures dump, calibration tables
and the hourly comparison series.

Every reader declares its schema instead of inferring it, and returns the
table in the shape the jobs use (long form for the wide hourly files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions.calibration import ALL_COEFFS
from sensorlake.functions.time import parse_timestamp
from sensorlake.session import use_utc

# Columns of the measures dump, in file order.
DUMP_COLUMNS = ("id", "srv_ts", "topic", "rssi", "temp", "pm10", "pm25", "no2a", "no2b", "humidity", "message")


def read_measures_csv(spark: SparkSession, path: str) -> DataFrame:
    """The 11-column measures dump with a header line.

    An empty message is NULL; a time that does not parse stops the read (the
    dump is a trusted export, so a bad line means a broken file).
    """
    use_utc(spark)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in DUMP_COLUMNS])
    raw = (spark.read.option("header", True).option("mode", "FAILFAST").schema(schema).csv(path))
    ts = parse_timestamp(F.col("srv_ts"))
    checked = F.when(ts.isNull() & F.col("srv_ts").isNotNull(),
                     F.raise_error(F.concat(F.lit("unparseable srv_ts: "), F.col("srv_ts")))
                     .cast("timestamp")).otherwise(ts)
    return raw.select(
        F.col("id").cast("long").alias("id"), checked.alias("srv_ts"), "topic",
        F.col("rssi").cast("smallint").alias("rssi"),
        *[F.col(c).cast("double").alias(c) for c in ("temp", "pm10", "pm25", "no2a", "no2b", "humidity")],
        F.when(F.length("message") > 0, F.col("message")).alias("message"))


def load_coefficients(spark: SparkSession, path: str) -> DataFrame:
    """Calibration coefficients per kit from CSV (``id, sensorname`` and the 15
    coefficients); an omitted coefficient reads as 0."""
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("sensorname", T.StringType())]
                          + [T.StructField(c, T.DoubleType()) for c in ALL_COEFFS])
    df = spark.read.option("header", True).option("mode", "FAILFAST").schema(schema).csv(path)
    return df.fillna(0.0, subset=list(ALL_COEFFS))


def load_factory_constants(spark: SparkSession, path: str) -> DataFrame:
    """Electrode constants per kit from the manufacturer's CSV, keeping the
    columns the factory NO2 formula uses."""
    names = ("kit", "id", "isb_serial_num", "we_zero_electro", "we_zero_total", "aux_zero_electro",
             "aux_zero_total", "we_sens_electro", "we_sens_total")
    types = (T.IntegerType(), T.LongType(), T.LongType()) + (T.DoubleType(),) * 6
    schema = T.StructType([T.StructField(n, t) for n, t in zip(names, types)])
    df = spark.read.option("header", True).option("enforceSchema", True).schema(schema).csv(path)
    return df.select("id", "we_zero_total", "aux_zero_total", "we_sens_total")


AIRBOX_POLLUTANTS = ("no2", "pm1", "pm25", "pm10")


def read_airbox_csv(spark: SparkSession, path: str, stations: tuple[str, str]) -> DataFrame:
    """Hourly file of two stations whose column names repeat (time, then four
    pollutants per station), as long rows ``(tm, series, pollutant, value)``.

    Columns are taken by position, so the repeated header names do not matter.
    """
    use_utc(spark)
    names = ["tm"] + [f"{s}__{p}" for s in stations for p in AIRBOX_POLLUTANTS]
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    raw = spark.read.option("header", True).option("enforceSchema", True).schema(schema).csv(path)
    wide = raw.select(parse_timestamp(F.col("tm")).alias("tm"),
                      *[F.col(n).try_cast("double").alias(n) for n in names[1:]])
    long = wide.unpivot(["tm"], names[1:], "_col", "value")
    parts = F.split("_col", "__")
    return long.select("tm", parts[0].alias("series"), parts[1].alias("pollutant"), "value")


def read_calibrated_csv(spark: SparkSession, path: str) -> DataFrame:
    """Wide hourly NO2 file (time first, then one column per series) as long rows
    ``(tm, series, provider, device, value)``; ``provider_device`` column names
    are split, a bare name is a provider's own station."""
    use_utc(spark)
    header = spark.read.option("header", True).csv(path).columns
    schema = T.StructType([T.StructField(n, T.StringType()) for n in header])
    raw = spark.read.option("header", True).schema(schema).csv(path)
    series = header[1:]
    wide = raw.select(parse_timestamp(F.col(header[0])).alias("tm"),
                      *[F.col(f"`{n}`").try_cast("double").alias(n) for n in series])
    long = wide.unpivot(["tm"], series, "series", "value")
    return long.select("tm", "series",
                       F.regexp_extract("series", r"^([^_]+)", 1).alias("provider"),
                       F.when(F.col("series").contains("_"),
                              F.regexp_extract("series", r"^[^_]+_(.*)$", 1)).alias("device"),
                       "value")
