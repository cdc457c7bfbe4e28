"""Current conditions: trailing means, last-seen times and the served snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.text import plain_number_text
from sensorlake.functions.calibration import (NO2_COEFFS, PM10_COEFFS, PM25_COEFFS, nan_to_null,
                                              no2_model, pm10_model, pm25_model)
from sensorlake.schemas import MEASURES


def ts_lit(value) -> Column:
    """A timestamp literal from a ``datetime`` or ISO text (UTC session)."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp")


def last_seen(df: DataFrame, key: str = "id", ts: str = "srv_ts", until=None) -> DataFrame:
    """Newest timestamp per device, optionally only up to ``until``."""
    if until is not None:
        df = df.filter(F.col(ts) <= ts_lit(until))
    return df.groupBy(key).agg(F.max(ts).alias(ts))


def trailing_means(df: DataFrame, as_of, span: str = "1 hour") -> DataFrame:
    """Mean of the seven measures per sensor over ``(as_of - span, as_of]`` on rows
    with a temperature; NaN and NULL are skipped."""
    end = ts_lit(as_of)
    start = end - F.expr(f"INTERVAL {span}")
    rows = df.filter((F.col("srv_ts") > start) & (F.col("srv_ts") <= end))
    rows = rows.select("id", *[nan_to_null(c).alias(c) for c in MEASURES])
    rows = rows.filter(F.col("temp").isNotNull())
    return rows.groupBy("id").agg(*[F.avg(c).alias(c) for c in MEASURES])


def current_conditions(stored: DataFrame, coefficients: DataFrame, as_of,
                       span: str = "1 hour", missing: str = "zero") -> DataFrame:
    """Calibrated air quality per registered sensor at ``as_of``.

    One aggregate over the stored rows gives both the last-seen time (all rows up
    to ``as_of``) and the trailing means (rows of the last ``span`` with a
    temperature), so the table is scanned and shuffled once; the small
    coefficient table is joined afterwards.  ``missing="zero"`` reports 0 for a
    sensor without recent rows (and therefore the model offsets), as the served
    feed always has; ``"null"`` keeps NULL.
    """
    end = ts_lit(as_of)
    start = end - F.expr(f"INTERVAL {span}")
    rows = stored.filter(F.col("srv_ts") <= end)
    cleaned = {c: nan_to_null(c) for c in MEASURES}
    recent = (F.col("srv_ts") > start) & cleaned["temp"].isNotNull()
    agg = rows.groupBy("id").agg(
        F.max("srv_ts").alias("srv_ts"),
        *[F.avg(F.when(recent, cleaned[c])).alias(c) for c in MEASURES],
    )
    if missing == "zero":
        agg = agg.select("id", "srv_ts", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in MEASURES])
    coeffs = coefficients.select("id", "sensorname", *NO2_COEFFS, *PM10_COEFFS, *PM25_COEFFS)
    j = agg.join(coeffs, "id", "inner")

    def r2(c):
        return F.round(c, 2)

    return j.select(
        "id", "sensorname", "srv_ts",
        *[r2(F.col(c)).alias(c) for c in ("rssi", "temp", "humidity", "pm10", "pm25", "no2a", "no2b")],
        r2(no2_model()).alias("no2"),
        r2(pm10_model()).alias("pm10_ug"),
        r2(pm25_model()).alias("pm25_ug"),
    )


def _num_text(c: Column) -> Column:
    """Shortest decimal text; whole numbers keep one decimal digit (``5.0``)."""
    return plain_number_text(c)


def snapshot_json(current: DataFrame) -> DataFrame:
    """One JSON object per sensor, every value as text, as the snapshot feed serves it."""
    ts_text = F.concat(F.date_format("srv_ts", "yyyy-MM-dd HH:mm:ss"), F.lit("+00"))
    body = F.to_json(F.struct(
        F.col("id").cast("string").alias("id"),
        F.col("sensorname").alias("sensorname"),
        ts_text.alias("srv_ts"),
        _num_text("rssi").alias("rssi"),
        _num_text("temp").alias("temp"),
        _num_text("pm10_ug").alias("pm10"),
        _num_text("pm25_ug").alias("pm25"),
        _num_text("no2").alias("no2"),
        _num_text("humidity").alias("humidity"),
    ), {"ignoreNullFields": "false"})
    return current.select("id", body.alias("json"))


# Measures of the latest-reading view, in its column order.
LATEST_MEASURES = ("rssi", "temp", "humidity", "pm10", "pm25", "no2a", "no2b")


def latest_reading(stored: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Newest row with a temperature per registered sensor (ties: lowest seq),
    with its NO2 coefficients (NULL read as 0).

    ``max_by`` over a (srv_ts, -seq) ordering key replaces the self-join on the
    maximum time and aggregates partially before the shuffle.
    """
    rows = stored.filter(F.col("temp").isNotNull() & ~F.isnan("temp"))
    row = F.struct("seq", "srv_ts", *LATEST_MEASURES)
    order = F.struct(F.col("srv_ts"), (-F.col("seq")).alias("neg_seq"))
    newest = rows.groupBy("id").agg(F.max_by(row, order).alias("r")).select("id", "r.*")
    coeffs = coefficients.select("id", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in NO2_COEFFS])
    return newest.join(coeffs, "id", "inner").select(
        "id", "seq", "srv_ts", *LATEST_MEASURES, *NO2_COEFFS)


LORA_MEANS = ("no2a", "no2b", "pm25", "pm10", "temp", "humidity")


def lora_current_conditions(lora: DataFrame, registry: DataFrame, as_of, span: str = "1 hour") -> DataFrame:
    """Calibrated air quality per registered LoRa node at ``as_of``.

    One aggregate over the stored uplinks gives the last network time and the
    means of the last ``span`` (uplinks with a temperature, NULLs skipped); NO2
    uses the NO2 parameters of the node's latest registry entry (a missing one
    reads as 0).  A node without recent uplinks keeps its last time and has
    NULL means, so no model offset is shown as a concentration.
    """
    from sensorlake.operators.forwarding import latest_registry

    end = ts_lit(as_of)
    start = end - F.expr(f"INTERVAL {span}")
    rows = lora.filter(~F.col("hardware_serial").startswith("-") & (F.col("server_time") <= end))
    cleaned = {c: nan_to_null(c) for c in LORA_MEANS}
    recent = (F.col("server_time") > start) & cleaned["temp"].isNotNull()
    agg = rows.groupBy("hardware_serial").agg(
        F.max("server_time").alias("last_seen"), F.count_if(recent).alias("uplinks"),
        *[F.avg(F.when(recent, cleaned[c])).alias(c) for c in LORA_MEANS])
    reg = latest_registry(registry).select(F.col("address").alias("hardware_serial"), "device_id",
                                           *[F.col("params")[c].alias(c) for c in NO2_COEFFS])
    j = agg.join(reg, "hardware_serial")
    return j.select("hardware_serial", "device_id", "last_seen", "uplinks",
                    *[F.round(F.col(c), 2).alias(c) for c in LORA_MEANS],
                    F.round(no2_model(), 2).alias("no2"))
