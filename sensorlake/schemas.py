"""Declared schemas of the wire formats and stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Short keys a WiFi kit sends, all read as text and typed afterwards.  ``id`` is
# the legacy spelling of ``i``; ``message`` marks status rows.
WIFI_WIRE_KEYS = ("i", "id", "r", "t", "a", "b", "p10", "p2.5", "h", "message")

WIFI_WIRE = T.StructType(
    [T.StructField(k, T.StringType()) for k in WIFI_WIRE_KEYS]
    + [T.StructField("_corrupt", T.StringType())]
)

# Wire key -> stored column, for the readings.
WIFI_READINGS = (
    ("t", "temp"),
    ("a", "no2a"),
    ("b", "no2b"),
    ("p10", "pm10"),
    ("p2.5", "pm25"),
    ("h", "humidity"),
)

# The seven measures of a stored WiFi row, in report order.
MEASURES = ("rssi", "temp", "humidity", "pm25", "pm10", "no2a", "no2b")
# The six readings (no rssi).
READINGS = ("temp", "humidity", "pm25", "pm10", "no2a", "no2b")

MEASURES_TABLE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("srv_ts", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("rssi", T.ShortType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("pm10", T.DoubleType()),
    T.StructField("pm25", T.DoubleType()),
    T.StructField("no2a", T.DoubleType()),
    T.StructField("no2b", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("message", T.StringType()),
])

LORA_READINGS = T.StructType([
    T.StructField("hum", T.DoubleType()),
    T.StructField("op1", T.DoubleType()),
    T.StructField("op2", T.DoubleType()),
    T.StructField("pm10", T.DoubleType()),
    T.StructField("pm25", T.DoubleType()),
    T.StructField("temp", T.DoubleType()),
])

# Current uplink layout; ``gateways`` is kept as its JSON text, field order as sent.
LORA_WIRE = T.StructType([
    T.StructField("app_id", T.StringType()),
    T.StructField("dev_id", T.StringType()),
    T.StructField("hardware_serial", T.StringType()),
    T.StructField("port", T.ShortType()),
    T.StructField("counter", T.LongType()),
    T.StructField("payload_raw", T.StringType()),
    T.StructField("payload_fields", LORA_READINGS),
    T.StructField("metadata", T.StructType([
        T.StructField("time", T.StringType()),
        T.StructField("frequency", T.DoubleType()),
        T.StructField("modulation", T.StringType()),
        T.StructField("data_rate", T.StringType()),
        T.StructField("coding_rate", T.StringType()),
        T.StructField("gateways", T.StringType()),
    ])),
    T.StructField("dev_eui", T.StringType()),
    T.StructField("_corrupt", T.StringType()),
])

GATEWAY = T.StructType([
    T.StructField("gtw_id", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("time", T.StringType()),
    T.StructField("channel", T.IntegerType()),
    T.StructField("rssi", T.IntegerType()),
    T.StructField("snr", T.DoubleType()),
    T.StructField("rf_chain", T.IntegerType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

# Older uplink layout: readings under ``fields`` and an array of gateway records.
LORA_V1_WIRE = T.StructType([
    T.StructField("payload", T.StringType()),
    T.StructField("port", T.ShortType()),
    T.StructField("counter", T.LongType()),
    T.StructField("dev_eui", T.StringType()),
    T.StructField("fields", LORA_READINGS),
    T.StructField("metadata", T.ArrayType(T.StructType([
        T.StructField("frequency", T.DoubleType()),
        T.StructField("datarate", T.StringType()),
        T.StructField("codingrate", T.StringType()),
        T.StructField("gateway_timestamp", T.LongType()),
        T.StructField("channel", T.ShortType()),
        T.StructField("server_time", T.StringType()),
        T.StructField("rssi", T.ShortType()),
        T.StructField("lsnr", T.DoubleType()),
        T.StructField("rfchain", T.ShortType()),
        T.StructField("crc", T.ShortType()),
        T.StructField("modulation", T.StringType()),
        T.StructField("gateway_eui", T.StringType()),
        T.StructField("altitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
    ]))),
    T.StructField("_corrupt", T.StringType()),
])

TRAFFIC_FEATURE = T.StructType([
    T.StructField("properties", T.StructType([
        T.StructField(k, T.StringType())
        for k in ("Id", "Name", "Type", "Timestamp", "Length", "Traveltime", "Velocity")
    ])),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.ArrayType(T.DoubleType()))),
    ])),
])

TRAFFIC_DOCUMENT = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("_corrupt", T.StringType()),
])
