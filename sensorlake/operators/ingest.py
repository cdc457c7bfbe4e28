"""Batch ingest of landed broker messages into typed measure tables.

The same Column-level chain runs on batch and streaming DataFrames: parse with a
declared schema, classify every message with one reason, type the readings, and
keep the first arrival per primary key.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions.text import (
    STRICT_JSON_OPTIONS,
    decimal_number,
    looks_like_object,
    parse_once,
    topic_matches,
)
from sensorlake.schemas import LORA_V1_WIRE, LORA_WIRE, WIFI_READINGS, WIFI_WIRE

WIFI_TOPIC = "sensor/+/data"
LORA_TOPIC = "+/devices/+/up"

SMALLINT_MIN, SMALLINT_MAX = -32768, 32767

# Reasons in the order they are tested; the first that applies wins.
WIFI_REASONS = ("encoding", "malformed", "no_id", "bad_number", "rssi_range", "duplicate", "ok")

WIFI_COLUMNS = ("seq", "id", "srv_ts", "topic", "rssi", "temp", "pm10", "pm25",
                "no2a", "no2b", "humidity", "message")

LORA_COLUMNS = ("seq", "app_id", "dev_id", "hardware_serial", "port", "counter", "payload_raw",
                "no2a", "no2b", "pm25", "pm10", "temp", "humidity", "server_time",
                "frequency", "modulation", "data_rate", "coding_rate", "gateways")

# Longest text each LoRa column may hold.
LORA_LIMITS = {"app_id": 18, "dev_id": 18, "hardware_serial": 18, "payload_raw": 18,
               "data_rate": 10, "coding_rate": 5}


def payload_text(payload: str = "payload") -> Column:
    return F.col(payload).cast("string")


def _finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def parse_wifi(messages: DataFrame, topic_filter: str = WIFI_TOPIC) -> DataFrame:
    """Every WiFi message with its typed fields and one classification reason.

    Output columns: the stored columns plus ``payload`` and ``reason`` (one of
    ``WIFI_REASONS`` except ``duplicate``, which needs the key rule).

    The work is staged in three projections so each costly expression (the JSON
    parse, the brace check, every cast) is evaluated once per row and then
    referenced by name.
    """
    m = messages.filter(topic_matches("topic", topic_filter))
    text = payload_text()
    m = m.select("seq", "topic", "payload", "srv_ts", text.alias("_text"),
                 F.expr("is_valid_utf8(cast(payload as string))").alias("_utf8"),
                 parse_once(F.from_json(text, WIFI_WIRE, STRICT_JSON_OPTIONS)).alias("_j"),
                 looks_like_object(text).alias("_obj"))

    def raw(key):
        v = F.col("_j").getField(key)
        return F.when(v == "ovf", F.lit("-1")).otherwise(v) if key in ("p10", "p2.5") else v

    staged = [F.col(c) for c in ("seq", "topic", "payload", "srv_ts", "_text", "_utf8")]
    staged.append((F.col("_obj") & F.col("_j").isNotNull() & F.col("_j._corrupt").isNull()).alias("_strict"))
    staged.append(F.coalesce(F.col("_j.id").try_cast("long"), F.col("_j.i").try_cast("long")).alias("_kid"))
    staged.append(F.col("_j.message").alias("_msg"))
    staged.append(F.col("_j.r").alias("_r_raw"))
    staged.append(decimal_number("_j.r").alias("_r_num"))
    for key, col in WIFI_READINGS:
        staged.append(raw(key).alias(f"_raw_{col}"))
        staged.append(decimal_number(raw(key)).alias(f"_num_{col}"))
        staged.append((F.lower(F.trim(raw(key))) == "nan").alias(f"_nan_{col}"))
    s = m.select(*staged)

    def finite(c: str) -> Column:
        return ~F.isnan(c) & (F.abs(F.col(c)) != F.lit(float("inf")))

    typed = {}
    bad_any = F.col("_r_raw").isNotNull() & (F.col("_r_num").isNull() | ~finite("_r_num"))
    for _, col in WIFI_READINGS:
        num, is_nan = f"_num_{col}", F.coalesce(F.col(f"_nan_{col}"), F.lit(False))
        typed[col] = F.when(is_nan, F.lit(float("nan"))).otherwise(F.when(finite(num), F.col(num)))
        bad_any = bad_any | (F.col(f"_raw_{col}").isNotNull() & ~is_nan
                             & (F.col(num).isNull() | ~finite(num)))
    r_range = F.col("_r_num").isNotNull() & finite("_r_num") & (
        (F.col("_r_num") < SMALLINT_MIN) | (F.col("_r_num") > SMALLINT_MAX))
    strict = F.col("_strict")
    quarantined = ~strict | F.col("_kid").isNull()
    reason = (F.when(~F.col("_utf8"), "encoding")
              .when(~strict, "malformed")
              .when(F.col("_kid").isNull(), "no_id")
              .when(bad_any, "bad_number")
              .when(r_range, "rssi_range")
              .otherwise("ok"))

    def keep(c: Column) -> Column:
        return F.when(strict, c)

    return s.select(
        "seq",
        F.when(quarantined, F.lit(-1).cast("long")).otherwise(F.col("_kid")).alias("id"),
        "srv_ts",
        "topic",
        keep(F.when(~r_range, F.col("_r_num").cast("smallint"))).alias("rssi"),
        *[keep(typed[c]).alias(c) for c in ("temp", "pm10", "pm25", "no2a", "no2b", "humidity")],
        F.when(quarantined, F.col("_text")).otherwise(F.col("_msg")).alias("message"),
        "payload",
        reason.alias("reason"),
    )


def first_arrival_rank(keys, order: str = "seq") -> Column:
    """1 for the first arrival of each primary key, 2, 3, ... for redeliveries."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(order))


def classify_wifi(messages: DataFrame) -> DataFrame:
    """``parse_wifi`` plus the key rule: later arrivals of a stored key become ``duplicate``.

    Only rows that would be stored under a real id (reason ``ok``, id >= 0) take
    part in the key rule; quarantined rows (id -1) are all kept.  The rank is
    computed in one window over all rows (keyed rows form their own partitions),
    so the messages are parsed once.
    """
    p = parse_wifi(messages)
    keyed = (F.col("reason") == "ok") & (F.col("id") >= 0)
    p = p.withColumn("_keyed", keyed)
    rank = F.row_number().over(Window.partitionBy("_keyed", "id", "srv_ts").orderBy("seq"))
    return p.withColumn("reason", F.when(F.col("_keyed") & (rank > 1), F.lit("duplicate"))
                        .otherwise(F.col("reason"))).drop("_keyed")


STORED_REASONS = ("ok", "malformed", "no_id")


def ingest_wifi(messages: DataFrame) -> DataFrame:
    """Typed WiFi measures: quarantined rows kept under id -1, rejects and duplicates dropped."""
    c = classify_wifi(messages)
    return c.filter(F.col("reason").isin(*STORED_REASONS)).select(*WIFI_COLUMNS)


def wifi_reject_summary(messages: DataFrame) -> DataFrame:
    """Messages and distinct topics per reason; counts add up to all WiFi messages."""
    c = classify_wifi(messages)
    return c.groupBy("reason").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("topic").alias("topics"),
    )


def count_redeliveries(messages: DataFrame) -> DataFrame:
    """One row per WiFi key (id >= 0) with the first seq and the delivery count."""
    p = parse_wifi(messages).filter(F.col("reason").isin(*STORED_REASONS) & (F.col("id") >= 0))
    return p.groupBy("id", "srv_ts").agg(
        F.min("seq").alias("seq"),
        F.count(F.lit(1)).cast("int").alias("msgcount"),
        F.count_distinct("payload").cast("int").alias("distinct_payloads"),
    )


# Number as kits write it, with a decimal point or comma.
LOOSE_NUMBER = "-?[0-9]+(?:[.,][0-9]+)?"


def _loose_text(text: str, key: str) -> Column:
    """The number at the first place where ``key`` is followed by one, in text that needn't be JSON; empty without."""
    k = key.replace(".", "[.]")
    words = [LOOSE_NUMBER, "ovf"] if key in ("p10", "p2.5") else [LOOSE_NUMBER]
    quoted = "|".join(f"{q}{w}{q}" for w in words for q in "\"'")
    found = F.regexp_extract(text, rf"""(?:"{k}"|'{k}')\s*:\s*({quoted}|{LOOSE_NUMBER}(?=[,}}]))""", 1)
    return F.replace(F.translate(found, ",\"'", "."), F.lit("ovf"), F.lit("-1"))


def recover_readings(messages: DataFrame) -> DataFrame:
    """Readings of rejected and quarantined WiFi messages, read from their raw text.

    The device is the one in the topic.  One row per device and time, the first with
    any reading; keys that ``ingest_wifi`` stores are left out.  Bytes are read as
    Latin-1, so invalid ones don't disturb the others.
    """
    lost = ~F.col("reason").isin(*STORED_REASONS) | (F.col("id") == -1)
    rows = parse_wifi(messages).select("seq", "srv_ts", parse_once(F.struct(lost.alias("lost"), "id", "topic", "payload")).alias("_m"))
    device = F.regexp_extract("_m.topic", "^[^/]*/([0-9]{1,18})/", 1).try_cast("long")
    rows = rows.select("seq", "srv_ts", F.col("_m.lost").alias("_lost"), F.when(F.col("_m.lost"), device).otherwise(F.col("_m.id")).alias("id"),
                       F.when(F.col("_m.lost"), F.decode("_m.payload", "ISO-8859-1")).alias("_text"))
    # the shuffle that the grouping needs anyway comes first, so that code for parsing and for searching is compiled apart
    rows = rows.repartition("id", "srv_ts")
    keys = {"rssi": "r"} | {name: key for key, name in WIFI_READINGS}
    texts = F.struct(*[_loose_text("_text", key).alias(name) for name, key in keys.items()])
    rows = rows.select("seq", "srv_ts", "id", "_lost", parse_once(texts).alias("_t"))

    def number(name: str) -> Column:
        text = F.col(f"_t.{name}")
        if name == "rssi":
            return F.when(~text.contains("."), text.try_cast("smallint"))
        return F.when(_finite(text.try_cast("double")), text.try_cast("double"))

    names = ("rssi", "temp", "pm10", "pm25", "no2a", "no2b", "humidity")
    rows = rows.select("seq", "srv_ts", "id", "_lost", parse_once(F.struct("seq", *[number(name).alias(name) for name in names])).alias("_r"))
    useful = F.coalesce(*[F.col(f"_r.{name}").cast("double") for name in names]).isNotNull()
    found = rows.groupBy("id", "srv_ts").agg(
        F.min_by("_r", F.when(useful, F.col("seq"))).alias("r"), F.bool_and("_lost").alias("_lost"))
    return found.filter("_lost AND id IS NOT NULL AND r IS NOT NULL").select("id", "srv_ts", "r.*")


def rekey_duplicates(messages: DataFrame) -> DataFrame:
    """Keep later deliveries of a used key as quarantined rows with fresh negative ids.

    The first arrival of each (id, srv_ts) keeps its id.  Every later one, and every
    quarantined row, takes -1, -2, ... in seq order among the quarantined rows of
    the same srv_ts: since real ids are never negative, ``-rank`` is the first id
    not yet used at that time.
    """
    p = parse_wifi(messages).filter(F.col("reason").isin(*STORED_REASONS))
    real = F.col("id") >= 0
    first = F.row_number().over(Window.partitionBy(real, "id", "srv_ts").orderBy("seq"))
    p = p.withColumn("_moved", ~real | (first > 1))
    slot = -F.row_number().over(Window.partitionBy("_moved", "srv_ts").orderBy("seq")).cast("long")
    message = (F.when(real, F.concat(F.lit("duplicate of "), F.col("id").cast("string")))
               .otherwise(F.col("message")))
    return p.select(
        "seq",
        F.when(F.col("_moved"), slot).otherwise(F.col("id")).alias("new_id"),
        "srv_ts",
        F.when(F.col("_moved"), message).otherwise(F.col("message")).alias("message"))


# ---------------------------------------------------------------------------
# LoRa


def _lora_time(text: Column, arrival: Column) -> Column:
    """Network time truncated to microseconds, else the arrival stamp."""
    return F.coalesce(text.try_cast("timestamp"), arrival)


def parse_lora(messages: DataFrame, topic_filter: str = LORA_TOPIC) -> DataFrame:
    """Uplinks of the current layout, typed, with a reason (``ok``, ``too_long``,
    ``unparseable``, ``no_readings`` or ``other_layout``)."""
    m = messages.filter(topic_matches("topic", topic_filter))
    text = payload_text()
    j = parse_once(F.from_json(text, LORA_WIRE, STRICT_JSON_OPTIONS))
    m = m.select("seq", "topic", "srv_ts", "payload", text.alias("_text"), j.alias("_j"),
                 F.expr("is_valid_utf8(cast(payload as string))").alias("_utf8"))
    ok_json = (F.col("_utf8") & looks_like_object("_text") & F.col("_j").isNotNull()
               & F.col("_j._corrupt").isNull())
    md = F.col("_j.metadata")
    pf = F.col("_j.payload_fields")
    cols = {
        "seq": F.col("seq"),
        "app_id": F.col("_j.app_id"),
        "dev_id": F.col("_j.dev_id"),
        "hardware_serial": F.col("_j.hardware_serial"),
        "port": F.col("_j.port"),
        "counter": F.col("_j.counter"),
        "payload_raw": F.col("_j.payload_raw"),
        "no2a": pf.getField("op1"),
        "no2b": pf.getField("op2"),
        "pm25": pf.getField("pm25"),
        "pm10": pf.getField("pm10"),
        "temp": pf.getField("temp"),
        "humidity": pf.getField("hum"),
        "server_time": _lora_time(md.getField("time"), F.col("srv_ts")),
        "frequency": md.getField("frequency"),
        "modulation": md.getField("modulation"),
        "data_rate": md.getField("data_rate"),
        "coding_rate": md.getField("coding_rate"),
        "gateways": md.getField("gateways"),
    }
    too_long = F.lit(False)
    for c, n in LORA_LIMITS.items():
        too_long = too_long | (F.length(cols[c]) > n)
    # the older layout has a list where this one has an object, which the parse above reports as corrupt
    older = F.col("_utf8") & looks_like_object("_text") & F.get_json_object("_text", "$.dev_eui").isNotNull()
    reason = (F.when(~ok_json, F.when(older, "other_layout").otherwise("unparseable"))
              .when(F.col("_j.hardware_serial").isNull(),
                    F.when(F.col("_j.dev_eui").isNotNull(), "other_layout").otherwise("unparseable"))
              .when(pf.isNull(), "no_readings")
              .when(too_long, "too_long")
              .otherwise("ok"))
    return m.select(*[v.alias(k) for k, v in cols.items()], "srv_ts", "topic", "payload",
                    reason.alias("reason"))


def ingest_lora(messages: DataFrame) -> DataFrame:
    """Typed LoRa measures: one row per (hardware_serial, server_time), first arrival wins.

    The key rule ranks every parsed uplink, with the good ones in partitions of
    their own, and the rows are filtered only afterwards: a filter on the
    parse result placed before the window would be pushed into the scan and
    repeat the JSON parse once per condition.
    """
    p = parse_lora(messages).withColumn("_ok", F.col("reason") == "ok")
    rank = F.row_number().over(Window.partitionBy("_ok", "hardware_serial", "server_time").orderBy("seq"))
    p = p.withColumn("_rank", rank)
    return p.filter((F.col("_rank") == 1) & (F.col("reason") == "ok")).select(*LORA_COLUMNS)


LORA_V1_COLUMNS = ("dev_eui", "server_time", "payload", "port", "counter", "no2a", "no2b",
                   "pm25", "pm10", "temp", "humidity", "frequency", "datarate", "codingrate",
                   "gateway_timestamp", "channel", "rssi", "lsnr", "rfchain", "crc",
                   "modulation", "gateway_eui", "altitude", "longitude", "latitude")


def parse_lora_v1(messages: DataFrame, topic_filter: str = LORA_TOPIC) -> DataFrame:
    """Uplinks of the older layout, flattened with their first gateway record; ``reason`` is ``ok`` or ``unparseable``."""
    m = messages.filter(topic_matches("topic", topic_filter))
    text = payload_text()
    j = parse_once(F.from_json(text, LORA_V1_WIRE, STRICT_JSON_OPTIONS))
    m = m.select("seq", "srv_ts", text.alias("_text"), j.alias("_j"))
    good = (looks_like_object("_text") & F.col("_j._corrupt").isNull()
            & F.col("_j.dev_eui").isNotNull() & F.col("_j.fields").isNotNull())
    g = F.try_element_at(F.col("_j.metadata"), F.lit(1))
    f = F.col("_j.fields")
    return m.select(
        "seq",
        F.when(good, "ok").otherwise("unparseable").alias("reason"),
        F.col("_j.dev_eui").alias("dev_eui"),
        _lora_time(g.getField("server_time"), F.col("srv_ts")).alias("server_time"),
        F.col("_j.payload").alias("payload"),
        F.col("_j.port").alias("port"),
        F.col("_j.counter").alias("counter"),
        f.getField("op1").alias("no2a"),
        f.getField("op2").alias("no2b"),
        f.getField("pm25").alias("pm25"),
        f.getField("pm10").alias("pm10"),
        f.getField("temp").alias("temp"),
        f.getField("hum").alias("humidity"),
        *[g.getField(k).alias(k) for k in LORA_V1_COLUMNS[11:]],
    )


def ingest_lora_v1(messages: DataFrame, topic_filter: str = LORA_TOPIC) -> DataFrame:
    """One row per (dev_eui, server_time) of the older layout, with values of the
    lowest seq and the number of deliveries as ``msgcount``."""
    # rank and count every uplink (the older layout's in partitions of their
    # own) and filter afterwards, so the parse is not repeated in a pushed filter
    flat = parse_lora_v1(messages, topic_filter)
    key = Window.partitionBy("reason", "dev_eui", "server_time")
    flat = flat.select("*", F.row_number().over(key.orderBy("seq")).alias("_rank"),
                       F.count(F.lit(1)).over(key).cast("int").alias("msgcount"))
    return flat.filter("_rank = 1 AND reason = 'ok'").select(*LORA_V1_COLUMNS, "msgcount")


# ---------------------------------------------------------------------------
# User-defined device families


@dataclass(frozen=True)
class Dialect:
    """Description of a device family's messages.

    ``schema``: wire schema (read with strict JSON options).  ``columns``: stored
    column -> (wire field path, Spark type).  ``keys``: primary key columns;
    ``time_field`` falls back to arrival time.  ``error_column`` receives the raw
    text of messages that do not parse.  ``channels`` lists what is forwarded: columns,
    or pairs of portal channel and column.  Messages that lack a ``required`` wire field
    belong to another family on the same topic and are left out.  ``codes`` gives, per
    column, texts that stand for a number, such as an overflow mark.
    """

    name: str
    topic_filter: str
    schema: T.StructType
    columns: dict
    keys: tuple
    time_field: str | None = None
    error_column: str = "message"
    channels: tuple = field(default_factory=tuple)
    required: tuple = ()
    codes: dict = field(default_factory=dict)


# What a text must look like to be stored as a number of each type.
_WHOLE = r"^\s*[+-]?[0-9]+\s*$"
_NUMBERS = {"double": decimal_number, "float": decimal_number} | dict.fromkeys(
    ("long", "bigint", "int", "integer", "smallint", "short", "tinyint", "byte"), lambda c: F.when(c.rlike(_WHOLE), F.trim(c)))

DIALECT_STORED = ("ok", "malformed", "no_key")


def parse_dialect(messages: DataFrame, dialect: Dialect) -> DataFrame:
    """Every message of a user-defined family, typed, with a ``reason``.

    ``malformed``: not a JSON object of the declared schema; ``other_family``: lacks a
    required field; ``no_key``: lacks part of the primary key; ``bad_number``: a value
    isn't a number of its column's type; else ``ok``.  The first and third kind keep
    their raw text in the error column.
    """
    m = messages.filter(topic_matches("topic", dialect.topic_filter))
    text = payload_text()
    schema = dialect.schema
    if "_corrupt" not in schema.fieldNames():
        schema = T.StructType(schema.fields + [T.StructField("_corrupt", T.StringType())])
    m = m.select("seq", "srv_ts", "topic", text.alias("_text"),
                 parse_once(F.from_json(text, schema, STRICT_JSON_OPTIONS)).alias("_j"))
    ok = F.coalesce(looks_like_object("_text") & F.col("_j").isNotNull() & F.col("_j._corrupt").isNull(), F.lit(False))
    columns, bad = {}, F.lit(False)
    for col, (path, typ) in dialect.columns.items():
        raw = F.expr("_j." + path)
        for code, number in dialect.codes.get(col, {}).items():
            raw = F.when(raw == code, F.lit(number)).otherwise(raw)
        if typ in _NUMBERS:
            as_text = raw.cast("string")
            nan = F.lower(F.trim(as_text)) == "nan" if typ in ("double", "float") else F.lit(False)
            value = F.when(nan, F.lit("NaN")).otherwise(_NUMBERS[typ](as_text).cast("string")).try_cast(typ)
            bad = bad | (raw.isNotNull() & (value.isNull() | (F.abs(value.cast("double")) == float("inf"))))
        else:
            value = raw.try_cast(typ)
        columns[col] = F.when(ok, value)
    arrival = F.col("srv_ts")
    columns["ts"] = F.coalesce(F.expr("_j." + dialect.time_field).try_cast("timestamp"), arrival) if dialect.time_field else arrival
    own = F.lit(True)
    for path in dialect.required:
        own = own & F.expr("_j." + path).isNotNull()
    keyed = F.lit(True)
    for key in dialect.keys:
        keyed = keyed & columns[key].isNotNull()
    reason = (F.when(~ok, "malformed").when(~own, "other_family").when(~keyed & ~F.coalesce(bad, F.lit(False)), "no_key")
              .when(F.coalesce(bad, F.lit(False)), "bad_number").otherwise("ok"))
    typed = m.select("seq", "topic", "_text", *[c.alias(name) for name, c in columns.items()], reason.alias("reason"))
    error = F.when(F.col("reason").isin("malformed", "no_key"), F.col("_text"))
    if dialect.error_column in columns:
        error = F.coalesce(error, F.col(dialect.error_column))
    return typed.withColumn(dialect.error_column, error).drop("_text")


def ingest_dialect(messages: DataFrame, dialect: Dialect) -> DataFrame:
    """Run the ingest chain for a user-defined device family.

    The first arrival per key is stored; messages that can't be read or lack a key
    are all kept, with their raw text in the dialect's error column.  Messages with a
    bad number are rejected (``parse_dialect`` names them).
    """
    rows = parse_dialect(messages, dialect)
    # each row without a full key is a key of its own
    single = F.when(F.col("reason") != "ok", F.col("seq"))
    rank = F.row_number().over(Window.partitionBy(*dialect.keys, single).orderBy("seq"))
    return rows.withColumn("_rank", rank).filter((F.col("_rank") == 1) & F.col("reason").isin(*DIALECT_STORED)).drop("_rank", "reason")
