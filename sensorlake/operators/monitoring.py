"""Fleet monitoring: staleness, canaries, logs and fleet health views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.operators.current import ts_lit
from sensorlake.operators.ingest import LORA_TOPIC, STORED_REASONS, WIFI_TOPIC
from sensorlake.operators.report import message_class
from sensorlake.operators.sequences import previous_row
from sensorlake.functions.calibration import nan_to_null
from sensorlake.functions.text import topic_matches
from sensorlake.schemas import GATEWAY, MEASURES

BROKER_LINE = r"^([0-9]+):(.*)$"
#: End of the year 9999, the last one a timestamp can hold.
LAST_SECOND = 253_402_300_799


def device_times(wifi: DataFrame, lora: DataFrame, min_wifi_id: int = 100,
                 strict: bool = False, every_node: bool = False) -> DataFrame:
    """(kind, device, ts, seq) of stored WiFi and LoRa rows of real devices.

    LoRa serials that start with ``-`` are test nodes, left out unless ``every_node``.
    """
    w = wifi.filter((F.col("id") > min_wifi_id) if strict else (F.col("id") >= min_wifi_id))
    w = w.select(F.lit("wifi").alias("kind"), F.col("id").cast("string").alias("device"),
                 F.col("srv_ts").alias("ts"), "seq")
    lr = lora.filter(F.lit(every_node) | ~F.col("hardware_serial").startswith("-")).select(
        F.lit("lora").alias("kind"), F.col("hardware_serial").alias("device"),
        F.col("server_time").alias("ts"), "seq")
    return w.unionByName(lr)


def stale_devices(devices: DataFrame, as_of, after: int = 30, until: int = 120) -> DataFrame:
    """Whole minutes since each device was last seen; alerts only inside (after, until)."""
    end = ts_lit(as_of)
    last = devices.filter(F.col("ts") <= end).groupBy("kind", "device").agg(F.max("ts").alias("last_seen"))
    age = F.floor((F.unix_seconds(end) - F.unix_seconds(F.date_trunc("second", "last_seen"))) / 60)
    return last.select("kind", "device", "last_seen", age.cast("long").alias("age_min"),
                       ((age > after) & (age < until)).alias("alert"))


def canary_check(probes: DataFrame, wifi: DataFrame) -> DataFrame:
    """Per probe token: stored copies (id 0, exact message), first arrival, lost flag."""
    hits = wifi.filter(F.col("id") == 0).groupBy(F.col("message").alias("token")).agg(
        F.count_distinct("srv_ts").alias("stored"), F.min("srv_ts").alias("first_seen"))
    j = probes.select("token", "sent_ts").join(hits, "token", "left")
    stored = F.coalesce(F.col("stored"), F.lit(0)).cast("long")
    return j.select("token", "sent_ts", stored.alias("stored"), "first_seen",
                    (stored == 0).alias("lost"))


def latest_probes(probes: DataFrame, as_of) -> DataFrame:
    """The probes sent last up to ``as_of``: several if they share that time."""
    sent = probes.filter(F.col("sent_ts") <= ts_lit(as_of))
    return sent.join(F.broadcast(sent.agg(F.max("sent_ts").alias("sent_ts"))), "sent_ts")


def parse_broker_log(log_lines: DataFrame, prefix: str = "broker-") -> DataFrame:
    """``<epoch seconds>: text`` lines split into time and text; others keep the line."""
    lines = log_lines.filter(F.col("source").startswith(prefix))
    secs = F.regexp_extract("line", BROKER_LINE, 1).try_cast("long")
    matched = F.col("line").rlike(BROKER_LINE) & secs.between(0, LAST_SECOND)
    text = F.regexp_replace(F.regexp_extract("line", BROKER_LINE, 2), "^ ", "")
    return lines.select("source", "line_no",
                        F.when(matched, F.timestamp_seconds(secs)).alias("ts"),
                        F.when(matched, text).otherwise(F.col("line")).alias("text"))


def _is_error() -> F.Column:
    return F.col("line").contains("ERROR") | F.col("line").contains("CRITICAL")


def error_context(log_lines: DataFrame, after: int = 10) -> DataFrame:
    """Error lines and the ``after`` lines following each, every line once.

    Each error line names the line numbers it covers; those are matched to the
    log by an equi-join on (source, line_no), so no source is windowed whole.
    """
    lines = log_lines.select("source", "line_no", "line").dropDuplicates(["source", "line_no"])
    errors = lines.filter(_is_error())
    covered = errors.select("source", F.explode(F.sequence(F.col("line_no"), F.col("line_no") + after))
                            .alias("line_no")).distinct()
    j = lines.join(covered, ["source", "line_no"], "left_semi")
    return j.select("source", "line_no", "line", _is_error().alias("is_error"))


def error_changes(log_lines: DataFrame, previous_share: float = 0.6) -> DataFrame:
    """Error lines added or removed since the previous check, as multisets per source.

    The previous check saw lines up to ``previous_share`` of each source's last
    line number.
    """
    lines = log_lines.select("source", "line_no", "line").dropDuplicates(["source", "line_no"])
    top = lines.groupBy("source").agg(F.max("line_no").alias("_max"))
    errors = lines.filter(_is_error()).join(top, "source")
    counts = errors.groupBy("source", "line").agg(
        F.count(F.lit(1)).alias("_cur"),
        F.count_if(F.col("line_no") <= F.col("_max") * F.lit(previous_share)).alias("_prev"))
    diff = F.col("_cur") - F.col("_prev")
    added = counts.filter(diff > 0).select("source", F.lit("added").alias("change"), "line",
                                           diff.alias("copies"))
    removed = counts.filter(diff < 0).select("source", F.lit("removed").alias("change"), "line",
                                             (-diff).alias("copies"))
    return added.unionByName(removed)


def error_lines(log_lines: DataFrame, share: float = 1.0) -> DataFrame:
    """Texts of the error lines per source with their number of ``copies``, up to a ``share`` of the source's last line number."""
    lines = log_lines.select("source", "line_no", "line").dropDuplicates(["source", "line_no"])
    last = lines.groupBy("source").agg((F.max("line_no") * share).alias("_last"))
    found = lines.filter(_is_error()).join(last, "source").filter("line_no <= _last")
    return found.groupBy("source", "line").agg(F.count("*").alias("copies"))


def changed_errors(now: DataFrame, before: DataFrame) -> DataFrame:
    """Error lines (``error_lines``) added or removed between two checks."""
    both = now.select("source", "line", "copies").unionByName(before.select("source", "line", (-F.col("copies")).alias("copies")))
    more = F.col("more")
    return both.groupBy("source", "line").agg(F.sum("copies").alias("more")).filter(more != 0).select(
        "source", F.when(more > 0, "added").otherwise("removed").alias("change"), "line", F.abs(more).alias("copies"))


def unregistered_devices(wifi: DataFrame, lora: DataFrame, coefficients: DataFrame,
                         registry: DataFrame) -> DataFrame:
    """Devices heard but not known, or known but never heard."""
    heard = wifi.filter(F.col("id") > 100).select(F.col("id").cast("string").alias("address")) \
        .unionByName(lora.select(F.col("hardware_serial").alias("address"))) \
        .groupBy("address").agg(F.count(F.lit(1)).alias("rows"))
    coef = coefficients.select(F.col("id").cast("string").alias("address")).distinct() \
        .withColumn("in_coefficients", F.lit(True))
    reg = registry.select(F.col("device_address").alias("address")).distinct() \
        .withColumn("in_registry", F.lit(True))
    j = heard.join(coef, "address", "full").join(reg, "address", "full")
    is_heard = F.col("rows").isNotNull()
    in_c = F.coalesce(F.col("in_coefficients"), F.lit(False))
    in_r = F.coalesce(F.col("in_registry"), F.lit(False))
    return j.filter(~(is_heard & (in_c | in_r))).select(
        "address", is_heard.alias("heard"), in_c.alias("in_coefficients"), in_r.alias("in_registry"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


REJECTED = ("encoding", "bad_number", "rssi_range")


def daily_device_health(classified: DataFrame, min_id: int = 100) -> DataFrame:
    """Per kit and UTC day: stored, full and startup rows, rejects, active hours,
    first and last stored time."""
    c = classified.filter(F.col("id") > min_id)
    c = c.select("id", "srv_ts", "reason", "message", *[nan_to_null(m).alias(m) for m in MEASURES])
    stored = F.col("reason").isin(*STORED_REASONS)
    cls = message_class()
    return c.groupBy("id", F.to_date("srv_ts").alias("day")).agg(
        F.count_if(stored).alias("stored"),
        F.count_if(stored & (cls == "full")).alias("full"),
        F.count_if(stored & (cls == "startup")).alias("startup"),
        F.count_if(F.col("reason").isin(*REJECTED)).alias("rejected"),
        F.count_distinct(F.when(stored, F.date_trunc("hour", "srv_ts"))).alias("active_hours"),
        F.min(F.when(stored, F.col("srv_ts"))).alias("first_ts"),
        F.max(F.when(stored, F.col("srv_ts"))).alias("last_ts"))


def approx_active_devices_hourly(devices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct devices and exact rows per clock hour (HyperLogLog++)."""
    return devices.groupBy(F.date_trunc("hour", "ts").alias("hour")).agg(
        F.approx_count_distinct("device", rsd).alias("devices"), F.count(F.lit(1)).alias("rows"))


def lora_gateway_coverage(lora: DataFrame) -> DataFrame:
    """Per gateway and day: uplinks heard, distinct nodes, signal and noise ratio."""
    g = lora.select("hardware_serial", F.to_date("server_time").alias("day"),
                    F.explode(F.from_json("gateways", "array<" + GATEWAY.simpleString() + ">")).alias("g"))
    return g.groupBy(F.col("g.gtw_id").alias("gtw_id"), "day").agg(
        F.count(F.lit(1)).alias("uplinks"), F.count_distinct("hardware_serial").alias("nodes"),
        F.avg("g.rssi").alias("mean_rssi"), F.min("g.rssi").cast("int").alias("min_rssi"),
        F.avg("g.snr").alias("mean_snr"))


def lora_counter_gaps(lora: DataFrame) -> DataFrame:
    """Per node: distinct frame counters received, range, lost frames and resets.

    Resets (the counter going down in network-time order) use a per-(node, day)
    window with the previous day's last row carried in.
    """
    base = lora.select("hardware_serial", "counter", "server_time", "seq")
    summary = base.groupBy("hardware_serial").agg(
        F.count_distinct("counter").alias("received"), F.min("counter").alias("first_counter"),
        F.max("counter").alias("last_counter"))
    ordered = base.withColumn("_day", F.to_date("server_time"))
    ordered = previous_row(ordered, ["hardware_serial"], ["server_time", "seq"], "_day", ["counter"])
    resets = ordered.groupBy("hardware_serial").agg(
        F.count_if(F.col("counter") < F.col("prev_counter")).alias("resets"))
    lost = F.col("last_counter") - F.col("first_counter") + 1 - F.col("received")
    return summary.join(resets, "hardware_serial").select(
        "hardware_serial", "received", "first_counter", "last_counter", lost.alias("lost"), "resets")


def stale_gaps(wifi: DataFrame, after_minutes: int = 30, min_id: int = 100,
               seq_chunk: int = 1_000_000) -> DataFrame:
    """Every silence longer than ``after_minutes`` between consecutive rows of a kit
    in arrival order, as the continuous alert job raises them: a row that lands
    later than the newest row seen so far of its kit closes a gap from that newest
    row; older (late) rows open no gap."""
    rows = wifi.filter(F.col("id") > min_id).select("id", "srv_ts", "seq")
    # newest time seen before each row: within its seq chunk, then over earlier chunks
    rows = rows.withColumn("_chunk", F.floor(F.col("seq") / F.lit(seq_chunk)).cast("long"))
    w = Window.partitionBy("id", "_chunk").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    within = rows.withColumn("_within", F.max("srv_ts").over(w))
    chunks = rows.groupBy("id", "_chunk").agg(F.max("srv_ts").alias("_cmax"))
    wc = Window.partitionBy("id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prior = chunks.select("id", "_chunk", F.max("_cmax").over(wc).alias("_prior"))
    seen = within.join(prior, ["id", "_chunk"]).withColumn(
        "_max_before", F.greatest("_within", "_prior"))
    gap = (F.col("srv_ts") > F.col("_max_before")) & (
        F.unix_micros("srv_ts") - F.unix_micros("_max_before") > F.lit(after_minutes * 60_000_000))
    return seen.filter(gap).select("id", F.col("_max_before").alias("last_seen"),
                                   F.col("srv_ts").alias("resumed"))


def sensor_uptime_daily(wifi: DataFrame, min_id: int = 100) -> DataFrame:
    """Per kit and UTC day: minutes that hold at least one stored row and their
    share of the day, to plan maintenance visits."""
    rows = wifi.filter(F.col("id") > min_id)
    agg = rows.groupBy("id", F.to_date("srv_ts").alias("day")).agg(
        F.count_distinct(F.date_trunc("minute", "srv_ts")).alias("minutes"))
    return agg.select("id", "day", "minutes", (F.col("minutes") / F.lit(1440.0)).alias("share"))


def late_by_delay(messages: DataFrame, delays_min=(1, 10, 60, 720, 1440), block: int = 1_000_000) -> DataFrame:
    """Messages per kind that each lateness limit would lose.

    A message is late by the newest arrival stamp among the kits' and nodes'
    messages landed before it, minus its own.  The running maximum is taken within
    blocks of landing numbers; what lies before a block is one value, so no task
    sorts the whole history.
    """
    kind = F.when(topic_matches("topic", WIFI_TOPIC), "wifi").when(topic_matches("topic", LORA_TOPIC), "lora")
    rows = messages.select(kind.alias("kind"), "seq", "srv_ts", F.floor(F.col("seq") / block).alias("_block")).filter(F.col("kind").isNotNull())
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    tops = rows.groupBy("_block").agg(F.max("srv_ts").alias("_top")).select("_block", F.max("_top").over(before).alias("_earlier"))
    inside = Window.partitionBy("_block").orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_newest", F.max("srv_ts").over(inside)).join(tops, "_block")
    late = F.coalesce(F.unix_micros(F.greatest("_newest", "_earlier")) - F.unix_micros("srv_ts"), F.lit(0))
    rows = rows.select("kind", late.alias("_late"))
    kinds = ("wifi", "lora")
    # one row with all counts, so that kinds without messages are listed too
    counts = rows.agg(*[F.struct(F.count_if(F.col("kind") == k).alias("messages"), *[
        F.count_if((F.col("kind") == k) & (F.col("_late") > d * 60_000_000)).alias(f"d{d}") for d in delays_min]).alias(k) for k in kinds])
    listed = F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(d).alias("delay_min"), F.col(k).messages.alias("messages"),
                                F.col(k)[f"d{d}"].alias("late")) for k in kinds for d in delays_min])
    return counts.select(F.inline(listed)).select("*", F.try_divide(F.lit(100.0) * F.col("late"), "messages").alias("late_pct"))
