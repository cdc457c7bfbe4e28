"""The sensor activity report: report rows, the dense sensor-by-hour grid and
the checks built on it.

Slots are half-open and anchored at the report start, not the clock hour.  All
operators are distributed: the grid is generated per sensor with ``sequence``,
counts are one partial-then-final aggregate, and medians are computed from
per-value counts so no group ever holds a whole column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.calibration import (ALL_COEFFS, NO2_COEFFS, PM10_COEFFS, PM25_COEFFS,
                                              factory_no2, linear_model, nan_to_null)
from sensorlake.functions.text import strip_ws
from sensorlake.operators.current import ts_lit
from sensorlake.schemas import MEASURES, READINGS
from sensorlake.session import cut_lineage

HOUR_US = 3_600_000_000


def report_rows(stored: DataFrame, start=None, end=None, min_id: int = 100) -> DataFrame:
    """Stored WiFi rows of real sensors (``id > min_id``) in ``[start, end]``, NaN as NULL."""
    rows = stored.filter(F.col("id") > min_id)
    if start is not None:
        rows = rows.filter(F.col("srv_ts") >= ts_lit(start))
    if end is not None:
        rows = rows.filter(F.col("srv_ts") <= ts_lit(end))
    return rows.select("seq", "id", "srv_ts", *[nan_to_null(c).alias(c) for c in MEASURES], "message")


def message_class(measures=MEASURES) -> Column:
    """``startup`` (has a message) wins over ``full`` (all measures) and ``partial``."""
    full = F.lit(True)
    for c in measures:
        full = full & F.col(c).isNotNull()
    return (F.when(F.col("message").isNotNull(), "startup")
            .when(full, "full").otherwise("partial"))


def slot_index(ts: str, start, width_us: int) -> Column:
    """0-based slot of ``ts`` for half-open slots of ``width_us`` anchored at ``start``."""
    delta = F.unix_micros(F.col(ts)) - F.unix_micros(start if isinstance(start, Column) else ts_lit(start))
    return F.floor(delta / F.lit(width_us)).cast("long")


def slot_count(start, end, width_us: int = HOUR_US) -> int:
    import datetime as dt

    s = dt.datetime.fromisoformat(str(start))
    e = dt.datetime.fromisoformat(str(end))
    micros = (e - s) // dt.timedelta(microseconds=1)
    return micros // width_us + 1


def _slot_start(start, k: Column, width_us: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts_lit(start)) + k * F.lit(width_us))


def activity_bins(rows: DataFrame, start, width_us: int = HOUR_US) -> DataFrame:
    """Counts by class and means over full rows per (sensor, slot) that has rows."""
    cls = message_class()
    binned = rows.withColumn("_cls", cls).withColumn("slot", slot_index("srv_ts", start, width_us))
    return binned.groupBy("id", "slot").agg(
        F.count_if(F.col("_cls") == "full").alias("full"),
        F.count_if(F.col("_cls") == "partial").alias("partial"),
        F.count_if(F.col("_cls") == "startup").alias("startup"),
        *[F.avg(F.when(F.col("_cls") == "full", F.col(c))).alias(c) for c in READINGS],
    )


def densify(bins: DataFrame, n_slots: int, fill: float | None = 0.0,
            count_cols=("full", "partial", "startup"), value_cols=READINGS) -> DataFrame:
    """Every sensor of ``bins`` x every slot ``0 .. n_slots-1``; gaps filled.

    Each sensor's non-empty slots are gathered into one map (at most
    ``n_slots`` entries, bounded by the report length, not by the data), and the
    full slot range is generated from it with ``explode(sequence(...))``.  The
    bins are shuffled once more, by sensor; no join and no second pass over the
    bins is needed.  Counts of an empty slot are 0, values ``fill``.
    """
    cols = list(count_cols) + list(value_cols)
    per_id = bins.groupBy("id").agg(F.map_from_entries(F.collect_list(
        F.struct("slot", F.struct(*cols)))).alias("_m"))
    grid = per_id.select("id", "_m", F.explode(F.sequence(F.lit(0).cast("long"),
                                                          F.lit(n_slots - 1).cast("long"))).alias("slot"))
    cell = F.try_element_at(F.col("_m"), F.col("slot"))
    out = [F.col("id"), F.col("slot")]
    out += [F.coalesce(cell.getField(c), F.lit(0).cast("long")).alias(c) for c in count_cols]
    out += [(F.coalesce(cell.getField(c), F.lit(fill)) if fill is not None else cell.getField(c)).alias(c)
            for c in value_cols]
    return grid.select(*out)


def hourly_activity(stored: DataFrame, start, end, width_us: int = HOUR_US,
                    missing: str = "zero") -> DataFrame:
    """Dense sensor-by-slot grid: full, partial, startup counts and hourly means.

    ``missing="zero"`` reports 0 for a slot without full rows (as the report
    always has); ``"null"`` keeps NULL.
    """
    rows = report_rows(stored, start, end)
    bins = activity_bins(rows, start, width_us)
    grid = densify(bins, slot_count(start, end, width_us), 0.0 if missing == "zero" else None)
    return grid.select("id", _slot_start(start, F.col("slot"), width_us).alias("slot_start"),
                       "full", "partial", "startup", *READINGS)


def report_extent(stored: DataFrame, start=None, end=None) -> DataFrame:
    """Sensor count, time bounds, row count and number of hourly slots of the report."""
    rows = report_rows(stored, start, end)
    s = ts_lit(start) if start is not None else F.min("srv_ts")
    e = ts_lit(end) if end is not None else F.max("srv_ts")
    agg = rows.agg(F.count_distinct("id").alias("sensors"), s.alias("start_ts"), e.alias("end_ts"),
                   F.count(F.lit(1)).alias("rows"))
    hours = F.floor((F.unix_micros("end_ts") - F.unix_micros("start_ts")) / F.lit(HOUR_US)) + 1
    return agg.select("sensors", "start_ts", "end_ts", "rows", hours.cast("long").alias("hours"))


def cadence_violations(grid: DataFrame, expected: int = 60, tolerance: int = 30) -> DataFrame:
    """Percent of slots whose full count strays more than ``tolerance`` from ``expected``.

    Too few and too many both count; empty slots count.  Percent is rounded half
    to even; sensors without violations are omitted.
    """
    bad = F.abs(F.col("full") - F.lit(expected)) > tolerance
    agg = grid.groupBy("id").agg(F.count_if(bad).alias("violating_hours"),
                                 F.count(F.lit(1)).alias("total_hours"))
    pct = F.bround(F.lit(100.0) * F.col("violating_hours") / F.col("total_hours"), 0)
    return agg.filter(F.col("violating_hours") > 0).select(
        "id", "violating_hours", "total_hours", pct.cast("double").alias("percent"))


def report_parameters(coefficients: DataFrame, factory: DataFrame) -> DataFrame:
    """Every registered kit with its 15 coefficients (NULL as 0) and factory constants."""
    c = coefficients.select("id", F.trim("sensorname").alias("sensorname"),
                            *[F.coalesce(F.col(x), F.lit(0.0)).alias(x) for x in ALL_COEFFS])
    f = factory.select("id", "we_zero_total", "aux_zero_total", "we_sens_total")
    has_pm = F.lit(False)
    for x in PM10_COEFFS + PM25_COEFFS:
        has_pm = has_pm | (F.col(x) != 0)
    return c.join(f, "id", "left").select(
        "id", "sensorname", *ALL_COEFFS, "we_zero_total", "aux_zero_total", "we_sens_total",
        has_pm.alias("has_pm_model"))


def hourly_concentrations(grid: DataFrame, coefficients: DataFrame, factory: DataFrame,
                          display_zone: str = "Etc/GMT-1") -> DataFrame:
    """Hourly calibrated NO2, PM10 and PM2.5 per registered sensor, with factory NO2.

    Driven by the coefficient table: a registered sensor without grid rows gives
    one row with NULL time and values; unregistered sensors drop.  ``tm`` is shown
    in a fixed UTC+1 zone (no summer time).
    """
    params = report_parameters(coefficients, factory).drop("sensorname", "has_pm_model")
    j = params.join(grid, "id", "left")
    tm = F.from_utc_timestamp(F.col("slot_start"), display_zone)
    return j.select(
        "id", tm.alias("tm"),
        factory_no2().alias("no2_factory"),
        linear_model("no2a", "no2b", "temp", "humidity", NO2_COEFFS).alias("no2"),
        linear_model("pm10", "pm25", "temp", "humidity", PM10_COEFFS).alias("pm10"),
        linear_model("pm25", "pm10", "temp", "humidity", PM25_COEFFS).alias("pm25"),
        "temp", "humidity",
    )


def sensor_summary(grid: DataFrame, coefficients: DataFrame, factory: DataFrame) -> DataFrame:
    """One row per sensor that is registered or has report rows: message counts, percent of hours off
    cadence and mean concentrations over the hours with a full row."""
    counts = grid.groupBy("id").agg(*[F.sum(c).alias(c) for c in ("full", "partial", "startup")])
    off = cadence_violations(grid).select("id", "percent")
    means = hourly_concentrations(grid.filter(F.col("full") > 0), coefficients, factory).groupBy("id").agg(
        *[F.avg(c).alias(c) for c in ("no2", "pm10", "pm25")])
    names = coefficients.select("id", strip_ws("sensorname").alias("sensorname"))
    return names.join(counts, "id", "full").join(off, "id", "left").join(means, "id", "left").select(
        "id", "sensorname", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("full", "partial", "startup")],
        F.coalesce("percent", F.when(F.col("full").isNotNull(), F.lit(0.0))).alias("off_cadence_pct"), "no2", "pm10", "pm25")


def silent_sensors(coefficients: DataFrame, stored: DataFrame, start, end) -> DataFrame:
    """Registered sensors without any report row in the range, with their last time seen."""
    in_range = F.col("id") > 100
    if start is not None:
        in_range = in_range & (F.col("srv_ts") >= ts_lit(start))
    if end is not None:
        in_range = in_range & (F.col("srv_ts") <= ts_lit(end))
    # one pass over the stored rows gives both the report presence and the last time seen
    seen = stored.groupBy("id").agg(F.max("srv_ts").alias("last_seen"),
                                    F.count_if(in_range).alias("_in_range"))
    j = coefficients.join(seen, "id", "left")
    return j.filter(F.coalesce(F.col("_in_range"), F.lit(0)) == 0).select(
        "id", F.trim("sensorname").alias("sensorname"), "last_seen")


def long_measures(rows: DataFrame, measures=MEASURES, keep=("id",)) -> DataFrame:
    """``(keep..., measure, value)``; NULL values stay as rows."""
    return rows.select(*keep, *[F.col(c).cast("double").alias(c) for c in measures]).unpivot(
        list(keep), list(measures), "measure", "value")


def value_counts(values: DataFrame, group_cols, value: str = "value") -> DataFrame:
    """Rows per group and distinct ``value`` (NULL included), as ``_n``.

    A partial-then-final aggregate: the table has one row per distinct reading,
    which the sensors' resolution bounds, not one per row.
    """
    return values.groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_n"))


def median_from_counts(counts: DataFrame, group_cols, value: str = "value", buckets: int = 256) -> DataFrame:
    """Exact median of the non-NULL values per group from ``value_counts``
    (mean of the two middle values when the count is even).

    Each group is cut into ``buckets`` at approximate quantiles of its distinct
    values.  The sums per bucket tell which one or two buckets hold the middle, and
    only their values are ranked, so no task sorts a whole group.  Group columns
    must not be NULL.
    """
    group_cols = list(group_cols)
    counts = counts.filter(F.col(value).isNotNull())
    points = [k / buckets for k in range(1, buckets)]
    cuts = counts.groupBy(*group_cols).agg(F.percentile_approx(value, points, 10 * buckets).alias("_cuts"))
    placed = counts.join(cuts, group_cols).select(
        *group_cols, value, "_n", F.size(F.filter("_cuts", lambda cut: cut < F.col(value))).alias("_bucket"))

    group = Window.partitionBy(*group_cols)
    earlier = group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy(*group_cols, "_bucket").agg(F.sum("_n").alias("_in")).select(
        *group_cols, "_bucket", "_in", F.coalesce(F.sum("_in").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_in").over(group).alias("_total"))
    k1 = F.floor((F.col("_total") + 1) / 2)
    k2 = F.floor(F.col("_total") / 2) + 1
    middle = sums.filter((F.col("_before") < k2) & (F.col("_before") + F.col("_in") >= k1)).drop("_in")

    inside = Window.partitionBy(*group_cols, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = placed.join(middle, [*group_cols, "_bucket"]).withColumn("_cum", F.col("_before") + F.sum("_n").over(inside))
    return ranked.groupBy(*group_cols).agg(
        ((F.min(F.when(F.col("_cum") >= k1, F.col(value)))
          + F.min(F.when(F.col("_cum") >= k2, F.col(value)))) / 2).alias("median"),
        F.max("_total").alias("n"),
    )


def exact_median(values: DataFrame, group_cols, value: str = "value") -> DataFrame:
    """Exact median of non-NULL ``value`` per group (mean of the two middle values).

    Values are first counted per distinct value, and the counts written once,
    because the median reads them several times.
    """
    group_cols = list(group_cols)
    counts = cut_lineage(value_counts(values.filter(F.col(value).isNotNull()), group_cols, value))
    return median_from_counts(counts, group_cols, value)


def outlier_bounds(rows: DataFrame, factor: float = 5.0, approximate: bool = False,
                   accuracy: int = 10000) -> DataFrame:
    """Median and the band ``median ± factor·|median|`` per measure."""
    lv = long_measures(rows)
    if approximate:
        med = lv.groupBy("measure").agg(F.percentile_approx("value", 0.5, accuracy).alias("median"))
    else:
        med = exact_median(lv, ["measure"]).select("measure", "median")
    spread = F.lit(factor) * F.abs(F.col("median"))
    return med.select("measure", "median", (F.col("median") - spread).alias("low"),
                      (F.col("median") + spread).alias("high"))


def outlier_share(rows: DataFrame, factor: float = 5.0, approximate: bool = False) -> DataFrame:
    """Percent of rows strictly below and above the band, per measure; data unchanged.

    NULL readings stay in the denominator.  The exact form reads the rows once:
    one table of counts per measure and distinct value gives both the median
    and the shares.  The approximate form takes the median from a mergeable
    sketch and counts the rows against the resulting bounds (one row per
    measure, broadcast).
    """
    lv = long_measures(rows)

    def r3(c):
        return F.round(F.lit(100.0) * F.col(c) / F.col("_n"), 3)

    if approximate:
        bounds = outlier_bounds(rows, factor, approximate=True)
        j = lv.join(F.broadcast(bounds), "measure")
        agg = j.groupBy("measure", "median", "low", "high").agg(
            F.count(F.lit(1)).alias("_n"),
            F.count_if(F.col("value") < F.col("low")).alias("_below"),
            F.count_if(F.col("value") > F.col("high")).alias("_above"),
        )
    else:
        counts = cut_lineage(value_counts(lv, ["measure"]))
        med = median_from_counts(counts, ["measure"]).select("measure", "median")
        spread = F.lit(factor) * F.abs(F.col("median"))
        bounds = med.select("measure", "median", (F.col("median") - spread).alias("low"),
                            (F.col("median") + spread).alias("high"))
        j = counts.join(F.broadcast(bounds), "measure")
        agg = j.groupBy("measure", "median", "low", "high").agg(
            F.sum("_n").alias("_n"),
            F.sum(F.when(F.col("value") < F.col("low"), F.col("_n")).otherwise(0)).alias("_below"),
            F.sum(F.when(F.col("value") > F.col("high"), F.col("_n")).otherwise(0)).alias("_above"),
        )
    return agg.select("measure", "median", "low", "high", r3("_below").alias("below_pct"),
                      r3("_above").alias("above_pct"))


def clamp_outliers(rows: DataFrame, bounds: DataFrame, measures=MEASURES) -> DataFrame:
    """Readings limited to the per-measure band; NULL stays NULL.

    The bounds (one row per measure) are pivoted into a single row and attached
    by a broadcast equi-join on a constant key, so the readings are not reshaped
    or shuffled.
    """
    wide = bounds.groupBy().pivot("measure", list(measures)).agg(
        F.first("low").alias("low"), F.first("high").alias("high")).withColumn("_k", F.lit(1))
    j = rows.withColumn("_k", F.lit(1)).join(F.broadcast(wide), "_k", "left")
    out = []
    for c in measures:
        v = F.col(c).cast("double")
        lo, hi = F.col(f"{c}_low"), F.col(f"{c}_high")
        out.append(F.when(v < lo, lo).when(v > hi, hi).otherwise(v).alias(c))
    return j.select("seq", "id", "srv_ts", *out)


def empty_series(rows: DataFrame, measures=MEASURES) -> DataFrame:
    """(sensor, measure) pairs with no value at all among the rows."""
    lv = long_measures(rows, measures)
    agg = lv.groupBy("id", "measure").agg(F.count("value").alias("_n"))
    return agg.filter(F.col("_n") == 0).select("id", "measure")


def report_series(grid: DataFrame, rows: DataFrame) -> DataFrame:
    """The data behind the report charts as ``(section, measure, id, tm, value)``."""
    activity = grid.select("id", F.col("slot_start").alias("tm"),
                           *[F.col(c).cast("double").alias(c) for c in ("full", "partial", "startup")]
                           ).unpivot(["id", "tm"], ["full", "partial", "startup"], "measure", "value")
    hourly = grid.select("id", F.col("slot_start").alias("tm"), *READINGS).unpivot(
        ["id", "tm"], list(READINGS), "measure", "value")
    raw = rows.filter(F.col("message").isNull()).select(
        "id", F.col("srv_ts").alias("tm"), *[F.col(c).cast("double").alias(c) for c in MEASURES]
    ).unpivot(["id", "tm"], list(MEASURES), "measure", "value")
    parts = [(activity, "activity"), (hourly, "hourly"), (raw, "raw")]
    out = None
    for df, name in parts:
        df = df.select(F.lit(name).alias("section"), "measure", "id", "tm", "value")
        out = df if out is None else out.unionByName(df)
    return out


LORA_READINGS = ("no2a", "no2b", "pm25", "pm10", "temp", "humidity")


def lora_hourly_activity(lora: DataFrame, start, end, width_us: int = HOUR_US) -> DataFrame:
    """Dense node-by-slot grid of LoRa uplinks, the LoRa side of the activity report.

    Stored LoRa rows of real nodes (serial not starting with ``-``) with network
    time in ``[start, end]``; slots anchored at ``start`` as in the WiFi report.
    Per node and slot: uplinks, mean number of gateways that heard them, and the
    mean of each reading over the uplinks that carry it (NULL for a slot without
    uplinks; a silent node-hour shows 0 uplinks).
    """
    rows = lora.filter(~F.col("hardware_serial").startswith("-")
                       & (F.col("server_time") >= ts_lit(start)) & (F.col("server_time") <= ts_lit(end)))
    gateways = F.size(F.from_json("gateways", "array<string>"))
    bins = rows.select(F.col("hardware_serial").alias("id"), slot_index("server_time", start, width_us).alias("slot"),
                       F.when(gateways >= 0, gateways).alias("_gw"), *LORA_READINGS) \
        .groupBy("id", "slot").agg(F.count(F.lit(1)).alias("uplinks"), F.avg("_gw").alias("gateways"),
                                   *[F.avg(c).alias(c) for c in LORA_READINGS])
    grid = densify(bins, slot_count(start, end, width_us), None, count_cols=("uplinks",),
                   value_cols=("gateways",) + LORA_READINGS)
    return grid.select(F.col("id").alias("hardware_serial"),
                       _slot_start(start, F.col("slot"), width_us).alias("slot_start"),
                       "uplinks", "gateways", *LORA_READINGS)
