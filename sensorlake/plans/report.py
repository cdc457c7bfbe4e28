"""Jobs of the sensor activity report and the sensor-agreement analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.time import report_bounds
from sensorlake.operators import correlation as corr
from sensorlake.operators import report as ops
from sensorlake.plans.common import AS_OF, LOCAL_TZ, REPORT_END, REPORT_START, stored_lora, stored_wifi, table
from sensorlake.plans.ingest import STORED_LORA_SQL, STORED_WIFI_SQL
from sensorlake.session import cut_lineage


def _rows(spark, base, start=REPORT_START, end=REPORT_END):
    return ops.report_rows(stored_wifi(spark, base, start, end), start, end)


def hourly_activity(spark: SparkSession, base: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    return ops.hourly_activity(stored_wifi(spark, base, start, end), start, end)


def report_extent(spark: SparkSession, base: str) -> DataFrame:
    """Extent with open bounds: the whole stored history of real sensors."""
    return ops.report_extent(stored_wifi(spark, base))


def cadence_violations(spark: SparkSession, base: str) -> DataFrame:
    return ops.cadence_violations(hourly_activity(spark, base))


def hourly_concentrations(spark: SparkSession, base: str) -> DataFrame:
    return ops.hourly_concentrations(hourly_activity(spark, base), table(spark, base, "coefficients"),
                                     table(spark, base, "factory_constants")).orderBy("id", "tm")


def report_parameters(spark: SparkSession, base: str) -> DataFrame:
    return ops.report_parameters(table(spark, base, "coefficients"), table(spark, base, "factory_constants"))


def silent_sensors(spark: SparkSession, base: str) -> DataFrame:
    # the last time seen may lie before or after the range
    return ops.silent_sensors(table(spark, base, "coefficients"), stored_wifi(spark, base), REPORT_START, REPORT_END)


def _data_rows(spark, base):
    return _rows(spark, base).filter("message IS NULL")


def outlier_share(spark: SparkSession, base: str) -> DataFrame:
    return ops.outlier_share(_data_rows(spark, base))


def approx_outlier_share(spark: SparkSession, base: str) -> DataFrame:
    """The outlier share over the whole history with an approximate median."""
    rows = ops.report_rows(stored_wifi(spark, base)).filter("message IS NULL")
    return ops.outlier_share(rows, approximate=True)


def clamp_outliers(spark: SparkSession, base: str) -> DataFrame:
    rows = cut_lineage(_data_rows(spark, base))
    return ops.clamp_outliers(rows, ops.outlier_bounds(rows))


def empty_series(spark: SparkSession, base: str) -> DataFrame:
    return ops.empty_series(_data_rows(spark, base))


def report_series(spark: SparkSession, base: str) -> DataFrame:
    rows = cut_lineage(_rows(spark, base))
    return ops.report_series(ops.hourly_activity(rows, REPORT_START, REPORT_END), rows)


def slot_means(spark: SparkSession, base: str) -> DataFrame:
    return corr.slot_means(_rows(spark, base))


def _written_slot_means(spark: SparkSession, base: str) -> DataFrame:
    """Slot means written once to the shared folder; the jobs below read them in
    several branches (sensor count, series, diagonal, pivot columns)."""
    return cut_lineage(slot_means(spark, base))


def pairwise_correlation(spark: SparkSession, base: str) -> DataFrame:
    return corr.pairwise_correlation(_written_slot_means(spark, base))


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    slots = _written_slot_means(spark, base)
    return corr.correlation_matrix(corr.pairwise_correlation(slots), slots)


def lora_hourly_activity(spark: SparkSession, base: str, start=REPORT_START, end=REPORT_END) -> DataFrame:
    return ops.lora_hourly_activity(stored_lora(spark, base), start, end)


def lora_cadence_violations(spark: SparkSession, base: str) -> DataFrame:
    """Per LoRa node, percent of report hours whose uplink count strays more than
    6 from the expected 12 (one uplink every five minutes)."""
    grid = lora_hourly_activity(spark, base).withColumnRenamed("hardware_serial", "id") \
        .withColumnRenamed("uplinks", "full")
    out = ops.cadence_violations(grid, expected=12, tolerance=6)
    return out.select(F.col("id").alias("hardware_serial"), "violating_hours", "total_hours", "percent")


def pivot_sensor_slots(spark: SparkSession, base: str, measure: str = "no2a") -> DataFrame:
    return corr.pivot_sensor_slots(_written_slot_means(spark, base), measure)


def typed_report(spark: SparkSession, base: str, start: str, end: str) -> tuple[DataFrame, str, str]:
    """The report rows, written once, and both bounds in UTC, for bounds as a user types them.

    An empty bound takes the first or last time of the rows.
    """
    first, last = report_bounds(spark, start, end, LOCAL_TZ)
    rows = cut_lineage(_rows(spark, base, first, last))
    if first is None or last is None:
        seen = rows.agg(*[F.date_format(f("srv_ts"), "yyyy-MM-dd HH:mm:ss.SSSSSS") for f in (F.min, F.max)]).first()
        first, last = first or seen[0] or last or AS_OF, last or seen[1] or first or AS_OF
    return rows, first, last


def activity_report(spark: SparkSession, base: str, start: str = "03-06-2025 08:30", end: str = "09-06-2025") -> DataFrame:
    """One row per sensor for the activity report; ``plans.store`` writes the whole report."""
    rows, first, last = typed_report(spark, base, start, end)
    return ops.sensor_summary(cut_lineage(ops.hourly_activity(rows, first, last)), table(spark, base, "coefficients"),
                              table(spark, base, "factory_constants"))


# DuckDB statements over views named like the tables, stating what the jobs above
# return; the tests compare each job with its statement.

# Report rows of the activity report window, NaN as NULL.
REPORT_ROWS_SQL = f"""
SELECT seq, id, srv_ts,
  CAST(rssi AS DOUBLE) AS rssi,
  CASE WHEN isnan(temp) THEN NULL ELSE temp END AS temp,
  CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
  CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END AS pm25,
  CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END AS pm10,
  CASE WHEN isnan(no2a) THEN NULL ELSE no2a END AS no2a,
  CASE WHEN isnan(no2b) THEN NULL ELSE no2b END AS no2b,
  message
FROM ({STORED_WIFI_SQL})
WHERE id > 100 AND srv_ts >= TIMESTAMPTZ '2025-06-03 06:30:00+00' AND srv_ts <= TIMESTAMPTZ '2025-06-10 06:29:59+00'
"""


HOURLY_ACTIVITY_SQL = f"""
WITH r AS ({REPORT_ROWS_SQL}),
c AS (SELECT *, CASE WHEN message IS NOT NULL THEN 'startup'
        WHEN rssi IS NOT NULL AND temp IS NOT NULL AND humidity IS NOT NULL AND pm25 IS NOT NULL
             AND pm10 IS NOT NULL AND no2a IS NOT NULL AND no2b IS NOT NULL THEN 'full' ELSE 'partial' END AS cls,
        (epoch_us(srv_ts) - epoch_us(TIMESTAMPTZ '2025-06-03 06:30:00+00')) // 3600000000 AS slot
      FROM r),
b AS (SELECT id, slot, count(*) FILTER (cls = 'full') AS "full", count(*) FILTER (cls = 'partial') AS partial,
        count(*) FILTER (cls = 'startup') AS startup,
        avg(temp) FILTER (cls = 'full') AS temp, avg(humidity) FILTER (cls = 'full') AS humidity,
        avg(pm25) FILTER (cls = 'full') AS pm25, avg(pm10) FILTER (cls = 'full') AS pm10,
        avg(no2a) FILTER (cls = 'full') AS no2a, avg(no2b) FILTER (cls = 'full') AS no2b
      FROM c GROUP BY id, slot),
g AS (SELECT id, unnest(range(0, 168)) AS slot FROM (SELECT DISTINCT id FROM r))
SELECT g.id, TIMESTAMPTZ '2025-06-03 06:30:00+00' + to_microseconds(g.slot * 3600000000) AS slot_start,
  coalesce(b."full", 0) AS "full", coalesce(b.partial, 0) AS partial, coalesce(b.startup, 0) AS startup,
  coalesce(b.temp, 0) AS temp, coalesce(b.humidity, 0) AS humidity, coalesce(b.pm25, 0) AS pm25,
  coalesce(b.pm10, 0) AS pm10, coalesce(b.no2a, 0) AS no2a, coalesce(b.no2b, 0) AS no2b
FROM g LEFT JOIN b USING (id, slot)
"""


CADENCE_VIOLATIONS_SQL = f"""
SELECT id, count(*) FILTER (abs("full" - 60) > 30) AS violating_hours, count(*) AS total_hours,
  CAST(round_even(100.0 * count(*) FILTER (abs("full" - 60) > 30) / count(*), 0) AS DOUBLE) AS percent
FROM ({HOURLY_ACTIVITY_SQL}) GROUP BY id HAVING count(*) FILTER (abs("full" - 60) > 30) > 0
"""


SILENT_SENSORS_SQL = f"""
SELECT k.id, trim(k.sensorname) AS sensorname, (SELECT max(srv_ts) FROM ({STORED_WIFI_SQL}) s WHERE s.id = k.id) AS last_seen
FROM coefficients k WHERE k.id NOT IN (SELECT id FROM ({REPORT_ROWS_SQL}))
"""


EMPTY_SERIES_SQL = f"""
WITH r AS (SELECT * FROM ({REPORT_ROWS_SQL}) WHERE message IS NULL),
l AS (SELECT * FROM r UNPIVOT (value FOR measure IN (rssi, temp, humidity, pm25, pm10, no2a, no2b)))
SELECT id, measure FROM (
  SELECT r.id, m.measure FROM (SELECT DISTINCT id FROM r) r
  CROSS JOIN (SELECT unnest(['rssi','temp','humidity','pm25','pm10','no2a','no2b']) AS measure) m) a
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.id = a.id AND l.measure = a.measure AND l.value IS NOT NULL)
"""


OUTLIER_SHARE_SQL = f"""
WITH r AS (SELECT * FROM ({REPORT_ROWS_SQL}) WHERE message IS NULL),
l AS (SELECT * FROM r UNPIVOT INCLUDE NULLS (value FOR measure IN (rssi, temp, humidity, pm25, pm10, no2a, no2b))),
m AS (SELECT measure, median(value) AS median FROM l GROUP BY measure),
b AS (SELECT measure, median, median - 5 * abs(median) AS low, median + 5 * abs(median) AS high FROM m)
SELECT b.measure, b.median, b.low, b.high,
  round(100.0 * count(*) FILTER (l.value < b.low) / count(*), 3) AS below_pct,
  round(100.0 * count(*) FILTER (l.value > b.high) / count(*), 3) AS above_pct
FROM l JOIN b USING (measure) GROUP BY b.measure, b.median, b.low, b.high
"""


REPORT_PARAMETERS_SQL = r"""
SELECT k.id, trim(k.sensorname) AS sensorname,
  coalesce(no2_offset, 0) AS no2_offset, coalesce(no2_no2a_coeff, 0) AS no2_no2a_coeff,
  coalesce(no2_no2b_coeff, 0) AS no2_no2b_coeff, coalesce(no2_t_coeff, 0) AS no2_t_coeff,
  coalesce(no2_rh_coeff, 0) AS no2_rh_coeff, coalesce(pm10_offset, 0) AS pm10_offset,
  coalesce(pm10_pm10_coeff, 0) AS pm10_pm10_coeff, coalesce(pm10_pm25_coeff, 0) AS pm10_pm25_coeff,
  coalesce(pm10_t_coeff, 0) AS pm10_t_coeff, coalesce(pm10_rh_coeff, 0) AS pm10_rh_coeff,
  coalesce(pm25_offset, 0) AS pm25_offset, coalesce(pm25_pm25_coeff, 0) AS pm25_pm25_coeff,
  coalesce(pm25_pm10_coeff, 0) AS pm25_pm10_coeff, coalesce(pm25_t_coeff, 0) AS pm25_t_coeff,
  coalesce(pm25_rh_coeff, 0) AS pm25_rh_coeff,
  f.we_zero_total, f.aux_zero_total, f.we_sens_total,
  coalesce(pm10_offset, 0) <> 0 OR coalesce(pm10_pm10_coeff, 0) <> 0 OR coalesce(pm10_pm25_coeff, 0) <> 0
   OR coalesce(pm10_t_coeff, 0) <> 0 OR coalesce(pm10_rh_coeff, 0) <> 0 OR coalesce(pm25_offset, 0) <> 0
   OR coalesce(pm25_pm25_coeff, 0) <> 0 OR coalesce(pm25_pm10_coeff, 0) <> 0 OR coalesce(pm25_t_coeff, 0) <> 0
   OR coalesce(pm25_rh_coeff, 0) <> 0 AS has_pm_model
FROM coefficients k LEFT JOIN factory_constants f USING (id)
"""


SLOT_MEANS_SQL = f"""
WITH r AS (SELECT * FROM ({REPORT_ROWS_SQL}) WHERE message IS NULL),
a AS (SELECT epoch_us(date_trunc('minute', min(srv_ts))) AS t0 FROM r),
s AS (SELECT r.*, (epoch_us(srv_ts) - a.t0) // 300000000 AS slot, a.t0 FROM r, a),
g AS (SELECT id, slot, any_value(t0) AS t0, count(*) AS n,
  CASE WHEN count(rssi) = count(*) THEN avg(rssi) END AS rssi,
  CASE WHEN count(temp) = count(*) THEN avg(temp) END AS temp,
  CASE WHEN count(humidity) = count(*) THEN avg(humidity) END AS humidity,
  CASE WHEN count(pm25) = count(*) THEN avg(pm25) END AS pm25,
  CASE WHEN count(pm10) = count(*) THEN avg(pm10) END AS pm10,
  CASE WHEN count(no2a) = count(*) THEN avg(no2a) END AS no2a,
  CASE WHEN count(no2b) = count(*) THEN avg(no2b) END AS no2b
  FROM s GROUP BY id, slot)
SELECT id, make_timestamptz(t0 + slot * 300000000) AS slot_start, rssi, temp, humidity, pm25, pm10, no2a, no2b,
  no2a - no2b AS no2diff FROM g
"""


HOURLY_CONCENTRATIONS_SQL = f"""
WITH g AS ({HOURLY_ACTIVITY_SQL}),
k AS (SELECT k.*, f.we_zero_total, f.aux_zero_total, f.we_sens_total
      FROM coefficients k LEFT JOIN factory_constants f USING (id))
SELECT k.id, g.slot_start + INTERVAL 1 HOUR AS tm,
  CASE WHEN k.we_sens_total <> 0 THEN ((g.no2a * 0.0001875 - k.we_zero_total) - (g.no2b * 0.0001875 - k.aux_zero_total)) / k.we_sens_total END AS no2_factory,
  coalesce(no2_offset, 0) + coalesce(no2_no2a_coeff, 0) * g.no2a + coalesce(no2_no2b_coeff, 0) * g.no2b
    + coalesce(no2_t_coeff, 0) * g.temp + coalesce(no2_rh_coeff, 0) * g.humidity AS no2,
  coalesce(pm10_offset, 0) + coalesce(pm10_pm10_coeff, 0) * g.pm10 + coalesce(pm10_pm25_coeff, 0) * g.pm25
    + coalesce(pm10_t_coeff, 0) * g.temp + coalesce(pm10_rh_coeff, 0) * g.humidity AS pm10,
  coalesce(pm25_offset, 0) + coalesce(pm25_pm25_coeff, 0) * g.pm25 + coalesce(pm25_pm10_coeff, 0) * g.pm10
    + coalesce(pm25_t_coeff, 0) * g.temp + coalesce(pm25_rh_coeff, 0) * g.humidity AS pm25,
  g.temp, g.humidity
FROM k LEFT JOIN g USING (id)
"""


REPORT_EXTENT_SQL = f"""
WITH r AS (SELECT * FROM ({STORED_WIFI_SQL}) WHERE id > 100)
SELECT count(DISTINCT id) AS sensors, min(srv_ts) AS start_ts, max(srv_ts) AS end_ts, count(*) AS "rows",
  (epoch_us(max(srv_ts)) - epoch_us(min(srv_ts))) // 3600000000 + 1 AS hours
FROM r
"""


CLAMP_OUTLIERS_SQL = f"""
WITH r AS (SELECT * FROM ({REPORT_ROWS_SQL}) WHERE message IS NULL),
l AS (SELECT * FROM r UNPIVOT (value FOR measure IN (rssi, temp, humidity, pm25, pm10, no2a, no2b))),
m AS (SELECT measure, median(value) AS med FROM l GROUP BY measure),
b AS (SELECT measure, med - 5 * abs(med) AS lo, med + 5 * abs(med) AS hi FROM m),
w AS (SELECT max(lo) FILTER (measure = 'rssi') AS rssi_lo, max(hi) FILTER (measure = 'rssi') AS rssi_hi,
             max(lo) FILTER (measure = 'temp') AS temp_lo, max(hi) FILTER (measure = 'temp') AS temp_hi,
             max(lo) FILTER (measure = 'humidity') AS humidity_lo, max(hi) FILTER (measure = 'humidity') AS humidity_hi,
             max(lo) FILTER (measure = 'pm25') AS pm25_lo, max(hi) FILTER (measure = 'pm25') AS pm25_hi,
             max(lo) FILTER (measure = 'pm10') AS pm10_lo, max(hi) FILTER (measure = 'pm10') AS pm10_hi,
             max(lo) FILTER (measure = 'no2a') AS no2a_lo, max(hi) FILTER (measure = 'no2a') AS no2a_hi,
             max(lo) FILTER (measure = 'no2b') AS no2b_lo, max(hi) FILTER (measure = 'no2b') AS no2b_hi FROM b)
SELECT seq, id, srv_ts,
  CASE WHEN rssi < rssi_lo THEN rssi_lo WHEN rssi > rssi_hi THEN rssi_hi ELSE rssi END AS rssi,
  CASE WHEN temp < temp_lo THEN temp_lo WHEN temp > temp_hi THEN temp_hi ELSE temp END AS temp,
  CASE WHEN humidity < humidity_lo THEN humidity_lo WHEN humidity > humidity_hi THEN humidity_hi ELSE humidity END AS humidity,
  CASE WHEN pm25 < pm25_lo THEN pm25_lo WHEN pm25 > pm25_hi THEN pm25_hi ELSE pm25 END AS pm25,
  CASE WHEN pm10 < pm10_lo THEN pm10_lo WHEN pm10 > pm10_hi THEN pm10_hi ELSE pm10 END AS pm10,
  CASE WHEN no2a < no2a_lo THEN no2a_lo WHEN no2a > no2a_hi THEN no2a_hi ELSE no2a END AS no2a,
  CASE WHEN no2b < no2b_lo THEN no2b_lo WHEN no2b > no2b_hi THEN no2b_hi ELSE no2b END AS no2b
FROM r, w
"""


REPORT_SERIES_SQL = f"""
WITH g AS ({HOURLY_ACTIVITY_SQL}),
r AS (SELECT * FROM ({REPORT_ROWS_SQL}) WHERE message IS NULL)
SELECT 'activity' AS section, measure, id, slot_start AS tm, CAST(value AS DOUBLE) AS value
FROM (SELECT id, slot_start, CAST("full" AS DOUBLE) AS "full", CAST(partial AS DOUBLE) AS partial,
             CAST(startup AS DOUBLE) AS startup FROM g)
     UNPIVOT INCLUDE NULLS (value FOR measure IN ("full", partial, startup))
UNION ALL
SELECT 'hourly', measure, id, slot_start, value
FROM (SELECT id, slot_start, temp, humidity, pm25, pm10, no2a, no2b FROM g)
     UNPIVOT INCLUDE NULLS (value FOR measure IN (temp, humidity, pm25, pm10, no2a, no2b))
UNION ALL
SELECT 'raw', measure, id, srv_ts, value
FROM (SELECT id, srv_ts, rssi, temp, humidity, pm25, pm10, no2a, no2b FROM r)
     UNPIVOT INCLUDE NULLS (value FOR measure IN (rssi, temp, humidity, pm25, pm10, no2a, no2b))
"""


LORA_HOURLY_ACTIVITY_SQL = f"""
WITH l AS (SELECT * FROM ({STORED_LORA_SQL}) WHERE NOT starts_with(hardware_serial, '-')
             AND server_time >= TIMESTAMPTZ '2025-06-03 06:30:00+00' AND server_time <= TIMESTAMPTZ '2025-06-10 06:29:59+00'),
b AS (SELECT hardware_serial, (epoch_us(server_time) - epoch_us(TIMESTAMPTZ '2025-06-03 06:30:00+00')) // 3600000000 AS slot,
        count(*) AS uplinks, avg(json_array_length(gateways)) AS gateways, avg(no2a) AS no2a, avg(no2b) AS no2b,
        avg(pm25) AS pm25, avg(pm10) AS pm10, avg(temp) AS temp, avg(humidity) AS humidity
      FROM l GROUP BY 1, 2),
g AS (SELECT hardware_serial, unnest(range(0, 168)) AS slot FROM (SELECT DISTINCT hardware_serial FROM b))
SELECT g.hardware_serial, TIMESTAMPTZ '2025-06-03 06:30:00+00' + to_microseconds(g.slot * 3600000000) AS slot_start,
  coalesce(b.uplinks, 0) AS uplinks, b.gateways, b.no2a, b.no2b, b.pm25, b.pm10, b.temp, b.humidity
FROM g LEFT JOIN b USING (hardware_serial, slot)
"""


LORA_CADENCE_VIOLATIONS_SQL = f"""
SELECT hardware_serial, count(*) FILTER (abs(uplinks - 12) > 6) AS violating_hours, count(*) AS total_hours,
  CAST(round_even(100.0 * count(*) FILTER (abs(uplinks - 12) > 6) / count(*), 0) AS DOUBLE) AS percent
FROM ({LORA_HOURLY_ACTIVITY_SQL}) GROUP BY hardware_serial HAVING count(*) FILTER (abs(uplinks - 12) > 6) > 0
"""


CORRELATION_MATRIX_SQL = f"""
WITH s AS ({SLOT_MEANS_SQL}),
l AS (SELECT id, slot_start, measure, value FROM (SELECT id, slot_start, rssi, temp, humidity, pm25, pm10, no2a, no2b, no2diff FROM s)
      UNPIVOT INCLUDE NULLS (value FOR measure IN (rssi, temp, humidity, pm25, pm10, no2a, no2b, no2diff))),
ids AS (SELECT DISTINCT id FROM s),
m AS (SELECT unnest(['rssi', 'temp', 'humidity', 'pm25', 'pm10', 'no2a', 'no2b', 'no2diff']) AS measure),
p AS (SELECT m.measure, a.id AS id_x, b.id AS id_y FROM m, ids a, ids b WHERE a.id <> b.id),
st AS (SELECT x.measure, x.id AS id_x, y.id AS id_y, count(*) AS n, corr(x.value, y.value) AS r,
              min(x.value) AS xmin, max(x.value) AS xmax, min(y.value) AS ymin, max(y.value) AS ymax
       FROM l x JOIN l y ON x.measure = y.measure AND x.slot_start = y.slot_start AND x.id <> y.id
       WHERE x.value IS NOT NULL AND y.value IS NOT NULL GROUP BY 1, 2, 3)
SELECT p.measure, p.id_x, p.id_y,
  CASE WHEN st.n >= 2 AND st.xmax > st.xmin AND st.ymax > st.ymin THEN greatest(-1.0, least(1.0, st.r)) ELSE -1.0 END AS r,
  coalesce(st.n, 0) AS n
FROM p LEFT JOIN st USING (measure, id_x, id_y)
UNION ALL
SELECT measure, id, id, 1.0, count(value) FROM l GROUP BY measure, id
"""


# One row per slot, one no2a column per sensor (a sensor has one mean per slot).
PIVOT_SENSOR_SLOTS_SQL = f"""
PIVOT (SELECT slot_start AS tm, id, no2a FROM ({SLOT_MEANS_SQL})) ON id USING first(no2a) GROUP BY tm
"""


# The activity report's own bounds: 160 hours up to the end of 9 June, local time.
_TYPED_HOURS_SQL = HOURLY_ACTIVITY_SQL.replace("2025-06-10 06:29:59", "2025-06-09 21:59:59").replace("range(0, 168)", "range(0, 160)")


ACTIVITY_REPORT_SQL = f"""
WITH h AS ({_TYPED_HOURS_SQL}),
n AS (SELECT id, CAST(sum("full") AS BIGINT) AS "full", CAST(sum(partial) AS BIGINT) AS partial, CAST(sum(startup) AS BIGINT) AS startup,
        round_even(100.0 * count(*) FILTER (abs("full" - 60) > 30) / count(*), 0) AS off
      FROM h GROUP BY id),
m AS (SELECT id, avg(no2a) FILTER ("full" > 0) AS no2a, avg(no2b) FILTER ("full" > 0) AS no2b, avg(temp) FILTER ("full" > 0) AS temp,
        avg(humidity) FILTER ("full" > 0) AS humidity, avg(pm25) FILTER ("full" > 0) AS pm25, avg(pm10) FILTER ("full" > 0) AS pm10
      FROM h GROUP BY id)
SELECT coalesce(k.id, n.id) AS id, trim(k.sensorname) AS sensorname, coalesce(n."full", 0) AS "full", coalesce(n.partial, 0) AS partial,
  coalesce(n.startup, 0) AS startup, CAST(n.off AS DOUBLE) AS off_cadence_pct,
  coalesce(no2_offset, 0) + coalesce(no2_no2a_coeff, 0) * m.no2a + coalesce(no2_no2b_coeff, 0) * m.no2b
    + coalesce(no2_t_coeff, 0) * m.temp + coalesce(no2_rh_coeff, 0) * m.humidity + 0 * k.id AS no2,
  coalesce(pm10_offset, 0) + coalesce(pm10_pm10_coeff, 0) * m.pm10 + coalesce(pm10_pm25_coeff, 0) * m.pm25
    + coalesce(pm10_t_coeff, 0) * m.temp + coalesce(pm10_rh_coeff, 0) * m.humidity + 0 * k.id AS pm10,
  coalesce(pm25_offset, 0) + coalesce(pm25_pm25_coeff, 0) * m.pm25 + coalesce(pm25_pm10_coeff, 0) * m.pm10
    + coalesce(pm25_t_coeff, 0) * m.temp + coalesce(pm25_rh_coeff, 0) * m.humidity + 0 * k.id AS pm25
FROM coefficients k FULL JOIN n USING (id) LEFT JOIN m ON m.id = coalesce(k.id, n.id)
"""
