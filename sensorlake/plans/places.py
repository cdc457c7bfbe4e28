"""Jobs over the places where kits stood."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import places as ops
from sensorlake.operators.calibration import kit_hourly_no2
from sensorlake.plans.calibration import STATION_HOURLY_CLEAN_SQL
from sensorlake.plans.common import stored_wifi, table
from sensorlake.plans.ingest import STORED_WIFI_SQL


def locate_readings(spark: SparkSession, base: str) -> DataFrame:
    """Each stored WiFi reading with the place where its kit stood."""
    return ops.locate_readings(stored_wifi(spark, base), table(spark, base, "placements"))


def _hourly(spark: SparkSession, base: str) -> DataFrame:
    return kit_hourly_no2(stored_wifi(spark, base), table(spark, base, "coefficients"))


def no2_map(spark: SparkSession, base: str) -> DataFrame:
    """Hourly NO2 map of the city between the kits, where they stood at the time."""
    return ops.no2_map(_hourly(spark, base), table(spark, base, "placements"))


def move_bias(spark: SparkSession, base: str) -> DataFrame:
    """Shift of each kit's NO2 level after it was moved or put back."""
    return ops.move_bias(_hourly(spark, base), table(spark, base, "station_hourly"), table(spark, base, "placements"))


# DuckDB statements over views named like the tables, stating what the jobs above
# return; the tests compare each job with its statement.

LOCATE_READINGS_SQL = f"""
WITH r AS (SELECT seq, id, srv_ts FROM ({STORED_WIFI_SQL}) WHERE id > 0)
SELECT r.seq, r.id, r.srv_ts, p.from_ts, p.site, p.lat, p.lon
FROM r ASOF LEFT JOIN (SELECT DISTINCT * FROM placements) p ON r.id = p.id AND r.srv_ts >= p.from_ts
"""

KIT_HOURLY_NO2_SQL = f"""
SELECT r.id, date_trunc('hour', r.srv_ts) AS hour,
  avg(coalesce(c.no2_offset, 0) + coalesce(c.no2_no2a_coeff, 0) * r.no2a + coalesce(c.no2_no2b_coeff, 0) * r.no2b
      + coalesce(c.no2_t_coeff, 0) * r.temp + coalesce(c.no2_rh_coeff, 0) * r.humidity) AS kit_no2
FROM ({STORED_WIFI_SQL}) r JOIN coefficients c USING (id)
WHERE r.id > 0 AND r.message IS NULL AND r.rssi IS NOT NULL
  AND list_bool_and([x IS NOT NULL AND NOT isnan(x) FOR x IN [r.temp, r.humidity, r.pm25, r.pm10, r.no2a, r.no2b]])
GROUP BY r.id, date_trunc('hour', r.srv_ts)
"""

STAYS_SQL = """
SELECT * FROM (SELECT *, lead(from_ts) OVER (PARTITION BY id ORDER BY from_ts) AS to_ts FROM (SELECT DISTINCT * FROM placements))
WHERE coalesce(site, CAST(lat AS VARCHAR), CAST(lon AS VARCHAR)) IS NOT NULL
"""

NO2_MAP_SQL = f"""
WITH k AS (SELECT h.hour, h.kit_no2, s.lat, s.lon FROM ({KIT_HOURLY_NO2_SQL}) h JOIN ({STAYS_SQL}) s
           ON s.id = h.id AND s.from_ts <= h.hour AND (s.to_ts IS NULL OR s.to_ts >= h.hour + INTERVAL 1 HOUR)
           WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL),
c AS (SELECT k.*, CAST(floor(lat / 0.005) AS BIGINT) + y AS cell_y, CAST(floor(lon / 0.005) AS BIGINT) + x AS cell_x
      FROM k, range(-4, 5) a(y), range(-8, 9) b(x)),
d AS (SELECT *, 2 * 6371000.0 * asin(least(1.0, sqrt(pow(sin(radians((cell_y + 0.5) * 0.005 - lat) / 2), 2)
          + cos(radians(lat)) * cos(radians((cell_y + 0.5) * 0.005)) * pow(sin(radians((cell_x + 0.5) * 0.005 - lon) / 2), 2)))) AS m
      FROM c)
SELECT hour, cell_y, cell_x, (cell_y + 0.5) * 0.005 AS lat, (cell_x + 0.5) * 0.005 AS lon,
  sum(kit_no2 / pow(greatest(m, 1), 2)) / sum(1 / pow(greatest(m, 1), 2)) AS no2, count(*) AS kits
FROM d WHERE m <= 1000 GROUP BY hour, cell_y, cell_x
"""

MOVE_BIAS_SQL = f"""
WITH s AS (SELECT id, from_ts, to_ts, lag(from_ts) OVER w AS p_from, lag(to_ts) OVER w AS p_to
           FROM ({STAYS_SQL}) WINDOW w AS (PARTITION BY id ORDER BY from_ts)),
c AS (SELECT tm AS hour, avg(value) AS city FROM ({STATION_HOURLY_CLEAN_SQL}) WHERE pollutant = 'no2' GROUP BY tm),
d AS (SELECT id, hour, kit_no2 - city AS diff FROM ({KIT_HOURLY_NO2_SQL}) JOIN c USING (hour)),
j AS (SELECT s.id, s.from_ts, d.diff,
        d.hour >= greatest(s.p_from, s.p_to - INTERVAL 48 HOUR) AND d.hour + INTERVAL 1 HOUR <= s.p_to AS b,
        d.hour >= s.from_ts AND d.hour + INTERVAL 1 HOUR <= least(coalesce(s.to_ts, 'infinity'), s.from_ts + INTERVAL 48 HOUR) AS a
      FROM s LEFT JOIN d USING (id) WHERE s.p_from IS NOT NULL)
SELECT id, from_ts, count(diff) FILTER (b) AS hours_before, count(diff) FILTER (a) AS hours_after,
  avg(diff) FILTER (b) AS before, avg(diff) FILTER (a) AS after, avg(diff) FILTER (a) - avg(diff) FILTER (b) AS shift
FROM j GROUP BY id, from_ts
"""
