"""Jobs behind the live map: current conditions, snapshot feed, latest readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import current as ops
from sensorlake.plans.common import AS_OF, stored_lora, stored_wifi, table
from sensorlake.plans.ingest import STORED_LORA_SQL, STORED_WIFI_SQL


def current_conditions(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    return ops.current_conditions(stored_wifi(spark, base), table(spark, base, "coefficients"), as_of)


def snapshot_json(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    return ops.snapshot_json(current_conditions(spark, base, as_of))


def lora_current_conditions(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    return ops.lora_current_conditions(stored_lora(spark, base), table(spark, base, "registry"), as_of)


def latest_reading(spark: SparkSession, base: str) -> DataFrame:
    return ops.latest_reading(stored_wifi(spark, base), table(spark, base, "coefficients"))


# DuckDB statements over views named like the tables, stating what the jobs above
# return; the tests compare each job with its statement.

# Current conditions at 2025-06-12 12:00 UTC.
CURRENT_CONDITIONS_SQL = f"""
WITH s AS ({STORED_WIFI_SQL}),
c AS (SELECT * REPLACE (
        CASE WHEN isnan(temp) THEN NULL ELSE temp END AS temp,
        CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
        CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END AS pm10,
        CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END AS pm25,
        CASE WHEN isnan(no2a) THEN NULL ELSE no2a END AS no2a,
        CASE WHEN isnan(no2b) THEN NULL ELSE no2b END AS no2b)
      FROM s WHERE srv_ts <= TIMESTAMPTZ '2025-06-12 12:00:00+00'),
w AS (SELECT * FROM c WHERE srv_ts > TIMESTAMPTZ '2025-06-12 11:00:00+00' AND temp IS NOT NULL),
last AS (SELECT id, max(srv_ts) AS srv_ts FROM c GROUP BY id),
means AS (SELECT id, avg(rssi) AS rssi, avg(temp) AS temp, avg(humidity) AS humidity, avg(pm10) AS pm10,
                 avg(pm25) AS pm25, avg(no2a) AS no2a, avg(no2b) AS no2b FROM w GROUP BY id),
z AS (SELECT l.id, l.srv_ts, coalesce(m.rssi, 0) AS rssi, coalesce(m.temp, 0) AS temp,
             coalesce(m.humidity, 0) AS humidity, coalesce(m.pm10, 0) AS pm10, coalesce(m.pm25, 0) AS pm25,
             coalesce(m.no2a, 0) AS no2a, coalesce(m.no2b, 0) AS no2b
      FROM last l LEFT JOIN means m USING (id))
SELECT z.id, k.sensorname, z.srv_ts,
  round(z.rssi, 2) AS rssi, round(z.temp, 2) AS temp, round(z.humidity, 2) AS humidity,
  round(z.pm10, 2) AS pm10, round(z.pm25, 2) AS pm25, round(z.no2a, 2) AS no2a, round(z.no2b, 2) AS no2b,
  round(coalesce(k.no2_offset, 0) + coalesce(k.no2_no2a_coeff, 0) * z.no2a + coalesce(k.no2_no2b_coeff, 0) * z.no2b
        + coalesce(k.no2_t_coeff, 0) * z.temp + coalesce(k.no2_rh_coeff, 0) * z.humidity, 2) AS no2,
  round(coalesce(k.pm10_offset, 0) + coalesce(k.pm10_pm10_coeff, 0) * z.pm10 + coalesce(k.pm10_pm25_coeff, 0) * z.pm25
        + coalesce(k.pm10_t_coeff, 0) * z.temp + coalesce(k.pm10_rh_coeff, 0) * z.humidity, 2) AS pm10_ug,
  round(coalesce(k.pm25_offset, 0) + coalesce(k.pm25_pm25_coeff, 0) * z.pm25 + coalesce(k.pm25_pm10_coeff, 0) * z.pm10
        + coalesce(k.pm25_t_coeff, 0) * z.temp + coalesce(k.pm25_rh_coeff, 0) * z.humidity, 2) AS pm25_ug
FROM z JOIN coefficients k USING (id)
"""


LATEST_READING_SQL = f"""
WITH r AS (SELECT * FROM ({STORED_WIFI_SQL}) WHERE temp IS NOT NULL AND NOT isnan(temp)),
b AS (SELECT id, arg_min(seq, (-epoch_us(srv_ts), seq)) AS seq FROM r GROUP BY id)
SELECT r.id, r.seq, r.srv_ts, r.rssi, r.temp, r.humidity, r.pm10, r.pm25, r.no2a, r.no2b,
  coalesce(k.no2_offset, 0) AS no2_offset, coalesce(k.no2_no2a_coeff, 0) AS no2_no2a_coeff,
  coalesce(k.no2_no2b_coeff, 0) AS no2_no2b_coeff, coalesce(k.no2_t_coeff, 0) AS no2_t_coeff,
  coalesce(k.no2_rh_coeff, 0) AS no2_rh_coeff
FROM b JOIN r USING (id, seq) JOIN coefficients k USING (id)
"""


LORA_CURRENT_CONDITIONS_SQL = f"""
WITH l AS (SELECT * FROM ({STORED_LORA_SQL})
           WHERE NOT starts_with(hardware_serial, '-') AND server_time <= TIMESTAMPTZ '2025-06-12 12:00:00+00'),
a AS (SELECT hardware_serial, max(server_time) AS last_seen,
        count(*) FILTER (server_time > TIMESTAMPTZ '2025-06-12 11:00:00+00' AND temp IS NOT NULL AND NOT isnan(temp)) AS uplinks,
        {", ".join(f"avg(CASE WHEN isnan({c}) THEN NULL ELSE {c} END) FILTER (server_time > TIMESTAMPTZ '2025-06-12 11:00:00+00' AND temp IS NOT NULL AND NOT isnan(temp)) AS {c}" for c in ("no2a", "no2b", "pm25", "pm10", "temp", "humidity"))}
      FROM l GROUP BY hardware_serial),
r AS (SELECT device_address AS hardware_serial, arg_max(device_id, position) AS device_id,
             arg_max(params, position) AS params FROM registry GROUP BY device_address)
SELECT a.hardware_serial, r.device_id, a.last_seen, a.uplinks,
  round(a.no2a, 2) AS no2a, round(a.no2b, 2) AS no2b, round(a.pm25, 2) AS pm25, round(a.pm10, 2) AS pm10,
  round(a.temp, 2) AS temp, round(a.humidity, 2) AS humidity,
  round(coalesce(r.params['no2_offset'], 0) + coalesce(r.params['no2_no2a_coeff'], 0) * a.no2a
        + coalesce(r.params['no2_no2b_coeff'], 0) * a.no2b + coalesce(r.params['no2_t_coeff'], 0) * a.temp
        + coalesce(r.params['no2_rh_coeff'], 0) * a.humidity, 2) AS no2
FROM a JOIN r USING (hardware_serial)
"""


SNAPSHOT_JSON_SQL = f"""
SELECT id, CAST(json_object(
  'id', CAST(id AS VARCHAR), 'sensorname', sensorname,
  'srv_ts', strftime(srv_ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || '+00',
  'rssi', CAST(rssi AS VARCHAR), 'temp', CAST(temp AS VARCHAR), 'pm10', CAST(pm10_ug AS VARCHAR),
  'pm25', CAST(pm25_ug AS VARCHAR), 'no2', CAST(no2 AS VARCHAR), 'humidity', CAST(humidity AS VARCHAR)) AS VARCHAR) AS json
FROM ({CURRENT_CONDITIONS_SQL})
"""
