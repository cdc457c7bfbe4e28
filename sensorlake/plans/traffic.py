"""Jobs over the road travel-time feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import traffic as ops
from sensorlake.plans.common import ARCHIVE_AS_OF, AS_OF, table
from sensorlake.plans.calibration import SITE_HOURLY_NO2_SQL
from sensorlake.sources.tables import read_table


def import_traffic(spark: SparkSession, base: str) -> DataFrame:
    return ops.import_traffic(read_table(spark, base, "traffic_snapshots"))


def archive_traffic(spark: SparkSession, base: str, as_of: str = ARCHIVE_AS_OF) -> DataFrame:
    return ops.archive_plan(import_traffic(spark, base), as_of)


def traffic_hourly_speed(spark: SparkSession, base: str) -> DataFrame:
    return ops.hourly_speed(import_traffic(spark, base))


def traffic_site_no2(spark: SparkSession, base: str, radius_m: float = 300.0) -> DataFrame:
    """Hourly traffic on the roads near each site next to the site's calibrated NO2."""
    from sensorlake.plans.calibration import site_hourly_no2

    rows = import_traffic(spark, base)
    pairs = ops.site_segments(rows, table(spark, base, "locations"), radius_m)
    return ops.traffic_site_no2(ops.hourly_speed(rows), pairs, site_hourly_no2(spark, base))


def feed_freshness(spark: SparkSession, base: str, as_of: str = AS_OF) -> DataFrame:
    return ops.feed_freshness(import_traffic(spark, base), as_of)


def traffic_import_log(spark: SparkSession, base: str) -> DataFrame:
    """What became of the features of every traffic snapshot."""
    return ops.import_log(read_table(spark, base, "traffic_snapshots"))


# DuckDB statements over views named like the tables, stating what the jobs above
# return; the tests compare each job with its statement.


# Features with typed fields; a feature is stored only if all required ones are there.
TRAFFIC_FEATURES_SQL = r"""
WITH d AS (
  SELECT snapshot_id, body FROM traffic_snapshots
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.features') = 'ARRAY'
), f AS (
  SELECT d.snapshot_id, CAST(e.key AS BIGINT) AS pos, e.value AS feat
  FROM d, json_each(d.body, '$.features') AS e
), p AS (
  SELECT snapshot_id, pos,
    substr(feat->>'$.properties.Id', 1, 100) AS id,
    TRY_CAST(feat->>'$.properties.Timestamp' AS TIMESTAMPTZ) AS timestmp,
    substr(feat->>'$.properties.Name', 1, 100) AS name,
    substr(feat->>'$.properties.Type', 1, 10) AS type,
    TRY_CAST(trim(feat->>'$.properties.Length') AS INTEGER) AS length,
    TRY_CAST(trim(feat->>'$.properties.Traveltime') AS INTEGER) AS traveltime,
    TRY_CAST(trim(feat->>'$.properties.Velocity') AS INTEGER) AS velocity,
    feat->>'$.geometry.type' AS gtype,
    TRY_CAST(json_extract(feat, '$.geometry.coordinates') AS DOUBLE[][]) AS coords
  FROM f
), w AS (
  SELECT *, gtype || '(' || array_to_string(list_transform(coords, lambda pt: array_to_string(
      list_transform(pt, lambda x: regexp_replace(CAST(x AS VARCHAR), '\.0$', '')), ' ')), ',') || ')' AS coordinates
  FROM p
)
SELECT *, coalesce(gtype IS NOT NULL AND len(coords) > 0 AND id IS NOT NULL AND timestmp IS NOT NULL AND name IS NOT NULL
                   AND type IS NOT NULL AND length IS NOT NULL, false) AS ok
FROM w
"""


IMPORT_TRAFFIC_SQL = f"""
SELECT id, timestmp, arg_min(name, (snapshot_id, pos)) AS name, arg_min(type, (snapshot_id, pos)) AS type,
  arg_min(length, (snapshot_id, pos)) AS length, arg_min(traveltime, (snapshot_id, pos)) AS traveltime,
  arg_min(velocity, (snapshot_id, pos)) AS velocity, arg_min(coordinates, (snapshot_id, pos)) AS coordinates
FROM ({TRAFFIC_FEATURES_SQL}) WHERE ok
GROUP BY id, timestmp
"""


TRAFFIC_IMPORT_LOG_SQL = f"""
WITH f AS ({TRAFFIC_FEATURES_SQL}),
k AS (SELECT *, ok AND row_number() OVER (PARTITION BY ok, id, timestmp ORDER BY snapshot_id, pos) = 1 AS kept FROM f)
SELECT s.snapshot_id, any_value(s.fetched_ts) AS fetched_ts,
  any_value(coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.features') = 'ARRAY' END, false)) AS readable,
  count(k.pos) AS features, count(k.pos) FILTER (k.kept) AS stored, count(k.pos) FILTER (k.ok AND NOT k.kept) AS repeated,
  count(k.pos) FILTER (NOT k.ok) AS skipped
FROM traffic_snapshots s LEFT JOIN k USING (snapshot_id) GROUP BY s.snapshot_id
"""


TRAFFIC_HOURLY_SPEED_SQL = f"""
SELECT id, date_trunc('hour', timestmp) AS hour, count(*) AS n, avg(traveltime) AS mean_traveltime,
  avg(velocity) FILTER (velocity >= 0) AS mean_velocity
FROM ({IMPORT_TRAFFIC_SQL}) GROUP BY id, date_trunc('hour', timestmp)
"""


ARCHIVE_TRAFFIC_SQL = f"""
SELECT id, timestmp, timestmp < TIMESTAMPTZ '2025-06-09 12:00:00+00' AS archived,
  CASE WHEN timestmp < TIMESTAMPTZ '2025-06-09 12:00:00+00' THEN 'traveltime_20250609' END AS archive
FROM ({IMPORT_TRAFFIC_SQL})
"""


FEED_FRESHNESS_SQL = f"""
WITH n AS (SELECT max(timestmp) AS newest FROM ({IMPORT_TRAFFIC_SQL}) WHERE timestmp <= TIMESTAMPTZ '2025-06-12 12:00:00+00')
SELECT newest, CAST(floor((epoch(TIMESTAMPTZ '2025-06-12 12:00:00+00') - epoch(newest)) / 60) AS BIGINT) AS age_min,
  floor((epoch(TIMESTAMPTZ '2025-06-12 12:00:00+00') - epoch(newest)) / 60) > 10
  AND floor((epoch(TIMESTAMPTZ '2025-06-12 12:00:00+00') - epoch(newest)) / 60) < 120 AS alert
FROM n
"""


TRAFFIC_SITE_NO2_SQL = f"""
WITH t AS ({IMPORT_TRAFFIC_SQL}),
p AS (SELECT id, unnest(string_split(regexp_extract(coordinates, '\\((.*)\\)', 1), ',')) AS pt
      FROM (SELECT DISTINCT id, coordinates FROM t)),
xy AS (SELECT id, TRY_CAST(split_part(trim(pt), ' ', 2) AS DOUBLE) AS lat,
              TRY_CAST(split_part(trim(pt), ' ', 1) AS DOUBLE) AS lon FROM p),
c AS (SELECT site, avg(lat) AS lat, avg(lon) AS lon FROM locations
      WHERE kind = 'wifi' AND site IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL GROUP BY site),
pairs AS (SELECT DISTINCT c.site, xy.id FROM xy, c
          WHERE xy.lat IS NOT NULL AND xy.lon IS NOT NULL
            AND 2 * 6371000.0 * asin(least(1.0, sqrt(pow(sin(radians(c.lat - xy.lat) / 2), 2)
                + cos(radians(xy.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lon - xy.lon) / 2), 2)))) <= 300),
n AS (SELECT site, hour, count(*) AS segments, avg(mean_traveltime) AS mean_traveltime,
             avg(mean_velocity) AS mean_velocity
      FROM ({TRAFFIC_HOURLY_SPEED_SQL}) JOIN pairs USING (id) GROUP BY site, hour),
s AS ({SITE_HOURLY_NO2_SQL})
SELECT n.site, n.hour, n.segments, n.mean_traveltime, n.mean_velocity, s.n_sensors, s.mean_no2
FROM n JOIN s USING (site, hour)
"""
