"""Jobs over captured raw signals of the kits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import signals as ops
from sensorlake.plans.common import table
from sensorlake.plans.report import HOURLY_ACTIVITY_SQL, hourly_activity


def parse_serial_frames(spark: SparkSession, base: str) -> DataFrame:
    return ops.parse_serial_frames(table(spark, base, "log_lines"))


def pulse_occupancy(spark: SparkSession, base: str) -> DataFrame:
    return ops.pulse_occupancy(table(spark, base, "dust_pulses"))


def dust_counts(spark: SparkSession, base: str) -> DataFrame:
    return ops.dust_counts(pulse_occupancy(spark, base))


def block_average(spark: SparkSession, base: str) -> DataFrame:
    return ops.block_average(table(spark, base, "adc_samples"))


def hourly_pm_mass(spark: SparkSession, base: str) -> DataFrame:
    return ops.hourly_pm_mass(hourly_activity(spark, base))


# DuckDB statements over views named like the tables, stating what the jobs above
# return; the tests compare each job with its statement.


BLOCK_AVERAGE_SQL = r"""
WITH s AS (SELECT DISTINCT id, seq, op1, op2 FROM adc_samples)
SELECT id, (seq - 1) // 32 AS block,
  CASE WHEN count(op1) = 32 THEN CAST(floor(sum(op1) / 32) AS BIGINT) END AS no2a,
  CASE WHEN count(op2) = 32 THEN CAST(floor(sum(op2) / 32) AS BIGINT) END AS no2b
FROM s GROUP BY id, (seq - 1) // 32 HAVING count(*) = 32
"""


PARSE_SERIAL_FRAMES_SQL = r"""
WITH f AS (
  SELECT TRY_CAST(substr(source, 8) AS BIGINT) AS id, line_no,
         regexp_extract(line, '^--ESP:([^:#]*):([^:#]*):([^:#]*):([^:#]*):([^:#]*):([^:#]*)#$',
                        ['t', 'h', 'a', 'b', 'p10', 'p25']) AS g
  FROM log_lines WHERE starts_with(source, 'serial-')
    AND regexp_full_match(line, '--ESP:[^:#]*:[^:#]*:[^:#]*:[^:#]*:[^:#]*:[^:#]*#'))
SELECT id, line_no, TRY_CAST(g.t AS DOUBLE) AS temp, TRY_CAST(g.h AS DOUBLE) AS humidity,
  TRY_CAST(g.a AS DOUBLE) AS no2a, TRY_CAST(g.b AS DOUBLE) AS no2b,
  TRY_CAST(g.p10 AS DOUBLE) AS pm10, TRY_CAST(g.p25 AS DOUBLE) AS pm25
FROM f
"""


HOURLY_PM_MASS_SQL = f"""
SELECT id, slot_start,
  pm25 * 3531.5 * (4.0 / 3.0) * pi() * pow(0.44e-6, 3) * 1.65e12 AS pm25_mass,
  pm10 * 3531.5 * (4.0 / 3.0) * pi() * pow(2.6e-6, 3) * 1.65e12 AS pm10_mass
FROM ({HOURLY_ACTIVITY_SQL})
"""


PULSE_OCCUPANCY_SQL = r"""
WITH s AS (SELECT DISTINCT id, channel, t_us, level FROM dust_pulses),
k AS (SELECT *, lag(level) OVER (PARTITION BY id, channel ORDER BY t_us) AS prev FROM s),
e AS (SELECT id, channel, t_us, level FROM k WHERE prev IS NULL OR prev <> level),
p AS (SELECT *, lag(level) OVER (PARTITION BY id, channel ORDER BY t_us) AS sl,
             lag(t_us) OVER (PARTITION BY id, channel ORDER BY t_us) AS st FROM e)
SELECT id, channel, t_us // 30000000 AS "window", CAST(sum(t_us - st) AS BIGINT) AS low_us,
  sum(t_us - st) / 300000.0 AS ratio
FROM p WHERE level = 1 AND sl = 0 GROUP BY id, channel, t_us // 30000000
"""


DUST_COUNTS_SQL = f"""
WITH o AS ({PULSE_OCCUPANCY_SQL}),
w AS (SELECT id, "window", coalesce(max(ratio) FILTER (channel = 'P1'), 0) AS r1,
             coalesce(max(ratio) FILTER (channel = 'P2'), 0) AS r2 FROM o GROUP BY id, "window")
SELECT id, "window",
  1.1 * pow(r2, 3) - 3.8 * pow(r2, 2) + 520 * r2 + 0.62 AS pm10,
  (1.1 * pow(r1, 3) - 3.8 * pow(r1, 2) + 520 * r1 + 0.62) - (1.1 * pow(r2, 3) - 3.8 * pow(r2, 2) + 520 * r2 + 0.62) AS pm25
FROM w
"""
