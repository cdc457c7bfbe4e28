"""Periods in which a kit's readings must not be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.operators.forwarding import STARTUP_MESSAGE


def untrusted_periods(stored: DataFrame, exclusions: DataFrame, placements: DataFrame, warmup_hours: int = 4, min_id: int = 100) -> DataFrame:
    """Merged periods per kit with their reasons and the number of readings in them.

    A kit isn't trusted while it warms up after a startup (``warmup``), during listed
    exclusions (``excluded``) and while it is taken away (``away``).  Periods include
    their start and not their end; an open end is NULL.  Periods that overlap or touch
    become one.
    """
    rows = stored.filter(F.col("id") > min_id).select("id", "srv_ts", "message")
    starts = rows.filter(F.col("message") == STARTUP_MESSAGE)
    warmup = starts.select("id", F.col("srv_ts").alias("start_ts"), (F.col("srv_ts") + F.make_interval(hours=F.lit(warmup_hours))).alias("end_ts"),
                           F.lit("warmup").alias("reason"))
    excluded = exclusions.select("id", "start_ts", "end_ts", F.lit("excluded").alias("reason"))
    following = F.lead("from_ts").over(Window.partitionBy("id").orderBy("from_ts"))
    away = placements.dropDuplicates(["id", "from_ts"]).withColumn("end_ts", following).filter("lat IS NULL AND lon IS NULL AND site IS NULL").select(
        "id", F.col("from_ts").alias("start_ts"), "end_ts", F.lit("away").alias("reason"))
    periods = warmup.unionByName(excluded).unionByName(away).filter((F.col("id") > min_id) & (F.col("end_ts").isNull() | (F.col("end_ts") > F.col("start_ts"))))
    order = Window.partitionBy("id").orderBy("start_ts")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    # an open period swallows everything after it
    opens = (F.col("start_ts") > F.max("end_ts").over(before)) & (F.count_if(F.col("end_ts").isNull()).over(before) == 0)
    grouped = periods.withColumn("_opens", F.coalesce(opens, F.lit(False)).cast("int")).withColumn("_group", F.sum("_opens").over(
        order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = grouped.groupBy("id", "_group").agg(
        F.min("start_ts").alias("start_ts"), F.when(F.count_if(F.col("end_ts").isNull()) == 0, F.max("end_ts")).alias("end_ts"),
        F.array_join(F.array_sort(F.collect_set("reason")), ",").alias("reasons")).drop("_group")
    # one row per kit with all its periods, so that each reading meets its kit's list once
    lists = merged.groupBy("id").agg(F.collect_list(F.struct("start_ts", "end_ts")).alias("_periods"))
    ts = F.col("srv_ts")
    inside = F.filter("_periods", lambda p: (ts >= p["start_ts"]) & (p["end_ts"].isNull() | (ts < p["end_ts"])))
    counts = rows.filter("message IS NULL").join(lists, "id").select("id", F.get(inside, F.lit(0))["start_ts"].alias("start_ts")).filter(
        "start_ts IS NOT NULL").groupBy("id", "start_ts").agg(F.count("*").alias("readings"))
    return merged.join(counts, ["id", "start_ts"], "left").select(
        "id", "start_ts", "end_ts", "reasons", F.coalesce("readings", F.lit(0)).cast("long").alias("readings"))
