"""Where kits stood when: readings per place, the NO2 map and the effect of moves.

A placement holds from its ``from_ts`` until the kit's next one.  A placement
without position and site means that the kit was taken away.  Placements are a
hand-kept list, small beside the readings, so each kit's history travels with its
readings instead of sorting all readings by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.geo import EARTH_RADIUS_M, haversine_m
from sensorlake.operators.calibration import station_hourly_clean

PLACE = ("from_ts", "site", "lat", "lon")


def locate_readings(stored: DataFrame, placements: DataFrame) -> DataFrame:
    """Each stored row of a numbered kit with the placement that held at that time.

    All of ``from_ts, site, lat, lon`` are NULL before the kit's first placement;
    while a kit was taken away only ``from_ts`` is set.
    """
    history = placements.groupBy("id").agg(F.sort_array(F.collect_set(F.struct(*PLACE))).alias("_places"))
    rows = stored.filter(F.col("id") > 0).select("seq", "id", "srv_ts").join(history, "id", "left")
    past = F.filter("_places", lambda p: p["from_ts"] <= F.col("srv_ts"))
    return rows.select("seq", "id", "srv_ts", F.try_element_at(past, F.lit(-1)).alias("_p")).select(
        "seq", "id", "srv_ts", *[F.col(f"_p.{c}").alias(c) for c in PLACE])


def stays(placements: DataFrame) -> DataFrame:
    """Placements with their end ``to_ts`` (NULL for a kit's last one), without the times a kit was away."""
    kit = Window.partitionBy("id").orderBy("from_ts")
    held = placements.dropDuplicates(["id", "from_ts"]).select("id", *PLACE, F.lead("from_ts").over(kit).alias("to_ts"))
    return held.filter(F.coalesce("site", F.col("lat").cast("string"), F.col("lon").cast("string")).isNotNull())


def _cells_around(lat: str, lon: str, radius_m: float, cell: float):
    """Grid cells whose centre may lie within the radius, as an array of ``(cell_y, cell_x)``."""
    angle = radius_m / EARTH_RADIUS_M
    dlat = F.lit(angle) * F.lit(57.29577951308232)
    dlon = F.degrees(F.asin(F.least(F.lit(1.0), F.sin(F.lit(angle)) / F.greatest(F.cos(F.radians(lat)), F.lit(1e-9)))))

    def span(centre: str, reach):
        return F.sequence(*[F.floor((F.col(centre) + sign * reach) / cell).cast("long") for sign in (-1, 1)])

    return F.flatten(F.transform(span(lat, dlat), lambda y: F.transform(
        span(lon, dlon), lambda x: F.struct(y.alias("cell_y"), x.alias("cell_x")))))


def no2_map(hourly: DataFrame, placements: DataFrame, radius_m: float = 1000.0, cell: float = 0.005) -> DataFrame:
    """NO2 per hour and map cell, weighted by inverse squared distance to the kits around.

    ``hourly`` holds ``id, hour, kit_no2``.  A kit counts in an hour that lies wholly
    in a stay with a known position.  The cells around a position are found once
    per stay; hours only look them up.
    """
    known = stays(placements).filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    near = known.select("*", F.explode(_cells_around("lat", "lon", radius_m, cell)).alias("_c")).select(
        "id", "from_ts", "to_ts", "_c.*", *[((F.col(f"_c.{c}") + 0.5) * cell).alias(f"_{c}") for c in ("cell_y", "cell_x")],
        F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))
    near = near.withColumn("_d", haversine_m("_lat", "_lon", "_cell_y", "_cell_x")).filter(F.col("_d") <= radius_m)
    around = near.groupBy("id", "from_ts", "to_ts").agg(F.collect_list(F.struct(
        "cell_y", "cell_x", F.pow(F.greatest("_d", F.lit(1.0)), -2.0).alias("w"))).alias("_cells"))
    placed = hourly.filter(F.col("kit_no2").isNotNull()).join(around, "id").filter(
        (F.col("from_ts") <= F.col("hour")) & (F.col("to_ts").isNull() | (F.col("to_ts") >= F.col("hour") + F.expr("INTERVAL 1 HOUR"))))
    sums = placed.select("hour", "kit_no2", F.inline("_cells")).groupBy("hour", "cell_y", "cell_x").agg(
        (F.sum(F.col("w") * F.col("kit_no2")) / F.sum("w")).alias("_mean"), F.min("kit_no2").alias("_low"),
        F.max("kit_no2").alias("_high"), F.count("*").alias("kits"))
    return sums.select(
        "hour", "cell_y", "cell_x", ((F.col("cell_y") + 0.5) * cell).alias("lat"), ((F.col("cell_x") + 0.5) * cell).alias("lon"),
        F.greatest("_low", F.least("_high", "_mean")).alias("no2"), "kits")


def move_bias(hourly: DataFrame, station_hourly: DataFrame, placements: DataFrame, hours: int = 48) -> DataFrame:
    """How far a kit's NO2 shifted, against the mean of all stations, from one stay to the next.

    ``hourly`` holds ``id, hour, kit_no2``.  Compares the last ``hours`` of the
    previous stay with the first of the new one; only clock hours wholly inside
    count.  The compared hours are listed per stay and joined by kit and hour.
    """
    city = station_hourly_clean(station_hourly, ["no2"]).groupBy(F.col("tm").alias("hour")).agg(F.avg("value").alias("_city"))
    diffs = hourly.join(city, "hour").select("id", "hour", (F.col("kit_no2") - F.col("_city")).alias("_diff"))
    kit = Window.partitionBy("id").orderBy("from_ts")
    moves = stays(placements).select("id", "from_ts", "to_ts", F.lag("from_ts").over(kit).alias("_from"),
                                     F.lag("to_ts").over(kit).alias("_to")).filter(F.col("_from").isNotNull())
    span = F.expr(f"INTERVAL {hours} HOURS")

    hour = F.expr("INTERVAL 1 HOUR")

    def clock_hours(start, end, after: bool):
        first = F.date_trunc("hour", start + F.expr("INTERVAL 3599999999 MICROSECONDS"))
        last = F.date_trunc("hour", end) - hour
        listed = F.when(first <= last, F.sequence(first, last, hour)).otherwise(F.array().cast("array<timestamp>"))
        return F.transform(listed, lambda h: F.struct(h.alias("hour"), F.lit(after).alias("after")))

    compared = F.concat(clock_hours(F.greatest("_from", F.col("_to") - span), F.col("_to"), False),
                        clock_hours(F.col("from_ts"), F.least("to_ts", F.col("from_ts") + span), True))
    listed = moves.select("id", "from_ts", F.explode_outer(compared).alias("_h")).select("id", "from_ts", "_h.*")
    found = listed.join(diffs, ["id", "hour"], "left").groupBy("id", "from_ts").agg(
        *[F.count(F.when(side, F.col("_diff"))).alias(f"hours_{name}") for name, side in (("before", ~F.col("after")), ("after", F.col("after")))],
        *[F.avg(F.when(side, F.col("_diff"))).alias(name) for name, side in (("before", ~F.col("after")), ("after", F.col("after")))])
    return found.select("*", (F.col("after") - F.col("before")).alias("shift"))
