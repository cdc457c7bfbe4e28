"""Agreement between sensors: five-minute slot means and pairwise correlation.

Correlating every pair of sensors is quadratic in the fleet.  Rather than a
self-join that would emit one row per pair and slot, sensors are hashed into
blocks, and their values travel as one row per sensor, measure and day.  Each pair
of blocks meets in one task, which takes in one day after the other and keeps the
pairs' sufficient statistics (count, sums, sums of squares and products, min and
max), computed with NumPy matrix products.  So only values are shuffled, not
statistics, each once per block, and memory is bounded by ``block_size`` no matter
how large the fleet or history grows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions.stats import t_test_p_value
from sensorlake.schemas import MEASURES
from sensorlake.session import pickle_by_value

pickle_by_value(__name__)

SLOT_US = 5 * 60 * 1_000_000
CORR_MEASURES = MEASURES + ("no2diff",)

# Sample size at which a correlation of 0.75 has a standard error of 0.05:
# ceil(2 + (1 - 0.75^2) / 0.05^2).
MIN_SHARED_SLOTS = 177


def slot_means(rows: DataFrame, minutes: int = 5) -> DataFrame:
    """Means per sensor and slot over non-status rows; one missing value voids
    that measure's slot mean.  Slots are anchored at the earliest row, truncated
    to the minute (computed once as a scalar subquery)."""
    width = minutes * 60 * 1_000_000
    data = rows.filter(F.col("message").isNull())
    # the anchor is a one-row aggregate attached to every row by a broadcast
    # equi-join on a constant key, inside the same plan as the means
    anchor = data.agg(F.unix_micros(F.date_trunc("minute", F.min("srv_ts"))).alias("_anchor")) \
        .withColumn("_k", F.lit(1))
    binned = data.withColumn("_k", F.lit(1)).join(F.broadcast(anchor), "_k")
    slot = F.floor((F.unix_micros("srv_ts") - F.col("_anchor")) / F.lit(width)).cast("long")
    binned = binned.withColumn("slot", slot)
    agg = binned.groupBy("id", "slot").agg(
        F.first("_anchor").alias("_anchor"),
        F.count(F.lit(1)).alias("_rows"),
        *[F.avg(c).alias(f"_m_{c}") for c in MEASURES],
        *[F.count(c).alias(f"_n_{c}") for c in MEASURES],
    )
    means = {c: F.when(F.col(f"_n_{c}") == F.col("_rows"), F.col(f"_m_{c}")) for c in MEASURES}
    start = F.timestamp_micros(F.col("_anchor") + F.col("slot") * F.lit(width))
    return agg.select("id", start.alias("slot_start"), *[means[c].alias(c) for c in MEASURES],
                      (means["no2a"] - means["no2b"]).alias("no2diff"))


_STATS = T.StructType([
    T.StructField("measure", T.StringType()),
    T.StructField("id_a", T.LongType()),
    T.StructField("id_b", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("sx", T.DoubleType()),
    T.StructField("sy", T.DoubleType()),
    T.StructField("sxx", T.DoubleType()),
    T.StructField("syy", T.DoubleType()),
    T.StructField("sxy", T.DoubleType()),
    T.StructField("xmin", T.DoubleType()),
    T.StructField("xmax", T.DoubleType()),
    T.StructField("ymin", T.DoubleType()),
    T.StructField("ymax", T.DoubleType()),
])


_GROUP = ["measure", "bi", "bj"]


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """Rows of each chunk of a block pair together, also where they come in several batches."""
    key, parts = None, []
    for rows in batches:
        for found, part in rows.groupby([*_GROUP, "chunk"], sort=False):
            if parts and found != key:
                yield key, pd.concat(parts)
                parts = []
            key = found
            parts.append(part)
    if parts:
        yield key, pd.concat(parts)


def _matrix(rows: pd.DataFrame, ids: np.ndarray, slots: int) -> np.ndarray:
    """Slot by sensor table of one chunk, NaN where a sensor has no value."""
    x = np.full((slots, len(ids)), np.nan)
    if len(rows):
        column = np.repeat(np.searchsorted(ids, rows["id"].to_numpy()), rows["at"].map(len))
        x[np.concatenate(rows["at"].to_list()), column] = np.concatenate(rows["value"].to_list())
    return x


def _shared_extremes(x: np.ndarray, y: np.ndarray, n: np.ndarray, sx: np.ndarray, sxx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``low[a, b]`` and ``high[a, b]``: extremes of series a of ``x`` over the slots where b of ``y`` has a value too.

    They only serve to tell a constant series from one that varies, so a pair whose sums
    leave no doubt that it varies gets infinite ones.
    """
    low, high = np.full(n.shape, np.inf), np.full(n.shape, -np.inf)
    varies = n * sxx - sx * sx > 1e-9 * n * sxx
    low[varies], high[varies] = -np.inf, np.inf
    one = n == 1
    low[one] = high[one] = sx[one]
    doubtful = (n > 1) & ~varies
    there = ~np.isnan(y)
    for a in np.flatnonzero(doubtful.any(axis=1)):
        others = np.flatnonzero(doubtful[a])
        shared = there[:, others] & ~np.isnan(x[:, a, None])
        low[a, others] = np.where(shared, x[:, a, None], np.inf).min(axis=0)
        high[a, others] = np.where(shared, x[:, a, None], -np.inf).max(axis=0)
    return low, high


def _pair_stats(slots: int):
    """Sufficient statistics of every sensor pair, from rows sorted by measure, block pair and chunk."""

    def stats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for (measure, bi, bj), chunks in groupby(_chunks(batches), key=lambda c: c[0][:3]):
            _, members = next(chunks)
            a, b = (np.sort(members.loc[members["block"] == k, "id"].to_numpy()) for k in (bi, bj))
            sums = np.zeros((6, len(a), len(b)))
            low, high = (np.full((2, len(a), len(b)), end) for end in (np.inf, -np.inf))
            for _, rows in chunks:
                x = _matrix(rows[rows["block"] == bi], a, slots)
                y = x if bi == bj else _matrix(rows[rows["block"] == bj], b, slots)
                in_x, in_y = (~np.isnan(v) * 1.0 for v in (x, y))
                x0, y0 = (np.nan_to_num(v) for v in (x, y))
                part = np.stack([in_x.T @ in_y, x0.T @ in_y, in_x.T @ y0, (x0 * x0).T @ in_y, in_x.T @ (y0 * y0), x0.T @ y0])
                n, sx, sy, sxx, syy, _ = part
                sums += part
                ends_x, ends_y = _shared_extremes(x, y, n, sx, sxx), _shared_extremes(y, x, n.T, sy.T, syy.T)
                low = np.minimum(low, [ends_x[0], ends_y[0].T])
                high = np.maximum(high, [ends_x[1], ends_y[1].T])
            ia, ib = np.nonzero(a[:, None] < b if bi == bj else np.ones((len(a), len(b)), bool))
            n, sx, sy, sxx, syy, sxy = sums[:, ia, ib]
            (xmin, ymin), (xmax, ymax) = low[:, ia, ib], high[:, ia, ib]
            swap = a[ia] > b[ib]

            def ordered(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                return np.where(swap, other, one), np.where(swap, one, other)

            found = {"measure": measure, "n": n.astype("int64"), "sxy": sxy}
            for names, values in ((("id_a", "id_b"), (a[ia], b[ib])), (("sx", "sy"), (sx, sy)), (("sxx", "syy"), (sxx, syy)),
                                  (("xmin", "ymin"), (xmin, ymin)), (("xmax", "ymax"), (xmax, ymax))):
                found |= zip(names, ordered(*values))
            if len(ia):
                yield pd.DataFrame(found)[_STATS.names]

    return stats


def pairwise_correlation(slots: DataFrame, measures=CORR_MEASURES, block_size: int = 512,
                         chunk_slots: int = 288, min_n: int = MIN_SHARED_SLOTS,
                         alpha: float = 0.05) -> DataFrame:
    """Pearson ``r`` and shared-slot count ``n`` for every sensor pair ``a < b`` and
    measure, with the two-sided p-value and the sample-size and significance flags.

    Pairs that never overlap have ``n = 0``.  ``r`` is NULL when ``n < 2`` or
    either side is constant over the shared slots; ``p`` is NULL when ``r`` is
    NULL or ``n < 3``.
    """
    measures = list(measures)
    ids = slots.select("id").distinct()
    n_blocks = ids.select(F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(block_size)))
                          .cast("int")).scalar()
    # Centre each sensor's series: Pearson is shift-invariant and centred sums lose
    # no precision to cancellation.
    wide = slots.select("id", F.floor(F.unix_micros("slot_start") / F.lit(SLOT_US)).cast("long").alias("slot"),
                        *[F.col(c).cast("double").alias(c) for c in measures])
    centre = wide.groupBy("id").agg(*[F.avg(c).alias(f"_mu_{c}") for c in measures])
    at = F.pmod("slot", F.lit(chunk_slots)).cast("int").alias("at")
    points = [F.collect_list(F.when(F.col(c).isNotNull(), F.struct(at, (F.col(c) - F.col(f"_mu_{c}")).alias("value")))).alias(c) for c in measures]
    packed = wide.join(centre, "id").groupBy("id", F.floor(F.col("slot") / F.lit(chunk_slots)).cast("long").alias("chunk")).agg(*points) \
        .unpivot(["id", "chunk"], measures, "measure", "points").filter(F.size("points") > 0)
    # Membership rows, before all chunks, make every pair of a block pair appear, even
    # when the two series never overlap.
    members = ids.select("id", F.lit(None).cast("long").alias("chunk"), F.explode(F.array(*[F.lit(m) for m in measures])).alias("measure"),
                         F.lit(None).cast(packed.schema["points"].dataType).alias("points"))
    block = F.pmod(F.xxhash64("id"), n_blocks).cast("int")
    spread = packed.unionByName(members).select(
        "id", F.coalesce("chunk", F.lit(-1 << 62)).alias("chunk"), "measure", F.col("points.at").alias("at"), F.col("points.value").alias("value"),
        block.alias("block"), F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("other"))
    spread = spread.select("measure", F.least("block", "other").alias("bi"), F.greatest("block", "other").alias("bj"),
                           "chunk", "id", "block", "at", "value")
    total = spread.repartition(*_GROUP).sortWithinPartitions(*_GROUP, "chunk").mapInPandas(_pair_stats(chunk_slots), _STATS)
    n = F.col("n")
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vy = F.col("syy") - F.col("sy") * F.col("sy") / n
    cxy = F.col("sxy") - F.col("sx") * F.col("sy") / n
    defined = (n >= 2) & (F.col("xmax") > F.col("xmin")) & (F.col("ymax") > F.col("ymin")) \
        & (vx > 0) & (vy > 0)
    r = F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cxy / F.sqrt(vx * vy))))
    out = total.select("measure", "id_a", "id_b", r.alias("r"), n.cast("long").alias("n"))
    out = out.withColumn("p", F.when(F.col("r").isNotNull() & (n >= 3),
                                     t_test_p_value(F.col("r"), F.col("n"))))
    return out.select("measure", "id_a", "id_b", "r", "n", "p",
                      (n < min_n).alias("too_few"),
                      F.coalesce(F.col("p") > alpha, F.lit(False)).alias("not_significant"))


def correlation_matrix(pairs: DataFrame, slots: DataFrame, measures=CORR_MEASURES,
                       fill: float = -1.0) -> DataFrame:
    """Symmetric long-form matrix with its diagonal; undefined ``r`` shown as ``fill``.

    Built from the pair table mirrored, plus one diagonal row per sensor whose
    ``n`` is the number of slots with a value.
    """
    # both orders from one row, so that the pairs are computed once
    orders = F.array(*[F.struct(F.col(x).alias("id_x"), F.col(y).alias("id_y")) for x, y in (("id_a", "id_b"), ("id_b", "id_a"))])
    off = pairs.select("measure", F.inline(orders), F.coalesce("r", F.lit(fill)).alias("r"), "n")
    diag = slots.select("id", *[F.col(c).cast("double") for c in measures]).unpivot(
        ["id"], list(measures), "measure", "value").groupBy("measure", "id").agg(
        F.count("value").alias("n")).select(
        "measure", F.col("id").alias("id_x"), F.col("id").alias("id_y"),
        F.lit(1.0).alias("r"), "n")
    return off.unionByName(diag)


def pivot_sensor_slots(slots: DataFrame, measure: str = "no2a", ids=None) -> DataFrame:
    """Time x sensor table of one measure's slot means, one column per sensor."""
    g = slots.groupBy(F.col("slot_start").alias("tm"))
    p = g.pivot("id", ids) if ids is not None else g.pivot("id")
    return p.agg(F.first(measure))
