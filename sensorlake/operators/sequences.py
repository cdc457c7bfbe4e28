"""Order-dependent operations that never put a whole device history in one task.

A window partitioned by device alone would send a chatty device's entire
history to one task.  Here rows are windowed per (device, time chunk); the row
before the first row of a chunk comes from a small per-chunk summary table (last
row of the nearest earlier chunk with data), joined on (device, chunk).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_row(df: DataFrame, keys, order, chunk: str, cols, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` for each of ``cols``: the value on the previous row in
    ``order`` within ``keys`` (NULL on the first row of each key).

    ``chunk`` is a column that is non-decreasing in ``order`` (for example a time
    bucket); windows run per ``keys + [chunk]``.
    """
    keys, order, cols = list(keys), list(order), list(cols)
    carried = list(dict.fromkeys(cols + order))
    w = Window.partitionBy(*keys, chunk).orderBy(*order)
    local = df.select("*", *[F.lag(c).over(w).alias(f"_lag_{c}") for c in carried],
                      (F.row_number().over(w) == 1).alias("_first"))
    last = df.groupBy(*keys, chunk).agg(
        F.max_by(F.struct(*carried), F.struct(*order)).alias("_last"))
    wc = Window.partitionBy(*keys).orderBy(chunk)
    before = last.select(*keys, chunk, F.lag("_last").over(wc).alias("_before"))
    j = local.join(before, keys + [chunk], "left")
    out = [F.col(c) for c in df.columns]
    for c in cols:
        out.append(F.when(F.col("_first"), F.col("_before").getField(c))
                   .otherwise(F.col(f"_lag_{c}")).alias(prefix + c))
    return j.select(*out)
