"""Row selections shared by the jobs: real devices, time ranges, status rows,
active sensors and rule-based validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.current import ts_lit


def real_devices(df: DataFrame, min_id: int = 100, inclusive: bool = False, id_col: str = "id") -> DataFrame:
    """Drop test and quarantine ids: ``id > min_id`` for reports, ``>=`` for feeds.
    Text ids (LoRa serials) are real unless they start with ``-``."""
    col = F.col(id_col)
    if dict(df.dtypes)[id_col] == "string":
        return df.filter(~col.startswith("-"))
    return df.filter(col >= min_id if inclusive else col > min_id)


def time_range(df: DataFrame, start=None, end=None, closed: str = "both", ts_col: str = "srv_ts") -> DataFrame:
    """Rows with ``ts_col`` between optional bounds; ``closed`` is ``both``
    (report), ``right`` (snapshot), ``left`` (daily feed) or ``neither``."""
    ts = F.col(ts_col)
    if start is not None:
        df = df.filter(ts >= ts_lit(start) if closed in ("both", "left") else ts > ts_lit(start))
    if end is not None:
        df = df.filter(ts <= ts_lit(end) if closed in ("both", "right") else ts < ts_lit(end))
    return df


def drop_status_rows(df: DataFrame, exact: str | None = None) -> DataFrame:
    """Drop status rows: every row with a message, or only rows whose message is
    exactly ``exact`` (as forwarding does with ``Sensor startup``)."""
    if exact is None:
        return df.filter(F.col("message").isNull())
    return df.filter(~F.col("message").eqNullSafe(F.lit(exact)))


def active_only(df: DataFrame, active, id_col: str = "id") -> DataFrame:
    """Rows of the sensors in ``active`` (a DataFrame with ``id_col``, or one id)."""
    if isinstance(active, DataFrame):
        return df.join(active.select(id_col).distinct(), id_col, "left_semi")
    return df.filter(F.col(id_col) == F.lit(active))


def validate_rows(df: DataFrame, rules) -> DataFrame:
    """Add ``reject_reason``: the name of the first rule whose condition holds,
    NULL when the row passes.  ``rules`` is an ordered list of ``(name, Column)``
    (NOT NULL, number format, range, length or encoding checks); the run never
    stops on a bad row, and callers split accepted and rejected rows with one
    filter each."""
    reason: Column | None = None
    for name, cond in rules:
        c = F.coalesce(cond, F.lit(False))
        reason = F.when(c, F.lit(name)) if reason is None else reason.when(c, F.lit(name))
    return df.withColumn("reject_reason", reason if reason is not None else F.lit(None).cast("string"))
