"""Time parsing for dumps and report arguments."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from sensorlake.session import use_utc


def parse_timestamp(text: Column, whole_seconds: bool = False) -> Column:
    """Timestamp text with an optional offset (``Z``, ``+02``, ``+0200``,
    ``+02:00``); NULL when it does not parse.  ``whole_seconds`` drops the
    fraction, as the report and the monitors do."""
    t = F.trim(text)
    # a bare two-digit offset is written out in full so every form parses alike
    t = F.regexp_replace(t, r"([+-]\d{2})$", "$1:00")
    ts = t.try_cast("timestamp")
    return F.date_trunc("second", ts) if whole_seconds else ts


def report_bound(text: Column, is_end: bool, tz: str = "Europe/Amsterdam") -> Column:
    """A report bound given as ``dd-MM-yyyy`` or ``dd-MM-yyyy HH:mm`` in local
    time, as a UTC timestamp.  A date-only end means the end of that local day:
    one second before the next local midnight (23 or 25 hours on a summer-time
    change).  NULL when the text matches neither form."""
    t = F.trim(text)
    with_time = F.try_to_timestamp(t, F.lit("dd-MM-yyyy HH:mm"))
    date_only = F.try_to_timestamp(t, F.lit("dd-MM-yyyy"))
    if is_end:
        next_midnight = F.to_utc_timestamp(F.date_add(date_only, 1).cast("timestamp"), tz)
        date_only_utc = next_midnight - F.expr("INTERVAL 1 SECOND")
    else:
        date_only_utc = F.to_utc_timestamp(date_only, tz)
    return F.coalesce(F.to_utc_timestamp(with_time, tz), date_only_utc)


def check_bounds(start: Column, end: Column) -> Column:
    """``end``, or an error when it lies before ``start``."""
    return F.when(end < start, F.raise_error(F.lit("report end lies before its start")).cast("timestamp")) \
        .otherwise(end)


def report_bounds(spark: SparkSession, start: str, end: str, tz: str = "Europe/Amsterdam") -> tuple:
    """Both report bounds as typed, as UTC time text; an empty bound is ``None`` (open).

    Refuses bounds that can't be read and an end before the start.
    """
    texts = [(text or "").strip() for text in (start, end)]
    found = use_utc(spark).range(1).select(*[F.date_format(report_bound(F.lit(t), is_end, tz), "yyyy-MM-dd HH:mm:ss").alias(n)
                                    for t, is_end, n in zip(texts, (False, True), ("start", "end"))]).first()
    for text, value in zip(texts, found):
        if text and value is None:
            raise ValueError(f"can't read the report bound {text!r}; expected dd-mm-yyyy or dd-mm-yyyy hh:mm")
    if found.start and found.end and found.end < found.start:
        raise ValueError("report end lies before its start")
    return tuple(found)
