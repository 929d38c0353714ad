"""Wall-clock time expressions.

Trip times are ``timestamp_ntz``: clock readings with no zone. Every
expression here works on calendar fields only, so the session time zone never
moves a value (``date_trunc`` would pass through it and can shift a
daylight-saving hour).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_WEEK = 168


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_bucket(ts: Column | str) -> Column:
    """Floor a timestamp to its clock hour, as ``timestamp_ntz``."""
    ts = _col(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts),
                                F.hour(ts), F.lit(0), F.lit(0))


def hours_between(lo: Column | str, hi: Column | str) -> Column:
    """Whole clock hours from bucket ``lo`` to bucket ``hi`` (``hi >= lo``)."""
    lo, hi = _col(lo), _col(hi)
    return (F.datediff(F.to_date(hi), F.to_date(lo)) * 24
            + F.hour(hi) - F.hour(lo))


def weekday(ts: Column | str) -> Column:
    """Weekday with Monday 0 and Sunday 6 (``dayofweek`` starts on Sunday 1)."""
    return F.weekday(_col(ts)).cast("int")


def week_slot(ts: Column | str) -> Column:
    """Hour of the week, 0 for Monday 00:00 to 167 for Sunday 23:00."""
    ts = _col(ts)
    return weekday(ts) * 24 + F.hour(ts)


def hourly_buckets(lo: Column | str, hi: Column | str) -> Column:
    """Array of every hour bucket from ``lo`` to ``hi``, both included.

    ``sequence`` over ``timestamp_ntz`` steps in wall-clock hours, so no
    daylight-saving hour is skipped or repeated whatever the session time
    zone. The array holds one element per hour of the span, which is what
    the series returns for that key anyway.
    """
    return F.sequence(_col(lo), _col(hi), F.expr("INTERVAL 1 HOUR"))


def parse_wall_clock(text: Column | str) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' with an optional fraction; null otherwise."""
    text = _col(text)
    well_formed = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$")
    return F.when(well_formed, text.try_cast("timestamp_ntz"))


def month_start(year: Column, month: Column) -> Column:
    return F.make_date(year, month, F.lit(1))
