"""Time helpers for ``timestamp_ntz`` columns that never consult the session
time zone.

Event times are UTC wall-clock values without a zone. ``date_trunc`` would turn
them into zoned timestamps, so buckets are rebuilt from their fields instead.
"""

from __future__ import annotations

import calendar
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"


def to_datetime(value) -> datetime:
    """Accept a datetime, a date or ISO text and return a naive datetime."""
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    text = str(value).strip().replace("T", " ")
    return datetime.fromisoformat(text)


def to_date(value) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return to_datetime(value).date()


def add_months(moment: datetime, months: int) -> datetime:
    """Calendar month arithmetic, clamping the day like SQL's add_months."""
    month0 = moment.month - 1 + months
    year = moment.year + month0 // 12
    month = month0 % 12 + 1
    day = min(moment.day, calendar.monthrange(year, month)[1])
    return moment.replace(year=year, month=month, day=day)


def add_years(moment: datetime, years: int) -> datetime:
    return add_months(moment, 12 * years)


def ntz(value) -> Column:
    """A ``timestamp_ntz`` literal (foldable, so it reaches the file scan)."""
    moment = to_datetime(value)
    return F.expr(f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'")


def date_lit(value) -> Column:
    return F.expr(f"DATE '{to_date(value).isoformat()}'")


def window_filter(col: Column, start, end, end_inclusive: bool = False) -> Column:
    """start <= col < end (or <= end)."""
    upper = col <= ntz(end) if end_inclusive else col < ntz(end)
    return (col >= ntz(start)) & upper


def hour_start(ts: Column) -> Column:
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def minute_start(ts: Column) -> Column:
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.minute(ts), F.lit(0))


def day_start(ts: Column) -> Column:
    return F.to_date(ts).cast("timestamp_ntz")


def week_start_date(d: Column) -> Column:
    """Monday of the ISO week of a date."""
    return F.trunc(d, "week")


def month_start_date(d: Column) -> Column:
    return F.trunc(d, "month")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 (fraction dropped)."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def from_epoch_seconds(seconds: Column) -> Column:
    """Inverse of :func:`epoch_seconds` for whole seconds."""
    return F.timestamp_add("SECOND", seconds.cast("long"), ntz(EPOCH))


def seconds_between(start: Column, end: Column) -> Column:
    """Second boundaries crossed from ``start`` to ``end``."""
    return epoch_seconds(end) - epoch_seconds(start)


def minutes_between(start: Column, end: Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``."""
    return F.floor(epoch_seconds(end) / 60).cast("long") - F.floor(epoch_seconds(start) / 60).cast("long")


def day_of_week0(d: Column) -> Column:
    """Day of week with Sunday 0 to Saturday 6."""
    return F.dayofweek(d) - 1


def seconds_of(delta: timedelta) -> int:
    return int(delta.total_seconds())


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00, fraction of a second kept."""
    frac = (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long") - F.second(ts).cast("long") * 1_000_000
    return epoch_seconds(ts) * 1_000_000 + frac
