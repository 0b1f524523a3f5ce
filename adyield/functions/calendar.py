"""Calendar attributes and time-zone-free time arithmetic."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from adyield import config


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_week_num(day: Column | str) -> Column:
    """Sunday 0 .. Saturday 6."""
    return (F.dayofweek(_col(day)) - 1).cast("int")


def date_attributes(day: Column | str) -> list[Column]:
    """The eight descriptive columns of a calendar day."""
    d = _col(day)
    dow = day_of_week_num(d)
    return [
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.monthname(d).alias("month_name"),
        F.dayofmonth(d).alias("day"),
        dow.alias("day_of_week_num"),
        F.dayname(d).alias("day_of_week_name"),
        dow.isin(0, 6).alias("is_weekend"),
    ]


def calendar_key(
    day: Column | str,
    start: _dt.date = config.CALENDAR_START,
    days: int = config.CALENDAR_DAYS,
) -> Column:
    """Surrogate key of ``day`` in the generated calendar, -1 when outside or NULL.

    The calendar numbers consecutive days from 1, so the key is the day offset
    plus one; no lookup join against the calendar table is needed.
    """
    offset = F.datediff(_col(day), F.lit(start))
    return F.when((offset >= 0) & (offset < days), (offset + 1).cast("bigint")).otherwise(
        F.lit(-1).cast("bigint")
    )


def epoch_seconds_wall_clock(ts_ntz: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00 of a timestamp without zone, read as UTC."""
    c = _col(ts_ntz)
    return (
        F.unix_date(F.to_date(c)).cast("bigint") * 86400
        + F.hour(c) * 3600
        + F.minute(c) * 60
        + F.second(c)
    )


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))
