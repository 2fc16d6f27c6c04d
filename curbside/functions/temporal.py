"""Calendar keys of a pickup: weekday, hour, band, month and trip duration."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names, Monday first (weekday 0).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

SECONDS_PER_DAY = 86400


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once for each row.

    An expression that stands in several places is computed in each of them, and within a function over an array again
    for every element.
    """
    return F.transform(F.array(value), use)[0]


def trip_seconds(pickup, dropoff) -> Column:
    """Whole seconds from pickup to drop-off, truncated toward zero."""
    return F.timestamp_diff("SECOND", col(pickup), col(dropoff))


def trip_minutes(pickup, dropoff, wrap_days: bool = False) -> Column:
    """Elapsed minutes from whole seconds.

    With ``wrap_days`` whole days are dropped (seconds modulo one day), so a
    trip of 24 h 10 min lasts 10 minutes.
    """
    secs = trip_seconds(pickup, dropoff)
    if wrap_days:
        secs = F.pmod(secs, F.lit(SECONDS_PER_DAY))
    return secs.cast("double") / F.lit(60.0)


def pickup_weekday(ts) -> Column:
    """0 = Monday to 6 = Sunday."""
    return F.weekday(col(ts))


def pickup_hour(ts) -> Column:
    return F.hour(col(ts))


def hour_band(hour, bands: int = 6) -> Column:
    """Band index of an hour: the day cut into ``bands`` equal blocks."""
    if 24 % bands:
        raise ValueError("bands must divide 24")
    return F.floor(col(hour) / F.lit(24 // bands)).cast("int")


def band_label(band, bands: int = 6) -> Column:
    """'0-4 hours' ... '20-24 hours' (end exclusive)."""
    width = 24 // bands
    b = col(band)
    return F.format_string("%d-%d hours", b * width, b * width + width)


def weekday_name(weekday) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), col(weekday) + 1)


def month_label(ts) -> Column:
    """Calendar month as 'yyyy-MM'."""
    return F.date_format(col(ts), "yyyy-MM")


def local_time(ts_utc, tz: str) -> Column:
    """A UTC wall-clock timestamp_ntz converted to wall-clock time in ``tz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), col(ts_utc))


def wall_clock(moment) -> Column:
    """A literal for a naive datetime; unlike a plain literal it doesn't depend on the session's time zone."""
    return F.lit(None if moment is None else moment.isoformat(sep=" ")).cast("timestamp_ntz")
