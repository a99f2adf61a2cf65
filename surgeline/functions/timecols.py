"""Zone-free calendar and clock expressions on ``timestamp_ntz`` columns.

All helpers keep wall-clock time: they never go through the session time zone (``date_trunc`` on
``timestamp_ntz`` does, and is an hour off across a daylight-saving gap), so results do not depend
on where the job runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def day_start(ts) -> Column:
    """Midnight of the day of ``ts`` as ``timestamp_ntz``."""
    return F.to_date(_c(ts)).cast("timestamp_ntz")


def floor_hours(ts, hours: int) -> Column:
    """Floor ``ts`` to a multiple of ``hours`` after midnight (3 gives the 3-hour buckets)."""
    c = _c(ts)
    return day_start(c) + F.make_dt_interval(F.lit(0), F.floor(F.hour(c) / hours) * hours)


def floor_minutes(ts, minutes: int) -> Column:
    """Floor ``ts`` to a multiple of ``minutes`` within its hour (15 gives the reporting marks)."""
    c = _c(ts)
    return day_start(c) + F.make_dt_interval(F.lit(0), F.hour(c), F.floor(F.minute(c) / minutes) * minutes)


def day_of(ts) -> Column:
    return F.to_date(_c(ts))


def day_before_midnight(ts) -> Column:
    """Day of ``ts - 1 second``: a midnight belongs to the day that ends there."""
    return F.to_date(_c(ts) - F.expr("INTERVAL 1 SECOND"))


def month_label(d) -> Column:
    """English three-letter month, 'Jan' .. 'Dec'."""
    return F.date_format(_c(d), "MMM")


def weekday_label(d) -> Column:
    """English three-letter weekday, 'Mon' .. 'Sun'."""
    return F.date_format(_c(d), "E")


def iso_weekday(d) -> Column:
    """1 = Monday .. 7 = Sunday."""
    return F.weekday(_c(d)) + 1


def week_monday_first(d) -> Column:
    """Week of year with Monday as first day; days before the first Monday are week 0 (00..53)."""
    c = _c(d)
    return F.floor((F.dayofyear(c) - 1 + 7 - F.weekday(c)) / 7).cast("int")


def week_of_seven_days(d) -> Column:
    """Number of complete 7-day periods since 1 January, plus one (1..53)."""
    c = _c(d)
    return (F.floor((F.dayofyear(c) - 1) / 7) + 1).cast("int")


_STAMP_RE = r"^\d{4}-\d{2}-\d{2}%s\d{2}:\d{2}:\d{2}%s\z"


def parse_wall_clock(text, separator: str = " ", fraction: bool = True) -> Column:
    """Parse ``yyyy-MM-dd<sep>HH:mm:ss[.fffffff]`` text into ``timestamp_ntz`` without any time zone.

    Fractional seconds (any number of digits when ``fraction``) are truncated to microseconds.
    Text in any other layout, or naming an impossible date or time, gives null.
    """
    c = _c(text)
    pattern = _STAMP_RE % (separator, r"(?:\.\d+)?" if fraction else "")

    def part(start: int, length: int = 2) -> Column:
        return F.substring(c, start, length)

    # In text that fits the pattern every part has its fixed place.
    ok = c.rlike(pattern)
    micros = F.rpad(part(21, 6), 6, "0") if fraction else F.lit("000000")
    seconds = F.concat(part(18), F.lit("."), micros).cast("decimal(8,6)")
    stamp = F.call_function("try_make_timestamp_ntz", part(1, 4).cast("int"), part(6).cast("int"),
                            part(9).cast("int"), part(12).cast("int"), part(15).cast("int"), seconds)
    return F.when(ok & (part(18).cast("int") < 60), stamp)
