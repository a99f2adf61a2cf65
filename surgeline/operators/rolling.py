"""Rolling statistics on a regular time grid.

A window of grid time ``t`` covers ``[t - window, t]`` with both ends included, so an event lying
exactly on a grid mark belongs to ``window / step + 1`` windows and any other event to
``window / step`` windows. Instead of a range join of events against the grid (a nested loop),
each event is expanded to the few grid times whose window holds it; the statistic then becomes a
plain grouped aggregate on ``(group, time)`` that Spark combines map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgeline.functions.timecols import floor_hours

# Rank tolerance of the approximate median, as a share of the window's row count.
APPROX_RANK_ERROR = 0.01
# Windows smaller than this get the exact median from the approximate summary.
EXACT_BELOW_ROWS = 100


def grid_bounds(date_start: dt.date, date_end: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """First and last grid time: 00:00 of ``date_start`` and 00:00 of the day after ``date_end``."""
    lo = dt.datetime.combine(date_start, dt.time())
    hi = dt.datetime.combine(date_end + dt.timedelta(days=1), dt.time())
    return lo, hi


def expand_to_grid(events: DataFrame, ts_col: str, grid_lo: dt.datetime, grid_hi: dt.datetime,
                   step_hours: int = 3, window_hours: int = 24, time_col: str = "time") -> DataFrame:
    """One row per (event, grid time whose inclusive window holds the event)."""
    if 24 % step_hours or window_hours % step_hours:
        raise ValueError("step_hours must divide 24 and window_hours")
    ts = F.col(ts_col)
    step = F.make_dt_interval(F.lit(0), F.lit(step_hours))
    floor_ts = floor_hours(ts, step_hours)
    first = F.when(floor_ts == ts, floor_ts).otherwise(floor_ts + step)
    last = floor_hours(ts + F.make_dt_interval(F.lit(0), F.lit(window_hours)), step_hours)
    lo, hi = F.lit(grid_lo).cast("timestamp_ntz"), F.lit(grid_hi).cast("timestamp_ntz")
    window_span = F.make_dt_interval(F.lit(0), F.lit(window_hours))
    return (events
            .where(ts.isNotNull() & (ts >= lo - window_span) & (ts <= hi))
            .withColumn(time_col, F.explode(F.sequence(first, last, step)))
            .where((F.col(time_col) >= lo) & (F.col(time_col) <= hi)))


def _approx_median(value: Column, accuracy: int) -> Column:
    """Median with bounded rank error; exact (middle value or mean of the two middle values) for
    windows under ``EXACT_BELOW_ROWS`` rows, where the summary still holds every value."""
    v = value.cast("double")
    # The two middle order statistics: p=0.5 gives rank ceil(n/2); just above 0.5 gives floor(n/2)+1.
    mids = F.percentile_approx(v, F.array(F.lit(0.5), F.lit(0.5 + 1e-9)), accuracy)
    n = F.count(v)
    return F.when(n < EXACT_BELOW_ROWS, (mids[0] + mids[1]) / 2).otherwise(mids[0])


def rolling_median(events: DataFrame, ts_col: str, value_col: str, group_cols: list[str],
                   grid_lo: dt.datetime, grid_hi: dt.datetime, step_hours: int = 3,
                   window_hours: int = 24, approx: bool = False,
                   out_col: str = "medianval") -> DataFrame:
    """Median of ``value_col`` per group and grid time over the inclusive rolling window.

    Empty windows give no row. ``approx=True`` bounds the rank error by 1% of the window size
    (exact for small windows) so the per-window state stays a fixed-size summary however long
    the window's rows are.
    """
    expanded = expand_to_grid(events, ts_col, grid_lo, grid_hi, step_hours, window_hours)
    v = F.col(value_col)
    if approx:
        accuracy = int(round(2 / APPROX_RANK_ERROR)) * 100
        stat = _approx_median(v, accuracy)
    else:
        stat = F.median(v.cast("double"))
    return (expanded.where(v.isNotNull())
            .groupBy("time", *group_cols)
            .agg(stat.alias(out_col)))
