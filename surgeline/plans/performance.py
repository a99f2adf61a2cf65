"""Performance series and breach labels.

Two operational signals are tracked on a regular 3-hour grid: the time admitted emergency
patients spend in the department, and the delay from the ambulance response clock start to the
first resource allocated. Each grid time gets the median over the preceding 24 hours; a breach is
flagged where both medians exceed their thresholds, and the flag at each midnight becomes the
daily breach label used by the forecast models.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgeline.functions.timecols import day_before_midnight, parse_wall_clock
from surgeline.operators.asof import asof_join
from surgeline.operators.rolling import grid_bounds, rolling_median
from surgeline.operators.runs import unbroken_runs
from surgeline.plans.sqltext import sql_list
from surgeline.settings import AE_SITES, AMBULANCE_CCG

AE_THRESHOLD_MIN = 420
AMBULANCE_THRESHOLD_MIN = 10
AMBULANCE_OUTCOMES = ("See & Treat", "See & Convey")
AMBULANCE_COLOUR = "Category 2"


def ae_departures(visits: DataFrame, sites: Sequence[str] | None,
                  date_end: dt.date | None = None) -> DataFrame:
    """Admitted visits (decision to admit recorded) at ``sites`` departing on or before ``date_end``.

    ``sites=None`` keeps every site and ``date_end=None`` sets no bound. ``departed_at`` joins the
    departure date with the HH:mm:ss part of the departure time; rows with a missing field or an
    invalid time are dropped. Repeated rows stay repeated.
    """
    cond = F.col("decision_to_admit_date").isNotNull()
    if sites is not None:
        cond = cond & F.col("site").isin(list(sites))
    if date_end is not None:
        cond = cond & (F.col("departure_date") <= F.lit(date_end))
    required = ["site", "departure_time_since_arrival", "departure_date", "departure_time"]
    for c in required:
        cond = cond & F.col(c).isNotNull()
    text = F.concat(F.col("departure_date").cast("string"), F.lit(" "),
                    F.substring("departure_time", 1, 8))
    return (visits.where(cond)
            .select("visit_id", "site",
                    parse_wall_clock(text, fraction=False).alias("departed_at"),
                    F.col("departure_time_since_arrival").cast("int").alias("duration_min"))
            .where(F.col("departed_at").isNotNull()))


def ambulance_allocation_durations(incidents: DataFrame, ccg: str,
                                   outcomes: Sequence[str] = AMBULANCE_OUTCOMES,
                                   colour: str = AMBULANCE_COLOUR) -> DataFrame:
    """Minutes from response clock start to first allocation for one area's incidents.

    Filters are exact; negative or unparseable durations are dropped, zero is kept.
    """
    start = parse_wall_clock("clock_start")
    allocated = parse_wall_clock("first_resource_allocated")
    seconds = F.timestamp_diff("MICROSECOND", start, allocated).cast("double") / 1e6
    return (incidents
            .where((F.col("ccg") == ccg) & F.col("outcome").isin(list(outcomes))
                   & (F.col("incident_colour") == colour))
            .select("incident_id", allocated.alias("allocated_at"), (seconds / 60.0).alias("duration_min"))
            .where(F.col("duration_min").isNotNull() & (F.col("duration_min") >= 0)))


def performance_series(visits: DataFrame, incidents: DataFrame, date_start: dt.date,
                       date_end: dt.date, sites: Sequence[str], ccg: str,
                       approx: bool = False) -> DataFrame:
    """Rolling 24-hour medians (type 'ae' and 'ambulance') on the 3-hour grid from 00:00 of
    ``date_start`` to 00:00 of the day after ``date_end``; empty windows give no row."""
    lo, hi = grid_bounds(date_start, date_end)
    ae = (ae_departures(visits, sites, date_end)
          .select(F.col("departed_at").alias("ts"), F.col("duration_min").cast("double").alias("v"),
                  F.lit("ae").alias("type")))
    amb = (ambulance_allocation_durations(incidents, ccg)
           .select(F.col("allocated_at").alias("ts"), F.col("duration_min").alias("v"),
                   F.lit("ambulance").alias("type")))
    return rolling_median(ae.unionByName(amb), "ts", "v", ["type"], lo, hi, approx=approx)


def breach_flags(series: DataFrame, ae_param: float = AE_THRESHOLD_MIN,
                 ambulance_param: float = AMBULANCE_THRESHOLD_MIN) -> DataFrame:
    """One row per grid time: breach = (ae median > ae_param) AND (ambulance median >
    ambulance_param) in three-valued logic; a missing type gives a null flag."""
    flags = (series.groupBy("time").agg(
        F.max(F.when(F.col("type") == "ae", F.col("medianval") > ae_param)).alias("ae_flag"),
        F.max(F.when(F.col("type") == "ambulance", F.col("medianval") > ambulance_param)).alias("ambulance_flag")))
    return flags.select("time", (F.col("ae_flag") & F.col("ambulance_flag")).alias("breach"))


def binary_breach_series(visits: DataFrame, incidents: DataFrame, date_start: dt.date,
                         date_end: dt.date, sites: Sequence[str], ccg: str,
                         ae_param: float = AE_THRESHOLD_MIN,
                         ambulance_param: float = AMBULANCE_THRESHOLD_MIN) -> DataFrame:
    series = performance_series(visits, incidents, date_start, date_end, sites, ccg)
    return breach_flags(series, ae_param, ambulance_param)


def breach_episodes(series: DataFrame, wide_score: DataFrame, ae_param: float = AE_THRESHOLD_MIN,
                    ambulance_param: float = AMBULANCE_THRESHOLD_MIN) -> DataFrame:
    """Every spell of unbroken breach on the 3-hour grid, with its greatest medians and the escalation
    level at its start (the latest score stamp at or before it). ``series`` is the performance series,
    ``wide_score`` the weighted score with one row per stamp. A null flag or a missing time ends a spell."""
    median_of = lambda kind: F.max(F.when(F.col("type") == kind, F.col("medianval"))).alias(kind)
    breaches = (series.groupBy("time").agg(median_of("ae"), median_of("ambulance"))
                .where((F.col("ae") > ae_param) & (F.col("ambulance") > ambulance_param)))
    spells = unbroken_runs(breaches, "time", 3, {"peak_ae": "ae", "peak_ambulance": "ambulance"})
    return (asof_join(spells, wide_score.select("date", "score_level"), "start_time", "date", ["score_level"])
            .select("start_time", "end_time", "grid_times", "peak_ae", "peak_ambulance", F.col("score_level").cast("int").alias("level_at_start")))


def daily_breach_labels(breaches: DataFrame) -> DataFrame:
    """The breach flag at each midnight, attributed to the day that ends there (1/0)."""
    return (breaches
            .where((F.hour("time") == 0) & (F.minute("time") == 0) & (F.second("time") == 0)
                   & F.col("breach").isNotNull())
            .select(day_before_midnight("time").alias("date"),
                    F.col("breach").cast("int").alias("breach")))


def event_span(visits: DataFrame, incidents: DataFrame, sites: Sequence[str], ccg: str) -> DataFrame:
    """One row (first_day, last_day): the days covered by the admitted visits and allocations."""
    ae = ae_departures(visits, sites).select(F.to_date("departed_at").alias("d"))
    amb = ambulance_allocation_durations(incidents, ccg).select(F.to_date("allocated_at").alias("d"))
    return ae.unionByName(amb).agg(F.min("d").alias("first_day"), F.max("d").alias("last_day"))


# Reference SQL (DuckDB) for the default settings.
_EVENT_SPAN = "SELECT min(CAST(ts AS DATE)) AS d0, max(CAST(ts AS DATE)) AS d1 FROM (SELECT ts FROM ae UNION ALL SELECT ts FROM amb)"


def performance_ctes(span_sql: str = _EVENT_SPAN) -> str:
    """Common table expressions up to the breach flags, for a grid span given as SQL (d0, d1)."""
    return f"""
ae AS (
  SELECT visit_id, site,
         try_strptime(CAST(departure_date AS VARCHAR) || ' ' || substr(departure_time, 1, 8),
                      '%Y-%m-%d %H:%M:%S') AS ts,
         CAST(departure_time_since_arrival AS DOUBLE) AS v
  FROM ed_visits
  WHERE decision_to_admit_date IS NOT NULL AND site IN ({sql_list(AE_SITES)})
    AND departure_time_since_arrival IS NOT NULL AND departure_date IS NOT NULL
    AND departure_time IS NOT NULL
),
amb_raw AS (
  SELECT incident_id,
         CASE WHEN regexp_full_match(clock_start, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?')
              THEN try_strptime(substr(clock_start, 1, 19), '%Y-%m-%d %H:%M:%S')
                   + to_microseconds(CAST(rpad(coalesce(substr(regexp_extract(clock_start, '\\.(\\d+)$', 1), 1, 6), ''), 6, '0') AS BIGINT))
         END AS start_ts,
         CASE WHEN regexp_full_match(first_resource_allocated, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?')
              THEN try_strptime(substr(first_resource_allocated, 1, 19), '%Y-%m-%d %H:%M:%S')
                   + to_microseconds(CAST(rpad(coalesce(substr(regexp_extract(first_resource_allocated, '\\.(\\d+)$', 1), 1, 6), ''), 6, '0') AS BIGINT))
         END AS ts
  FROM ambulance_incidents
  WHERE ccg = '{AMBULANCE_CCG}' AND outcome IN ('See & Treat', 'See & Convey')
    AND incident_colour = 'Category 2'
),
amb AS (
  SELECT incident_id, ts, epoch_us(ts - start_ts) / 60e6 AS v FROM amb_raw
  WHERE epoch_us(ts - start_ts) / 60e6 >= 0
),
span AS ({span_sql}),
events AS (
  SELECT ts, v, 'ae' AS type FROM ae WHERE ts IS NOT NULL AND CAST(ts AS DATE) <= (SELECT d1 FROM span)
  UNION ALL SELECT ts, v, 'ambulance' AS type FROM amb
),
grid AS (
  SELECT unnest(generate_series(CAST(d0 AS TIMESTAMP), CAST(d1 AS TIMESTAMP) + INTERVAL 1 DAY,
                                INTERVAL 3 HOUR)) AS time FROM span
),
series AS (
  SELECT g.time, e.type, median(e.v) AS medianval
  FROM grid g JOIN events e ON e.ts BETWEEN g.time - INTERVAL 24 HOUR AND g.time
  GROUP BY g.time, e.type
),
flags AS (
  SELECT time,
         max(CASE WHEN type = 'ae' THEN medianval > 420 END) AND
         max(CASE WHEN type = 'ambulance' THEN medianval > 10 END) AS breach
  FROM series GROUP BY time
)"""


# The shared steps over the whole event span.
_PERFORMANCE_CTES = performance_ctes()

# Admitted departures at the configured sites.
AE_DEPARTURES_SQL = f"""
SELECT visit_id, site, ts AS departed_at, CAST(departure_time_since_arrival AS INTEGER) AS duration_min
FROM (
  SELECT *, try_strptime(CAST(departure_date AS VARCHAR) || ' ' || substr(departure_time, 1, 8),
                         '%Y-%m-%d %H:%M:%S') AS ts
  FROM ed_visits
  WHERE decision_to_admit_date IS NOT NULL AND site IN ({sql_list(AE_SITES)})
    AND departure_time_since_arrival IS NOT NULL AND departure_date IS NOT NULL
    AND departure_time IS NOT NULL
) WHERE ts IS NOT NULL"""


# Allocation delays of the configured area.
AMBULANCE_ALLOCATION_DURATIONS_SQL = "WITH " + _PERFORMANCE_CTES.strip() + "\nSELECT incident_id, ts AS allocated_at, v AS duration_min FROM amb WHERE v IS NOT NULL"


# Rolling 24-hour medians on the 3-hour grid.
PERFORMANCE_SERIES_SQL = "WITH " + _PERFORMANCE_CTES.strip() + "\nSELECT time, type, medianval FROM series"


# Breach flag per grid time.
BINARY_BREACH_SERIES_SQL = "WITH " + _PERFORMANCE_CTES.strip() + "\nSELECT time, breach FROM flags"


# Daily breach label from the midnight flags.
DAILY_BREACH_LABELS_SQL = ("WITH " + _PERFORMANCE_CTES.strip() +
                           "\nSELECT CAST(time - INTERVAL 1 SECOND AS DATE) AS date, CAST(breach AS INTEGER) AS breach"
                           "\nFROM flags WHERE CAST(time AS TIME) = TIME '00:00:00' AND breach IS NOT NULL")
