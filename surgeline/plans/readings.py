"""Reading-store checks and coverage views.

The readings table is loaded in overlapping chunks and revised by its sources, so it holds
repeated rows, conflicting values for one stamp and null dates. These jobs measure that, give the
de-duplicated view every downstream job reads, and summarise which metric is reported by whom and
when.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgeline.functions.nulls import na_strict
from surgeline.functions.timecols import (iso_weekday, month_label, week_monday_first,
                                          weekday_label)
from surgeline.operators.spread import spread
from surgeline.sources.tables import READING_COLUMNS

PAIR = ["metrics_id", "metrics_org"]


def readings_distinct(readings: DataFrame) -> DataFrame:
    """One row per distinct reading over all six columns (nulls equal); revisions are kept.

    Few readings repeat, so they are spread by content before they are compared; comparing them while
    they are read would only fill the memory of the reading tasks."""
    return spread(readings.select(*READING_COLUMNS), READING_COLUMNS, readings.count()).distinct()


def reading_quality_summary(readings: DataFrame) -> DataFrame:
    """Per (metrics_id, metrics_org): row, null and repeat counts, conflicting stamps and span.

    Three aggregation levels: whole rows, then stamps, then pairs. Readings are spread by stamp once,
    which serves the first two levels. The last one sees one row per stamp and is combined before it
    is shuffled, so a pair holding most of the table is still cheap.
    """
    rows = spread(readings, [*PAIR, "date"], readings.count()).groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    stamps = rows.groupBy(*PAIR, "date").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_values"),
        (F.min("value") < F.max("value")).alias("conflicting"))
    return stamps.groupBy(*PAIR).agg(
        F.sum("rows").alias("rows"),
        F.sum(F.when(F.col("date").isNull(), F.col("rows")).otherwise(0)).alias("null_dates"),
        F.sum("null_values").alias("null_values"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("repeated_rows"),
        F.count_if(F.col("date").isNotNull() & F.col("conflicting")).alias("conflicting_stamps"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    ).select(*PAIR, *[F.col(c).cast("bigint") for c in
                      ["rows", "null_dates", "null_values", "repeated_rows", "conflicting_stamps"]],
             "first_date", "last_date")


def duplicate_reading_report(readings: DataFrame) -> DataFrame:
    """Stamps (date, metric, organisation) held by two or more rows, with their distinct values."""
    return (readings.where(F.col("date").isNotNull())
            .groupBy("date", *PAIR)
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("value").alias("distinct_values"))
            .where(F.col("n") >= 2))


def latest_value_per_metric_org(readings: DataFrame) -> DataFrame:
    """Every row at the latest non-null date of its (metrics_id, metrics_org); ties kept.

    The latest date per pair is a small aggregate joined back, so no task holds a whole pair.
    """
    latest = (readings.where(F.col("date").isNotNull()).groupBy(*PAIR)
              .agg(F.max("date").alias("date")))
    return readings.join(latest, on=[*PAIR, "date"], how="left_semi").select(*READING_COLUMNS)


def metric_first_seen(readings: DataFrame) -> DataFrame:
    d = F.to_date("date")
    return (readings.where(F.col("date").isNotNull())
            .groupBy("metrics_id", "metric_name")
            .agg(F.min(d).alias("first_day"), F.max(d).alias("last_day"),
                 F.count_distinct("metrics_org").alias("orgs"), F.count_distinct(d).alias("days")))


def minute_of_hour_profile(readings: DataFrame) -> DataFrame:
    """Rows per minute of the hour; null dates form their own (null) minute."""
    return (readings.groupBy(F.minute("date").alias("minute"))
            .agg(F.count(F.lit(1)).alias("n")))


def coverage_heatmap(readings: DataFrame) -> DataFrame:
    """Records per (day, metric) over all organisations, with calendar labels."""
    counts = (readings.where(F.col("date").isNotNull())
              .groupBy(F.to_date("date").alias("date_day"), "metric_name")
              .agg(F.count(F.lit(1)).alias("records")))
    d = F.col("date_day")
    return counts.select("date_day", "metric_name", "records", F.year(d).alias("year"),
                         month_label(d).alias("month"), weekday_label(d).alias("weekday"),
                         F.dayofmonth(d).alias("day"), week_monday_first(d).alias("week"))


def coverage_org_metric(readings: DataFrame, metrics: Sequence[str] | None = None) -> DataFrame:
    """Rows and distinct reporting days per (organisation, metric), optionally for some metrics."""
    if metrics is not None:
        readings = readings.where(F.col("metric_name").isin(list(metrics)))
    return (readings.groupBy("org_name", "metric_name")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct(F.to_date("date")).alias("days")))


def metric_day_counts(readings: DataFrame, expected: int = 2) -> DataFrame:
    """(metric, organisation, day) whose row count differs from ``expected``."""
    return (readings.where(F.col("date").isNotNull())
            .groupBy("metric_name", "org_name", F.to_date("date").alias("date_day"))
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") != expected))


def reporting_gaps(readings: DataFrame, min_days: int = 5) -> DataFrame:
    """Runs of at least ``min_days`` days on which a metric of an organisation sent nothing, after its
    first day; ``ongoing`` if it never reports again. ``feed_silent_days`` counts the days of the gap on
    which nobody sent anything.

    Days on which anybody reported are numbered once. The numbers at both ends of a gap tell how many
    such days lie between, so series are never completed over the calendar.
    """
    reported = readings.where(F.col("date").isNotNull()).select("metrics_id", "metrics_org", F.to_date("date").alias("day")).distinct()
    feed = reported.select("day").distinct().withColumn("number", F.row_number().over(Window.orderBy("day")))  # one row per day
    last = feed.agg(F.struct(F.date_add(F.max("day"), 1).alias("day"), (F.max("number") + 1).alias("number")).alias("last"))
    following = F.lead(F.struct("day", "number")).over(Window.partitionBy("metrics_id", "metrics_org").orderBy("day"))
    gaps = (reported.join(feed, "day").withColumn("next", following).crossJoin(F.broadcast(last))  # ``last`` is a single row
            .withColumn("ongoing", F.col("next").isNull()).withColumn("next", F.coalesce("next", "last"))
            .withColumn("days", F.datediff("next.day", "day") - 1).where(F.col("days") >= min_days))
    return gaps.select("metrics_id", "metrics_org", F.date_add("day", 1).alias("gap_start"), F.date_sub("next.day", 1).alias("gap_end"), "days", "ongoing",
                       (F.col("days") - (F.col("next.number") - F.col("number") - 1)).cast("int").alias("feed_silent_days"))


def random_day_sample(readings: DataFrame, draws: int = 10, seed: int = 20240101) -> DataFrame:
    """All readings of the days of ``draws`` readings drawn at random (reproducible by ``seed``).

    The draw orders rows by a seeded hash of their content, so it does not depend on how the
    table is partitioned; each task keeps only its ``draws`` best rows before the final pick.
    """
    dated = readings.where(F.col("date").isNotNull())
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in READING_COLUMNS])
    days = (dated.orderBy(key, *READING_COLUMNS).limit(draws)
            .select(F.to_date("date").alias("date_day")).distinct())
    return (dated.withColumn("date_day", F.to_date("date"))
            .join(days, on="date_day", how="left_semi")
            .select(*READING_COLUMNS, "date_day"))


def holiday_flags(readings: DataFrame, holidays: DataFrame) -> DataFrame:
    """Holiday and weekday flags of every day with readings.

    The holiday calendar is a small fixed list (one row per public holiday); the planner broadcasts
    it by its measured size.
    """
    days = readings.where(F.col("date").isNotNull()).select(F.to_date("date").alias("day")).distinct()
    cal = holidays.select(F.col("holiday_date").alias("day"), "holiday_name")
    d = F.col("day")
    return (days.join(cal, on="day", how="left")
            .select("day", F.col("holiday_name").isNotNull().alias("is_holiday"), "holiday_name",
                    iso_weekday(d).alias("weekday"), (iso_weekday(d) >= 6).alias("is_weekend")))


STATS = ("mean", "min", "max", "median")


def daily_statistics(readings: DataFrame) -> DataFrame:
    """Wide daily mean/min/max/median per (day, metric, organisation), each null if any value is."""
    v = F.col("value")
    return (readings.where(F.col("date").isNotNull())
            .groupBy(F.to_date("date").alias("date_day"), "metric_name", "org_name")
            .agg(na_strict(F.avg(v), v).alias("mean"), na_strict(F.min(v), v).alias("min"),
                 na_strict(F.max(v), v).alias("max"), na_strict(F.median(v), v).alias("median")))


def daily_statistics_long(readings: DataFrame) -> DataFrame:
    """The daily statistics in long form (one row per group and non-null statistic)."""
    wide = daily_statistics(readings)
    return (wide.unpivot(["date_day", "metric_name", "org_name"], list(STATS), "stat", "value")
            .where(F.col("value").isNotNull()))


# Reference SQL (DuckDB).
READINGS_DISTINCT_SQL = "SELECT DISTINCT * FROM pressure_readings"

READING_QUALITY_SUMMARY_SQL = """
WITH d AS (SELECT metrics_id, metrics_org, count(*) AS n FROM (SELECT DISTINCT * FROM pressure_readings) GROUP BY ALL),
c AS (SELECT metrics_id, metrics_org, count(*) AS k FROM (
        SELECT metrics_id, metrics_org, date FROM pressure_readings WHERE date IS NOT NULL
        GROUP BY ALL HAVING count(DISTINCT value) >= 2) GROUP BY ALL)
SELECT p.metrics_id, p.metrics_org, count(*) AS rows,
       count(*) FILTER (WHERE date IS NULL) AS null_dates,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) - any_value(d.n) AS repeated_rows,
       coalesce(any_value(c.k), 0) AS conflicting_stamps,
       min(date) AS first_date, max(date) AS last_date
FROM pressure_readings p
JOIN d ON p.metrics_id = d.metrics_id AND p.metrics_org = d.metrics_org
LEFT JOIN c ON p.metrics_id = c.metrics_id AND p.metrics_org = c.metrics_org
GROUP BY p.metrics_id, p.metrics_org"""

DUPLICATE_READING_REPORT_SQL = """
SELECT date, metrics_id, metrics_org, count(*) AS n, count(DISTINCT value) AS distinct_values
FROM pressure_readings WHERE date IS NOT NULL GROUP BY ALL HAVING count(*) >= 2"""

LATEST_VALUE_PER_METRIC_ORG_SQL = """
SELECT r.* FROM pressure_readings r
JOIN (SELECT metrics_id, metrics_org, max(date) AS m FROM pressure_readings GROUP BY ALL) l
  ON r.metrics_id = l.metrics_id AND r.metrics_org = l.metrics_org AND r.date = l.m"""

METRIC_FIRST_SEEN_SQL = """
SELECT metrics_id, metric_name, min(CAST(date AS DATE)) AS first_day, max(CAST(date AS DATE)) AS last_day,
       count(DISTINCT metrics_org) AS orgs, count(DISTINCT CAST(date AS DATE)) AS days
FROM pressure_readings WHERE date IS NOT NULL GROUP BY ALL"""

MINUTE_OF_HOUR_PROFILE_SQL = """
SELECT CAST(minute(date) AS INTEGER) AS minute, count(*) AS n FROM pressure_readings GROUP BY 1"""

COVERAGE_HEATMAP_SQL = """
SELECT date_day, metric_name, records, CAST(year(date_day) AS INTEGER) AS year,
       strftime(date_day, '%b') AS month, strftime(date_day, '%a') AS weekday,
       CAST(day(date_day) AS INTEGER) AS day, CAST(strftime(date_day, '%W') AS INTEGER) AS week
FROM (SELECT CAST(date AS DATE) AS date_day, metric_name, count(*) AS records
      FROM pressure_readings WHERE date IS NOT NULL GROUP BY ALL)"""

COVERAGE_ORG_METRIC_SQL = """
SELECT org_name, metric_name, count(*) AS records, count(DISTINCT CAST(date AS DATE)) AS days
FROM pressure_readings GROUP BY ALL"""

METRIC_DAY_COUNTS_SQL = """
SELECT metric_name, org_name, CAST(date AS DATE) AS date_day, count(*) AS n
FROM pressure_readings WHERE date IS NOT NULL GROUP BY ALL HAVING count(*) <> 2"""

HOLIDAY_FLAGS_SQL = """
SELECT d.day, h.holiday_name IS NOT NULL AS is_holiday, h.holiday_name,
       CAST(isodow(d.day) AS INTEGER) AS weekday, isodow(d.day) >= 6 AS is_weekend
FROM (SELECT DISTINCT CAST(date AS DATE) AS day FROM pressure_readings WHERE date IS NOT NULL) d
LEFT JOIN holiday_calendar h ON h.holiday_date = d.day"""

DAILY_STATISTICS_LONG_SQL = """
WITH g AS (
  SELECT CAST(date AS DATE) AS date_day, metric_name, org_name,
         CASE WHEN count(value) = count(*) THEN avg(value) END AS mean,
         CASE WHEN count(value) = count(*) THEN min(value) END AS min,
         CASE WHEN count(value) = count(*) THEN max(value) END AS max,
         CASE WHEN count(value) = count(*) THEN median(value) END AS median
  FROM pressure_readings WHERE date IS NOT NULL GROUP BY ALL)
SELECT * FROM (UNPIVOT g ON mean, min, max, median INTO NAME stat VALUE value) WHERE value IS NOT NULL"""
