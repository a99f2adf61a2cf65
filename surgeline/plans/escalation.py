"""System escalation score and its companions.

Each acute trust reports an escalation points score; the system score is their weighted sum, banded
into four levels. Jobs here carry each trust's latest score forward to every reporting time,
restrict to times when all trusts report together, overlay the breach flag, compare with the level
the system itself provided, and build the 3-hourly predictor matrix of the score regressor.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgeline.functions.timecols import floor_hours
from surgeline.operators.asof import asof_join
from surgeline.operators.grid import time_grid
from surgeline.plans.performance import performance_ctes
from surgeline.plans.sqltext import sql_list, sql_weights
from surgeline.settings import (ESCALATION_POINTS_METRIC, OCCUPANCY_METRIC,
                                PREDICTOR_EXCLUDE_PATTERN, PROVIDED_LEVEL_METRIC, SYSTEM_ORG,
                                TRUST_WEIGHTS)


def _weight_of(weights: dict[str, float]):
    pairs = []
    for org, w in weights.items():
        pairs += [F.lit(org), F.lit(float(w))]
    return F.create_map(*pairs)[F.col("metrics_org")]


def _trust_points(readings: DataFrame, weights: dict[str, float],
                  metric: str = ESCALATION_POINTS_METRIC) -> DataFrame:
    """(metrics_org, date, value): each weighted trust's largest value per reporting time."""
    return (readings.where((F.col("metric_name") == metric) & F.col("date").isNotNull()
                           & F.col("metrics_org").isin(list(weights)))
            .groupBy("metrics_org", "date").agg(F.max("value").alias("value")))


def score_level(aggregate) -> F.Column:
    """Four escalation bands of the weighted score (<=11, <=22, <=33, <=44); above 44 is null."""
    a = F.col(aggregate) if isinstance(aggregate, str) else aggregate
    return (F.when(a <= 11, 1).when(a <= 22, 2).when(a <= 33, 3).when(a <= 44, 4)).cast("double")


def weighted_score_wide(readings: DataFrame, weights: dict[str, float] = TRUST_WEIGHTS) -> DataFrame:
    """(date, score_aggregate, score_level) at every reporting time of a weighted trust.

    Each trust contributes its latest non-null value at or before the time (as-of join by trust);
    the aggregate is null until every trust has reported once.
    """
    points = _trust_points(readings, weights)
    stamps = points.select("date").distinct()
    orgs = F.array(*[F.lit(o) for o in weights])
    left = stamps.select("date", F.explode(orgs).alias("metrics_org"))
    right = (points.where(F.col("value").isNotNull())
             .select("metrics_org", F.col("date").alias("value_date"), "value"))
    carried = asof_join(left, right, "date", "value_date", ["value"], ["metrics_org"])
    n = len(weights)
    agg = (carried.groupBy("date")
           .agg(F.when(F.count("value") == n, F.sum(F.col("value") * _weight_of(weights)))
                .alias("score_aggregate")))
    return agg.withColumn("score_level", score_level("score_aggregate"))


def weighted_escalation_score(readings: DataFrame, weights: dict[str, float] = TRUST_WEIGHTS) -> DataFrame:
    """The weighted score in long form: rows 'score_aggregate' and 'score_level' per time."""
    wide = weighted_score_wide(readings, weights)
    return (wide.unpivot(["date"], ["score_aggregate", "score_level"], "metric_name", "value")
            .select("date", F.to_date("date").alias("date_day"), "metric_name", "value"))


def weighted_score_complete_orgs(readings: DataFrame,
                                 weights: dict[str, float] = TRUST_WEIGHTS) -> DataFrame:
    """3-hourly maximum of the weighted score at times when every trust reports, padded with null
    scores between the first and last scored bucket."""
    points = _trust_points(readings, weights)
    complete = (points.groupBy("date")
                .agg(F.count("value").alias("k"),
                     F.sum(F.col("value") * _weight_of(weights)).alias("aggregate"))
                .where(F.col("k") == len(weights)))
    scores = (complete.groupBy(floor_hours("date", 3).alias("bucket"))
              .agg(F.max("aggregate").alias("score")))
    bounds = scores.agg(F.min("bucket").alias("lo"), F.max("bucket").alias("hi"))
    grid = time_grid(bounds, "lo", "hi", 3, "bucket")
    return grid.join(scores, on="bucket", how="left")


def escalation_points_by_trust(readings: DataFrame, weights: dict[str, float] = TRUST_WEIGHTS) -> DataFrame:
    """(date, one column per weighted trust): each trust's points score at every reporting time of
    any weighted trust, null where that trust sent nothing at that time.

    The pivot values are the configured trusts, so Spark skips the extra job that finds them and
    the output schema does not depend on the data.
    """
    return (_trust_points(readings, weights)
            .groupBy("date").pivot("metrics_org", list(weights)).agg(F.first("value")))


def score_stamp_span(wide_score: DataFrame) -> DataFrame:
    """One row (first_day, last_day) of the score stamps."""
    return wide_score.agg(F.min(F.to_date("date")).alias("first_day"),
                          F.max(F.to_date("date")).alias("last_day"))


def score_breach_overlay(wide_score: DataFrame, breaches: DataFrame) -> DataFrame:
    """Each score time beside the latest breach flag at or before it (1/0, null if unknown)."""
    right = breaches.select("time", F.col("breach").cast("int").alias("breach"))
    joined = asof_join(wide_score.select("date", "score_aggregate", "score_level"), right,
                       "date", "time", ["breach"])
    return joined.select("date", "score_aggregate", "score_level", "breach")


def trust_system_reconciliation(readings: DataFrame, trusts: Iterable[str], system_org: str) -> DataFrame:
    """Whether the trusts' values add up to the system's value, for every metric and time at which
    the system and at least one trust report. The largest of several values at one time counts."""
    of_system = F.col("metrics_org") == system_org
    value = (readings.where(F.col("date").isNotNull() & F.col("value").isNotNull()
                            & F.col("metrics_org").isin(*trusts, system_org))
             .groupBy("metric_name", "date", "metrics_org").agg(F.max("value").alias("value")))
    both = (value.groupBy("metric_name", "date")
            .agg(F.max(F.when(of_system, F.col("value"))).alias("system_value"),
                 F.sum(F.when(~of_system, F.col("value"))).alias("trust_total"),
                 F.count_if(~of_system).cast("int").alias("trusts"))
            .where(F.col("system_value").isNotNull() & (F.col("trusts") > 0)))
    return (both.withColumn("difference", F.round(F.col("trust_total") - F.col("system_value"), 6))
            .withColumn("adds_up", F.col("difference") == 0))


def provided_vs_calculated_agreement(readings: DataFrame, wide_score: DataFrame,
                                     system_org: str = SYSTEM_ORG) -> DataFrame:
    """Cross-table of the calculated level against the provided level in force at that time."""
    provided = (readings.where((F.col("metric_name") == PROVIDED_LEVEL_METRIC)
                               & (F.col("metrics_org") == system_org)
                               & F.col("date").isNotNull() & F.col("value").isNotNull())
                .groupBy(F.col("date").alias("provided_at"))
                .agg(F.max("value").alias("provided_level")))
    stamps = wide_score.where(F.col("score_level").isNotNull()).select("date", "score_level")
    joined = asof_join(stamps, provided, "date", "provided_at", ["provided_level"], how="inner")
    return (joined.groupBy(F.col("score_level").cast("int").alias("calculated_level"),
                           F.col("provided_level").cast("int").alias("provided_level"))
            .agg(F.count(F.lit(1)).alias("n")))


def predictor_maxima(readings: DataFrame, exclude_pattern: str = PREDICTOR_EXCLUDE_PATTERN) -> DataFrame:
    """(bucket, feature, value): 3-hour maximum of each non-excluded metric per organisation."""
    return (readings.where(F.col("date").isNotNull()
                           & ~F.col("metric_name").rlike("(?i)" + exclude_pattern))
            .groupBy(floor_hours("date", 3).alias("bucket"),
                     F.concat("metric_name", F.lit(" "), "org_name").alias("feature"))
            .agg(F.max("value").alias("value"))
            .where(F.col("value").isNotNull()))


def regression_matrix(readings: DataFrame, weights: dict[str, float] = TRUST_WEIGHTS,
                      exclude_pattern: str = PREDICTOR_EXCLUDE_PATTERN) -> DataFrame:
    """Long predictor matrix: one row per (bucket, feature) with the bucket's weighted score."""
    scores = weighted_score_complete_orgs(readings, weights)
    return (predictor_maxima(readings, exclude_pattern)
            .join(scores, on="bucket", how="left")
            .select("bucket", "feature", "value", "score"))


def rolling_origin_split(matrix: DataFrame, assess_days: int = 10, initial_days: int = 28) -> DataFrame:
    """Label buckets of the last ``assess_days`` days 'test' and the ``initial_days`` before 'train'.

    Runs on the distinct buckets only (one row per 3 hours of the span)."""
    buckets = matrix.select("bucket").distinct()
    last = F.to_date(F.max("bucket").over(Window.partitionBy()))
    day = F.to_date("bucket")
    split = (F.when(day > F.date_sub(F.col("_last"), assess_days), "test")
             .when(day > F.date_sub(F.col("_last"), assess_days + initial_days), "train"))
    return (buckets.withColumn("_last", last).select("bucket", split.alias("split"))
            .where(F.col("split").isNotNull()))


def visit_department_occupancy_asof(visits: DataFrame, readings: DataFrame,
                                    metric: str = OCCUPANCY_METRIC) -> DataFrame:
    """Each admitted visit with its trust's latest department occupancy at or before departure.

    ``visits`` are admitted departures (visit_id, site, departed_at); the trust is the first three
    characters of the site code.
    """
    occ = (readings.where((F.col("metric_name") == metric) & F.col("date").isNotNull()
                          & F.col("value").isNotNull())
           .groupBy("metrics_org", F.col("date").alias("reading_time"))
           .agg(F.max("value").alias("occupancy")))
    left = visits.select("visit_id", "site", "departed_at", F.substring("site", 1, 3).alias("_org"))
    joined = asof_join(left, occ, "departed_at", "reading_time", ["occupancy"],
                       left_keys=["_org"], right_keys=["metrics_org"])
    return joined.select("visit_id", "site", "departed_at", "reading_time", "occupancy")


# Reference SQL (DuckDB) for the default settings.
_ORGS = sql_list(TRUST_WEIGHTS)
_SCORE_CTES = f"""
w AS (SELECT * FROM {sql_weights(TRUST_WEIGHTS)}),
per AS (SELECT metrics_org AS org, date, max(value) AS value FROM pressure_readings
        WHERE metric_name = '{ESCALATION_POINTS_METRIC}' AND date IS NOT NULL AND metrics_org IN ({_ORGS})
        GROUP BY ALL),
stamps AS (SELECT DISTINCT date FROM per),
so AS (SELECT s.date, w.org, w.weight FROM stamps s, w),
rv AS (SELECT org, date AS rdate, value FROM per WHERE value IS NOT NULL),
carried AS (SELECT so.*, rv.value FROM so ASOF LEFT JOIN rv ON so.org = rv.org AND so.date >= rv.rdate),
score AS (SELECT date, CASE WHEN count(value) = {len(TRUST_WEIGHTS)} THEN sum(value * weight) END AS score_aggregate
          FROM carried GROUP BY date),
wide AS (SELECT date, score_aggregate,
                CAST(CASE WHEN score_aggregate <= 11 THEN 1 WHEN score_aggregate <= 22 THEN 2
                          WHEN score_aggregate <= 33 THEN 3 WHEN score_aggregate <= 44 THEN 4 END AS DOUBLE) AS score_level
         FROM score)"""

# Weighted score per reporting time, long form.
WEIGHTED_ESCALATION_SCORE_SQL = "WITH " + _SCORE_CTES.strip() + """
SELECT date, CAST(date AS DATE) AS date_day, 'score_aggregate' AS metric_name, score_aggregate AS value FROM wide
UNION ALL
SELECT date, CAST(date AS DATE) AS date_day, 'score_level' AS metric_name, score_level AS value FROM wide"""

_COMPLETE_CTES = f"""
cw AS (SELECT * FROM {sql_weights(TRUST_WEIGHTS)}),
cper AS (SELECT metrics_org AS org, date, max(value) AS value FROM pressure_readings
         WHERE metric_name = '{ESCALATION_POINTS_METRIC}' AND date IS NOT NULL AND metrics_org IN ({_ORGS})
         GROUP BY ALL),
cagg AS (SELECT date, sum(value * weight) AS a FROM cper JOIN cw USING (org)
         GROUP BY date HAVING count(value) = {len(TRUST_WEIGHTS)}),
cb AS (SELECT time_bucket(INTERVAL 3 HOUR, date) AS bucket, max(a) AS score FROM cagg GROUP BY 1),
cgrid AS (SELECT unnest(generate_series(min(bucket), max(bucket), INTERVAL 3 HOUR)) AS bucket FROM cb),
complete AS (SELECT g.bucket, cb.score FROM cgrid g LEFT JOIN cb USING (bucket))"""

# Complete-trust weighted score, 3-hourly maxima on a padded grid.
WEIGHTED_SCORE_COMPLETE_ORGS_SQL = "WITH " + _COMPLETE_CTES.strip() + "\nSELECT bucket, score FROM complete"

# Long predictor matrix joined to the complete-trust score.
REGRESSION_MATRIX_SQL = "WITH " + _COMPLETE_CTES.strip() + f""",
pred AS (SELECT time_bucket(INTERVAL 3 HOUR, date) AS bucket, metric_name || ' ' || org_name AS feature,
                max(value) AS value
         FROM pressure_readings WHERE date IS NOT NULL AND NOT regexp_matches(metric_name, '{PREDICTOR_EXCLUDE_PATTERN}', 'i')
         GROUP BY ALL HAVING max(value) IS NOT NULL)
SELECT p.bucket, p.feature, p.value, c.score FROM pred p LEFT JOIN complete c USING (bucket)"""

# Train/test labels of the regression buckets.
ROLLING_ORIGIN_SPLIT_SQL = "WITH " + _COMPLETE_CTES.strip() + f""",
b AS (SELECT DISTINCT time_bucket(INTERVAL 3 HOUR, date) AS bucket
      FROM pressure_readings WHERE date IS NOT NULL AND NOT regexp_matches(metric_name, '{PREDICTOR_EXCLUDE_PATTERN}', 'i')
      GROUP BY time_bucket(INTERVAL 3 HOUR, date), metric_name, org_name HAVING max(value) IS NOT NULL),
l AS (SELECT max(CAST(bucket AS DATE)) AS last FROM b)
SELECT bucket, CASE WHEN CAST(bucket AS DATE) > last - 10 THEN 'test' ELSE 'train' END AS split
FROM b, l WHERE CAST(bucket AS DATE) > last - 38"""

# Score times beside the latest breach flag; the breach grid spans the score stamps.
SCORE_BREACH_OVERLAY_SQL = ("WITH " + _SCORE_CTES.strip() + ",\n" +
                            performance_ctes("SELECT min(CAST(date AS DATE)) AS d0, max(CAST(date AS DATE)) AS d1 FROM wide").strip() +
                            """
SELECT wide.date, score_aggregate, score_level, CAST(flags.breach AS INTEGER) AS breach
FROM wide ASOF LEFT JOIN flags ON wide.date >= flags.time""")

# Calculated against provided escalation level.
PROVIDED_VS_CALCULATED_AGREEMENT_SQL = "WITH " + _SCORE_CTES.strip() + f""",
prov AS (SELECT date AS pdate, max(value) AS provided_level FROM pressure_readings
         WHERE metric_name = '{PROVIDED_LEVEL_METRIC}' AND metrics_org = '{SYSTEM_ORG}'
           AND date IS NOT NULL AND value IS NOT NULL GROUP BY 1),
st AS (SELECT date, score_level FROM wide WHERE score_level IS NOT NULL)
SELECT CAST(score_level AS INTEGER) AS calculated_level, CAST(provided_level AS INTEGER) AS provided_level, count(*) AS n
FROM st ASOF JOIN prov ON st.date >= prov.pdate GROUP BY ALL"""

# Admitted visits with the latest occupancy of their trust.
VISIT_DEPARTMENT_OCCUPANCY_ASOF_SQL = f"""
WITH v AS (
  SELECT visit_id, site,
         try_strptime(CAST(departure_date AS VARCHAR) || ' ' || substr(departure_time, 1, 8), '%Y-%m-%d %H:%M:%S') AS departed_at
  FROM ed_visits
  WHERE decision_to_admit_date IS NOT NULL AND site IS NOT NULL AND departure_time_since_arrival IS NOT NULL
    AND departure_date IS NOT NULL AND departure_time IS NOT NULL),
vv AS (SELECT *, substr(site, 1, 3) AS org FROM v WHERE departed_at IS NOT NULL),
o AS (SELECT metrics_org AS org, date AS reading_time, max(value) AS occupancy FROM pressure_readings
      WHERE metric_name = '{OCCUPANCY_METRIC}' AND date IS NOT NULL AND value IS NOT NULL GROUP BY ALL)
SELECT visit_id, site, departed_at, reading_time, occupancy
FROM vv ASOF LEFT JOIN o ON vv.org = o.org AND vv.departed_at >= o.reading_time"""

# Points score of every weighted trust per reporting time, one column per trust.
ESCALATION_POINTS_BY_TRUST_SQL = f"""
WITH per AS (SELECT metrics_org AS org, date, max(value) AS value FROM pressure_readings
             WHERE metric_name = '{ESCALATION_POINTS_METRIC}' AND date IS NOT NULL AND metrics_org IN ({_ORGS})
             GROUP BY ALL)
SELECT date, {", ".join(f"max(value) FILTER (WHERE org = '{o}') AS \"{o}\"" for o in TRUST_WEIGHTS)}
FROM per GROUP BY date"""

TRUST_SYSTEM_RECONCILIATION_SQL = f"""
WITH v AS (SELECT metric_name, date, metrics_org AS org, max(value) AS value FROM pressure_readings
           WHERE date IS NOT NULL AND value IS NOT NULL GROUP BY ALL),
t AS (SELECT metric_name, date, sum(value) AS trust_total, CAST(count(*) AS INT) AS trusts FROM v
      WHERE org IN ({sql_list(TRUST_WEIGHTS)}) GROUP BY ALL)
SELECT metric_name, date, v.value AS system_value, trust_total, trusts, round(trust_total - v.value, 6) AS difference,
       round(trust_total - v.value, 6) = 0 AS adds_up
FROM v JOIN t USING (metric_name, date) WHERE org = '{SYSTEM_ORG}'"""
