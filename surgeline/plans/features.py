"""Daily model features in long form.

Readings become 3-hourly last values per series, then daily mean/min/max per feature labelled with
the next midnight's breach flag, completed and gap-filled, then lagged for a forecast horizon. The
features stay long — one row per (date, feature) — so thousands of features never become
thousands of columns; only the model step assembles vectors, one per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgeline.functions.text import count_char, safe_feature_name
from surgeline.functions.timecols import (day_before_midnight, floor_hours, month_label,
                                          weekday_label)
from surgeline.operators.fill import fill_down_up
from surgeline.operators.grid import pad_series
from surgeline.operators.spread import latest_values

SERIES = ["metrics_id", "metrics_org"]
DAILY_STATS = ("mean", "min", "max")
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def feature_name_map(readings: DataFrame) -> DataFrame:
    """Safe feature name of every (metric, organisation) pair and how many pairs share it. Pairs that
    lack a name are left out.

    Sharing pairs are counted by a window: a join on the feature would build it for every reading, to drop nulls early."""
    named = readings.where(F.col("metric_name").isNotNull() & F.col("org_name").isNotNull())
    pairs = named.select("metric_name", "org_name").distinct().withColumn("feature", safe_feature_name("metric_name", "org_name"))
    return pairs.select("metric_name", "org_name", "feature", count_char("feature", ".").alias("dots"),
                        F.count(F.lit(1)).over(Window.partitionBy("feature")).alias("n_pairs"))


def three_hour_last_values(readings: DataFrame, with_names: bool = False) -> DataFrame:
    """Last value per (metrics_id, metrics_org, 3-hour bucket): the row with the greatest date,
    and among rows at that date the greatest non-null value (null only if all are null)."""
    dated = readings.where(F.col("date").isNotNull()).withColumn("bucket", floor_hours("date", 3))
    if not with_names:
        return latest_values(dated, [*SERIES, "bucket"], "date", "value", readings.count()).drop("date")
    # Names make the rows long, so they are combined before the shuffle.
    order = F.struct("date", F.col("value").isNotNull(), "value")
    return (dated.groupBy(*SERIES, "bucket").agg(F.max_by(F.struct("value", "metric_name", "org_name"), order).alias("_p"))
            .select(*SERIES, "bucket", "_p.*"))


def three_hour_padded_last_values(readings: DataFrame) -> DataFrame:
    """3-hour last values with null rows for empty buckets inside each series' own span."""
    return pad_series(three_hour_last_values(readings), SERIES, "bucket", 3).select(*SERIES, "bucket", "value")


def bucket_labels(buckets: DataFrame, breaches: DataFrame) -> DataFrame:
    """(bucket, breach): each bucket's label is the flag of the first midnight grid row at or
    after it; buckets with no such midnight, or whose flag is null, get no row.

    Works on distinct buckets and midnight rows only (both one row per day or per 3 hours of the
    span), carrying the next midnight's flag backwards over days.
    """
    midnights = (breaches.where((F.hour("time") == 0) & (F.minute("time") == 0) & (F.second("time") == 0))
                 .select(F.to_date("time").alias("day"), F.struct("breach").alias("_lab"), F.lit(1).alias("_side")))
    b = buckets.select("bucket").distinct()
    is_midnight = (F.hour("bucket") == 0) & (F.minute("bucket") == 0)
    first_day = F.when(is_midnight, F.to_date("bucket")).otherwise(F.date_add(F.to_date("bucket"), 1))
    need = b.select(first_day.alias("day")).distinct().withColumn("_side", F.lit(0))
    forward = Window.orderBy("day", "_side").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    resolved = (need.unionByName(midnights, allowMissingColumns=True)
                .withColumn("_next", F.first("_lab", ignorenulls=True).over(forward))
                .where(F.col("_side") == 0)
                .select("day", F.col("_next.breach").alias("breach"))
                .where(F.col("breach").isNotNull()))
    return (b.withColumn("day", first_day).join(resolved, on="day")
            .select("bucket", F.col("breach").cast("int").alias("breach")))


def reading_buckets(readings: DataFrame) -> DataFrame:
    """(bucket): the 3-hour buckets that have dated readings, each once."""
    return readings.where(F.col("date").isNotNull()).select(floor_hours("date", 3).alias("bucket")).distinct()


def bucket_span(buckets: DataFrame) -> DataFrame:
    """One row (first_day, last_day) of the 3-hour buckets."""
    return buckets.agg(F.to_date(F.min("bucket")).alias("first_day"), F.to_date(F.max("bucket")).alias("last_day"))


def daily_labelled_features(readings: DataFrame, breaches: DataFrame, buckets: DataFrame | None = None) -> DataFrame:
    """Daily mean/min/max of every feature's 3-hour last values, labelled with the next
    midnight's breach, completed over all labelled days and filled down then up per feature.

    ``breaches`` is the breach series over the readings' bucket span. ``buckets`` are the
    :func:`reading_buckets`, if they have been written already; else they are found several times.
    """
    # The labels have one row per 3 hours of the span. Readings outside it are dropped while they are read.
    labels = F.broadcast(bucket_labels(reading_buckets(readings) if buckets is None else buckets, breaches))
    inside = readings.join(labels, floor_hours("date", 3) == F.col("bucket"), "left_semi")
    values = three_hour_last_values(inside, with_names=True).withColumn(
        "feature", safe_feature_name("metric_name", "org_name"))
    labelled = values.join(labels, on="bucket")
    daily = (labelled.groupBy(day_before_midnight("bucket").alias("date"), "breach", "feature")
             .agg(F.avg("value").alias("mean"), F.min("value").alias("min"), F.max("value").alias("max")))
    # Dense completion: every feature on every labelled day. A feature's days are gathered in one row,
    # followed by an empty entry for each day of the span (bounded by the calendar), so that the readings
    # are grouped once. A feature without a name has no values.
    days = (labels.select(day_before_midnight("bucket").alias("date"), "breach").distinct()
            .agg(F.collect_list(F.struct("date", "breach")).alias("days")))  # a single row
    found = F.collect_list(F.when(F.col("feature").isNotNull(), F.struct("date", "breach", *DAILY_STATS)))
    nothing = [F.lit(None).cast("double").alias(stat) for stat in DAILY_STATS]
    empty = F.transform("days", lambda day: F.struct(day["date"].alias("date"), day["breach"].alias("breach"), *nothing))
    complete = (daily.groupBy("feature").agg(found.alias("found")).crossJoin(F.broadcast(days))
                .select("feature", F.inline(F.concat("found", empty)))
                .groupBy("feature", "date", "breach").agg(*[F.max(stat).alias(stat) for stat in DAILY_STATS]))
    for stat in DAILY_STATS:
        complete = fill_down_up(complete, ["feature"], ["date"], stat)
    long = complete.unpivot(["date", "breach", "feature"], list(DAILY_STATS), "stat", "value")
    return long.select("date", "breach", F.concat("feature", F.lit("_"), "stat").alias("metric"), "value")


def matrix_days(buckets: DataFrame, breaches: DataFrame, d: int) -> DataFrame:
    """(date): the days of the lag matrix of horizon ``d``, found without building the matrix."""
    days = bucket_labels(buckets, breaches).select(day_before_midnight("bucket").alias("date"))
    return date_positions(days).where(F.col("pos") >= d + 6).select("date")


def date_positions(df: DataFrame) -> DataFrame:
    """(date, pos): 0-based position of each distinct date, ascending (one row per day)."""
    return (df.select("date").distinct()
            .withColumn("pos", F.row_number().over(Window.orderBy("date")) - 1))


def lag_feature_matrix(daily: DataFrame, d: int) -> DataFrame:
    """Lags d..d+6 (by date position) of every daily metric; the first d+6 dates are dropped."""
    if d < 1:
        raise ValueError("horizon d must be at least 1")
    pos = date_positions(daily)
    w = Window.partitionBy("metric").orderBy("date")
    ks = list(range(d, d + 7))
    with_lags = daily.select("date", "breach", "metric", *[F.lag("value", k).over(w).alias(f"_l{k}") for k in ks])
    lags = [F.struct(F.lit(k).alias("k"), F.col(f"_l{k}").alias("v")) for k in ks]
    lagged = with_lags.select("date", "breach", "metric", F.explode(F.array(*lags)).alias("l"))
    return (lagged.join(pos, on="date").where(F.col("pos") >= d + 6)
            .select("date", "breach", F.concat("metric", F.lit("_"), F.col("l.k").cast("string")).alias("feature"),
                    F.col("l.v").alias("value")))


def split_label(pos: Column, n: Column, prop_train: float = 0.6, prop_val: float = 0.2) -> Column:
    """Split of the day at ``pos`` of ``n`` days in order: floor(n*0.6) train, floor(n*0.2) validation, the rest test."""
    n_train, n_val = F.floor(n * prop_train), F.floor(n * prop_val)
    return F.when(pos < n_train, "train").when(pos < n_train + n_val, "validation").otherwise("test")


def chronological_split(matrix: DataFrame, prop_train: float = 0.6, prop_val: float = 0.2) -> DataFrame:
    """'train' / 'validation' / 'test' by date order."""
    n = F.count(F.lit(1)).over(Window.partitionBy())
    return date_positions(matrix).select("date", split_label(F.col("pos"), n, prop_train, prop_val).alias("split"))


def calendar_levels(date: str) -> list[tuple[str, Column]]:
    """Name and condition of every weekday and month indicator."""
    return ([(f"date_dow_{w}", weekday_label(F.col(date)) == w) for w in WEEKDAYS]
            + [(f"date_month_{m}", month_label(F.col(date)) == m) for m in MONTHS])


def calendar_dummies(dates: DataFrame) -> DataFrame:
    """Weekday and month indicators (19 rows per date)."""
    levels = [F.struct(F.lit(name).alias("feature"), hit.alias("hit")) for name, hit in calendar_levels("date")]
    return (dates.select("date").distinct()
            .select("date", F.explode(F.array(*levels)).alias("l"))
            .select("date", "l.feature", F.col("l.hit").cast("int").alias("value")))


def _train_values(matrix: DataFrame, split: DataFrame) -> DataFrame:
    train = split.where(F.col("split") == "train").select("date")
    return matrix.join(train, on="date", how="left_semi").where(F.col("value").isNotNull())


def zero_variance_features(matrix: DataFrame, split: DataFrame) -> DataFrame:
    """Drop features whose non-null training values are all equal (or absent)."""
    kept = (_train_values(matrix, split).groupBy("feature")
            .agg(F.count_distinct("value").alias("k")).where(F.col("k") > 1).select("feature"))
    return matrix.join(kept, on="feature", how="left_semi").select("date", "feature", "value")


def varied_features(values: DataFrame, freq_cut: float = 95 / 5, unique_cut: float = 10.0) -> DataFrame:
    """The features of ``values`` (feature, value) that are not (nearly) constant: most common / second
    most common count above ``freq_cut`` with under ``unique_cut`` percent distinct values, or one value."""
    counts = values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("c"))
    ranked = counts.withColumn("_r", F.row_number().over(
        Window.partitionBy("feature").orderBy(F.desc("c"), "value")))
    stats = (ranked.groupBy("feature")
             .agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("k"),
                  F.max(F.when(F.col("_r") == 1, F.col("c"))).alias("c1"),
                  F.max(F.when(F.col("_r") == 2, F.col("c"))).alias("c2")))
    ratio = F.when(F.col("c2").isNull(), F.lit(float("inf"))).otherwise(F.col("c1") / F.col("c2"))
    unique_pct = 100.0 * F.col("k") / F.col("n")
    drop = ((ratio > freq_cut) & (unique_pct < unique_cut)) | (F.col("k") <= 1)
    return stats.where(~drop).select("feature")


def near_zero_variance_features(matrix: DataFrame, split: DataFrame, freq_cut: float = 95 / 5,
                                unique_cut: float = 10.0) -> DataFrame:
    """Drop features whose training values are (nearly) constant, as told by :func:`varied_features`."""
    kept = varied_features(_train_values(matrix, split), freq_cut, unique_cut)
    return matrix.join(kept, on="feature", how="left_semi").select("date", "feature", "value")


def normalise_features(matrix: DataFrame, split: DataFrame) -> DataFrame:
    """Centre and scale each feature by its training mean and sample standard deviation."""
    stats = (_train_values(matrix, split).groupBy("feature")
             .agg(F.avg("value").alias("mu"), F.stddev_samp("value").alias("sd"),
                  (F.min("value") < F.max("value")).alias("_varies"))
             .where(F.col("_varies") & F.col("sd").isNotNull() & (F.col("sd") != 0)))
    return (matrix.join(stats, on="feature")
            .select("date", "feature", ((F.col("value") - F.col("mu")) / F.col("sd")).alias("value")))


def median_impute_features(matrix: DataFrame, split: DataFrame) -> DataFrame:
    """Fill null values with the feature's training median (null if it has no training value)."""
    med = _train_values(matrix, split).groupBy("feature").agg(F.median("value").alias("med"))
    return (matrix.join(med, on="feature", how="left")
            .select("date", "feature", F.coalesce("value", "med").alias("value")))


def time_series_signature(readings: DataFrame) -> DataFrame:
    """Calendar and clock features of every distinct reading time."""
    t = F.col("date")
    d = F.to_date(t)
    epoch = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), t)
    return (readings.where(t.isNotNull()).select("date").distinct()
            .select("date", epoch.alias("index_num"), F.year(t).alias("year"),
                    F.when(F.month(t) <= 6, 1).otherwise(2).alias("half"), F.quarter(t).alias("quarter"),
                    F.month(t).alias("month"), month_label(d).alias("month_lbl"),
                    F.dayofmonth(t).alias("day"), F.hour(t).alias("hour"), F.minute(t).alias("minute"),
                    F.second(t).alias("second"), F.when(F.hour(t) < 12, "am").otherwise("pm").alias("am_pm"),
                    F.dayofweek(t).alias("wday"), weekday_label(d).alias("wday_lbl"),
                    F.dayofmonth(t).alias("mday"),
                    (F.datediff(d, F.make_date(F.year(t), (F.quarter(t) - 1) * 3 + 1, F.lit(1))) + 1).alias("qday"),
                    F.dayofyear(t).alias("yday"),
                    (F.floor((F.dayofmonth(t) - 1) / 7) + 1).alias("mweek"),
                    F.weekofyear(t).alias("week_iso"),
                    (F.floor((F.dayofyear(t) - 1) / 7) + 1).alias("week"),
                    ((F.floor((F.dayofyear(t) - 1) / 7) + 1) % 2).alias("week2"),
                    ((F.floor((F.dayofyear(t) - 1) / 7) + 1) % 3).alias("week3"),
                    ((F.floor((F.dayofyear(t) - 1) / 7) + 1) % 4).alias("week4"),
                    (F.floor((F.dayofmonth(t) - 1) / 7) + 1).alias("mday7")))


# Reference SQL (DuckDB) for the default settings and horizon 1.
def _feature_sql(metric: str, org: str) -> str:
    inner = f"regexp_replace(regexp_replace(regexp_replace({metric}, '[()]', '', 'g') || ' ' || {org}, '[ &]', '.', 'g'), '[[:punct:]]', '.', 'g')"
    return f"CASE WHEN regexp_matches({inner}, '^[0-9]') THEN 'X' || {inner} ELSE {inner} END"


FEATURE_NAME_MAP_SQL = f"""
WITH p AS (SELECT DISTINCT metric_name, org_name FROM pressure_readings),
g AS (SELECT metric_name, org_name, {_feature_sql('metric_name', 'org_name')} AS feature FROM p)
SELECT metric_name, org_name, feature, CAST(length(feature) - length(replace(feature, '.', '')) AS INTEGER) AS dots,
       count(*) OVER (PARTITION BY feature) AS n_pairs
FROM g"""

_LAST_VALUE_CTES = f"""
r3 AS (SELECT metrics_id, metrics_org, metric_name, org_name, time_bucket(INTERVAL 3 HOUR, date) AS bucket, date, value
       FROM pressure_readings WHERE date IS NOT NULL),
m3 AS (SELECT metrics_id, metrics_org, bucket, max(date) AS md FROM r3 GROUP BY ALL),
l3 AS (SELECT r3.metrics_id, r3.metrics_org, r3.bucket, max(r3.value) AS value,
              any_value({_feature_sql('r3.metric_name', 'r3.org_name')}) AS feature
       FROM r3 JOIN m3 ON r3.metrics_id = m3.metrics_id AND r3.metrics_org = m3.metrics_org
                      AND r3.bucket = m3.bucket AND r3.date = m3.md
       GROUP BY ALL)"""

THREE_HOUR_PADDED_LAST_VALUES_SQL = "WITH " + _LAST_VALUE_CTES.strip() + """,
s3 AS (SELECT metrics_id, metrics_org, min(bucket) AS lo, max(bucket) AS hi FROM l3 GROUP BY ALL),
g3 AS (SELECT metrics_id, metrics_org, unnest(generate_series(lo, hi, INTERVAL 3 HOUR)) AS bucket FROM s3)
SELECT g3.metrics_id, g3.metrics_org, g3.bucket, l3.value FROM g3 LEFT JOIN l3 USING (metrics_id, metrics_org, bucket)"""


def _daily_ctes() -> str:
    from surgeline.plans.performance import performance_ctes
    return (_LAST_VALUE_CTES.strip() + ",\n" +
            performance_ctes("SELECT min(CAST(bucket AS DATE)) AS d0, max(CAST(bucket AS DATE)) AS d1 FROM l3").strip()
            + """,
mid AS (SELECT time, breach FROM flags WHERE CAST(time AS TIME) = TIME '00:00:00'),
bl AS (SELECT b.bucket, CAST(mid.breach AS INTEGER) AS breach
       FROM (SELECT DISTINCT bucket FROM l3) b ASOF JOIN mid ON b.bucket <= mid.time),
lab AS (SELECT l3.*, bl.breach FROM l3 JOIN bl USING (bucket) WHERE bl.breach IS NOT NULL),
dly AS (SELECT CAST(bucket - INTERVAL 1 SECOND AS DATE) AS date, breach, feature,
               avg(value) AS mean, min(value) AS min, max(value) AS max FROM lab GROUP BY ALL),
cmp AS (SELECT f.feature, d.date, d.breach, dly.mean, dly.min, dly.max
        FROM (SELECT DISTINCT feature FROM dly) f, (SELECT DISTINCT date, breach FROM dly) d
        LEFT JOIN dly ON dly.feature = f.feature AND dly.date = d.date AND dly.breach = d.breach),
fil AS (SELECT feature, date, breach,
          coalesce(last_value(mean IGNORE NULLS) OVER w1, first_value(mean IGNORE NULLS) OVER w2) AS mean,
          coalesce(last_value(min IGNORE NULLS) OVER w1, first_value(min IGNORE NULLS) OVER w2) AS min,
          coalesce(last_value(max IGNORE NULLS) OVER w1, first_value(max IGNORE NULLS) OVER w2) AS max
        FROM cmp
        WINDOW w1 AS (PARTITION BY feature ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
               w2 AS (PARTITION BY feature ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
lng AS (SELECT date, breach, feature || '_mean' AS metric, mean AS value FROM fil
        UNION ALL SELECT date, breach, feature || '_min', min FROM fil
        UNION ALL SELECT date, breach, feature || '_max', max FROM fil),
pos AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS pos FROM (SELECT DISTINCT date FROM lng)),
lagged AS (SELECT date, breach, metric,
             lag(value, 1) OVER w AS l1, lag(value, 2) OVER w AS l2, lag(value, 3) OVER w AS l3,
             lag(value, 4) OVER w AS l4, lag(value, 5) OVER w AS l5, lag(value, 6) OVER w AS l6,
             lag(value, 7) OVER w AS l7
           FROM lng WINDOW w AS (PARTITION BY metric ORDER BY date)),
lagu AS (SELECT date, breach, metric || '_1' AS feature, l1 AS value FROM lagged
         UNION ALL SELECT date, breach, metric || '_2', l2 FROM lagged
         UNION ALL SELECT date, breach, metric || '_3', l3 FROM lagged
         UNION ALL SELECT date, breach, metric || '_4', l4 FROM lagged
         UNION ALL SELECT date, breach, metric || '_5', l5 FROM lagged
         UNION ALL SELECT date, breach, metric || '_6', l6 FROM lagged
         UNION ALL SELECT date, breach, metric || '_7', l7 FROM lagged),
lagm AS (SELECT lagu.* FROM lagu JOIN pos USING (date) WHERE pos >= 7),
sp AS (SELECT date, CASE WHEN p < floor(n * 0.6) THEN 'train' WHEN p < floor(n * 0.6) + floor(n * 0.2) THEN 'validation'
                         ELSE 'test' END AS split
       FROM (SELECT date, row_number() OVER (ORDER BY date) - 1 AS p, count(*) OVER () AS n
             FROM (SELECT DISTINCT date FROM lagm))),
trainv AS (SELECT feature, value FROM lagm JOIN sp USING (date) WHERE split = 'train' AND value IS NOT NULL)""")


DAILY_LABELLED_FEATURES_SQL = "WITH " + _daily_ctes() + "\nSELECT * FROM lng"

LAG_FEATURE_MATRIX_SQL = "WITH " + _daily_ctes() + "\nSELECT * FROM lagm"

CHRONOLOGICAL_SPLIT_SQL = "WITH " + _daily_ctes() + "\nSELECT * FROM sp"

CALENDAR_DUMMIES_SQL = "WITH " + _daily_ctes() + """,
lv AS (SELECT 'date_dow_' || x AS feature, 'dow' AS kind, x AS lvl FROM unnest(['Mon','Tue','Wed','Thu','Fri','Sat','Sun']) t(x)
       UNION ALL SELECT 'date_month_' || x, 'month', x FROM unnest(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']) t(x))
SELECT d.date, lv.feature,
       CAST(CASE WHEN (kind = 'dow' AND strftime(d.date, '%a') = lvl) OR (kind = 'month' AND strftime(d.date, '%b') = lvl)
                 THEN 1 ELSE 0 END AS INTEGER) AS value
FROM (SELECT DISTINCT date FROM lagm) d, lv"""

ZERO_VARIANCE_FEATURES_SQL = "WITH " + _daily_ctes() + """
SELECT date, feature, value FROM lagm
WHERE feature IN (SELECT feature FROM trainv GROUP BY feature HAVING count(DISTINCT value) > 1)"""

NEAR_ZERO_VARIANCE_FEATURES_SQL = "WITH " + _daily_ctes() + """,
vc AS (SELECT feature, value, count(*) AS c FROM trainv GROUP BY ALL),
rk AS (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY c DESC, value) AS r FROM vc),
st AS (SELECT feature, sum(c) AS n, count(*) AS k, max(c) FILTER (WHERE r = 1) AS c1, max(c) FILTER (WHERE r = 2) AS c2 FROM rk GROUP BY 1),
kept AS (SELECT feature FROM st
         WHERE NOT ((coalesce(c1 / c2, 'inf'::DOUBLE) > 95.0 / 5 AND 100.0 * k / n < 10) OR k <= 1))
SELECT date, feature, value FROM lagm WHERE feature IN (SELECT feature FROM kept)"""

NORMALISE_FEATURES_SQL = "WITH " + _daily_ctes() + """,
st AS (SELECT feature, avg(value) AS mu, stddev_samp(value) AS sd FROM trainv GROUP BY 1)
SELECT date, feature, (value - mu) / sd AS value FROM lagm JOIN st USING (feature) WHERE sd IS NOT NULL AND sd <> 0"""

MEDIAN_IMPUTE_FEATURES_SQL = "WITH " + _daily_ctes() + """,
md AS (SELECT feature, median(value) AS med FROM trainv GROUP BY 1)
SELECT date, feature, coalesce(value, med) AS value FROM lagm LEFT JOIN md USING (feature)"""
