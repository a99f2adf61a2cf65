"""Operators on small rows built here, against results worked out by hand or by brute force."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from pyspark.sql import functions as F
from surgeline.operators.fill import fill_down_up
from surgeline.operators.rolling import expand_to_grid, rolling_median
from surgeline.plans.performance import breach_flags

T = dt.datetime


def test_event_on_grid_mark_is_in_nine_windows(spark):
    df = spark.createDataFrame([(1, T(2024, 1, 2, 3, 0)), (2, T(2024, 1, 2, 3, 1))], "id int, ts timestamp_ntz")
    out = expand_to_grid(df, "ts", T(2024, 1, 1), T(2024, 1, 5)).groupBy("id").count().collect()
    assert sorted((r["id"], r["count"]) for r in out) == [(1, 9), (2, 8)]


def test_rolling_median_matches_brute_force(spark):
    # made-up event times and values for the test
    events = [(T(2024, 1, 1) + dt.timedelta(minutes=37 * i), float((i * 7) % 11), "g") for i in range(120)]
    events += [(T(2024, 1, 2, 6, 0), None, "g"), (None, 5.0, "g")]
    df = spark.createDataFrame(events, "ts timestamp_ntz, v double, g string")
    lo, hi = T(2024, 1, 1), T(2024, 1, 5)
    got = {r["time"]: r["medianval"] for r in rolling_median(df, "ts", "v", ["g"], lo, hi).collect()}
    expected = {}
    t = lo
    while t <= hi:
        vals = [v for ts, v, _ in events if ts is not None and v is not None and t - dt.timedelta(hours=24) <= ts <= t]
        if vals:
            expected[t] = statistics.median(vals)
        t += dt.timedelta(hours=3)
    assert got == expected


def test_breach_flag_three_valued(spark):
    series = spark.createDataFrame(
        [(T(2024, 1, 1, 0), "ae", 500.0), (T(2024, 1, 1, 0), "ambulance", 100.0),
         (T(2024, 1, 1, 3), "ae", 10.0),
         (T(2024, 1, 1, 6), "ae", 500.0)],
        "time timestamp_ntz, type string, medianval double")
    got = {r["time"]: r["breach"] for r in breach_flags(series, 420.0, 30.0).collect()}
    # a missing series gives no answer unless the other side is already below its threshold
    assert got == {T(2024, 1, 1, 0): True, T(2024, 1, 1, 3): False, T(2024, 1, 1, 6): None}


def test_fill_down_then_up(spark):
    df = spark.createDataFrame([("f", 1, None), ("f", 2, 5.0), ("f", 3, None), ("f", 4, 7.0), ("f", 5, None),
                                ("g", 1, None)], "f string, d int, v double")
    got = sorted((r["f"], r["d"], r["v"]) for r in fill_down_up(df, ["f"], ["d"], "v").collect())
    assert got == [("f", 1, 5.0), ("f", 2, 5.0), ("f", 3, 5.0), ("f", 4, 7.0), ("f", 5, 7.0), ("g", 1, None)]


def test_approximate_rolling_median_rank_bound(spark):
    # made-up dense events: windows of several hundred rows with many repeated values
    rnd = random.Random(5)
    events = [(T(2024, 1, 1) + dt.timedelta(minutes=rnd.randrange(0, 3 * 24 * 60)), float(rnd.randrange(0, 50)))
              for _ in range(3000)]
    df = spark.createDataFrame(events, "ts timestamp_ntz, v double").withColumn("g", F.lit("x"))
    lo, hi = T(2024, 1, 1), T(2024, 1, 4)
    approx = {r["time"]: r["medianval"] for r in rolling_median(df, "ts", "v", ["g"], lo, hi, approx=True).collect()}
    exact_times = {r["time"] for r in rolling_median(df, "ts", "v", ["g"], lo, hi).collect()}
    assert set(approx) == exact_times
    for t, m in approx.items():
        vals = sorted(v for ts, v in events if t - dt.timedelta(hours=24) <= ts <= t)
        n = len(vals)
        if n < 100:
            assert m == statistics.median(vals), (t, n, m)
            continue
        below = sum(v < m for v in vals)
        upto = sum(v <= m for v in vals)
        assert upto > below, "the median must be a value of the window"
        centre = (n + 1) / 2
        # some rank r of the value (below+1 .. upto) lies within 1% of n of the median rank
        nearest = min(max(centre, below + 1), upto)
        assert abs(nearest - centre) <= 0.01 * n + 1e-9, (t, n, m)
