"""Breach spells, silent series and unknown codes against brute force on made-up tables."""

from __future__ import annotations

import datetime as dt
import random
from surgeline.plans import performance, readings

T0 = dt.datetime(2024, 1, 1)
STEP = dt.timedelta(hours=3)


def test_breach_episodes_against_brute_force(spark):
    # made-up medians over 100 days: long spells, single times, missing types and missing times
    rng, medians, above = random.Random(5), {}, False
    for k in range(800):
        above = above if rng.random() < 0.9 else not above
        medians[T0 + k * STEP] = {kind: limit + rng.randint(1, 50) * (1 if above else -1)
                                  for kind, limit in (("ae", 420.0), ("ambulance", 60.0)) if rng.random() < 0.98}
    series = [(t, kind, v) for t, found in medians.items() for kind, v in found.items()]
    scores = [(T0 + dt.timedelta(hours=40 * k + 1), rng.choice([1.0, 2.0, None])) for k in range(60)]
    got = performance.breach_episodes(spark.createDataFrame(series, "time timestamp_ntz, type string, medianval double"),
                                      spark.createDataFrame(scores, "date timestamp_ntz, score_level double"), 420.0, 60.0).collect()
    expected, run = [], []
    for k in range(801):
        t = T0 + k * STEP
        found = medians.get(t, {})
        if found.get("ae", 0) > 420 and found.get("ambulance", 0) > 60:
            run.append(t)
        elif run:
            level = [level for stamp, level in scores if stamp <= run[0]]
            expected.append((run[0], run[-1], len(run), max(medians[t]["ae"] for t in run), max(medians[t]["ambulance"] for t in run),
                             int(level[-1]) if level and level[-1] else None))
            run = []
    assert sorted(map(tuple, got)) == expected and max(e[2] for e in expected) > 8


def test_reporting_gaps_against_brute_force(spark):
    # made-up readings of six series; days 30 to 37 are silent everywhere, series 5 stops early
    rng = random.Random(6)
    days = {(m, "R50"): sorted(d for d in range(m, 60 if m == 5 else 90) if not 30 <= d < 38 and rng.random() < 0.3) for m in range(6)}
    rows = [(T0 + dt.timedelta(days=d, hours=5), m, "Beds", org, "Trust", None) for (m, org), found in days.items() for d in found for _ in range(2)]
    rows.append((None, 0, "Beds", "R50", "Trust", 1.0))
    table = spark.createDataFrame(rows, "date timestamp_ntz, metrics_id long, metric_name string, metrics_org string, org_name string, value double")
    anyone, last = {d for found in days.values() for d in found}, max(d for found in days.values() for d in found)
    expected = []
    for (m, org), found in days.items():
        for a, b in zip(found, [*found[1:], last + 1]):
            if b - a - 1 >= 5:
                day = lambda d: (T0 + dt.timedelta(days=d)).date()
                expected.append((m, org, day(a + 1), day(b - 1), b - a - 1, a == found[-1], sum(d not in anyone for d in range(a + 1, b))))
    assert sorted(map(tuple, readings.reporting_gaps(table).collect())) == sorted(expected)
    assert any(row[5] for row in expected) and any(row[6] >= 8 for row in expected)


def _responses(spark, bodies):
    rows = [(k, 200, dt.datetime(2025, 1, 1 + k), body) for k, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "response_id long, status int, received_at timestamp_ntz, body string")
