"""Jobs checked by brute force or by their plan: the random day sample, the time signature and the feature names."""

from __future__ import annotations

import datetime as dt

from surgeline import jobs
from surgeline.plans.features import feature_name_map, time_series_signature

from conftest import duck


def test_random_day_sample_keeps_whole_days(spark, sf0001):
    out = jobs.random_day_sample(spark, sf0001)
    days = sorted({r["date_day"] for r in out.select("date_day").distinct().collect()})
    assert 0 < len(days) <= 10
    con = duck(sf0001)
    day_list = ", ".join(f"DATE '{d}'" for d in days)
    expected = con.execute(f"SELECT count(*) FROM pressure_readings WHERE CAST(date AS DATE) IN ({day_list})").fetchone()[0]
    assert out.count() == expected
    # the same seed draws the same days
    again = sorted({r["date_day"] for r in jobs.random_day_sample(spark, sf0001).select("date_day").distinct().collect()})
    assert again == days


def test_time_series_signature_against_python(spark):
    stamps = [dt.datetime(2024, 2, 29, 13, 45), dt.datetime(2023, 1, 1, 0, 0), dt.datetime(2024, 12, 31, 23, 15)]
    df = spark.createDataFrame([(t,) for t in stamps] + [(None,)], "date timestamp_ntz")
    rows = {r["date"]: r for r in time_series_signature(df).collect()}
    assert set(rows) == set(stamps)
    for t in stamps:
        r = rows[t]
        assert r["index_num"] == int((t - dt.datetime(1970, 1, 1)).total_seconds())
        assert (r["year"], r["month"], r["day"], r["hour"], r["minute"]) == (t.year, t.month, t.day, t.hour, t.minute)
        assert r["yday"] == t.timetuple().tm_yday
        assert r["quarter"] == (t.month - 1) // 3 + 1
        assert r["half"] == (1 if t.month <= 6 else 2)
        assert r["am_pm"] == ("am" if t.hour < 12 else "pm")
        assert r["wday_lbl"] == t.strftime("%a")
        assert r["month_lbl"] == t.strftime("%b")
        assert r["week_iso"] == t.isocalendar()[1]
        assert r["week"] == (t.timetuple().tm_yday - 1) // 7 + 1
        assert r["mweek"] == (t.day - 1) // 7 + 1
        q_start = dt.date(t.year, 3 * ((t.month - 1) // 3) + 1, 1)
        assert r["qday"] == (t.date() - q_start).days + 1


def test_feature_names_are_built_once_per_pair(spark):
    # made-up names: two pairs that share a feature, repeated pairs and pairs that lack a name
    pairs = [("Beds (all)", "Trust A"), ("Beds all", "Trust A"), ("4 hours", "Trust & B"), ("", "")]
    readings = spark.createDataFrame(pairs * 3 + [("Beds", None), (None, "Trust A"), (None, None)], "metric_name string, org_name string")
    names = feature_name_map(readings)
    assert sorted(map(tuple, names.collect())) == [
        ("", "", ".", 1, 1), ("4 hours", "Trust & B", "X4.hours.Trust...B", 5, 1),
        ("Beds (all)", "Trust A", "Beds.all.Trust.A", 3, 2), ("Beds all", "Trust A", "Beds.all.Trust.A", 3, 2)]
    plan = names._jdf.queryExecution().optimizedPlan().toString().splitlines()
    grouped = max(i for i, line in enumerate(plan) if "Aggregate" in line)
    assert not any("regexp_replace" in line for line in plan[grouped + 1:])
