"""Groupings of the readings need no more memory per task when the table grows."""

from __future__ import annotations

import datetime as dt

import pytest

from surgeline.operators import spread
from surgeline.plans import features, readings
from surgeline.sources.tables import READINGS_SCHEMA


@pytest.fixture(scope="module")
def made_up(spark):
    # made-up readings: two metrics, one reading every hour
    start = dt.datetime(2024, 3, 1)
    rows = [(start + dt.timedelta(hours=i), i % 2, f"Metric {i % 2}", "R50", "Trust", float(i)) for i in range(400)]
    return spark.createDataFrame(rows, READINGS_SCHEMA)


def _plan(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def _groups_while_reading(df) -> bool:
    """Whether the deepest grouping of the plan stands below its deepest shuffle."""
    deepest = lambda word: max(i for i, line in enumerate(_plan(df)) if word in line)
    return deepest("Aggregate") > deepest("Exchange hashpartitioning")


def test_distinct_readings_are_spread_first(made_up):
    assert not _groups_while_reading(readings.readings_distinct(made_up))


def test_quality_summary_is_spread_first(made_up):
    assert not _groups_while_reading(readings.reading_quality_summary(made_up))


def test_last_values_are_spread_first(made_up):
    assert not _groups_while_reading(features.three_hour_last_values(made_up))


@pytest.fixture(scope="module")
def odd_steps(spark):
    # made-up readings: rows that repeat or differ only in a code, both zeros, NaN, missing names, dates and values
    at = lambda hour, day=1: dt.datetime(2024, 3, day, hour)
    nan = float("nan")
    rows = [(at(1), 1, "Beds", "R1", "Trust", 5.0), (at(1), 1, "Beds", "R1", "Trust", 5.0), (at(1), 2, "Beds", "R1", "Trust", 5.0),
            (at(2), 1, "Beds", "R1", "Trust", 5.0), (at(3), 1, "Beds", "R1", "Trust", 7.0), (at(4), 1, "Beds", "R1", "Trust", None),
            (None, 1, "Beds", "R1", "Trust", 7.0), (at(1, 2), 1, "Beds", "R1", "Trust", 7.0),
            (at(1), None, None, None, None, 0.0), (at(1), None, None, None, None, -0.0), (at(2), None, None, None, None, 0.0),
            (at(3), None, None, None, None, nan), (at(3), None, None, None, None, nan), (at(4), None, None, None, None, 3.0)]
    rows += [(at(hour, day), 3, "Once a day", "R1", "Trust", 1.0) for day in range(1, 31) for hour in ([1, 2] if day == 30 else [1])]
    return spark.createDataFrame(rows, READINGS_SCHEMA)


def test_parts_follow_the_number_of_rows(spark, made_up, monkeypatch):
    monkeypatch.setattr(spread, "PART_ROWS", 10)
    assert spread.spread(made_up, ["date"], 400).rdd.getNumPartitions() == 40


def test_labels_do_not_group_the_series_again(spark, made_up):
    breaches = spark.createDataFrame([(dt.datetime(2024, 3, 2), True)], "time timestamp_ntz, breach boolean")
    plan = features.daily_labelled_features(made_up, breaches)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    by_series = [line for line in plan if "Aggregate [metrics_id" in line]
    assert by_series and all("max_by" in line for line in by_series)


def test_daily_features_group_the_readings_once(spark, made_up):
    breaches = spark.createDataFrame([(dt.datetime(2024, 3, 2), True)], "time timestamp_ntz, breach boolean")
    plan = features.daily_labelled_features(made_up, breaches)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [metrics_id") == 1
