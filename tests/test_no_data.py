"""Jobs on tables that hold nothing of the configured trusts and sites."""

from __future__ import annotations

import datetime as dt

import pytest

from surgeline import jobs
from surgeline.sources.tables import READINGS_SCHEMA


@pytest.fixture(scope="module")
def other_system(spark, tmp_path_factory, sf0001) -> str:
    """Made-up readings of an organisation that has no weight, over 40 days, and no visits or incidents."""
    folder = str(tmp_path_factory.mktemp("other-system"))
    start = dt.datetime(2024, 3, 1, 1, 30)
    rows = [(start + dt.timedelta(hours=12 * i), 7, "Beds occupied", "RZZ", "Zedford Trust", float(i % 5)) for i in range(80)]
    spark.createDataFrame(rows, READINGS_SCHEMA).write.parquet(f"{folder}/pressure_readings.parquet")
    for name in ("ed_visits", "ambulance_incidents"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_overlay_without_a_score_is_empty(spark, other_system):
    assert jobs.score_breach_overlay(spark, other_system).count() == 0


def test_score_forecast_without_a_known_score_lists_the_test_buckets(spark, other_system, tmp_path):
    rows = jobs.escalation_score_regressor(spark, other_system, f"{tmp_path}/accuracy").collect()
    assert len(rows) == 20  # two readings a day over the last ten days
    assert all(r["actual"] is r["predicted"] is r["lower"] is r["upper"] is None for r in rows)
    assert spark.read.parquet(f"{tmp_path}/accuracy").first()["mae"] is None


def test_random_forest_without_labelled_days_scores_none(spark, other_system):
    scores = jobs.breach_classifier_random_forest(spark, other_system)
    assert scores.columns == ["date", "pred_0", "breach", "model_config"] and scores.count() == 0


def test_breach_drivers_without_labelled_days_are_none(spark, other_system):
    assert jobs.breach_drivers(spark, other_system).count() == 0


def test_feature_filter_without_labelled_days_keeps_none(spark, other_system):
    assert jobs.univariate_feature_filter(spark, other_system).count() == 0
