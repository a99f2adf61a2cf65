"""Runnable jobs: each takes a SparkSession and the folder holding the tables, applies the
deployment settings, and returns the job's DataFrame (lazy; nothing is collected)."""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline import settings
from surgeline.operators.pairwise import correlated_pairs
from surgeline.plans import backtest, escalation, evaluation, features, horizons, models, performance, profiling, readings, selection, signals
from surgeline.operators.rolling import grid_bounds
from surgeline.session import require_checkpoint_dir
from surgeline.sources import responses, tables
from surgeline.streaming import breach as stream_breach
from surgeline.streaming import ingest as stream_ingest

log = logging.getLogger("surgeline.jobs")

# Grid day of a system without visits and incidents, whose series are empty.
NO_DATA_DAY = dt.date(1970, 1, 1)


def _span(spark: SparkSession, base_dir: str) -> tuple[dt.date, dt.date]:
    """First and last day of the admitted visits and allocations: the default grid span."""
    row = performance.event_span(tables.ed_visits(spark, base_dir),
                                 tables.ambulance_incidents(spark, base_dir),
                                 settings.AE_SITES, settings.AMBULANCE_CCG).first()
    return row["first_day"] or NO_DATA_DAY, row["last_day"] or NO_DATA_DAY


def _breaches_over(spark: SparkSession, base_dir: str, span: DataFrame) -> DataFrame:
    """Breach series over the days of ``span``, one row (first_day, last_day) that is null without data."""
    days = span.first()
    return performance.binary_breach_series(
        tables.ed_visits(spark, base_dir), tables.ambulance_incidents(spark, base_dir),
        days["first_day"] or NO_DATA_DAY, days["last_day"] or NO_DATA_DAY, settings.AE_SITES, settings.AMBULANCE_CCG)


def ae_departures(spark: SparkSession, base_dir: str) -> DataFrame:
    return performance.ae_departures(tables.ed_visits(spark, base_dir), settings.AE_SITES)


def ambulance_allocation_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    return performance.ambulance_allocation_durations(tables.ambulance_incidents(spark, base_dir),
                                                      settings.AMBULANCE_CCG)


def performance_series(spark: SparkSession, base_dir: str, approx: bool = False) -> DataFrame:
    start, end = _span(spark, base_dir)
    return performance.performance_series(tables.ed_visits(spark, base_dir),
                                          tables.ambulance_incidents(spark, base_dir),
                                          start, end, settings.AE_SITES, settings.AMBULANCE_CCG,
                                          approx=approx)


def performance_series_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return performance_series(spark, base_dir, approx=True)


def binary_breach_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return performance.breach_flags(performance_series(spark, base_dir))


def breach_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    score = escalation.weighted_score_wide(_escalation_readings(spark, base_dir), settings.TRUST_WEIGHTS)
    return performance.breach_episodes(performance_series(spark, base_dir), score)


def breach_site_contribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each site performed at every breach, and whether there would be one without it."""
    start, end = _span(spark, base_dir)
    return signals.breach_site_contribution(tables.ed_visits(spark, base_dir), binary_breach_series(spark, base_dir),
                                             start, end, settings.AE_SITES)


def breach_warning_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which metrics warn of a breach, how many days ahead, beside the official escalation score."""
    r = _readings(spark, base_dir)
    span = r.agg(F.to_date(F.min("date")).alias("first_day"), F.to_date(F.max("date")).alias("last_day"))
    breaches = _breaches_over(spark, base_dir, span)
    return signals.breach_warning_signals(r, weighted_escalation_score(spark, base_dir), performance.daily_breach_labels(breaches))


def daily_breach_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return performance.daily_breach_labels(binary_breach_series(spark, base_dir))


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.readings(spark, base_dir)


def readings_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings.readings_distinct(_readings(spark, base_dir))


def reading_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings.reading_quality_summary(_readings(spark, base_dir))


def duplicate_reading_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings.duplicate_reading_report(_readings(spark, base_dir))


def latest_value_per_metric_org(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings.latest_value_per_metric_org(_readings(spark, base_dir))


def metric_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings.metric_first_seen(_readings(spark, base_dir))


def minute_of_hour_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings.minute_of_hour_profile(_readings(spark, base_dir))


def coverage_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings.coverage_heatmap(_readings(spark, base_dir))


def coverage_org_metric(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings.coverage_org_metric(_readings(spark, base_dir))


def metric_day_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings.metric_day_counts(_readings(spark, base_dir))


def reporting_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings.reporting_gaps(_readings(spark, base_dir))


def random_day_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings.random_day_sample(_readings(spark, base_dir))


def holiday_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings.holiday_flags(_readings(spark, base_dir), tables.holiday_calendar(spark, base_dir))


def daily_statistics_long(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings.daily_statistics_long(_readings(spark, base_dir))


def metric_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.metric_catalogue(_readings(spark, base_dir), settings.CATALOGUE_START,
                                      settings.CATALOGUE_END, settings.CATALOGUE_CUTOFF)


def daily_metric_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.daily_metric_detection(_readings(spark, base_dir))


def daily_last_reading(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.daily_last_reading(_readings(spark, base_dir))


def cumulative_metric_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.cumulative_metric_detection(_readings(spark, base_dir))


def metric_unchanged_steps(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.metric_unchanged_steps(_readings(spark, base_dir))


def metric_name_characters(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.metric_name_characters(_readings(spark, base_dir))


def rarest_metric_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.rarest_metric_readings(_readings(spark, base_dir))


def trust_system_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return escalation.trust_system_reconciliation(_readings(spark, base_dir), settings.TRUST_WEIGHTS, settings.SYSTEM_ORG)


def since_midnight_decreases(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.since_midnight_decreases(_readings(spark, base_dir))


def metric_high_day_label(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.metric_high_day_label(readings.daily_statistics_long(_readings(spark, base_dir)))


def _escalation_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The readings of the escalation metrics only, written once to the shared folder.

    The score reads its input several times (both sides of an as-of join, twice each); these
    metrics are a small share of the store, so one filtered scan plus a small written table
    replaces several scans of the whole store.
    """
    require_checkpoint_dir(spark)
    metrics = [settings.ESCALATION_POINTS_METRIC, settings.PROVIDED_LEVEL_METRIC]
    return _readings(spark, base_dir).where(F.col("metric_name").isin(metrics)).checkpoint()


def weighted_escalation_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return escalation.weighted_escalation_score(_escalation_readings(spark, base_dir), settings.TRUST_WEIGHTS)


def escalation_points_by_trust(spark: SparkSession, base_dir: str) -> DataFrame:
    return escalation.escalation_points_by_trust(_readings(spark, base_dir), settings.TRUST_WEIGHTS)


def weighted_score_complete_orgs(spark: SparkSession, base_dir: str) -> DataFrame:
    return escalation.weighted_score_complete_orgs(_escalation_readings(spark, base_dir), settings.TRUST_WEIGHTS)


def regression_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return escalation.regression_matrix(_readings(spark, base_dir), settings.TRUST_WEIGHTS,
                                        settings.PREDICTOR_EXCLUDE_PATTERN)


def rolling_origin_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return escalation.rolling_origin_split(regression_matrix(spark, base_dir))


def score_breach_overlay(spark: SparkSession, base_dir: str) -> DataFrame:
    wide = escalation.weighted_score_wide(_escalation_readings(spark, base_dir), settings.TRUST_WEIGHTS)
    return escalation.score_breach_overlay(wide, _breaches_over(spark, base_dir, escalation.score_stamp_span(wide)))


def provided_vs_calculated_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _escalation_readings(spark, base_dir)
    wide = escalation.weighted_score_wide(r, settings.TRUST_WEIGHTS)
    return escalation.provided_vs_calculated_agreement(r, wide, settings.SYSTEM_ORG)


def visit_department_occupancy_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    visits = performance.ae_departures(tables.ed_visits(spark, base_dir), sites=None)
    return escalation.visit_department_occupancy_asof(visits, _readings(spark, base_dir))


def roc_curve_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.roc_curve_points(tables.forecast_scores(spark, base_dir), "test")


def roc_auc_by_config(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.roc_auc_by_config(tables.forecast_scores(spark, base_dir))


def best_config_by_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.best_config_by_auc(roc_auc_by_config(spark, base_dir))


def j_index_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    return evaluation.j_index_threshold(tables.forecast_scores(spark, base_dir))


def confusion_status_calendar(spark: SparkSession, base_dir: str, model_config: str | None = None,
                              horizon_days: int = settings.DEFAULT_HORIZON) -> DataFrame:
    """Confusion calendar of one model: ``model_config``, by default the best validation config of
    the horizon."""
    scores = tables.forecast_scores(spark, base_dir)
    chosen = (evaluation.best_validation_config(evaluation.roc_auc_by_config(scores), horizon_days) if model_config is None
              else spark.createDataFrame([(model_config, horizon_days)], "model_config string, horizon_days int"))
    return evaluation.confusion_status_calendar(scores, evaluation.j_index_threshold(scores), chosen)


def ingest_api_responses(spark: SparkSession, base_dir: str, report_path: str | None = None) -> DataFrame:
    """Load the landed responses into a new readings store (created with the six-column schema),
    then run the load again as a restart would: responses already in the ledger are not loaded
    twice. Returns the store's readings. The number of responses that gave no rows, by status, is
    written to ``report_path``, by default a folder beside the store."""
    work = _work_folder(spark, "readings_store")
    args = (tables.api_responses(spark, base_dir), tables.metric_lookup(spark, base_dir),
            tables.org_lookup(spark, base_dir), f"{work}/store", f"{work}/ledger")
    responses.load_responses(spark, *args).write.parquet(report_path or f"{work}/no_rows")
    responses.load_responses(spark, *args)
    return responses.read_store(spark, f"{work}/store", f"{work}/ledger")


def request_chunk_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.request_chunk_plan(tables.api_responses(spark, base_dir))


def api_refetch_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.refetch_list(tables.api_responses(spark, base_dir))


def _work_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the cluster's shared checkpoint folder."""
    return f"{require_checkpoint_dir(spark).rstrip('/')}/surgeline/{name}/{uuid.uuid4().hex}"


def streaming_ingest_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the streaming ingest over the landed responses to their end; return the store."""
    work = _work_folder(spark, "streaming_ingest")
    landing = tables.stream_path(spark, tables.table_path(base_dir, "api_responses"))
    query = stream_ingest.start_ingest(spark, landing, tables.metric_lookup(spark, base_dir),
                                       tables.org_lookup(spark, base_dir), f"{work}/store",
                                       f"{work}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{work}/store")


def streaming_rolling_breach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the streaming rolling breach over the visits and incidents to their end; return the
    latest state of every grid time, the newest included."""
    start, end = _span(spark, base_dir)
    lo, hi = grid_bounds(start, end)
    visits = spark.readStream.schema(tables.ed_visits(spark, base_dir).schema).parquet(
        tables.stream_path(spark, tables.table_path(base_dir, "ed_visits")))
    incidents = spark.readStream.schema(tables.ambulance_incidents(spark, base_dir).schema).parquet(
        tables.stream_path(spark, tables.table_path(base_dir, "ambulance_incidents")))
    stream = stream_breach.rolling_breach_stream(visits, incidents, settings.AE_SITES,
                                                 settings.AMBULANCE_CCG, lo, hi)
    work = _work_folder(spark, "streaming_rolling_breach")
    stream_breach.start_rolling_breach(stream, f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return stream_breach.current_breaches(spark, f"{work}/out")


def feature_name_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.feature_name_map(_readings(spark, base_dir))


def three_hour_padded_last_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.three_hour_padded_last_values(_readings(spark, base_dir))


def time_series_signature(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.time_series_signature(_readings(spark, base_dir))


def _buckets_and_breaches(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The readings' 3-hour buckets, written once so that the readings aren't read for each use of
    them, and the breach series over their span."""
    require_checkpoint_dir(spark)
    buckets = features.reading_buckets(_readings(spark, base_dir)).checkpoint()
    return buckets, _breaches_over(spark, base_dir, features.bucket_span(buckets))


def daily_labelled_features(spark: SparkSession, base_dir: str) -> DataFrame:
    buckets, breaches = _buckets_and_breaches(spark, base_dir)
    return features.daily_labelled_features(_readings(spark, base_dir), breaches, buckets)


def _lag_matrix(spark: SparkSession, base_dir: str, d: int) -> DataFrame:
    """The lag matrix of horizon ``d``, checkpointed to the shared folder (reused several times)."""
    require_checkpoint_dir(spark)
    return lag_feature_matrix(spark, base_dir, d).checkpoint()


def lag_feature_matrix(spark: SparkSession, base_dir: str, d: int = settings.DEFAULT_HORIZON) -> DataFrame:
    return features.lag_feature_matrix(daily_labelled_features(spark, base_dir), d)


def _matrix_days(spark: SparkSession, base_dir: str, d: int) -> DataFrame:
    return features.matrix_days(*_buckets_and_breaches(spark, base_dir), d)


def chronological_split(spark: SparkSession, base_dir: str, d: int = settings.DEFAULT_HORIZON) -> DataFrame:
    return features.chronological_split(_matrix_days(spark, base_dir, d))


def calendar_dummies(spark: SparkSession, base_dir: str, d: int = settings.DEFAULT_HORIZON) -> DataFrame:
    return features.calendar_dummies(_matrix_days(spark, base_dir, d))


def _matrix_and_split(spark: SparkSession, base_dir: str, d: int) -> tuple[DataFrame, DataFrame]:
    m = _lag_matrix(spark, base_dir, d)
    return m, features.chronological_split(m)


def zero_variance_features(spark: SparkSession, base_dir: str, d: int = settings.DEFAULT_HORIZON) -> DataFrame:
    return features.zero_variance_features(*_matrix_and_split(spark, base_dir, d))


def near_zero_variance_features(spark: SparkSession, base_dir: str, d: int = settings.DEFAULT_HORIZON) -> DataFrame:
    return features.near_zero_variance_features(*_matrix_and_split(spark, base_dir, d))


def normalise_features(spark: SparkSession, base_dir: str, d: int = settings.DEFAULT_HORIZON) -> DataFrame:
    return features.normalise_features(*_matrix_and_split(spark, base_dir, d))


def median_impute_features(spark: SparkSession, base_dir: str, d: int = settings.DEFAULT_HORIZON) -> DataFrame:
    return features.median_impute_features(*_matrix_and_split(spark, base_dir, d))


def _day_vectors(spark: SparkSession, base_dir: str) -> models.DayVectors:
    require_checkpoint_dir(spark)
    return models.day_vectors(daily_labelled_features(spark, base_dir).checkpoint())


def _model_frame(spark: SparkSession, base_dir: str, d: int) -> models.ModelFrame:
    return models.lag_frame(_day_vectors(spark, base_dir), d)


def high_correlation_filter(spark: SparkSession, base_dir: str, d: int = settings.DEFAULT_HORIZON,
                            cutoff: float = 0.9) -> DataFrame:
    vectors = _day_vectors(spark, base_dir)
    return selection.feature_values(vectors, d, selection.uncorrelated_features(vectors, d, cutoff))


def metric_correlation_pairs(spark: SparkSession, base_dir: str, d: int = settings.DEFAULT_HORIZON, cutoff: float = 0.9) -> DataFrame:
    """Pairs of lag features correlated above ``cutoff`` on the training days, to review what the filter removes."""
    m, split = _matrix_and_split(spark, base_dir, d)
    return correlated_pairs(m.join(split.where("split = 'train'"), "date", "left_semi"), "date", "feature", "value", cutoff)


def univariate_feature_filter(spark: SparkSession, base_dir: str, d: int = settings.DEFAULT_HORIZON) -> DataFrame:
    return models.univariate_filter(_model_frame(spark, base_dir, d))


def recursive_feature_elimination(spark: SparkSession, base_dir: str, d: int = settings.DEFAULT_HORIZON) -> DataFrame:
    return selection.recursive_elimination(_day_vectors(spark, base_dir), d)


def _classifier(frame: models.ModelFrame, d: int, kind: str, refit: bool = True) -> tuple[models.ClassifierResult, list[dict]]:
    grid = models.classifier_grid(kind, frame.n_features)
    result = models.tune_and_test(frame, kind, grid, refit=refit)
    log.info("%s horizon %d: chosen %s, validation ROC AUC %s, test ROC AUC %s",
             kind, d, result.model_config, result.validation_auc, result.test_auc)
    return result, grid


def _tuned_horizons(spark: SparkSession, vectors: models.DayVectors, days_ahead: tuple[int, ...], report_path: str | None,
                    chosen: DataFrame | None = None) -> horizons.HorizonModels:
    """Elastic-net models of the horizons, on all features or on those ``chosen`` and the calendar. Their report (chosen config, validation and test ROC AUC,
    threshold) is written to ``report_path``, by default a new folder under the checkpoint folder."""
    tuned = horizons.tuned_models(vectors, days_ahead, columns=None if chosen is None else selection.columns_of(vectors, chosen))
    path = report_path or f"{_work_folder(spark, 'classifier_report')}/report"
    tuned.summary.write.parquet(path)
    log.info("report of the breach classifiers: %s", path)
    tuned.summary = spark.read.parquet(path)
    return tuned


def breach_classifier_elastic_net(spark: SparkSession, base_dir: str, d: int = settings.DEFAULT_HORIZON,
                                  correlation_cutoff: float | None = None, report_path: str | None = None) -> DataFrame:
    """Scores of the test days. ``correlation_cutoff`` first drops features until no pair of them
    is correlated above it; ``report_path`` receives the ROC AUC report."""
    vectors = _day_vectors(spark, base_dir)
    chosen = None if correlation_cutoff is None else selection.uncorrelated_features(vectors, d, correlation_cutoff)
    return _tuned_horizons(spark, vectors, (d,), report_path, chosen).predictions.select("date", "pred_0", "breach", "model_config")


def breach_drivers(spark: SparkSession, base_dir: str, d: int = settings.DEFAULT_HORIZON,
                   report_path: str | None = None, predictions_path: str | None = None) -> DataFrame:
    """Which metrics drive the breaches ``d`` days ahead: the weights of a classifier fitted only on
    features that vary, don't repeat each other and separate breach days from others.

    Its ROC AUC report goes to ``report_path`` and its scored test days to ``predictions_path``, by
    default new folders under the checkpoint folder."""
    vectors = _day_vectors(spark, base_dir)
    chosen = selection.warning_features(vectors, d).checkpoint()
    tuned = _tuned_horizons(spark, vectors, (d,), report_path, chosen)
    path = predictions_path or f"{_work_folder(spark, 'driver_predictions')}/scores"
    tuned.predictions.write.parquet(path)
    log.info("test predictions of the breach drivers: %s", path)
    return selection.feature_weights(vectors, d, tuned, chosen)


def breach_classifier_random_forest(spark: SparkSession, base_dir: str, d: int = settings.DEFAULT_HORIZON) -> DataFrame:
    return _classifier(_model_frame(spark, base_dir, d), d, "random_forest")[0].predictions


def hyperparameter_grid_search(spark: SparkSession, base_dir: str, d: int = settings.DEFAULT_HORIZON,
                               kind: str = "elastic_net") -> DataFrame:
    if kind == "elastic_net":
        return horizons.tuned_models(_day_vectors(spark, base_dir), (d,)).tuning.select("model_config", "mixture", "penalty", "validation_auc", "chosen")
    result, grid = _classifier(_model_frame(spark, base_dir, d), d, kind, refit=False)
    return models.grid_table(result, grid)


def multi_horizon_breach_models(spark: SparkSession, base_dir: str, days_ahead: tuple[int, ...] = settings.HORIZONS,
                                kind: str = "elastic_net", predictions_path: str | None = None) -> DataFrame:
    """One classifier per horizon, each on its own lags of one shared table of day vectors.

    The scored test days of every horizon are written to ``predictions_path``, by default a new
    folder under the checkpoint folder: (date, pred_0, breach, model_config, horizon_days)."""
    vectors = _day_vectors(spark, base_dir)
    if kind == "elastic_net":
        tuned = _tuned_horizons(spark, vectors, days_ahead, None)
        predictions, summary = tuned.predictions, tuned.summary
    else:
        results = {d: _classifier(models.lag_frame(vectors, d), d, kind)[0] for d in days_ahead}
        predictions, summary = models.horizon_predictions(results), models.horizon_summary(results)
    path = predictions_path or f"{_work_folder(spark, 'horizon_predictions')}/scores"
    predictions.write.parquet(path)
    log.info("test predictions of every horizon: %s", path)
    return summary


def multi_horizon_test_predictions(spark: SparkSession, base_dir: str, days_ahead: tuple[int, ...] = settings.HORIZONS) -> DataFrame:
    """The scored test days of every horizon, to compare day by day which horizons saw a breach coming."""
    return horizons.outcomes_of_test_days(horizons.tuned_models(_day_vectors(spark, base_dir), days_ahead))


def upcoming_breach_forecast(spark: SparkSession, base_dir: str, days_ahead: tuple[int, ...] = settings.HORIZONS) -> DataFrame:
    """Whether the system will breach on each of the days after the latest data."""
    vectors = _day_vectors(spark, base_dir)
    return horizons.upcoming_forecast(vectors, _tuned_horizons(spark, vectors, days_ahead, None))


def escalation_score_regressor(spark: SparkSession, base_dir: str, report_path: str | None = None) -> DataFrame:
    """Forecast table of the test buckets. The accuracy figures are written to ``report_path``, by
    default a new folder under the checkpoint folder."""
    matrix = regression_matrix(spark, base_dir).checkpoint()
    split = escalation.rolling_origin_split(matrix)
    table, accuracy = models.score_regressor(matrix, split)
    accuracy.write.parquet(report_path or f"{_work_folder(spark, 'regressor_report')}/accuracy")
    return table


def escalation_score_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the score regressor would have predicted every ten days of the history."""
    matrix = regression_matrix(spark, base_dir).checkpoint()
    rows = backtest.sliced_rows(matrix, tables.holiday_calendar(spark, base_dir))
    return backtest.score_backtest(rows, f"{_work_folder(spark, 'score_backtest')}/rows")
