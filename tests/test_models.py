"""Evaluate models on held-out synthetic events and verify their metrics by brute force."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor

from tests import catalogs
from tests.brute_force import rms
from tests.comparing import query_typed_views, assert_same_rows, sorted_rows
from tremora.errors import EmptyInputError
from tremora.operators import history, learning
from tremora.operators.learning import FEATURES
from tremora.plans.batch import etl
from tremora.plans.models import diagnostics, estimates, forecast, promotion, validation
from tremora.plans.models.inputs import recent_reports, training_quakes
from tremora.sources.scratch import materialize
from tremora.sources.tables import create_small_dataframe
from tremora.sources.versions import VersionedStore


@pytest.fixture(scope="module")
def quakes(spark, learnable_dir):
    return training_quakes(spark, learnable_dir)


@pytest.fixture(scope="module")
def reports(spark, learnable_dir):
    return recent_reports(spark, learnable_dir)


@pytest.fixture(scope="module")
def forest(quakes):
    return learning.train_forest(quakes)


@pytest.fixture(scope="module")
def past(learnable_dir) -> pd.DataFrame:
    return query_typed_views(learnable_dir, "FROM finite_quakes")


@pytest.fixture(scope="module")
def recent(spark, learnable_dir, forest) -> pd.DataFrame:
    """Return the scorable reports with the forest's ``prediction`` and ``error`` columns."""
    pdf = query_typed_views(learnable_dir, "FROM scorable_reports").sort_values(
        "report_no"
    )
    pdf["prediction"] = predict(spark, forest, pdf)
    return pdf.assign(error=pdf.prediction - pdf.magnitude)


def predict(spark, model, pdf: pd.DataFrame) -> np.ndarray:
    schema = ", ".join(f"{name} double" for name in FEATURES)
    features_df = create_small_dataframe(spark, pdf[list(FEATURES)].to_numpy(), schema)
    return learning.score(model, features_df).toPandas().prediction.to_numpy()


def test_forest_outperforms_mean_baseline(past, recent):
    assert rms(recent.error) < 0.6 * rms(recent.magnitude - past.magnitude.mean())
    assert recent.prediction.between(past.magnitude.min(), past.magnitude.max()).all()


@pytest.mark.parametrize("count", [30, None])
def test_forest_matches_reference_pipeline_on_small_and_full_input(
    quakes, reports, count
):
    train_df = materialize(quakes.limit(count)) if count else quakes
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    regressor = RandomForestRegressor(
        labelCol="magnitude", numTrees=20, maxDepth=5, seed=42
    )
    expected_df = (
        Pipeline(stages=[assembler, regressor])
        .fit(train_df)
        .transform(reports)
        .drop("features")
    )
    assert_same_rows(
        learning.score(learning.train_forest(train_df), reports), expected_df
    )


def test_training_set_limits_rows_per_partition(quakes, past, monkeypatch):
    monkeypatch.setattr(learning, "ROWS_PER_TASK", len(past) // 20)
    with learning.training_set(quakes.coalesce(1)) as training_set:
        partition_sizes = training_set.rows.rdd.glom().map(len).collect()
        assert training_set.rows.storageLevel.useMemory
        assert_same_rows(training_set.rows, quakes.select(training_set.rows.columns))
    assert max(partition_sizes) <= learning.ROWS_PER_TASK
    assert not training_set.rows.storageLevel.useMemory


def test_forest_learns_from_narrow_coordinate_range(spark):
    train_df = spark.range(20_000).selectExpr(
        "10 + 0.008 * rand(1) AS latitude",
        "20 + 0.008 * rand(2) AS longitude",
        "10D AS depth",
        "if(latitude < 10.004, 3D, 6D) AS magnitude",
    )
    scored = learning.score(learning.train_forest(train_df), train_df).toPandas()
    assert rms(scored.prediction - scored.magnitude) < 0.8 * scored.magnitude.std()


@pytest.mark.parametrize("copies", [1, 3, 500])
def test_forest_trained_on_identical_events_predicts_their_magnitude(
    spark, reports, copies
):
    history_df = catalogs.make_history_df(spark, *map(catalogs.record, range(copies)))
    model = learning.train_forest(history.finite_quakes(history_df))
    assert sorted_rows(
        learning.score(model, reports).select("prediction").distinct()
    ) == [(5.0,)]


def test_retrain_promotes_only_better_models_and_resumes_without_duplicates(
    spark, tmp_path
):
    quakes_df = history.finite_quakes(
        catalogs.make_history_df(spark, *map(catalogs.record, range(300)))
    )
    magnitude_by_month = {1: 7, 4: 5, 10: 6}
    feed_rows = [
        catalogs.report(1000 * month + n % 100, datetime(2024, month, 9), mag=magnitude)
        for month, magnitude in magnitude_by_month.items()
        for n in range(110)
    ]
    for available_rows in (feed_rows[:220], feed_rows):
        registry = promotion.ModelRegistry(VersionedStore(spark, str(tmp_path)))
        registry.retrain(quakes_df, catalogs.make_feed_df(spark, *available_rows))
    v2_error, v3_error = (pytest.approx(error, abs=0.05) for error in (0.5, 0.6))
    assert sorted_rows(registry.scores()) == [
        (1, date(2024, 1, 1), 300, 100, 2, 2, None, None, True),
        (2, date(2024, 4, 1), 400, 100, v2_error, v2_error, 1, 0, False),
        (3, date(2024, 10, 1), 500, 100, v3_error, v3_error, 1, 1, True),
    ]
    assert registry.serving_version() == 3


def test_stored_predictions_match_model_output(spark, learnable_dir, recent):
    stored = (
        etl.magnitude_prediction_load(spark, learnable_dir)
        .orderBy("report_no")
        .toPandas()
    )
    assert list(stored.report_no) == list(recent.report_no)
    assert np.allclose(stored.prediction_magnitude, recent.prediction)
    assert np.allclose(stored.rmse, rms(recent.error))


def test_error_breakdown_by_network_and_depth(spark, learnable_dir, recent):
    depth_classes = np.select(
        [recent.depth < 70, recent.depth < 300], ["shallow", "intermediate"], "deep"
    )
    expected = recent.groupby(["net", depth_classes]).agg(
        row_count=("error", "size"),
        mean_magnitude=("magnitude", "mean"),
        mean_prediction=("prediction", "mean"),
        mae=("error", lambda errors: errors.abs().mean()),
        rmse=("error", rms),
    )
    actual = diagnostics.prediction_error_breakdown(spark, learnable_dir).toPandas()
    actual = actual.set_index(["net", "depth_class"]).sort_index()
    assert list(actual.index) == list(expected.index) and np.allclose(actual, expected)


def test_feature_importance_ranks_informative_features_highest(
    spark, learnable_dir, forest, past, recent
):
    actual = diagnostics.forest_feature_importance(spark, learnable_dir).toPandas()
    assert list(actual.sort_values("importance").feature) == [
        "longitude",
        "depth",
        "latitude",
    ]
    assert actual.importance.sum() == pytest.approx(1)
    for row in actual.itertuples():
        mean = past[row.feature].mean()
        ablated_predictions = predict(
            spark, forest, recent.assign(**{row.feature: mean})
        )
        expected = (
            mean,
            rms(recent.error),
            rms(ablated_predictions - recent.magnitude),
        )
        assert (row.training_mean, row.rmse, row.rmse_without) == pytest.approx(
            expected
        )


def test_tree_models_outperform_linear_regression_on_step_function(
    spark, learnable_dir, past, recent
):
    actual = (
        diagnostics.regressor_comparison(spark, learnable_dir)
        .toPandas()
        .set_index("model")
    )
    coefficients = np.linalg.lstsq(past[list(FEATURES)].assign(one=1), past.magnitude)[
        0
    ]
    linear_errors = (
        recent[list(FEATURES)].assign(one=1) @ coefficients - recent.magnitude
    )
    assert actual.rmse["linear"] == pytest.approx(rms(linear_errors))
    assert actual.rmse["forest"] == pytest.approx(rms(recent.error))
    assert actual.rmse.idxmax() == "linear"
    assert list(actual.index[actual.best]) == [actual.rmse.idxmin()]
    assert np.allclose(actual.r2, 1 - actual.rmse**2 / recent.magnitude.var(ddof=0))
    assert set(zip(actual.train_rows, actual.test_rows)) == {(len(past), len(recent))}


def assert_trial_matches(trial, train_pdf: pd.DataFrame, test_pdf: pd.DataFrame):
    assert (trial.train_rows, trial.test_rows) == (len(train_pdf), len(test_pdf))
    assert trial.baseline_rmse == pytest.approx(
        rms(test_pdf.magnitude - train_pdf.magnitude.mean())
    )
    assert catalogs.NOISE * 0.9 < trial.rmse < trial.baseline_rmse


def test_depth_tuning_saves_model_with_lowest_rmse(quakes, past, tmp_path):
    trials = validation.tune_depth(quakes, str(tmp_path / "model")).toPandas()
    assert len(trials) == 9
    for trial in trials.itertuples():
        in_fold = past.year % 3 == trial.fold
        assert_trial_matches(trial, past[~in_fold], past[in_fold])
    best_depth = trials.groupby("max_depth").rmse.mean().idxmin()
    assert (trials.chosen == (trials.max_depth == best_depth)).all()
    assert (
        learning.load_model(str(tmp_path / "model")).stages[-1].getMaxDepth()
        == best_depth
    )


def test_depth_tuning_with_single_fold_returns_no_trials(quakes, tmp_path):
    assert validation.tune_depth(
        quakes.where("year = 2000"), str(tmp_path / "model")
    ).isEmpty()


def test_backtest_trains_only_on_earlier_decades(spark, learnable_dir, quakes, past):
    trials = validation.forest_decade_backtest(spark, learnable_dir).toPandas()
    assert list(trials.decade) == [2000, 2010, 2020]
    decade = past.year // 10 * 10
    for trial in trials.itertuples():
        assert_trial_matches(
            trial, past[decade < trial.decade], past[decade == trial.decade]
        )
    model = learning.train_forest(quakes.where("year < 2000"))
    holdout = past[decade == 2000]
    assert trials.rmse[0] == pytest.approx(
        rms(predict(spark, model, holdout) - holdout.magnitude)
    )


def test_loaded_model_imputes_same_magnitudes_as_trained_model(
    spark, learnable_dir, forest
):
    unlabeled = query_typed_views(
        learnable_dir,
        """FROM history_typed
           WHERE isfinite(latitude + longitude + depth) AND isfinite(magnitude) IS NOT TRUE""",
    ).sort_values("record_no")
    imputed = (
        estimates.missing_magnitude_fill(spark, learnable_dir)
        .orderBy("record_no")
        .toPandas()
    )
    assert list(imputed.record_no) == list(unlabeled.record_no) != []
    assert np.allclose(imputed.estimated_magnitude, predict(spark, forest, unlabeled))


def test_magnitude_surface_correlates_with_ground_truth(spark, learnable_dir):
    surface = estimates.magnitude_surface_grid(spark, learnable_dir).toPandas()
    cells = query_typed_views(
        learnable_dir,
        """SELECT floor(2 * latitude) AS grid_row, floor(2 * longitude) AS grid_col,
                  count(*), avg(depth), avg(magnitude)
           FROM located_quakes GROUP BY ALL""",
    )
    surface, cells = (
        pdf.sort_values(["grid_row", "grid_col"]) for pdf in (surface, cells)
    )
    assert np.allclose(surface.drop(columns="predicted_magnitude"), cells)
    ground_truth = catalogs.true_magnitude(
        (surface.grid_row + 0.5) / 2, surface.mean_depth
    )
    assert surface.predicted_magnitude.corr(ground_truth) > 0.95


def test_prediction_intervals_are_calibrated_on_holdout_errors(
    spark, learnable_dir, quakes, past, recent
):
    actual = estimates.magnitude_prediction_intervals(spark, learnable_dir).toPandas()
    model = learning.train_forest(quakes.where("year % 5 > 0"))
    holdout = past[past.year % 5 == 0]
    errors = np.abs(predict(spark, model, holdout) - holdout.magnitude)
    half_width = np.quantile(errors, 0.9, method="inverted_cdf")
    assert sorted(actual.report_no) == sorted(set(recent.report_no))
    assert np.allclose(actual.upper_bound - actual.prediction_magnitude, half_width)
    assert np.allclose(actual.prediction_magnitude - actual.lower_bound, half_width)
    assert 0.85 < actual.covered.mean() < 0.95


def test_prediction_intervals_require_holdout_years(quakes, reports):
    with pytest.raises(EmptyInputError, match="calibrate"):
        estimates.predict_with_intervals(quakes.where("year = 2001"), reports)


def test_strong_events_get_higher_probabilities(spark, learnable_dir, recent):
    actual = (
        estimates.strong_event_classifier(spark, learnable_dir)
        .orderBy("report_no")
        .toPandas()
    )
    assert list(actual.is_strong) == list(
        recent.drop_duplicates("report_no").magnitude >= 5
    )
    strong_probs, weak_probs = (
        actual.probability[actual.is_strong == label].to_numpy()
        for label in (True, False)
    )
    assert (strong_probs[:, None] > weak_probs).mean() > 0.95
    assert actual.probability.mean() == pytest.approx(actual.is_strong.mean(), abs=0.05)


def test_probability_is_zero_when_history_has_no_strong_events(quakes, reports):
    actual_df = estimates.strong_event_probabilities(
        quakes.where("magnitude < 5"), reports
    )
    assert sorted_rows(actual_df.select("probability").distinct()) == [(0.0,)]


def test_forecast_extrapolates_trend_without_target_year_leakage(spark, tmp_path):
    yearly_counts = [
        (latitude, year, slope * (year - 2010))
        for latitude, slope in [(-2, 1), (12, 3)]
        for year in range(2011, 2023)
    ]
    yearly_counts += [(-2, 2023, 200), (40, 2023, 9), (12, 2024, 99)]
    yearly_counts += [(95, 2020, 9), (None, 2020, 9)]
    events = [
        (latitude, year)
        for latitude, year, count in yearly_counts
        for _ in range(count)
    ]
    records = [
        catalogs.record(n, latitude=latitude, date=f"01/01/{year}")
        for n, (latitude, year) in enumerate(events)
    ]
    data_dir = catalogs.write_tables(tmp_path, quake_history=records)
    assert sorted_rows(forecast.block_count_forecast(spark, data_dir)) == [
        (-1, 4, 75, 200, pytest.approx(13)),
        (2, 4, 225, 0, pytest.approx(39)),
    ]
