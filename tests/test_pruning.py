"""Compare forests pruned from a deeper model with forests trained directly at each depth."""

import pytest

from tremora.operators.learning import ForestConfig, TrainingSet
from tremora.plans.models import validation
from tremora.plans.models.inputs import training_quakes
from tremora.sources.scratch import materialize


def test_pruning_single_fit_matches_rmse_of_per_depth_fits(
    spark, learnable_dir, monkeypatch
):
    quakes_df = materialize(training_quakes(spark, learnable_dir))
    splits = quakes_df.filter("year % 3 > 0"), quakes_df.filter("year % 3 = 0")
    configs = [ForestConfig(max_depth=depth) for depth in (3, 5, 8)]
    expected = [validation.run_trials(*splits, [config])[0].rmse for config in configs]
    fitted_depths, original_fit = [], TrainingSet.fit

    def fit_spy(training_set, estimator):
        fitted_depths.append(estimator.getMaxDepth())
        return original_fit(training_set, estimator)

    monkeypatch.setattr(TrainingSet, "fit", fit_spy)
    actual = [trial.rmse for trial in validation.run_trials(*splits, configs)]
    assert actual == pytest.approx(expected, rel=1e-10)
    assert fitted_depths == [8]
