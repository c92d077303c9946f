"""Cross-validation and walk-forward backtesting of the random forest on historical data."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.concurrency import Outcome, run_concurrently
from tremora.functions import aggregates
from tremora.operators import history, learning, pruning
from tremora.operators.learning import FEATURES, LABEL, ForestConfig
from tremora.plans.models.inputs import training_quakes
from tremora.sources.scratch import materialize, scratch_path
from tremora.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)


class Trial(NamedTuple):
    """Metrics for one model. ``baseline_rmse`` is the RMSE of predicting the training mean."""

    train_rows: int
    test_rows: int
    baseline_rmse: float
    rmse: float


_TRIAL_SCHEMA = "train_rows bigint, test_rows bigint, baseline_rmse double, rmse double"


def run_trials(
    train_df: DataFrame, test_df: DataFrame, configs: Sequence[ForestConfig]
) -> list[Trial]:
    """Train a forest per config on ``train_df`` and evaluate all in one pass over ``test_df``."""
    with learning.training_set(train_df) as training_set:
        models = _fit_all(training_set, configs)
    scored = test_df.withColumn("baseline", F.lit(training_set.mean))
    prediction_cols = [f"prediction_{i}" for i in range(len(models))]
    for model, name in zip(models, prediction_cols):
        scored = learning.score(model, scored, name)
    rmse_exprs = map(aggregates.rmse, ("baseline", *prediction_cols))
    test_rows, baseline_rmse, *rmses = scored.agg(F.count("*"), *rmse_exprs).collect()[
        0
    ]
    return [Trial(training_set.size, test_rows, baseline_rmse, rmse) for rmse in rmses]


def tune_depth(
    quakes: DataFrame,
    model_path: str,
    depths: Sequence[int] = (3, 5, 8),
    num_folds: int = 3,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Cross-validate each tree depth, refit the best on all rows, and save it to ``model_path``.

    Folds are assigned by year so duplicate records cannot leak between training and test sets. If
    fewer than two folds contain data, the result is empty and no model is saved.
    """
    spark = quakes.sparkSession
    schema = f"max_depth int, fold int, {_TRIAL_SCHEMA}, chosen boolean"
    events, fold_ids = _assign_splits(quakes, F.col("year") % num_folds)
    if len(fold_ids) < 2:
        log.warning(
            "Fewer than two folds have events, so no depth is chosen and no model saved"
        )
        return create_small_dataframe(spark, [], schema)
    configs = {depth: replace(forest, max_depth=depth) for depth in sorted(depths)}

    def evaluate_fold(fold: int) -> dict[int, Trial]:
        train_df = events.filter(f"part <> {fold}")
        test_df = events.filter(f"part = {fold}")
        return dict(zip(configs, run_trials(train_df, test_df, list(configs.values()))))

    trials = dict(zip(fold_ids, _map_splits(events, evaluate_fold, fold_ids)))
    best_depth = min(
        configs, key=lambda depth: fmean(trials[fold][depth].rmse for fold in fold_ids)
    )
    learning.save_model(learning.train_forest(events, configs[best_depth]), model_path)
    results = [
        (depth, fold, *trials[fold][depth], depth == best_depth)
        for depth, fold in product(configs, fold_ids)
    ]
    return create_small_dataframe(spark, results, schema)


def backtest_by_decade(
    quakes: DataFrame, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """For each decade after the first, evaluate a forest trained only on earlier decades."""
    spark = quakes.sparkSession
    events, decades = _assign_splits(quakes, history.decade())

    def evaluate_decade(decade: int) -> tuple:
        train_df = events.filter(f"part < {decade}")
        test_df = events.filter(f"part = {decade}")
        return decade, *run_trials(train_df, test_df, [forest])[0]

    results = _map_splits(events, evaluate_decade, decades[1:])
    return create_small_dataframe(spark, results, f"decade int, {_TRIAL_SCHEMA}")


def forest_depth_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the forest's maximum tree depth by cross-validation and save the best model."""
    return tune_depth(training_quakes(spark, data_dir), scratch_path(spark, "model"))


def forest_decade_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest, training on earlier decades and evaluating on the next."""
    return backtest_by_decade(training_quakes(spark, data_dir))


def _fit_all(
    training_set: learning.TrainingSet, configs: Sequence[ForestConfig]
) -> list[PipelineModel]:
    """Return a model per config, truncating a deeper forest where possible to avoid refitting."""

    def get_base_config(forest: ForestConfig) -> ForestConfig:
        depth_variants = (
            other
            for other in configs
            if replace(other, max_depth=forest.max_depth) == forest
        )
        deepest = max(depth_variants, key=lambda other: other.max_depth)
        return deepest if pruning.can_truncate(forest) else forest

    base_configs = list(map(get_base_config, configs))
    models = {
        base: training_set.fit(base.estimator()) for base in dict.fromkeys(base_configs)
    }
    return [
        (
            models[base]
            if base == forest
            else pruning.cut_at(models[base], forest.max_depth)
        )
        for forest, base in zip(configs, base_configs)
    ]


def _map_splits(
    events: DataFrame, run: Callable[[int], Outcome], split_ids: Sequence[int]
) -> list[Outcome]:
    """Run splits concurrently, or sequentially if one trial saturates the available cores.

    In that case, concurrency would only add memory contention.
    """
    spark = events.sparkSession
    if events.count() > learning.ROWS_PER_TASK * spark.sparkContext.defaultParallelism:
        return list(map(run, split_ids))
    return run_concurrently(spark, run, split_ids)


def _assign_splits(quakes: DataFrame, part: Column) -> tuple[DataFrame, list[int]]:
    """Return the events with their split ID in ``part``, and the sorted distinct split IDs.

    The events are materialized so they are parsed only once across all trials.
    """
    events = materialize(quakes.select(*FEATURES, LABEL, part.alias("part")))
    return events, sorted(
        row.part for row in events.select("part").distinct().collect()
    )
