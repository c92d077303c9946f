"""Random forest diagnostics on recent events: feature importance, errors and model comparison."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.concurrency import run_concurrently
from tremora.functions.aggregates import mae, rmse
from tremora.operators import feed, learning
from tremora.operators.learning import FEATURES, LABEL, ForestConfig
from tremora.plans.models.inputs import recent_reports, training_quakes
from tremora.sources.scratch import materialize

# Standard depth classes: shallow (< 70 km), intermediate (70 to 300 km) and deep (>= 300 km).
DEPTH_CLASS = """CASE WHEN depth < 70 THEN 'shallow'
                      WHEN depth < 300 THEN 'intermediate'
                      ELSE 'deep' END"""


def compute_feature_importance(
    quakes: DataFrame, reports: DataFrame, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Compute each feature's impurity-based importance and the test RMSE when it is ablated.

    Ablation replaces a feature with its training mean. All four variants are scored in a single
    pass over the reports.
    """
    quakes = materialize(quakes.select(*FEATURES, LABEL))
    model = learning.train_forest(quakes, forest)
    means = quakes.agg(*map(F.avg, FEATURES)).collect()[0]
    importances = model.stages[1].featureImportances.toArray().tolist()
    if not any(importances):
        importances = [1 / len(FEATURES)] * len(FEATURES)

    scored = learning.score(model, reports, "with_all")
    for name, mean in zip(FEATURES, means):
        ablated = scored.withColumns({"actual": F.col(name), name: F.lit(mean)})
        scored = learning.score(model, ablated, f"without_{name}").withColumn(
            name, F.col("actual")
        )
    feature_metrics = (
        F.struct(
            F.lit(name).alias("feature"),
            F.lit(mean).alias("training_mean"),
            F.lit(importance).alias("importance"),
            rmse("with_all").alias("rmse"),
            rmse(f"without_{name}").alias("rmse_without"),
        )
        for name, mean, importance in zip(FEATURES, means, importances)
    )
    return scored.agg(F.array(*feature_metrics).alias("features")).select(
        F.inline("features")
    )


def errors_by_network_and_depth(model: PipelineModel, reports: DataFrame) -> DataFrame:
    """Compute mean actual and predicted magnitude, MAE and RMSE per ``net`` and depth class."""
    return (
        learning.score(model, reports)
        .groupBy("net", F.expr(DEPTH_CLASS).alias("depth_class"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.avg(LABEL).alias("mean_magnitude"),
            F.avg("prediction").alias("mean_prediction"),
            mae("prediction").alias("mae"),
            rmse("prediction").alias("rmse"),
        )
    )


def train_candidate_models(
    quakes: DataFrame, forest: ForestConfig = ForestConfig()
) -> dict[str, PipelineModel]:
    """Train random forest, gradient-boosted, decision tree and linear regressors concurrently."""
    tree_params = {"labelCol": LABEL, "maxDepth": forest.max_depth, "seed": forest.seed}
    estimators = {
        "boosted": GBTRegressor(maxIter=forest.trees, **tree_params),
        "forest": forest.estimator(),
        "linear": LinearRegression(labelCol=LABEL),
        "tree": DecisionTreeRegressor(**tree_params),
    }
    with learning.training_set(quakes) as training_set:
        models = run_concurrently(
            quakes.sparkSession, training_set.fit, estimators.values()
        )
    return dict(zip(estimators, models))


def compare_regressors(
    quakes: DataFrame, reports: DataFrame, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Evaluate the models from :func:`train_candidate_models` in a single pass over the reports."""
    quakes = materialize(quakes.select(*FEATURES, LABEL))
    train_rows = quakes.count()
    model_metrics = []
    for name, model in train_candidate_models(quakes, forest).items():
        reports = learning.score(model, reports, name)
        model_metrics.append(
            F.struct(
                rmse(name).alias("rmse"),
                F.lit(name).alias("model"),
                mae(name).alias("mae"),
            )
        )
    variance = F.when(F.min(LABEL) < F.max(LABEL), F.var_pop(LABEL))
    return (
        reports.agg(
            F.expr("count(*) AS test_rows"),
            variance.alias("variance"),
            F.sort_array(F.array(*model_metrics)).alias("ranking"),
        )
        .select("*", F.posexplode("ranking").alias("place", "score"))
        .selectExpr(
            "score.model",
            f"{train_rows}L AS train_rows",
            "test_rows",
            "score.rmse",
            "score.mae",
            "1 - pow(score.rmse, 2) / variance AS r2",
            "place = 0 AND score.rmse IS NOT NULL AS best",
        )
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random forest's feature importance for latitude, longitude and depth."""
    return compute_feature_importance(
        training_quakes(spark, data_dir), recent_reports(spark, data_dir)
    )


def prediction_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the forest's error on recent events by network and depth class to reveal bias."""
    model = learning.train_forest(training_quakes(spark, data_dir))
    return errors_by_network_and_depth(
        model, recent_reports(spark, data_dir, feed.network_name())
    )


def regressor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the random forest with linear, decision tree and GBT models on the same features."""
    return compare_regressors(
        training_quakes(spark, data_dir), recent_reports(spark, data_dir)
    )
