"""Simple baseline models, fitted with aggregations, for benchmarking the random forest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.functions.aggregates import mae, rmse
from tremora.operators import history
from tremora.operators.joins import join_lookup
from tremora.plans.models.inputs import recent_reports, training_quakes
from tremora.sources.scratch import materialize


def score_mean_predictors(quakes: DataFrame, reports: DataFrame) -> DataFrame:
    """Evaluate two baselines: the global mean magnitude and the mean per one-degree grid cell.

    ``fallback_rows`` counts reports that use the global mean because their cell has no history.
    """
    # Out-of-range coordinates are included, so the number of cells is unbounded.
    cell_cols = {"cell_lat": F.floor("latitude"), "cell_lon": F.floor("longitude")}
    cell_stats = materialize(
        quakes.withColumns(cell_cols)
        .groupBy(*cell_cols)
        .agg(F.expr("avg(magnitude) AS local_mean"), F.expr("count(*) AS size"))
    )
    global_mean = cell_stats.selectExpr("sum(local_mean * size) / sum(size)").scalar()
    model_metrics = (
        F.struct(
            F.lit(name).alias("model"),
            F.expr("count(*) AS test_rows"),
            F.expr(f"count_if({fallback_condition}) AS fallback_rows"),
            rmse(name).alias("rmse"),
            mae(name).alias("mae"),
        )
        for name, fallback_condition in (
            ("global_mean", "false"),
            ("cell_mean", "local_mean IS NULL"),
        )
    )
    return (
        join_lookup(reports.withColumns(cell_cols), cell_stats, list(cell_cols), "left")
        .withColumn("global_mean", global_mean)
        .withColumn("cell_mean", F.coalesce("local_mean", "global_mean"))
        .agg(F.array(*model_metrics).alias("models"))
        .select(F.inline("models"))
    )


def depth_lines_by_network(
    quakes: DataFrame, reports: DataFrame, min_rows: int = 10
) -> DataFrame:
    """Fit a linear regression of magnitude on depth per network and test it on its ``reports``."""
    coefficients = materialize(
        quakes.groupBy(history.source_name())
        .agg(
            F.expr("count(*) AS train_rows"),
            F.expr("regr_intercept(magnitude, depth) AS intercept"),
            F.expr(
                "if(min(depth) < max(depth), regr_slope(magnitude, depth), NULL) AS slope"
            ),
        )
        .filter(f"train_rows >= {min_rows} AND slope IS NOT NULL")
        .withColumn("slope", F.expr("if(abs(slope) < 1e-10, 0D, slope)"))
    )
    test_metrics = (
        join_lookup(
            reports.select("*", history.source_name("net")), coefficients, ["source"]
        )
        .withColumn("prediction", F.expr("intercept + slope * depth"))
        .groupBy("source")
        .agg(F.expr("count(*) AS test_rows"), rmse("prediction").alias("rmse"))
    )
    return coefficients.join(test_metrics, "source", "left").fillna({"test_rows": 0})


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline RMSE on recent events as a benchmark for the random forest."""
    return score_mean_predictors(
        training_quakes(spark, data_dir), recent_reports(spark, data_dir)
    )


def per_network_depth_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one magnitude-on-depth regression per network and evaluate it on recent events."""
    reports = recent_reports(spark, data_dir, "net")
    return depth_lines_by_network(training_quakes(spark, data_dir), reports)
