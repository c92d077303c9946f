"""Model inference: imputation, a prediction grid, intervals and strong-event probabilities."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.errors import EmptyInputError
from tremora.functions import aggregates, geo, parsing
from tremora.operators import history, learning
from tremora.operators.learning import FEATURES, ForestConfig
from tremora.operators.ordered import value_ranks
from tremora.plans.models.inputs import recent_reports, training_quakes
from tremora.sources.scratch import scratch_path
from tremora.sources.store import TableStore
from tremora.sources.tables import read_history

ESTIMATES_TABLE = "estimated_magnitudes"


def fill_missing_magnitudes(
    records: DataFrame, model_path: str, store: TableStore
) -> DataFrame:
    """Impute missing magnitudes in raw historical ``records`` using the saved model.

    The model is not retrained. Estimates are kept in a separate table so they cannot be mistaken
    for measurements. That table is overwritten, read back and returned.
    """
    unlabeled = (
        records.filter(F.isnull(parsing.parse_finite_number("magnitude")))
        .select(
            "record_no", *(parsing.parse_number(name).alias(name) for name in FEATURES)
        )
        .filter(parsing.all_finite(*FEATURES))
    )
    model = learning.load_model(model_path)
    return store.overwrite(
        ESTIMATES_TABLE, learning.score(model, unlabeled, "estimated_magnitude")
    )


def predict_surface(
    located_quakes: DataFrame, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Predict the magnitude at the center and mean depth of each non-empty half-degree cell."""
    cell_cols = geo.fine_cell(2)
    cell_centers = (
        located_quakes.withColumns(cell_cols)
        .groupBy(*cell_cols)
        .agg(*aggregates.depth_summary())
        .selectExpr(
            *cell_cols,
            "quake_count",
            "mean_depth",
            "mean_magnitude",
            "(grid_row + 0.5D) / 2 AS latitude",
            "(grid_col + 0.5D) / 2 AS longitude",
            "mean_depth AS depth",
        )
    )
    model = learning.train_forest(located_quakes, forest)
    return learning.score(model, cell_centers, "predicted_magnitude").drop(*FEATURES)


def predict_with_intervals(
    quakes: DataFrame,
    reports: DataFrame,
    coverage_pct: int = 90,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Predict each distinct report's magnitude with a split-conformal prediction interval.

    Years divisible by 5 are held out for calibration. The interval's half-width is the exact
    percentile of the absolute calibration errors at the target coverage, ``coverage_pct``.
    """
    is_calibration = F.expr("year % 5 = 0")
    model = learning.train_forest(quakes.filter(~is_calibration), forest)
    calibration_df = learning.score(model, quakes.filter(is_calibration))
    abs_errors = calibration_df.selectExpr("abs(prediction - magnitude) AS error")
    upper_tail = value_ranks(abs_errors, [], "error").filter(
        f"100 * last_rank >= {coverage_pct} * group_rows"
    )
    half_width = upper_tail.agg(F.min("error")).collect()[0][0]
    if half_width is None:
        raise EmptyInputError(
            "nothing to calibrate with: no record is of a year divisible by 5"
        )
    return (
        learning.score(model, reports.distinct(), "prediction_magnitude")
        .selectExpr(
            "report_no",
            "magnitude",
            "prediction_magnitude",
            f"prediction_magnitude - {half_width}D AS lower_bound",
            f"prediction_magnitude + {half_width}D AS upper_bound",
        )
        .withColumn(
            "covered", F.expr("lower_bound <= magnitude AND magnitude <= upper_bound")
        )
    )


def strong_event_probabilities(
    quakes: DataFrame,
    reports: DataFrame,
    threshold: float = 5.0,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Predict P(magnitude >= ``threshold``) per distinct report with a random forest classifier."""
    is_strong = F.col("magnitude") >= threshold
    classifier = RandomForestClassifier(
        labelCol="label",
        numTrees=forest.trees,
        maxDepth=forest.max_depth,
        seed=forest.seed,
    )
    labeled = quakes.withColumn("label", is_strong.cast("double"))
    with learning.training_set(labeled, "label") as training_set:
        # Copy to drop the training summary, which would serialize the session into every task.
        model = training_set.fit(classifier).copy()
    # Default to 0: a model trained without strong events has no positive-class probability.
    probability = F.coalesce(F.get(vector_to_array("probability"), 1), F.lit(0.0))
    return learning.score(model, reports.distinct()).select(
        "report_no", is_strong.alias("is_strong"), probability.alias("probability")
    )


def missing_magnitude_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the random forest, then reload it to impute missing magnitudes."""
    model_path = scratch_path(spark, "model")
    learning.save_model(
        learning.train_forest(training_quakes(spark, data_dir)), model_path
    )
    records = read_history(spark, data_dir)
    return fill_missing_magnitudes(records, model_path, TableStore.temporary(spark))


def magnitude_surface_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a grid of predicted magnitudes for use as a continuous map layer."""
    return predict_surface(history.located_quakes(read_history(spark, data_dir)))


def magnitude_prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent report's magnitude with a 90% prediction interval."""
    return predict_with_intervals(
        training_quakes(spark, data_dir), recent_reports(spark, data_dir)
    )


def strong_event_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent event's probability of magnitude >= 5 from its location and depth."""
    quakes = training_quakes(spark, data_dir)
    return strong_event_probabilities(quakes, recent_reports(spark, data_dir))
