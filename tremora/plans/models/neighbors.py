"""Nearest-neighbor search over historical events for each recent report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.functions import geo
from tremora.operators import feed, history
from tremora.operators.nearest import nearest_neighbors
from tremora.sources.tables import read_feed, read_history


def closest_records(located: DataFrame, reports: DataFrame) -> DataFrame:
    """Find the nearest historical epicenter to each distinct typed report with valid coordinates."""
    null_label = F.lit(None)
    neighbors = nearest_neighbors(
        _to_queries(reports, null_label), _to_points(located, null_label), k=1
    )
    return neighbors.selectExpr("id", "inline_outer(neighbors)").selectExpr(
        "id AS report_no",
        "point_id AS record_no",
        "distance_m",
        "value AS historical_magnitude",
    )


def estimate_from_neighbors(
    located: DataFrame, reports: DataFrame, k: int = 10
) -> DataFrame:
    """Estimate each distinct report's magnitude as the mean of its ``k`` nearest historical events.

    Historical records of the same event are excluded to prevent target leakage. The result includes
    the actual magnitude and ``radius_m``, the distance to the farthest neighbor used.
    """
    queries = _to_queries(reports.filter("magnitude IS NOT NULL"), F.col("event_id"))
    magnitude_sum = (
        "aggregate(neighbors.value, 0D, (sum, magnitude) -> sum + magnitude)"
    )
    return nearest_neighbors(queries, _to_points(located, F.lower("id")), k).selectExpr(
        "id AS report_no",
        "value AS magnitude",
        f"try_divide({magnitude_sum}, size(neighbors)) AS estimated_magnitude",
        "array_max(neighbors.distance_m) AS radius_m",
    )


def nearest_historical_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest historical epicenter to each report to assess training data coverage."""
    located = history.located_quakes(read_history(spark, data_dir))
    return closest_records(located, feed.typed_reports(read_feed(spark, data_dir)))


def neighbor_magnitude_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict magnitudes from the ten nearest epicenters, as a k-NN alternative to the forest."""
    located = history.located_quakes(read_history(spark, data_dir))
    return estimate_from_neighbors(
        located, feed.typed_reports(read_feed(spark, data_dir))
    )


def _to_queries(reports: DataFrame, label: Column) -> DataFrame:
    return _select_search_columns(
        reports.filter(geo.is_valid_coordinate()), "report_no", label
    ).distinct()


def _to_points(located: DataFrame, label: Column) -> DataFrame:
    return _select_search_columns(located, "record_no", label)


def _select_search_columns(df: DataFrame, id_col: str, label: Column) -> DataFrame:
    columns = (
        f"{id_col} AS id",
        "latitude",
        "longitude",
        "magnitude AS value",
        "label",
    )
    return df.withColumn("label", label).selectExpr(*columns)
