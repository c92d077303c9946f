"""Event marker datasets for the Web Mercator map."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.functions import aggregates, geo
from tremora.operators import history
from tremora.operators.ordered import top_per_group
from tremora.operators.shapes import join_rectangles
from tremora.sources.tables import read_history, read_map_views

# Marker size per unit of magnitude, and the x and y ranges of the initial viewport in meters.
MARKER_SCALE = 4
INITIAL_X_RANGE = (-2_000_000, 6_000_000)
INITIAL_Y_RANGE = (-1_000_000, 7_000_000)


def marker_size(magnitude: str = "magnitude") -> Column:
    """Return the ``mag_size`` column: the marker size, proportional to magnitude."""
    return F.expr(f"{MARKER_SCALE} * `{magnitude}` AS mag_size")


def to_markers(
    events: DataFrame, *keep: str | Column, magnitude: str = "magnitude"
) -> DataFrame:
    """Select ``keep``, then each event's ``x``, ``y``, ``mag``, ``year`` and ``mag_size``."""
    return events.select(
        *keep,
        geo.mercator_x().alias("x"),
        geo.mercator_y().alias("y"),
        F.col(magnitude).alias("mag"),
        "year",
        marker_size(magnitude),
    )


def combine_layers(quakes: DataFrame, predictions: DataFrame) -> DataFrame:
    """Union both marker layers. ``source_no`` is the record or report number, if available."""

    def build_layer(
        events: DataFrame, name: str, id_col: str, magnitude: str
    ) -> DataFrame:
        source_no = F.expr(
            f"bigint({id_col if id_col in events.columns else 'NULL'}) AS source_no"
        )
        return to_markers(
            events, F.lit(name).alias("layer"), source_no, magnitude=magnitude
        )

    return build_layer(quakes, "historical", "record_no", "magnitude").union(
        build_layer(predictions, "predicted", "report_no", "prediction_magnitude")
    )


def filter_to_viewport(
    markers: DataFrame,
    x_range: tuple[float, float] = INITIAL_X_RANGE,
    y_range: tuple[float, float] = INITIAL_Y_RANGE,
) -> DataFrame:
    """Return the markers within the x and y ranges, inclusive."""
    return markers.filter(F.col("x").between(*x_range) & F.col("y").between(*y_range))


def summarize_views(quakes: DataFrame, views: DataFrame) -> DataFrame:
    """Return the event count, magnitude summary and year range per view, including empty views."""
    markers = to_markers(quakes.filter("abs(latitude) < 90"), "record_no", "magnitude")
    half_width = math.pi * geo.EARTH_RADIUS_M
    view_stats = (
        join_rectangles(markers, views.drop("view_name"), "x", "y", half_width)
        .groupBy("view_id")
        .agg(*aggregates.magnitude_summary(), *aggregates.year_span())
    )
    return (
        views.select("view_id")
        .join(view_stats, "view_id", "left")
        .fillna({"quake_count": 0})
    )


def sample_by_block(
    quakes: DataFrame,
    samples_per_block: int = 50,
    major_threshold: float = 7.0,
    seed: int = 42,
) -> DataFrame:
    """Return a sample of events stratified by five-degree block.

    Keeps every event of magnitude ``major_threshold`` or more, and up to ``samples_per_block``
    others per block. ``weight`` is the number of events a row represents. Rows are selected by a
    seeded hash of their record number, so the sample is independent of partitioning and retries.
    """
    block_cols = geo.five_degree_block()
    is_major = F.col("magnitude") >= major_threshold
    events = quakes.withColumns(block_cols).select(
        "record_no", *block_cols, "magnitude"
    )
    # One row per block (2,701 at most), so this is small enough to broadcast.
    block_counts = events.groupBy(*block_cols).agg(
        F.count_if(~is_major).alias("others")
    )
    # Put each major event in its own stratum so it is always sampled.
    stratified = events.withColumn("stratum", F.when(is_major, F.col("record_no")))
    sort_keys = [F.xxhash64("record_no", F.lit(seed)), "record_no"]
    weight = F.when(is_major, 1.0).otherwise(
        F.greatest(F.col("others") / samples_per_block, F.lit(1.0))
    )
    return (
        top_per_group(
            stratified, [*block_cols, "stratum"], sort_keys, samples_per_block
        )
        .join(F.broadcast(block_counts), list(block_cols))
        .select(*events.columns, weight.alias("weight"))
    )


def map_points_legacy_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical markers with both the correct and the legacy y value, for comparison."""
    quakes = history.finite_quakes(read_history(spark, data_dir))
    markers = to_markers(quakes, "record_no", geo.legacy_mercator_y().alias("y_legacy"))
    return markers.select("record_no", "x", "y", "y_legacy", "mag", "year", "mag_size")


def map_viewport_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical markers in the map's initial viewport."""
    quakes = history.finite_quakes(read_history(spark, data_dir))
    return filter_to_viewport(to_markers(quakes, "record_no"))


def map_view_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the events in each saved map view."""
    quakes = history.located_quakes(read_history(spark, data_dir))
    return summarize_views(quakes, read_map_views(spark, data_dir))


def map_stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample small enough to plot, covering all major events and sparse areas."""
    return sample_by_block(history.located_quakes(read_history(spark, data_dir)))
