"""Kernel-smoothed activity layer for the map, and its contour lines."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.functions import geo
from tremora.operators import history
from tremora.operators.contours import contour_polygons
from tremora.sources.scratch import materialize
from tremora.sources.tables import read_history


def smooth_activity(
    quakes: DataFrame, sigma_km: float = 50.0, cutoff_km: float = 150.0
) -> DataFrame:
    """Smooth events onto the cell centers of a one-degree grid with a Gaussian kernel.

    Each event is exploded to the grid nodes within ``cutoff_km``, so no join is needed and the only
    shuffle contains partial sums for at most 64,800 nodes per task.
    """
    cutoff_rad = cutoff_km / geo.EARTH_RADIUS_KM + 1e-9
    cutoff_deg = f"{math.degrees(cutoff_rad)}D"
    lat_cells = f"""sequence(greatest(int(floor(latitude - {cutoff_deg} - 0.5D)), -90),
                        least(int(ceil(latitude + {cutoff_deg} - 0.5D)), 89))"""
    # A circle that contains a pole spans every longitude; any other spans less than 180 degrees.
    lon_radius = f"degrees(asin({math.sin(cutoff_rad)}D / cos(radians(latitude))))"
    lon_cells = f"""if(abs(latitude) + {cutoff_deg} >= 90, sequence(-180, 179),
        sequence(int(ceil(longitude - {lon_radius} - 0.5D)), int(floor(longitude + {lon_radius} - 0.5D))))"""
    diameter = 2 * geo.EARTH_RADIUS_KM
    weight = F.exp(-F.pow(geo.arc_km("squared_chord"), 2) / (2 * sigma_km**2))
    return (
        quakes.selectExpr(
            "latitude", "longitude", "magnitude", f"{lon_cells} AS columns"
        )
        .selectExpr("*", f"explode({lat_cells}) AS cell_lat")
        .filter(f"abs(cell_lat + 0.5D - latitude) <= {cutoff_deg}")
        .selectExpr(
            "*",
            "pow(sin(radians(cell_lat + 0.5D - latitude) / 2), 2) AS northward",
            "cos(radians(latitude)) * cos(radians(cell_lat + 0.5D)) AS narrowing",
        )
        .selectExpr("*", "explode(columns) AS column")
        .selectExpr(
            "cell_lat",
            "pmod(column + 180, 360) - 180 AS cell_lon",
            "magnitude",
            f"""{diameter**2}D * (northward + narrowing
                * pow(sin(radians(column + 0.5D - longitude) / 2), 2)) AS squared_chord""",
        )
        .filter(f"squared_chord <= {geo.chord_km(cutoff_km) ** 2}D")
        .withColumn("weight", weight)
        .groupBy("cell_lat", "cell_lon")
        .agg(
            F.expr("count(*) AS quake_count"),
            F.expr("sum(weight) AS activity"),
            F.expr(
                "try_divide(sum(weight * magnitude), sum(weight)) AS weighted_magnitude"
            ),
        )
    )


def activity_contours(
    grid: DataFrame, multiples: Sequence[float] = (1, 4, 16, 64)
) -> DataFrame:
    """Return WKT polygons for the areas of a :func:`smooth_activity` grid above each level.

    The contour levels are ``multiples`` of the mean activity over active nodes, so they scale with
    the size of the catalog.
    """
    grid = materialize(grid.select("cell_lat", "cell_lon", "activity"))
    mean = grid.agg(F.avg("activity")).collect()[0][0] or 1.0
    # Round to three significant digits so levels are readable and independent of summation order.
    levels = [float(f"{mean * multiple:.3g}") for multiple in multiples]
    return contour_polygons(grid, "activity", levels)


def smoothed_activity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel-weighted event density and magnitude on a one-degree grid."""
    return smooth_activity(history.located_quakes(read_history(spark, data_dir)))


def map_activity_contours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event density contours as polygons for a map overlay."""
    return activity_contours(smoothed_activity_grid(spark, data_dir))
