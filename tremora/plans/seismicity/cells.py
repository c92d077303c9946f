"""Activity per grid cell: trends, recurrence intervals, rate anomalies and the busiest cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremora.functions import aggregates, geo
from tremora.functions.parsing import SECONDS_PER_DAY
from tremora.operators import history
from tremora.operators.ordered import gap_statistics
from tremora.sources.tables import read_history

_CELL_KEY = ("cell_lat", "cell_lon")


def magnitude_trend_by_cell(quakes: DataFrame, min_rows: int = 10) -> DataFrame:
    """Summarize each one-degree cell, including its least-squares magnitude slope per decade.

    The slope is null for a cell with fewer than ``min_rows`` events or only one year of data.
    """
    slope_sql = f"""CASE WHEN quake_count < {min_rows} OR first_year = last_year THEN NULL
                     WHEN abs(slope_per_decade) < 1e-8 THEN 0D
                     ELSE slope_per_decade END"""
    return (
        quakes.withColumns(geo.degree_cell())
        .groupBy(*_CELL_KEY)
        .agg(
            *aggregates.magnitude_summary(),
            *aggregates.year_span(),
            F.expr("10 * regr_slope(magnitude, year) AS slope_per_decade"),
        )
        .withColumn("slope_per_decade", F.expr(slope_sql))
    )


def recurrence_by_cell(
    timed_quakes: DataFrame, min_magnitude: float = 5.0
) -> DataFrame:
    """Summarize the days between events of at least ``min_magnitude`` per one-degree cell.

    Records with the same origin time count as one occurrence. The median is exact.
    """
    strong_quakes = timed_quakes.filter(
        F.col("magnitude") >= min_magnitude
    ).withColumns(geo.degree_cell())
    gaps_in_days = (
        (F.col(gap_col) / SECONDS_PER_DAY).alias(f"{gap_col}_days")
        for gap_col in ("mean_gap", "median_gap", "max_gap")
    )
    return gap_statistics(strong_quakes, _CELL_KEY, "t").select(
        *_CELL_KEY,
        "gap_count",
        *gaps_in_days,
        F.timestamp_seconds("latest").alias("last_origin"),
    )


def unusually_active_months(
    quakes: DataFrame, factor: int = 3, min_count: int = 5
) -> DataFrame:
    """Return months in which a cell's count exceeds ``factor`` times its prior 12-month mean.

    The window runs over monthly totals, so each partition has at most one row per calendar month.
    """
    cell_window = Window.partitionBy(*_CELL_KEY).orderBy(
        F.expr("12 * year(month) + month(month)")
    )
    prior_count = F.coalesce(
        F.sum("quake_count").over(cell_window.rangeBetween(-12, -1)), F.lit(0)
    )
    return (
        quakes.withColumns(geo.degree_cell())
        .groupBy(*_CELL_KEY, F.trunc("day", "month").alias("month"))
        .agg(*aggregates.magnitude_summary())
        .select(
            *_CELL_KEY,
            "month",
            "quake_count",
            prior_count.alias("prior_count"),
            "max_magnitude",
        )
        .filter(
            f"quake_count >= {min_count} AND 12 * quake_count > {factor} * prior_count"
        )
    )


def busiest_cells(quakes: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Return the 0.1-degree cells that contain at least ``1 / share_denominator`` of all events.

    There are only 6.5 million such cells, so exact counts cost the same as a sketch: one pass and
    a shuffle of bounded size. ``approx_count`` is therefore exact.
    """
    cell_cols = geo.fine_cell(10)
    counts = (
        quakes.withColumns(cell_cols)
        .groupBy(*cell_cols)
        .agg(F.expr("count(*) AS approx_count"))
    )
    total = counts.agg(F.sum("approx_count")).scalar()
    return counts.withColumn("total_count", total).filter(
        f"{share_denominator} * approx_count >= total_count"
    )


def cell_magnitude_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the long-term trend in recorded magnitudes for each cell."""
    return magnitude_trend_by_cell(
        history.located_quakes(read_history(spark, data_dir))
    )


def cell_recurrence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cell's recurrence intervals for events of magnitude 5 or more."""
    return recurrence_by_cell(history.timed_quakes(read_history(spark, data_dir)))


def monthly_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the months in which a cell was far more active than in the preceding year."""
    return unusually_active_months(
        history.located_quakes(read_history(spark, data_dir))
    )


def busiest_cells_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 0.1-degree cells that contain at least a thousandth of all events."""
    return busiest_cells(history.located_quakes(read_history(spark, data_dir)))
