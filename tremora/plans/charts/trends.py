"""Event counts and magnitude statistics over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremora.functions import aggregates
from tremora.operators import history
from tremora.operators.ordered import top_per_group
from tremora.sources.tables import read_history

FREQUENCY_SCHEMA = (
    "year int, quake_count bigint, avg_magnitude double, max_magnitude double"
)
# Maps columns of the yearly table to their legend labels in the trend chart.
SERIES = {"avg_magnitude": "Average Magnitude", "max_magnitude": "Maximum Magnitude"}
# The rank error of an approximate quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000


def frequency_by_year(dated_records: DataFrame) -> DataFrame:
    """Compute the event count and mean and maximum magnitude per year, in batch or streaming mode.

    Incomplete records are included, so a year's count can exceed its row count in the cleaned table.
    Years with no magnitudes or a NaN mean are dropped.
    """
    return dated_records.groupBy("year").agg(*aggregates.magnitude_summary()).na.drop()


def trend_lines(frequency: DataFrame) -> DataFrame:
    """Unpivot the yearly table to long format, sorted by year so lines plot chronologically."""
    renamed = frequency.withColumnsRenamed(SERIES)
    return renamed.unpivot("year", list(SERIES.values()), "series", "value").orderBy(
        "year", "series"
    )


def smooth_trend(quakes: DataFrame) -> DataFrame:
    """Compute the year-over-year count change, five-year moving average and running max magnitude.

    Missing years are filled in, so the windows run over one row per year. The moving average is
    weighted by event count.
    """
    year_window = Window.orderBy("year")
    five_year_window = year_window.rowsBetween(-4, 0)
    year_range = F.sequence(
        "year", F.coalesce(F.lead("year").over(year_window) - 1, "year")
    )
    gap_filled = (
        quakes.groupBy("year")
        .agg(*aggregates.magnitude_summary())
        .withColumn("years", year_range)
        .selectExpr("*", "posexplode(years) AS (gap, each_year)")
        .selectExpr(
            "each_year AS year",
            "if(gap = 0, quake_count, 0) AS quake_count",
            "if(gap = 0, avg_magnitude, NULL) AS avg_magnitude",
            "max_magnitude",
        )
    )
    return gap_filled.select(
        "year",
        "quake_count",
        (F.col("quake_count") - F.lag("quake_count").over(year_window)).alias(
            "count_change"
        ),
        "avg_magnitude",
        F.try_divide(
            F.expr("sum(avg_magnitude * quake_count)").over(five_year_window),
            F.sum("quake_count").over(five_year_window),
        ).alias("avg_magnitude_5y"),
        F.max("max_magnitude").over(year_window).alias("max_so_far"),
    )


def roll_up_frequency(quakes: DataFrame) -> DataFrame:
    """Roll up event statistics by month, year, decade and overall, per event type and for ``ALL``.

    Events are aggregated once by month and type; coarser grains merge those partial aggregates.
    """
    periods_expr = """stack(4,
        'month', format_string('%04d-%02d', year, month),
        'year', format_string('%04d', year),
        'decade', format_string('%04d', year - year % 10),
        'all', 'all') AS (grain, period)"""
    return (
        quakes.groupBy(
            "year", F.expr("month(day) AS month"), F.expr("lower(trim(type)) AS kind")
        )
        .agg(*aggregates.magnitude_summary())
        .selectExpr("*", periods_expr)
        .selectExpr("*", "explode(array(kind, 'ALL')) AS event_type")
        .groupBy("grain", "period", "event_type")
        .agg(*aggregates.merged_magnitude_summary())
    )


def strongest_by_year(quakes: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` events by magnitude per year, using each event's latest record."""
    order_by = [F.desc("magnitude"), "record_no"]
    return top_per_group(
        history.get_latest_records(quakes), ["year"], order_by, k
    ).select("year", "position", "event_id", "record_no", *history.MEASURES)


def quantiles_by_year(quakes: DataFrame) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentiles of magnitude and depth per year."""
    quantile_exprs = (
        F.expr(
            f"percentile_approx({name}, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS {name}"
        )
        for name in ("magnitude", "depth")
    )
    return (
        quakes.groupBy("year")
        .agg(F.expr("count(*) AS quake_count"), *quantile_exprs)
        .unpivot(["year", "quake_count"], ["magnitude", "depth"], "measure", "q")
        .selectExpr(
            "year",
            "measure",
            "quake_count",
            "q[0] AS p50",
            "q[1] AS p90",
            "q[2] AS p99",
        )
    )


def yearly_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly event counts and mean and maximum magnitude in one scan and one shuffle."""
    return frequency_by_year(history.dated_records(read_history(spark, data_dir)))


def yearly_trend_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled yearly series with a five-year moving average for the trend chart."""
    return smooth_trend(history.finite_quakes(read_history(spark, data_dir)))


def frequency_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the frequency table by event type at four time grains for drill-down."""
    return roll_up_frequency(history.finite_quakes(read_history(spark, data_dir)))


def yearly_strongest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten strongest events of each year."""
    return strongest_by_year(history.finite_quakes(read_history(spark, data_dir)))


def yearly_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of magnitude and depth per year."""
    return quantiles_by_year(history.finite_quakes(read_history(spark, data_dir)))
