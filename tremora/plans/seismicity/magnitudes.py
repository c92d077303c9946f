"""Magnitude distributions and seismic energy release."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremora.functions import aggregates
from tremora.operators import history
from tremora.operators.ordered import preceding_max, row_number, scan, running_sum
from tremora.sources.scratch import materialize
from tremora.sources.tables import read_history


def b_values(quakes: DataFrame) -> DataFrame:
    """Estimate the completeness magnitude and Gutenberg-Richter b-value per network and decade.

    ``completeness`` is the most frequent magnitude, rounded to 0.1 (the maximum-curvature method).
    ``b_value`` is the Aki-Utsu maximum-likelihood estimate from the events at or above it. Both are
    computed from each group's histogram, so the events go through only one partial aggregation.
    """
    frequency_window = Window.partitionBy("source", "decade").orderBy(
        F.desc("count"), "m"
    )
    mean_excess = "sum(complete * (m - completeness)) / sum(complete)"
    return (
        quakes.groupBy(
            history.source_name(), history.decade(), _rounded_magnitude().alias("m")
        )
        .count()
        .withColumn("completeness", F.first("m").over(frequency_window))
        .withColumn("complete", F.expr("if(m >= completeness, count, 0)"))
        .groupBy("source", "decade")
        .agg(
            F.expr("sum(count) AS quake_count"),
            F.expr("max(completeness) AS completeness"),
            F.expr("sum(complete) AS complete_count"),
            F.expr(f"log10(e()) / ({mean_excess} + 0.05) AS b_value"),
        )
    )


def exceedance_rates(quakes: DataFrame) -> DataFrame:
    """Count the events in each 0.1 magnitude bin, and those at or above it, per decade.

    The yearly rate divides by the decade's years within the catalog's span, including empty years,
    so the first and last decades are comparable with full ones. The window runs over a histogram.
    """
    histogram = materialize(
        quakes.select("year", history.decade(), _rounded_magnitude().alias("magnitude"))
        .groupBy("decade", "magnitude")
        .agg(F.count("*").alias("quake_count"), *aggregates.year_span())
    )
    first_year = F.greatest("decade", histogram.agg(F.min("first_year")).scalar())
    last_year = F.least(F.col("decade") + 9, histogram.agg(F.max("last_year")).scalar())
    exceedance_window = Window.partitionBy("decade").orderBy(F.desc("magnitude"))
    return (
        histogram.drop("first_year", "last_year")
        .withColumn("at_least_count", F.sum("quake_count").over(exceedance_window))
        .withColumn(
            "at_least_per_year", F.col("at_least_count") / (last_year - first_year + 1)
        )
    )


def energy_release(timed_quakes: DataFrame) -> DataFrame:
    """Compute per-record and cumulative energy in time order, and flag new maximum magnitudes.

    Energy follows the Gutenberg-Richter relation log E = 1.5 M + 4.8, in joules.
    """
    # Range partitioning reads its input twice, so materialize it to avoid parsing twice.
    parsed = materialize(timed_quakes.select("record_no", "t", "magnitude"))
    events = parsed.withColumn(
        "energy_joules", F.pow(10.0, 1.5 * F.col("magnitude") + 4.8)
    )
    return scan(
        events,
        [],
        ["t", "record_no"],
        sequence_no=row_number(),
        cumulative_joules=running_sum("energy_joules"),
        strongest_before=preceding_max("magnitude"),
    ).selectExpr(
        "record_no",
        "timestamp_seconds(t) AS origin_time",
        "sequence_no",
        "energy_joules",
        "cumulative_joules",
        "(magnitude > strongest_before) IS NOT FALSE AS is_record",
    )


def magnitude_completeness_b_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each network's completeness magnitude and b-value, to check if trends are real."""
    return b_values(history.finite_quakes(read_history(spark, data_dir)))


def magnitude_exceedance_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each decade's frequency-magnitude curve as yearly exceedance rates."""
    return exceedance_rates(history.finite_quakes(read_history(spark, data_dir)))


def cumulative_energy_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the running total of seismic energy over the whole catalog."""
    return energy_release(history.timed_quakes(read_history(spark, data_dir)))


def _rounded_magnitude() -> Column:
    return F.expr("floor(10 * magnitude + 0.5D) / 10")
