"""Chart datasets showing how magnitude varies with depth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremora.functions import aggregates
from tremora.functions.binning import bin_by_edges
from tremora.operators import history
from tremora.operators.bins import with_equal_width_bins
from tremora.plans.charts.trends import QUANTILE_ACCURACY
from tremora.sources.scratch import materialize
from tremora.sources.tables import read_history

BINS = 20


def profile_by_depth(
    quakes: DataFrame, num_bins: int = BINS, group: Sequence[str] = ()
) -> DataFrame:
    """Return mean depth, mean magnitude and count per ``group`` and non-empty equal-width bin.

    ``color_low`` and ``color_high`` are the limits of the chart's color scale: the minimum and
    maximum mean magnitude across the group's bins. Events are scanned once and pre-aggregated by
    depth; both the depth range and the bins are derived from that aggregate.
    """
    depth_totals = quakes.groupBy(*group, "depth").agg(
        F.count("*").alias("events"), F.sum("magnitude").alias("magnitudes")
    )
    return (
        with_equal_width_bins(materialize(depth_totals), ["depth"], num_bins, group)
        .groupBy(*group, "depth_bin")
        .agg(
            F.expr("sum(depth * events) / sum(events) AS mean_depth"),
            F.expr("sum(magnitudes) / sum(events) AS mean_magnitude"),
            F.expr("sum(events) AS quake_count"),
        )
        .groupBy(*group)
        .agg(
            F.expr(
                "collect_list(struct(depth_bin, mean_depth, mean_magnitude, quake_count)) bins"
            ),
            F.min("mean_magnitude").alias("color_low"),
            F.max("mean_magnitude").alias("color_high"),
        )
        .select(*group, F.inline("bins"), "color_low", "color_high")
    )


def depth_by_magnitude(quakes: DataFrame, num_bins: int = BINS) -> DataFrame:
    """Return a dense depth-magnitude histogram, with each count's share of its depth bin."""
    counts = materialize(quakes.groupBy("depth", "magnitude").count())
    binned_counts = with_equal_width_bins(
        counts, ["depth", "magnitude"], num_bins
    ).drop("depth", "magnitude")
    zero_counts = quakes.sparkSession.range(
        0 if counts.isEmpty() else num_bins * num_bins
    ).selectExpr(
        f"int(id div {num_bins}) AS depth_bin",
        f"int(id % {num_bins}) AS magnitude_bin",
        "0 AS count",
    )
    depth_total = F.sum("quake_count").over(Window.partitionBy("depth_bin"))
    return (
        binned_counts.unionByName(zero_counts)
        .groupBy("depth_bin", "magnitude_bin")
        .agg(F.sum("count").alias("quake_count"))
        .withColumn("share_of_depth", F.try_divide("quake_count", depth_total))
    )


def equal_count_profile(quakes: DataFrame, num_bins: int = BINS) -> DataFrame:
    """Compute the depth profile over approximately equal-frequency bins.

    Bin edges are approximate quantiles; the aggregates are exact for those edges. Equal depths
    share a bin, so a depth that spans several quantiles leaves the later of those bins empty.
    """
    probabilities = [(i + 1) / num_bins for i in range(num_bins)]
    quantiles, max_depth = quakes.agg(
        F.percentile_approx("depth", probabilities, QUANTILE_ACCURACY), F.max("depth")
    ).collect()[0]
    inner_edges = (quantiles or [])[:-1]
    upper_edges = F.lit([*inner_edges, max_depth]).cast("array<double>")
    return (
        quakes.groupBy(bin_by_edges("depth", inner_edges).alias("depth_bin"))
        .agg(*aggregates.depth_summary())
        .withColumn("upper_depth", F.get(upper_edges, "depth_bin"))
        .select(
            "depth_bin", "upper_depth", "quake_count", "mean_depth", "mean_magnitude"
        )
    )


def depth_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the depth chart dataset: 20 equal-width bins and the color scale limits."""
    return profile_by_depth(history.finite_quakes(read_history(spark, data_dir)))


def depth_profile_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the depth chart dataset for each network, binned over that network's depth range."""
    quakes = history.finite_quakes(read_history(spark, data_dir))
    quakes_with_source = quakes.select(history.source_name(), "depth", "magnitude")
    return profile_by_depth(quakes_with_source, group=["source"])


def depth_bin_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event to its depth chart bin, for drill-down."""
    quakes = history.finite_quakes(read_history(spark, data_dir))
    return with_equal_width_bins(
        quakes.select("record_no", "depth", "magnitude"), ["depth"], BINS
    )


def depth_magnitude_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events on a 20 by 20 grid of depth and magnitude bins."""
    return depth_by_magnitude(history.finite_quakes(read_history(spark, data_dir)))


def depth_equal_count_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an equal-frequency depth profile.

    This gives finer resolution for shallow events, which concentrate in the first equal-width bin.
    """
    return equal_count_profile(history.finite_quakes(read_history(spark, data_dir)))
