"""Correlation and drift analysis for the model's features."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.operators.history import MEASURES
from tremora.operators.joins import fits_broadcast, salted_join
from tremora.operators.ordered import group_sum, scan, running_sum, value_ranks
from tremora.plans.models.inputs import recent_reports, training_quakes
from tremora.sources.scratch import materialize


def measure_drift(quakes: DataFrame, reports: DataFrame) -> DataFrame:
    """Compare both datasets per measure: counts, means and exact Kolmogorov-Smirnov distance."""
    combined = quakes.selectExpr(*MEASURES, "1 AS history", "0 AS recent").union(
        reports.selectExpr(*MEASURES, "0", "1")
    )
    # A zero-weight placeholder row keeps every feature in the result when both inputs are empty.
    placeholder = quakes.sparkSession.range(0, 1, 1, 1).selectExpr(
        *["0"] * len(combined.columns)
    )
    value_counts = (
        combined.union(placeholder)
        .unpivot(["history", "recent"], list(MEASURES), "feature", "value")
        .groupBy("feature", "value")
        .agg(F.sum("history").alias("history"), F.sum("recent").alias("recent"))
    )
    cdf_gap = "try_divide(history_so_far, history_rows) - try_divide(recent_so_far, recent_rows)"
    return (
        scan(
            value_counts,
            ["feature"],
            ["value"],
            history_so_far=running_sum("history"),
            history_rows=group_sum("history"),
            recent_so_far=running_sum("recent"),
            recent_rows=group_sum("recent"),
        )
        .groupBy("feature", "history_rows", "recent_rows")
        .agg(
            F.expr("try_divide(sum(value * history), history_rows) AS history_mean"),
            F.expr("try_divide(sum(value * recent), recent_rows) AS recent_mean"),
            F.expr(f"max(abs({cdf_gap})) AS max_cdf_gap"),
        )
    )


def correlate_measures(quakes: DataFrame) -> DataFrame:
    """Compute pairwise Pearson and exact Spearman correlations; null if a measure is constant.

    Ranks are computed over distinct values and joined back, which avoids sorting the events.
    """
    events = materialize(quakes.select("record_no", *MEASURES))
    unpivoted = events.unpivot([], list(MEASURES), "feature", "value")
    ranks = materialize(
        value_ranks(unpivoted, ["feature"], "value").selectExpr(
            "feature", "value", "(first_rank + last_rank) / 2 AS rank"
        )
    )
    can_broadcast = fits_broadcast(ranks)
    for name in MEASURES:
        lookup = ranks.filter(f"feature = '{name}'").selectExpr(
            f"value {name}", f"rank {name}_rank"
        )
        if can_broadcast:
            events = events.join(F.broadcast(lookup), name)
        else:
            # Materialize to avoid recomputing this join when the next one samples its input.
            events = materialize(salted_join(events, lookup, [name]))

    def build_corr_expr(a: str, b: str) -> str:
        has_variance = f"min({a}) < max({a}) AND min({b}) < max({b})"
        return f"if({has_variance}, covar_pop({a}, {b}) / stddev_pop({a}) / stddev_pop({b}), NULL)"

    pair_exprs = (
        f"""struct('{a}' AS feature_a, '{b}' AS feature_b, count(*) AS row_count,
                   {build_corr_expr(a, b)} AS pearson,
                   {build_corr_expr(f"{a}_rank", f"{b}_rank")} AS spearman)"""
        for a, b in combinations(sorted(MEASURES), 2)
    )
    return events.selectExpr(f"array({', '.join(pair_exprs)}) AS pairs").select(
        F.inline("pairs")
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between the training data and recent events."""
    return measure_drift(
        training_quakes(spark, data_dir), recent_reports(spark, data_dir)
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between coordinates, depth and magnitude in the training data."""
    return correlate_measures(training_quakes(spark, data_dir))
