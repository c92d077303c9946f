"""Equal-width binning over the observed range of a column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremora.functions.binning import equal_width_bin
from tremora.operators.joins import join_lookup
from tremora.sources.scratch import materialize


def value_range(
    df: DataFrame, value_cols: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``<value>_min`` and ``<value>_max`` per group for each of ``value_cols``."""
    aggregates = (
        F.expr(f"{agg}({name}) AS {name}_{agg}")
        for name in value_cols
        for agg in ("min", "max")
    )
    return df.groupBy(*group_cols).agg(*aggregates)


def with_global_range(df: DataFrame, global_range: DataFrame) -> DataFrame:
    """Add the single row of an ungrouped :func:`value_range` to ``df`` as literal columns."""
    bounds = global_range.collect()[0].asDict()
    return df.withColumns(
        {name: F.lit(bound).cast("double") for name, bound in bounds.items()}
    )


def with_equal_width_bins(
    df: DataFrame,
    value_cols: Sequence[str],
    num_bins: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``<value>_bin`` for each of ``value_cols``, binned over its range within the group.

    Values must be finite. One pass computes the ranges and a second assigns the bins without
    shuffling the rows.
    """
    ranges = value_range(df, value_cols, group_cols)
    with_ranges = (
        join_lookup(df, materialize(ranges), group_cols)
        if group_cols
        else with_global_range(df, ranges)
    )
    bin_cols = (
        equal_width_bin(name, f"{name}_min", f"{name}_max", num_bins).alias(
            f"{name}_bin"
        )
        for name in value_cols
    )
    return with_ranges.select(*df.columns, *bin_cols)
