"""Running totals, lag and lead, exact quantiles and top-k for groups of any size.

A regular window sends a whole group to one task. :func:`scan` range-partitions the data into
slices, runs the window within each slice, and carries one summary row across each slice boundary.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tremora.sources.scratch import materialize

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed so that it can be computed per slice (range partition).

    ``inside`` computes the value within the row's slice. ``summary`` aggregates a slice, ``carry``
    derives the other slices' contribution from their summaries, and ``merge`` combines ``carry``
    and ``inside``.
    """

    inside: Callable[[WindowSpec], Column]
    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value_col: str | Column) -> SlicedWindowFunction:
    """Sum ``value_col`` up to and including the current row."""
    return SlicedWindowFunction(
        inside=lambda window: F.sum(value_col).over(
            window.rowsBetween(*_CUMULATIVE_FRAME)
        ),
        summary=F.sum(value_col),
        carry=lambda sums, window: F.sum(sums).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        merge=lambda carry, local: F.coalesce(carry, F.lit(0)) + local,
    )


def row_number() -> SlicedWindowFunction:
    """Number the rows of each group, starting at 1."""
    return running_sum(F.lit(1))


def group_sum(value_col: str) -> SlicedWindowFunction:
    """Sum ``value_col`` over the row's whole group."""
    return SlicedWindowFunction(
        inside=lambda window: F.sum(value_col).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        summary=F.sum(value_col),
        carry=lambda sums, window: F.sum(sums).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        merge=F.coalesce,
    )


def preceding_max(value_col: str) -> SlicedWindowFunction:
    """Take the maximum of ``value_col`` over preceding rows; for the sort column, this is ``lag``."""
    return SlicedWindowFunction(
        inside=lambda window: F.max(value_col).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        summary=F.max(value_col),
        carry=lambda maxima, window: F.max(maxima).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        merge=F.greatest,
    )


def next_value(sort_col: str) -> SlicedWindowFunction:
    """Take the next row's value of ``sort_col``, which must be the leading sort column."""
    return SlicedWindowFunction(
        inside=lambda window: F.lead(sort_col).over(window),
        summary=F.min(sort_col),
        carry=lambda minima, window: F.lead(minima).over(window),
        merge=lambda carry, local: F.coalesce(local, carry),
    )


def scan(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_cols: Sequence[str],
    **outputs: SlicedWindowFunction,
) -> DataFrame:
    """Add one column per output, computed within each group in ascending ``sort_cols`` order.

    ``sort_cols`` must uniquely identify rows within a group, and neither group columns nor values
    may be null. Only groups that span a slice boundary need a carry, so the broadcast holds at most
    two rows per shuffle partition. The slices are materialized because their boundaries are sampled
    and must not change between the two reads.
    """
    sliced_df = materialize(
        df.repartitionByRange(*group_cols, *sort_cols).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    slice_keys = ["_slice", *group_cols]
    local_window = Window.partitionBy(*slice_keys).orderBy(*sort_cols)
    carry_window = Window.partitionBy(*group_cols).orderBy("_slice")
    carries = (
        sliced_df.groupBy(*slice_keys)
        .agg(*(func.summary.alias(name) for name, func in outputs.items()))
        .select(
            *slice_keys,
            F.count("*")
            .over(carry_window.rowsBetween(*_UNBOUNDED_FRAME))
            .alias("_pieces"),
            *(
                func.carry(F.col(name), carry_window).alias(name)
                for name, func in outputs.items()
            ),
        )
        .filter("_pieces > 1")
    )
    output_cols = (
        func.merge(F.col(name), func.inside(local_window)).alias(name)
        for name, func in outputs.items()
    )
    # Hash partitioning would assign several slices to some tasks and none to others.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = sliced_df.repartitionById(num_partitions, "_slice")
    return partitioned_df.join(F.broadcast(carries), slice_keys, "left").select(
        *df.columns, *output_cols
    )


def value_ranks(
    df: DataFrame, group_cols: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return the row count (``ties``), ``first_rank`` and ``last_rank`` per group and value.

    Ranks run from 1 to ``group_rows``. Null values are excluded.
    ``extra_aggs`` are additional aggregates over the tied rows.
    """
    tie_count = F.count("*").alias("ties")
    counts = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*group_cols, value_col)
        .agg(tie_count, *extra_aggs)
    )
    ranked = scan(
        counts,
        group_cols,
        [value_col],
        last_rank=running_sum("ties"),
        group_rows=group_sum("ties"),
    )
    return ranked.selectExpr("*", "last_rank - ties + 1 AS first_rank")


def median_of_ranked(value_col: str) -> Column:
    """Aggregate :func:`value_ranks` output to the middle value, or the mean of the middle two."""
    is_middle = F.expr(
        "first_rank <= group_rows div 2 + 1 AND last_rank >= (group_rows + 1) div 2"
    )
    return F.avg(F.when(is_middle, F.col(value_col)))


def exact_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's exact median as ``output_col``."""
    return (
        value_ranks(df, group_cols, value_col)
        .groupBy(*group_cols)
        .agg(median_of_ranked(value_col).alias(output_col))
    )


def gap_statistics(
    df: DataFrame, group_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Summarize the gaps between distinct integer timestamps for each group with at least two.

    Returns ``gap_count``, ``mean_gap``, the exact ``median_gap``, ``max_gap``, the end time of the
    most recent gap of that length (``max_gap_end``), and the group's ``latest`` timestamp.
    """
    timestamps = scan(
        df.select(*group_cols, time_col).distinct(),
        group_cols,
        [time_col],
        previous=preceding_max(time_col),
    )
    gaps = timestamps.withColumn("gap", F.col(time_col) - F.col("previous"))
    return (
        value_ranks(gaps, group_cols, "gap", F.max(time_col).alias("gap_end"))
        .groupBy(*group_cols)
        .agg(
            F.sum("ties").alias("gap_count"),
            F.expr("sum(gap * ties) / sum(ties)").alias("mean_gap"),
            median_of_ranked("gap").alias("median_gap"),
            F.max("gap").alias("max_gap"),
            F.max_by("gap_end", "gap").alias("max_gap_end"),
            F.max("gap_end").alias("latest"),
        )
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], sort_cols: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``position``.

    Spark applies a rank limit in every task before the shuffle (up to its window group limit
    threshold, 1,000 by default), so even a very large group shuffles only ``k`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*sort_cols))
    return df.withColumn("position", position).filter(f"position <= {k}")
