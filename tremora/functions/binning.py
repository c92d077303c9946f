"""Right-closed bins: a value on an edge belongs to the bin below it.

Spark's ``width_bucket`` and ``Bucketizer`` use left-closed bins, so they would bin the many
integer depths differently from the depth chart.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _count_edges_below(column: str, edges: Iterable[str]) -> str:
    return " + ".join(["0", *(f"int(`{column}` > {edge})" for edge in edges)])


def bin_by_edges(column: str, inner_edges: Iterable[float]) -> Column:
    """Return the bin index: the number of ``inner_edges`` strictly below the value."""
    return F.expr(
        _count_edges_below(column, (f"double('{edge}')" for edge in inner_edges))
    )


def equal_width_bin(column: str, low: str, high: str, bins: int) -> Column:
    """Return the value's bin index among ``bins`` equal-width bins from ``low`` to ``high``.

    If the bounds are equal, every value is assigned to the middle bin.
    """
    if bins < 1:
        raise ValueError(f"bins must be at least 1, not {bins}")
    edges = (f"`{low}` + {i} * ((`{high}` - `{low}`) / {bins})" for i in range(1, bins))
    return F.expr(
        f"if(`{low}` = `{high}`, {(bins - 1) // 2}, {_count_edges_below(column, edges)})"
    )
