"""Helpers for adding columns that are expensive to compute."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but avoid re-evaluating them in downstream filters.

    Catalyst pushes a filter below the projection it depends on, so text is parsed once for the
    predicate and again for the output. Filters on generator output are not pushed down, so the
    columns are produced by a single-row generator. All of them are computed even if unused; column
    pruning still applies to the other columns.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    computed_cols = F.stack(F.lit(1), *columns.values()).alias(*columns)
    return df.select(*passthrough_cols, computed_cols).select(
        *dict.fromkeys([*df.columns, *columns])
    )
