"""Aggregate expressions shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def magnitude_summary() -> list[Column]:
    """Return the ``quake_count``, ``avg_magnitude`` and ``max_magnitude`` aggregates."""
    return [
        F.expr("count(*) AS quake_count"),
        F.expr("avg(magnitude) AS avg_magnitude"),
        F.expr("max(magnitude) AS max_magnitude"),
    ]


def merged_magnitude_summary() -> list[Column]:
    """Return aggregates that roll up :func:`magnitude_summary` results to a coarser grain."""
    return [
        F.expr("sum(quake_count) AS quake_count"),
        F.expr("sum(avg_magnitude * quake_count) / sum(quake_count) AS avg_magnitude"),
        F.expr("max(max_magnitude) AS max_magnitude"),
    ]


def year_span() -> list[Column]:
    """Return the ``first_year`` and ``last_year`` aggregates."""
    return [F.expr("min(year) AS first_year"), F.expr("max(year) AS last_year")]


def depth_summary(count_alias: str = "quake_count") -> list[Column]:
    """Return the ``mean_depth``, ``mean_magnitude`` and row count aggregates."""
    return [
        F.expr("avg(depth) AS mean_depth"),
        F.expr("avg(magnitude) AS mean_magnitude"),
        F.expr(f"count(*) AS `{count_alias}`"),
    ]


def rmse(prediction: str, label: str = "magnitude") -> Column:
    """Compute the root mean square error."""
    return F.expr(f"sqrt(avg(pow(`{prediction}` - `{label}`, 2)))")


def mae(prediction: str, label: str = "magnitude") -> Column:
    """Compute the mean absolute error."""
    return F.expr(f"avg(abs(`{prediction}` - `{label}`))")
