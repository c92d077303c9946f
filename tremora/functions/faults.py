"""Validation checks for raw values. Each returns an error code, or null if the value is valid."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tremora.functions import parsing


def text_fault(column: str) -> Column:
    """Flag null or empty strings as ``missing``. Whitespace-only strings are valid."""
    return F.expr(f"if(`{column}` <> '', NULL, 'missing')")


def number_fault(column: str) -> Column:
    """Flag invalid numbers as ``missing``, ``malformed`` or ``nan``. Infinite values are valid."""
    value = parsing.parse_number(column)
    parse_error = F.when(F.isnull(value), "malformed").when(F.isnan(value), "nan")
    return F.coalesce(text_fault(column), parse_error)


def day_fault(column: str) -> Column:
    """Flag values that are not valid ``dd/MM/yyyy`` dates as ``missing`` or ``malformed``."""
    return F.coalesce(
        text_fault(column), F.when(~parsing.is_valid_date(column), "malformed")
    )


def format_validation_errors(**checks: Callable[[str], Column]) -> Column:
    """Apply one check per column and format the errors as ``column:error,...``; empty if none."""
    errors = (
        F.concat(F.lit(f"{column}:"), check(column)) for column, check in checks.items()
    )
    return F.concat_ws(",", *errors)
