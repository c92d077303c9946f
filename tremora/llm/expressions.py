"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if a lambda references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def null_to_empty(text: str | Column) -> Column:
    """Replace null ``text`` with an empty string."""
    return F.coalesce(text, F.lit(""))


def hex_digits(number: Column, width: int = 16) -> Column:
    """Return the last ``width`` lowercase hex digits of ``number``, treated as unsigned."""
    return F.right(F.lower(F.lpad(F.hex(number), 16, "0")), F.lit(width))


def in_fold(id_col: str, fold: int, n_folds: int) -> Column:
    """Return whether the id string's CRC-32 modulo ``n_folds`` is ``fold``; false for a null id."""
    return (F.crc32(F.col(id_col).cast("string")) % n_folds).eqNullSafe(fold)


def document_key() -> Column:
    """Build a composite key that distinguishes documents even with duplicate or null ids.

    The key sorts by id with nulls last. It depends only on ``doc_id`` and ``text``, so it is
    deterministic across task retries.
    """
    return F.struct(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("id"),
        F.xxhash64("text").alias("text_hash"),
    )
