"""Read and write CSV files with a header row, preserving field values exactly."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.errors import MissingColumnsError

log = logging.getLogger(__name__)

_QUOTED_FIELD_PREFIX_PATTERN = '"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = rf'^(?:(?:{_QUOTED_FIELD_PREFIX_PATTERN}"[^,]*+|[^",][^,]*+)?,)*+{_QUOTED_FIELD_PREFIX_PATTERN}\z'


def snake_case(header: str) -> str:
    """Convert to snake case: ``Depth Error`` to ``depth_error``, ``magType`` to ``mag_type``."""
    spaced = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", " ", header)
    return re.sub(r"\W+", " ", spaced).strip().replace(" ", "_").lower() or header


def with_snake_case_names(df: DataFrame) -> DataFrame:
    """Rename every column using :func:`snake_case`."""
    return df.toDF(*map(snake_case, df.columns))


def require_columns(df: DataFrame, columns: Iterable[str], source: str) -> None:
    """Raise :class:`MissingColumnsError`, naming ``source``, if ``df`` lacks any of ``columns``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks the column(s) {', '.join(missing)}; it has {df.columns}"
        )


def read_csv(
    spark: SparkSession,
    path: str,
    required_columns: Iterable[str] = (),
    *,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files with a header row into string columns with snake case names.

    Empty fields are read as null, and quotes inside quoted fields are escaped by doubling. All
    files in a directory must share a header; a mismatch fails the read to avoid misaligned columns.

    Files are split across tasks unless a pre-scan finds a line that ends inside a quoted field.
    In that case a warning names the file, and each file is read by one task to keep records intact.
    Set ``multiline`` to skip the pre-scan when fields are known to contain line breaks.
    """
    multiline = multiline or _has_unclosed_quotes(spark, path)
    df = spark.read.csv(
        path, header=True, escape='"', multiLine=multiline, enforceSchema=False
    )
    df = with_snake_case_names(df)
    require_columns(df, required_columns, path)
    return df


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory of CSV files that round-trip through :func:`read_csv`."""
    df.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _has_unclosed_quotes(spark: SparkSession, path: str) -> bool:
    line = F.col("value")
    unclosed_df = spark.read.text(path).filter(
        line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)
    )
    count, file_path = unclosed_df.agg(
        F.count("*"), F.min("_metadata.file_path")
    ).first()
    if count:
        log.warning(
            "%d line(s) end inside a quoted field and go on in the next: %s",
            count,
            file_path,
        )
    return count > 0
