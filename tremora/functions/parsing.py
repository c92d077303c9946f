"""Parse numbers, dates and timestamps from catalog string columns.

Unparseable input returns null instead of raising an error. Results are independent of the
session's ANSI mode, parser policy and time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST = "dd/MM/yyyy"
SECONDS_PER_DAY = 86_400

_YEAR = r"(?!0000)\d{4}"
_MULTIPLE_OF_4 = "(?:0[48]|[2468][048]|[13579][26])"
# Regexes for valid Gregorian dates. Matching is cheaper than attempting a cast that may fail.
_VALID_DATE_PATTERNS = (
    {"yyyy": _YEAR, "MM": "0[1-9]|1[0-2]", "dd": r"0[1-9]|1\d|2[0-8]"},
    {"yyyy": _YEAR, "MM": "0[13-9]|1[0-2]", "dd": "29|30"},
    {"yyyy": _YEAR, "MM": "0[13578]|1[02]", "dd": "31"},
    {"yyyy": rf"\d\d{_MULTIPLE_OF_4}|{_MULTIPLE_OF_4}00", "MM": "02", "dd": "29"},
)
_DATE_FIELDS = ("yyyy", "MM", "dd")
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_TIMESTAMP_PATTERN = rf"(?!0000)\d{{4}}-\d\d-\d\dT{_TIME_PATTERN}\.\d{{3}}Z"


def parse_number(column: str) -> Column:
    """Parse a string column as a double. Padding, exponents, NaN and infinities are accepted."""
    return F.expr(_parse_decimal_sql(column))


def parse_finite_number(column: str) -> Column:
    """Like :func:`parse_number`, but also return null for NaN and infinities."""
    value = _parse_decimal_sql(column)
    # Zero times infinity is NaN. Avoiding a branch lets Spark parse the string once for both uses.
    return F.expr(f"nanvl({value} + 0 * {value}, NULL)")


def all_finite(*columns: str) -> Column:
    """Check that none of the numeric columns is null, NaN or infinite."""
    # NaN sorts above infinity in Spark, so one comparison rules out both.
    return F.expr(" AND ".join(f"abs(`{name}`) < double('inf')" for name in columns))


def is_valid_date(column: str, pattern: str = DAY_FIRST) -> Column:
    """Check that the value is a valid calendar date that exactly matches ``pattern``."""
    parts = re.split("(yyyy|MM|dd)", pattern)
    if sorted(parts[1::2]) != sorted(_DATE_FIELDS) or re.search(
        r"[\w']", "".join(parts[::2])
    ):
        raise ValueError(
            f"a date pattern is dd, MM and yyyy with separators, not {pattern!r}"
        )
    date_regex = "|".join(
        "".join(
            f"(?:{fields[part]})" if part in fields else re.escape(part)
            for part in parts
        )
        for fields in _VALID_DATE_PATTERNS
    )
    return F.expr(rf"`{column}` RLIKE r'^(?:{date_regex})\z'")


def parse_date(column: str, pattern: str = DAY_FIRST) -> Column:
    """Parse a date string already validated by :func:`is_valid_date`."""
    parts = (
        f"substr(`{column}`, {pattern.index(name) + 1}, {len(name)})"
        for name in _DATE_FIELDS
    )
    return F.expr(f"try_cast(concat_ws('-', {', '.join(parts)}) AS date)")


def parse_year(column: str, pattern: str = DAY_FIRST) -> Column:
    """Extract the year from a date string already validated by :func:`is_valid_date`."""
    return F.expr(
        f"try_cast(substr(`{column}`, {pattern.index('yyyy') + 1}, 4) AS int)"
    )


def is_valid_time(column: str) -> Column:
    """Check that the value is a valid time of day that exactly matches ``HH:mm:ss``."""
    return F.expr(rf"`{column}` RLIKE r'^{_TIME_PATTERN}\z'")


def parse_second_of_day(column: str) -> Column:
    """Convert a string already validated by :func:`is_valid_time` to seconds since midnight."""
    hour, minute, second = (
        f"try_cast(substr(`{column}`, {pos}, 2) AS int)" for pos in (1, 4, 7)
    )
    return F.expr(f"{hour} * 3600 + {minute} * 60 + {second}")


def parse_iso_timestamp(column: str) -> Column:
    """Parse an ISO 8601 timestamp formatted exactly like ``2024-03-09T17:05:33.120Z``."""
    return F.expr(
        rf"try_cast(if(`{column}` RLIKE r'^{_TIMESTAMP_PATTERN}\z', `{column}`, NULL) AS timestamp)"
    )


def to_utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds(`{column}`) / {SECONDS_PER_DAY})))"
    )


def ntz_to_utc_timestamp(column: str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` column to ``TIMESTAMP``, interpreting its values as UTC."""
    since_epoch = f"`{column}` - TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    return F.expr(f"timestamp_seconds(cast({since_epoch} AS decimal(20, 6)))")


def has_label(column: str, label: str) -> Column:
    """Check that the trimmed, lowercased value equals the lowercase ``label`` (null-safe)."""
    return F.equal_null(F.lower(F.trim(column)), F.lit(label))


def _parse_decimal_sql(column: str) -> str:
    # A plain cast would also accept hexadecimal, such as 0x1p3.
    is_hexadecimal = f"contains(`{column}`, 'x') OR contains(`{column}`, 'X')"
    return f"if({is_hexadecimal}, NULL, try_cast(`{column}` AS double))"
