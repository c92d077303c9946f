"""Strict parsing of individual CSV lines with an unknown number of fields.

``from_csv`` requires a schema and silently repairs malformed quoting, whereas an audit must
detect both field count mismatches and quoting errors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either fully quoted with inner quotes doubled, or contains no quotes. Possessive
# quantifiers keep matching linear and avoid recursion regardless of line length.
_FIELD_PATTERN = '"(?:[^"]++|"")*+"|[^",]*+'


def split_raw_fields(line_col: str) -> Column:
    """Split a line into fields, keeping quotes. Only valid if :func:`is_well_quoted` is true."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), line_col), F.lit(f",({_FIELD_PATTERN})"), 1
    )


def is_well_quoted(line_col: str, fields_col: str) -> Column:
    """Check that :func:`split_raw_fields` output rebuilds the line; bad quoting drops text."""
    return F.concat_ws(",", fields_col) == F.col(line_col)


def unquoted(field: Column) -> Column:
    """Unquote and unescape a field from :func:`split_raw_fields`; return null if it is empty."""
    inner = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        ~field.isin("", '""'), F.when(field.startswith('"'), inner).otherwise(field)
    )
