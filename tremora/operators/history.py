"""Cleaning of the historical catalog, from raw text to the datasets that jobs consume.

Each dataset is a subset of the previous one::

    dated -> complete -> finite -> located -> timed

All are row-level filters: there is no shuffle, and only the columns that a job uses are read.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremora.functions import geo, parsing
from tremora.operators.columns import with_columns_once

MEASURES = ("latitude", "longitude", "depth", "magnitude")
LABELS = ("id", "type", "magnitude_type")

# Columns of the historical file that are excluded from the stored table.
UNUSED_COLUMNS = (
    "time",
    "depth_error",
    "depth_seismic_stations",
    "magnitude_error",
    "magnitude_seismic_stations",
    "azimuthal_gap",
    "root_mean_square",
    "source",
    "location_source",
    "magnitude_source",
    "status",
)


def dated_records(
    history: DataFrame, date_pattern: str = parsing.DAY_FIRST
) -> DataFrame:
    """Return records with a valid date, parsing the measures as numbers and adding ``year``."""
    valid_df = history.filter(parsing.is_valid_date("date", date_pattern))
    return valid_df.withColumns(
        {**_measures(), "year": parsing.parse_year("date", date_pattern)}
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null, NaN or empty string in any column."""
    return df.replace("", None).na.drop()


def complete_quakes(history: DataFrame) -> DataFrame:
    """Return dated records with no missing measure or label.

    Infinite values and out-of-range coordinates are kept.
    """
    return _labeled_records(history).na.drop(subset=list(MEASURES))


def is_complete() -> Column:
    """Return a non-null predicate for whether a raw record is kept by :func:`complete_quakes`."""
    conditions = [_is_labeled(), parsing.is_valid_date("date")]
    conditions += [
        F.nanvl(value, F.lit(None)).isNotNull() for value in _measures().values()
    ]
    return reduce(operator.and_, conditions).eqNullSafe(True)


def finite_quakes(history: DataFrame) -> DataFrame:
    """Return complete records whose measures are all finite, as charts and models require."""
    return _labeled_records(history).filter(parsing.all_finite(*MEASURES))


def located_quakes(history: DataFrame) -> DataFrame:
    """Return finite records with valid epicenter coordinates."""
    return _labeled_records(history).filter(
        geo.is_valid_coordinate() & parsing.all_finite("depth", "magnitude")
    )


def timed_quakes(history: DataFrame) -> DataFrame:
    """Return located records with a valid time, adding origin time ``t`` in UTC epoch seconds."""
    midnight = F.expr(f"unix_date(day) * {parsing.SECONDS_PER_DAY}L")
    located_df = located_quakes(history.filter(parsing.is_valid_time("time")))
    return located_df.withColumn("t", midnight + parsing.parse_second_of_day("time"))


def source_name(column: str = "source") -> Column:
    """Return the reporting network in upper case, or ``UNKNOWN`` if it is null or empty."""
    return F.expr(f"if(`{column}` <> '', upper(`{column}`), 'UNKNOWN') AS source")


def decade() -> Column:
    """Return the year rounded down to a multiple of ten."""
    return F.expr("year - year % 10 AS decade")


def get_latest_records(
    quakes: DataFrame, columns: Sequence[str] = ("day", "year", *MEASURES)
) -> DataFrame:
    """Return ``record_no`` and ``columns`` of the latest record per ``event_id`` (lowercase id)."""
    return quakes.groupBy(F.lower("id").alias("event_id")).agg(
        F.max("record_no").alias("record_no"),
        *(F.max_by(name, "record_no").alias(name) for name in columns),
    )


def _measures() -> dict[str, Column]:
    return {name: parsing.parse_number(name) for name in MEASURES}


def _is_labeled() -> Column:
    return F.expr(" AND ".join(f"{name} <> ''" for name in LABELS))


def _labeled_records(history: DataFrame) -> DataFrame:
    labeled_df = history.filter(_is_labeled() & parsing.is_valid_date("date"))
    date_cols = {"year": parsing.parse_year("date"), "day": parsing.parse_date("date")}
    return with_columns_once(labeled_df, _measures()).withColumns(date_cols)
