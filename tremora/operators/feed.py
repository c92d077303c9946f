"""Cleaning of the recent-events feed. Everything except :func:`current_reports` supports streaming.

A report is one version of an event. Reports may be duplicated or arrive late or out of order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremora.functions import parsing
from tremora.functions.faults import format_validation_errors, number_fault, text_fault
from tremora.operators.columns import with_columns_once
from tremora.operators.history import MEASURES

# Maps the required recent-events columns to their names in the historical schema.
HISTORICAL_NAMES = {
    "time": "date",
    "latitude": "latitude",
    "longitude": "longitude",
    "depth": "depth",
    "mag": "magnitude",
}
# Maps each measure to its raw string column.
MEASURE_COLUMNS = {
    target: source for source, target in HISTORICAL_NAMES.items() if target in MEASURES
}


def to_historical_schema(feed: DataFrame, *passthrough_cols: str | Column) -> DataFrame:
    """Select ``passthrough_cols``, the unparsed ``date`` and the four numeric measures for every row."""
    measures = {
        name: parsing.parse_number(raw_col) for name, raw_col in MEASURE_COLUMNS.items()
    }
    date = F.expr("nullif(time, '') AS date")
    return with_columns_once(feed, measures).select(*passthrough_cols, date, *measures)


def clean_recent(feed: DataFrame, *passthrough_cols: str | Column) -> DataFrame:
    """Convert to the historical schema and drop incomplete rows.

    Duplicates, superseded versions and infinite values are kept.
    """
    return to_historical_schema(feed, *passthrough_cols).na.drop(
        subset=list(HISTORICAL_NAMES.values())
    )


def rejection_reasons() -> Column:
    """Why :func:`clean_recent` drops a raw row, like ``time:missing,mag:nan``; else empty."""
    return format_validation_errors(
        time=text_fault, **dict.fromkeys(MEASURE_COLUMNS.values(), number_fault)
    )


def scorable_reports(feed: DataFrame, *passthrough_cols: str | Column) -> DataFrame:
    """Return the rows of :func:`clean_recent` with finite measures, as required for model scoring."""
    dated_reports = to_historical_schema(feed.filter("time <> ''"), *passthrough_cols)
    return dated_reports.filter(parsing.all_finite(*MEASURES))


def network_name() -> Column:
    """Return the lowercased reporting network, or ``unknown`` if it is missing."""
    return F.expr("if(net <> '', lower(net), 'unknown') AS net")


def typed_reports(feed: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse every report. Empty ids, invalid timestamps and non-finite measures become null."""
    return feed.select(
        "report_no",
        "fetched_at",
        F.expr("lower(nullif(id, '')) AS event_id"),
        network_name(),
        parsing.parse_iso_timestamp("time").alias("origin_time"),
        parsing.parse_iso_timestamp("updated").alias("updated"),
        parsing.has_label("status", "deleted").alias("withdrawn"),
        *(
            parsing.parse_finite_number(raw_col).alias(name)
            for name, raw_col in MEASURE_COLUMNS.items()
        ),
        *passthrough_cols,
    )


def event_reports(feed: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the :func:`typed_reports` that have an event id, with the raw ``passthrough_cols``."""
    return typed_reports(feed.filter("id <> ''"), *passthrough_cols)


def latest_report(*columns: str) -> Column:
    """Aggregate to a struct of the latest report's ``updated``, ``report_no`` and ``columns``.

    Reports are ordered by ``updated`` (null is oldest), then by ``report_no``. Using ``max`` allows
    partial aggregation before the shuffle and is insensitive to duplicates and arrival order.
    """
    return F.max(F.struct("updated", "report_no", *columns))


def current_reports(reports: DataFrame) -> DataFrame:
    """Return the :func:`latest_report` for each event, including withdrawn events."""
    latest_version = latest_report("withdrawn", "origin_time", *MEASURES).alias(
        "version"
    )
    return (
        reports.groupBy("event_id").agg(latest_version).select("event_id", "version.*")
    )
