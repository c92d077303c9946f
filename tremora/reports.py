"""Registry of reports, keyed by name.

A report is a public function of ``(spark, data_dir)`` in one of the modules below. It reads the
raw tables in a data directory and writes only to scratch space.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tremora.plans.batch import dashboard, etl
from tremora.plans.charts import activity, depth, points, tiles, trends
from tremora.plans.models import (
    baselines,
    diagnostics,
    estimates,
    features,
    forecast,
    neighbors,
    promotion,
    validation,
)
from tremora.plans.quality import downloads, duplicates, profile, records
from tremora.plans.revisions import catalog, events, reporting, yearly
from tremora.plans.seismicity import (
    aftershocks,
    cells,
    magnitudes,
    places,
    rate_model,
    regions,
    scales,
)
from tremora.streaming import alerts, cleaning, scoring, sequences, totals

Report = Callable[[SparkSession, str], DataFrame]

REPORT_MODULES_BY_CATEGORY = {
    "batch": (etl, dashboard),
    "charts": (points, tiles, activity, trends, depth),
    "quality": (records, profile, duplicates, downloads),
    "revisions": (events, catalog, yearly, reporting),
    "seismicity": (cells, magnitudes, scales, regions, places, aftershocks, rate_model),
    "models": (
        baselines,
        features,
        validation,
        diagnostics,
        estimates,
        promotion,
        neighbors,
        forecast,
    ),
    "streaming": (cleaning, totals, alerts, sequences, scoring),
}


def reports(*categories: str) -> dict[str, Report]:
    """Return the reports in the given categories (all categories by default), keyed by name."""
    return {
        name: function
        for category in categories or REPORT_MODULES_BY_CATEGORY
        for module in REPORT_MODULES_BY_CATEGORY[category]
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def get_description(report: Report) -> str:
    """Return the first line of the report's docstring."""
    return inspect.getdoc(report).partition("\n")[0]
