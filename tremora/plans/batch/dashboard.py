"""Dashboard job: build the map, trend and depth chart datasets from the three stored tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.functions import parsing
from tremora.operators import feed, history, learning
from tremora.plans.batch import etl
from tremora.plans.charts import depth, points, trends
from tremora.sources import tables
from tremora.sources.csv_files import with_snake_case_names
from tremora.sources.store import TableStore

log = logging.getLogger(__name__)


def chart_datasets(store: TableStore) -> dict[str, DataFrame]:
    """Build the ``map``, ``trend`` and ``depth`` datasets from a store populated by the ETL job.

    Stored column names may also be display titles, such as ``AVG Magnitude``.
    """
    quakes, frequency, predictions = (
        with_snake_case_names(store.read(table))
        for table in (etl.QUAKES_TABLE, etl.FREQUENCY_TABLE, etl.PREDICTIONS_TABLE)
    )
    return {
        "map": points.combine_layers(quakes, predictions),
        "trend": trends.trend_lines(frequency),
        "depth": depth.profile_by_depth(
            quakes.filter(parsing.all_finite(*history.MEASURES))
        ),
    }


def run_dashboard(store: TableStore, output: TableStore) -> dict[str, DataFrame]:
    """Write the :func:`chart_datasets` to ``output`` and return them as read back.

    The source tables are not modified.
    """
    datasets = output.overwrite_all(chart_datasets(store))
    log.info("Wrote the datasets %s", ", ".join(datasets))
    return datasets


def summarize_datasets(datasets: dict[str, DataFrame]) -> DataFrame:
    """Return each dataset's size and magnitude range, with a separate row for each map layer."""
    magnitudes = (
        datasets["map"]
        .selectExpr("concat('map_', layer) AS dataset", "mag AS value")
        .union(datasets["trend"].selectExpr("'trend'", "value"))
        .union(datasets["depth"].selectExpr("'depth'", "mean_magnitude"))
    )
    placeholder_rows = magnitudes.sparkSession.sql(
        "SELECT explode(array('map_historical', 'map_predicted', 'trend', 'depth')), double(NULL)"
    )
    return (
        magnitudes.union(placeholder_rows)
        .groupBy("dataset")
        .agg(
            F.count("value").alias("row_count"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )


def dashboard_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a store, run the dashboard job on it, and summarize the output datasets."""
    store = TableStore.temporary(spark)
    etl.load_store(
        tables.read_history(spark, data_dir), tables.read_feed(spark, data_dir), store
    )
    return summarize_datasets(run_dashboard(store, TableStore.temporary(spark)))


def map_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine historical events and random forest predictions for recent events as map points."""
    settings = etl.EtlSettings()
    records = tables.read_history(spark, data_dir)
    model = learning.train_forest(history.finite_quakes(records), settings.forest)
    reports = feed.scorable_reports(tables.read_feed(spark, data_dir), "report_no")
    predictions = learning.score(model, reports, "prediction_magnitude")
    return points.combine_layers(
        history.complete_quakes(records),
        predictions.withColumn("year", F.lit(settings.prediction_year)),
    )


def magnitude_trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trend chart's two series from the stored yearly frequency table."""
    store = TableStore.temporary(spark)
    return trends.trend_lines(
        etl.load_frequency(tables.read_history(spark, data_dir), store)
    )
