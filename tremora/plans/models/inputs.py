"""Training and test datasets for the models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tremora.operators import feed, history
from tremora.sources.tables import read_feed, read_history


def training_quakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load complete historical records with finite measures."""
    return history.finite_quakes(read_history(spark, data_dir))


def recent_reports(
    spark: SparkSession, data_dir: str, *extra_cols: str | Column
) -> DataFrame:
    """Load feed rows with a timestamp and finite measures, keeping duplicates and ``extra_cols``."""
    return feed.scorable_reports(
        read_feed(spark, data_dir), "report_no", *extra_cols
    ).drop("date")
