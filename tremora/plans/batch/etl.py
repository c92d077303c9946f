"""ETL job: build the cleaned, yearly frequency and prediction tables from two CSV inputs."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.errors import EmptyInputError
from tremora.functions import aggregates, parsing
from tremora.operators import feed, history, learning
from tremora.plans.charts.trends import frequency_by_year
from tremora.sources import tables
from tremora.sources.csv_files import read_csv
from tremora.sources.scratch import materialize, scratch_scope
from tremora.sources.store import TableStore

log = logging.getLogger(__name__)

# Output table names.
QUAKES_TABLE = "quakes"
FREQUENCY_TABLE = "quakes_freq"
PREDICTIONS_TABLE = "prediction_results"


@dataclass(frozen=True)
class EtlSettings:
    """Settings for input parsing, prediction, and partitioning of the cleaned table."""

    date_pattern: str = parsing.DAY_FIRST
    unused_columns: tuple[str, ...] = history.UNUSED_COLUMNS
    multiline: bool = False
    forest: learning.ForestConfig = learning.ForestConfig()
    prediction_year: int = 2024
    quake_partitions: tuple[str, ...] = ()


def run_etl(
    history_path: str,
    recent_path: str,
    store: TableStore,
    settings: EtlSettings = EtlSettings(),
) -> None:
    """Read both CSV inputs, clean, aggregate, train, predict, and overwrite the three tables.

    Invalid input fails the job before any table is written. Each table is fully overwritten, so
    reruns are idempotent, even if a previous run stopped between two writes.
    Failures are logged and re-raised. The caller remains responsible for stopping the session.
    """
    log.info("Loading %s and %s", history_path, recent_path)
    try:
        records = read_history_csv(store.spark, history_path, settings)
        recent = read_recent_csv(store.spark, recent_path, settings)
        load_store(records, recent, store, settings)
    except Exception:
        log.exception("Loading %s and %s failed", history_path, recent_path)
        raise
    log.info("Stored %s, %s and %s", QUAKES_TABLE, FREQUENCY_TABLE, PREDICTIONS_TABLE)


def read_history_csv(
    spark: SparkSession, path: str, settings: EtlSettings = EtlSettings()
) -> DataFrame:
    """Read the historical CSV as strings. Only the date and the four measures are required."""
    records = read_csv(
        spark, path, ["date", *history.MEASURES], multiline=settings.multiline
    )
    return _cast_serial_number(records, "record_no")


def read_recent_csv(
    spark: SparkSession, path: str, settings: EtlSettings = EtlSettings()
) -> DataFrame:
    """The recent-events CSV as text. It needs time, latitude, longitude, depth and mag."""
    recent = read_csv(spark, path, feed.HISTORICAL_NAMES, multiline=settings.multiline)
    return _cast_serial_number(recent, "report_no")


def load_store(
    records: DataFrame,
    recent: DataFrame,
    store: TableStore,
    settings: EtlSettings = EtlSettings(),
) -> None:
    """Overwrite all three tables from raw rows. The history is parsed once and reused for each."""
    with scratch_scope(store.spark):
        parsed = materialize(_parse_dated_records(records, settings))
        quakes = history.drop_incomplete(parsed)
        predictions = predict_recent(quakes, recent, settings)
        results = {
            QUAKES_TABLE: quakes,
            FREQUENCY_TABLE: frequency_by_year(parsed),
            PREDICTIONS_TABLE: predictions,
        }
        store.overwrite_all(results, **{QUAKES_TABLE: settings.quake_partitions})


def load_quakes(
    records: DataFrame, store: TableStore, settings: EtlSettings = EtlSettings()
) -> DataFrame:
    """Overwrite only the cleaned table, and return it as read back."""
    quakes = history.drop_incomplete(_parse_dated_records(records, settings))
    return store.overwrite(QUAKES_TABLE, quakes, settings.quake_partitions)


def load_frequency(
    records: DataFrame, store: TableStore, settings: EtlSettings = EtlSettings()
) -> DataFrame:
    """Overwrite only the yearly frequency table, and return it as read back."""
    return store.overwrite(
        FREQUENCY_TABLE, frequency_by_year(_parse_dated_records(records, settings))
    )


def predict_recent(
    quakes: DataFrame, recent: DataFrame, settings: EtlSettings = EtlSettings()
) -> DataFrame:
    """Train on ``quakes`` with finite measures and predict each scorable row of raw ``recent``.

    Recent magnitudes are used only to compute the RMSE, which is logged and added to every row.
    """
    training_data = quakes.filter(parsing.all_finite(*history.MEASURES))
    model = learning.train_forest(training_data, settings.forest)
    id_cols = [name for name in recent.columns if name == "report_no"]
    reports = feed.scorable_reports(recent, *id_cols).drop("date")
    scored = materialize(learning.score(model, reports, "prediction_magnitude"))
    rmse = scored.agg(aggregates.rmse("prediction_magnitude")).collect()[0][0]
    if rmse is None:
        raise EmptyInputError(
            "nothing to score: no recent event has a time and finite measures"
        )
    log.info("RMSE on the recent events: %s", rmse)
    return scored.select(
        *id_cols,
        "latitude",
        "longitude",
        "prediction_magnitude",
        F.lit(settings.prediction_year).alias("year"),
        F.lit(rmse).alias("rmse"),
    )


def summarize_store(store: TableStore) -> DataFrame:
    """Return each stored table's row count, year range, mean magnitude and RMSE, if any."""

    def summarize_table(
        table: str, magnitude_col: str, rmse_expr: str = "double(NULL)"
    ) -> DataFrame:
        return store.read(table).agg(
            F.lit(table).alias("table_name"),
            F.expr("count(*) AS row_count"),
            *aggregates.year_span(),
            F.avg(magnitude_col).alias("mean_magnitude"),
            F.expr(rmse_expr).alias("rmse"),
        )

    summaries = [
        summarize_table(QUAKES_TABLE, "magnitude"),
        summarize_table(FREQUENCY_TABLE, "avg_magnitude"),
        summarize_table(PREDICTIONS_TABLE, "prediction_magnitude", "max(rmse)"),
    ]
    return reduce(DataFrame.union, summaries)


def magnitude_prediction_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the forest, score the feed, store the prediction table and return it as read back."""
    quakes = history.finite_quakes(tables.read_history(spark, data_dir))
    predictions = predict_recent(quakes, tables.read_feed(spark, data_dir))
    return TableStore.temporary(spark).overwrite(PREDICTIONS_TABLE, predictions)


def _parse_dated_records(records: DataFrame, settings: EtlSettings) -> DataFrame:
    return history.dated_records(
        records.drop(*settings.unused_columns), settings.date_pattern
    )


def _cast_serial_number(df: DataFrame, name: str) -> DataFrame:
    return (
        df.withColumn(name, F.col(name).try_cast("bigint"))
        if name in df.columns
        else df
    )
