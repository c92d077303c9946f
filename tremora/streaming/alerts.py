"""Streaming alerts for strong events and magnitudes above a grid cell's historical maximum."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tremora.functions import geo, parsing
from tremora.operators import feed, history
from tremora.sources.changes import ChangeLog
from tremora.sources.store import TableStore
from tremora.sources.tables import read_history, stream_feed
from tremora.streaming.job import StreamJob, VersionedJob, deduplicate_stream

STRONG_MAGNITUDE = 6


class StrongEventAlerts(VersionedJob):
    """Maintains one alert per event that has ever been reported at magnitude 6 or higher.

    The state for each event is its first strong report and its latest report. Both are min/max
    aggregates, so no deduplication is needed. Each batch writes only the alerts it updates.
    """

    _schema = """event_id string, alerted_at timestamp, alert_magnitude double,
                 current_magnitude double, state string, batch bigint"""
    output_mode = "update"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_strong = F.col("magnitude") >= STRONG_MAGNITUDE
        first_strong = F.min(
            F.when(is_strong, F.struct("fetched_at", "report_no", "magnitude"))
        )
        return (
            feed.event_reports(stream_df)
            .withColumn("fetched_at", parsing.ntz_to_utc_timestamp("fetched_at"))
            .groupBy("event_id")
            .agg(
                first_strong.alias("alert"),
                feed.latest_report("withdrawn", "magnitude").alias("now"),
            )
            .filter("alert IS NOT NULL")
            .selectExpr(
                "event_id",
                "alert.fetched_at AS alerted_at",
                "alert.magnitude AS alert_magnitude",
                "now.magnitude AS current_magnitude",
                f"""CASE WHEN now.withdrawn THEN 'withdrawn'
                         WHEN now.magnitude < {STRONG_MAGNITUDE} THEN 'downgraded'
                         ELSE 'active' END AS state""",
            )
        )

    def apply(self, batch: DataFrame, batch_id: int, version: TableStore) -> None:
        self._alerts().append(
            version, batch.withColumn("batch", F.lit(batch_id).cast("long"))
        )

    def result(self) -> DataFrame:
        return self._alerts().rows().drop("batch")

    def _alerts(self) -> ChangeLog:
        def get_latest_alerts(alerts_df: DataFrame) -> DataFrame:
            latest_alert = F.max_by(F.struct(*alerts_df.columns), "batch").alias(
                "alert"
            )
            return alerts_df.groupBy("event_id").agg(latest_alert).select("alert.*")

        return ChangeLog(self.versions, "alerts", self._schema, get_latest_alerts)


class CellRecordAlerts(StreamJob):
    """Appends an alert for each report that exceeds its grid cell's historical maximum magnitude.

    The historical maxima are pinned on the first run. They are small enough to broadcast (one row
    per cell, at most 65,341). Only alerts, not all reports, are kept in the deduplication state.
    """

    def __init__(
        self, located_quakes_df: DataFrame, location: str | None = None
    ) -> None:
        super().__init__(located_quakes_df.sparkSession, location)
        self._located = located_quakes_df

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        cell_columns = geo.degree_cell()
        by_cell = self._located.withColumns(cell_columns).groupBy(*cell_columns)
        max_magnitude = F.max("magnitude").alias("historical_max")
        maxima_df = self.pinned_table("maxima", by_cell.agg(max_magnitude))
        alerts_df = (
            feed.typed_reports(stream_df)
            .filter(geo.is_valid_coordinate() & F.isnotnull("magnitude"))
            .withColumns(cell_columns)
            .join(F.broadcast(maxima_df), list(cell_columns), "left")
            .filter("(magnitude > historical_max) IS NOT FALSE")
            .select("report_no", *cell_columns, "magnitude", "historical_max")
        )
        sink = deduplicate_stream(alerts_df, "report_no").writeStream.format("parquet")
        return sink.option("path", self.store.path("alerts"))

    def result(self) -> DataFrame:
        return self.read(
            "alerts",
            "report_no bigint, cell_lat int, cell_lon int, magnitude double, historical_max double",
        )


def stream_strong_event_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per event that reached magnitude 6, with its state after all revisions."""
    return StrongEventAlerts(spark).catch_up(stream_feed(spark, data_dir))


def stream_cell_record_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed reports that exceed their one-degree cell's historical maximum."""
    located_quakes_df = history.located_quakes(read_history(spark, data_dir))
    return CellRecordAlerts(located_quakes_df).catch_up(stream_feed(spark, data_dir))
