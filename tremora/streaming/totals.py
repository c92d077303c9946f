"""Streaming aggregations: yearly frequency, daily activity per network, and the depth profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.functions import aggregates, parsing
from tremora.functions.binning import equal_width_bin
from tremora.operators import feed, history
from tremora.operators.bins import value_range, with_global_range
from tremora.plans.charts.depth import BINS
from tremora.plans.charts.trends import FREQUENCY_SCHEMA, frequency_by_year
from tremora.sources.scratch import materialize
from tremora.sources.tables import read_history, stream_feed, stream_history
from tremora.streaming.job import SnapshotJob, deduplicate_stream


class YearlyFrequency(SnapshotJob):
    """Updates the yearly frequency table as historical files arrive.

    The state holds one row per year and each micro-batch emits it in full, so even a record that is
    decades late updates its year, and a NaN magnitude removes a previously published year.
    """

    schema = FREQUENCY_SCHEMA
    output_mode = "complete"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return frequency_by_year(history.dated_records(stream_df))


class DailyActivity(SnapshotJob):
    """Counts reports and distinct events per origin day and network.

    A report fetched more than ``late_after_days`` after its origin goes to a side table instead.
    Unlike with a watermark, lateness depends on the report's own timestamps, not on arrival order.
    """

    schema = """event_date date, net string, report_count bigint, event_count bigint,
                max_magnitude double"""
    late_after_days = 7
    _late_schema = """report_no bigint, fetched_at timestamp, origin_time timestamp, net string,
                      event_id string, magnitude double"""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Union deduplicated reports with distinct events per day and network (null report_no)."""
        late_threshold_micros = self.late_after_days * parsing.SECONDS_PER_DAY * 10**6
        reports = (
            feed.typed_reports(stream_df)
            .filter("origin_time IS NOT NULL")
            .select(
                "report_no",
                parsing.ntz_to_utc_timestamp("fetched_at").alias("fetched_at"),
                "origin_time",
                "net",
                "event_id",
                "magnitude",
                parsing.to_utc_date("origin_time").alias("event_date"),
            )
            .withColumn(
                "late",
                F.unix_micros("fetched_at") - F.unix_micros("origin_time")
                > late_threshold_micros,
            )
        )
        event_key_columns = ("event_date", "net", "event_id")
        events = reports.filter("NOT late AND event_id IS NOT NULL").select(
            *event_key_columns
        )
        return deduplicate_stream(reports, "report_no").unionByName(
            deduplicate_stream(events, *event_key_columns), allowMissingColumns=True
        )

    def revise(self, table: DataFrame, batch: DataFrame, batch_id: int) -> DataFrame:
        batch = materialize(batch)
        self.append(
            "late_reports", batch_id, batch.filter("late").drop("event_date", "late")
        )
        increments = batch.filter("late IS NOT TRUE").selectExpr(
            "event_date",
            "net",
            "int(report_no IS NOT NULL)",
            "int(report_no IS NULL)",
            "magnitude",
        )
        return (
            table.union(increments)
            .groupBy("event_date", "net")
            .agg(
                F.expr("sum(report_count) AS report_count"),
                F.expr("sum(event_count) AS event_count"),
                F.expr("max(max_magnitude) AS max_magnitude"),
            )
        )

    def late_reports(self) -> DataFrame:
        """Return the side table of late reports excluded from the counts."""
        return self.read("late_reports", self._late_schema)


class LiveDepthProfile(SnapshotJob):
    """Aggregates streaming reports into depth bins derived from the historical ``quakes``.

    Reports outside the historical range get bin -1 or 20. The bins are fixed on the first run, so
    the totals stay comparable even if the history changes before a restart.
    """

    schema = (
        "depth_bin int, mean_depth double, mean_magnitude double, report_count bigint"
    )
    output_mode = "complete"

    def __init__(self, quakes: DataFrame, location: str | None = None) -> None:
        super().__init__(quakes.sparkSession, location)
        self._quakes = quakes

    def transform(self, stream_df: DataFrame) -> DataFrame:
        depth_range = self.pinned_table(
            "depth_range", value_range(self._quakes, ["depth"])
        )
        depth_bin = (
            F.when(F.expr("depth < depth_min"), -1)
            .when(F.expr("depth > depth_max"), BINS)
            .otherwise(equal_width_bin("depth", "depth_min", "depth_max", BINS))
        )
        reports = feed.scorable_reports(stream_df, "report_no")
        deduplicated_reports = deduplicate_stream(
            reports.select("report_no", "depth", "magnitude"), "report_no"
        )
        return (
            with_global_range(deduplicated_reports, depth_range)
            .groupBy(depth_bin.alias("depth_bin"))
            .agg(*aggregates.depth_summary("report_count"))
        )

    def result(self) -> DataFrame:
        return self.table().filter("depth_bin IS NOT NULL")


def stream_yearly_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full history and return the yearly frequency table."""
    return YearlyFrequency(spark).catch_up(stream_history(spark, data_dir))


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return daily activity per network, excluding reports over a week late."""
    return DailyActivity(spark).catch_up(stream_feed(spark, data_dir))


def stream_depth_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return its depth profile, using the historical chart's bins."""
    quakes = history.finite_quakes(read_history(spark, data_dir))
    return LiveDepthProfile(quakes).catch_up(stream_feed(spark, data_dir))
