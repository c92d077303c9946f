"""Streaming job that cleans the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tremora.operators import feed
from tremora.sources.tables import stream_feed
from tremora.streaming.job import StreamJob, deduplicate_stream

_SCHEMA = """
    report_no bigint, fetched_date date, date string, latitude double, longitude double,
    depth double, magnitude double, reasons string, raw_json string, outcome string
"""


class RecentEventsCleaner(StreamJob):
    """Appends each report exactly once: parsed if complete, otherwise quarantined with reasons.

    Accepted and quarantined rows are partitions of one file sink, so both commit atomically.
    """

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        raw_json = F.to_json(F.struct(*stream_df.columns))
        reports_df = feed.to_historical_schema(
            stream_df.withColumn("reasons", feed.rejection_reasons()),
            "report_no",
            F.expr("date(fetched_at) AS fetched_date"),
            "reasons",
            F.when(F.expr("reasons <> ''"), raw_json).alias("raw_json"),
            F.expr("if(reasons = '', 'accepted', 'quarantined') AS outcome"),
        )
        return (
            deduplicate_stream(reports_df, "report_no")
            .writeStream.format("parquet")
            .partitionBy("outcome")
            .option("path", self.store.path("recent_events"))
        )

    def result(self) -> DataFrame:
        accepted_df = self.read("recent_events", _SCHEMA).filter("outcome = 'accepted'")
        return accepted_df.drop("reasons", "raw_json", "outcome")

    def quarantine(self) -> DataFrame:
        """Return the quarantined reports with their rejection ``reasons`` and full raw payload."""
        quarantined_df = self.read("recent_events", _SCHEMA).filter(
            "outcome = 'quarantined'"
        )
        return quarantined_df.select("report_no", "fetched_date", "reasons", "raw_json")


def stream_recent_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire feed and return the cleaned recent events."""
    return RecentEventsCleaner(spark).catch_up(stream_feed(spark, data_dir))
