"""Maintain the current state and full version history of feed events."""

from __future__ import annotations

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.operators import feed
from tremora.operators.history import MEASURES
from tremora.operators.ordered import next_value, row_number, scan
from tremora.sources import filesystem
from tremora.sources.changes import ChangeLog
from tremora.sources.scratch import scratch_path, scratch_scope
from tremora.sources.store import TableStore
from tremora.sources.tables import read_feed
from tremora.sources.versions import VersionedStore

log = logging.getLogger(__name__)

EVENTS_TABLE = "events"
EVENT_VERSIONS_TABLE = "event_versions"

_EVENTS_SCHEMA = """
    event_id string, updated timestamp, report_no bigint, withdrawn boolean, origin_time timestamp,
    latitude double, longitude double, depth double, magnitude double
"""


def iter_quarterly_batches(reports: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Yield the raw feed by quarter of ``fetched_at``, oldest first, labeled like ``2024-Q1``.

    The feed is written to scratch storage once, partitioned by quarter, so each batch reads only
    its own partition.
    """
    spark = reports.sparkSession
    path = scratch_path(spark, "quarters")
    quarter_label = F.format_string(
        "%04d-Q%d", F.year("fetched_at"), F.quarter("fetched_at")
    )
    reports.withColumn("_quarter", quarter_label).write.parquet(
        path, partitionBy="_quarter"
    )
    for partition_dir in filesystem.list_names(spark, path):
        if quarter := partition_dir.partition("_quarter=")[2]:
            yield quarter, spark.read.schema(reports.schema).parquet(
                f"{path}/{partition_dir}"
            )


def event_log(store: VersionedStore) -> ChangeLog:
    """Return the change log that tracks each event's latest report, including withdrawals."""
    return ChangeLog(store, EVENTS_TABLE, _EVENTS_SCHEMA, feed.current_reports)


def upsert_delivery(store: VersionedStore, delivery: str, reports: DataFrame) -> None:
    """Apply one delivery of raw reports to the stored events as inserts, updates and deletes.

    Only events in the delivery are written. A delete leaves a tombstone marked ``withdrawn``, so a
    late-arriving older report cannot restore the event. Already committed deliveries are skipped.
    """
    if delivery in store.deliveries():
        log.info("Delivery %s has already been applied", delivery)
        return
    with scratch_scope(store.spark), store.commit(delivery) as version:
        event_log(store).append(
            version, feed.current_reports(feed.event_reports(reports))
        )


def live_events(store: VersionedStore) -> DataFrame:
    """Return the stored events that are not withdrawn."""
    return (
        event_log(store)
        .rows()
        .filter("NOT withdrawn")
        .select("event_id", "report_no", "origin_time", *MEASURES)
    )


def build_version_history(reports: DataFrame) -> DataFrame:
    """Number each event's published versions and add their validity intervals (SCD Type 2)."""
    published = (
        reports.filter("updated IS NOT NULL")
        .groupBy("event_id", F.col("updated").alias("valid_from"))
        .agg(
            F.max("report_no").alias("report_no"),
            F.max_by("magnitude", "report_no").alias("magnitude"),
            F.max_by("withdrawn", "report_no").alias("withdrawn"),
        )
    )
    numbered = scan(
        published,
        ["event_id"],
        ["valid_from"],
        number=row_number(),
        valid_to=next_value("valid_from"),
    )
    return numbered.withColumn("version", F.expr("int(number)")).select(
        "event_id",
        "version",
        "report_no",
        "valid_from",
        "valid_to",
        "magnitude",
        "withdrawn",
    )


def store_version_history(reports: DataFrame, store: TableStore) -> DataFrame:
    """Overwrite the version history table from the raw feed and return the stored table."""
    return store.overwrite(
        EVENT_VERSIONS_TABLE, build_version_history(feed.event_reports(reports))
    )


def feed_upsert_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into an empty table in quarterly batches and return the current events."""
    store = VersionedStore.temporary(spark)
    for delivery, reports in iter_quarterly_batches(read_feed(spark, data_dir)):
        upsert_delivery(store, delivery, reports)
    return live_events(store)


def feed_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every published version of each event with its validity interval."""
    return store_version_history(
        read_feed(spark, data_dir), TableStore.temporary(spark)
    )
