"""Incrementally maintain the merged catalog's yearly table without a full reload.

An auxiliary table holds event counts per year and magnitude. Each delivery subtracts the rows it
supersedes and adds its own, so a year's maximum can decrease as well as increase.
Report precedence follows :mod:`tremora.plans.revisions.catalog`.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.functions import parsing
from tremora.operators import feed, history
from tremora.operators.joins import broadcast_if_small
from tremora.plans.batch.etl import FREQUENCY_TABLE
from tremora.plans.charts.trends import FREQUENCY_SCHEMA
from tremora.plans.revisions.catalog import BASELINE, is_usable
from tremora.plans.revisions.events import EVENTS_TABLE, iter_quarterly_batches
from tremora.sources.changes import ChangeLog
from tremora.sources.scratch import scratch_scope
from tremora.sources.tables import read_feed, read_history
from tremora.sources.versions import VersionedStore

log = logging.getLogger(__name__)

COUNT_DELTAS_TABLE = "tally_changes"

# Events are bucketed by a hash of their id, so a small delivery reads only a few buckets.
_BUCKET_EXPR = "pmod(xxhash64(event_id), 65536) AS bucket"
_ENTRY_TYPE = "struct<year: int, magnitude: double>"
_EVENTS_SCHEMA = f"""
    event_id string, bucket bigint, recorded {_ENTRY_TYPE},
    now struct<updated: timestamp, report_no: bigint, overrides: boolean, adds: {_ENTRY_TYPE}>
"""


def start_yearly_table(store: VersionedStore, quakes: DataFrame) -> None:
    """Initialize the yearly table from the historical events, unless it exists."""
    if BASELINE in store.deliveries():
        return
    with store.commit(BASELINE) as version:
        recorded_sql = "struct(year, magnitude) AS recorded"
        latest_records = history.get_latest_records(quakes).selectExpr(
            "event_id", _BUCKET_EXPR, recorded_sql
        )
        stored = _event_change_log(store).append(version, latest_records)
        counts = _sum_deltas(stored.selectExpr("recorded.*", "1L AS events"))
        version.overwrite(
            FREQUENCY_TABLE,
            _aggregate_by_year(_count_change_log(store).append(version, counts)),
        )


def refresh_yearly_table(
    store: VersionedStore, delivery: str, reports: DataFrame
) -> None:
    """Apply a delivery of raw reports, recomputing only the affected years.

    All tables change in one commit, so a delivery retried after a failure is never double-counted.
    """
    versions = store.deliveries()
    if BASELINE not in versions:
        raise ValueError(
            f"{store.location} holds no yearly table; call start_yearly_table first"
        )
    if delivery in versions:
        log.info("Delivery %s has already been counted", delivery)
        return
    event_log = _event_change_log(store)
    count_log = _count_change_log(store)
    with scratch_scope(store.spark), store.commit(delivery) as version:
        incoming = event_log.append(
            version, _merge_by_event(_report_effects(feed.event_reports(reports)))
        )
        deltas = count_log.append(
            version, _compute_count_deltas(incoming, event_log.changes_at(incoming))
        )
        affected_years = deltas.select("year").distinct().collect()
        is_affected = F.col("year").isin([row.year for row in affected_years])
        recomputed = _aggregate_by_year(
            _sum_deltas(count_log.changes().filter(is_affected).union(deltas))
        )
        version.overwrite(
            FREQUENCY_TABLE,
            stored_yearly_table(store).filter(~is_affected).union(recomputed),
        )


def stored_yearly_table(store: VersionedStore) -> DataFrame:
    """Read the yearly table as of the last committed delivery."""
    return store.latest().read(FREQUENCY_TABLE, FREQUENCY_SCHEMA)


def yearly_frequency_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed to the yearly table in quarterly batches and return the stored result."""
    store = VersionedStore.temporary(spark)
    start_yearly_table(store, history.finite_quakes(read_history(spark, data_dir)))
    for delivery, reports in iter_quarterly_batches(read_feed(spark, data_dir)):
        refresh_yearly_table(store, delivery, reports)
    return stored_yearly_table(store)


def _event_change_log(store: VersionedStore) -> ChangeLog:
    """Return the change log of per-event state.

    ``recorded`` holds the historical entry, and ``now`` holds the effect of the latest report.
    """
    return ChangeLog(
        store, EVENTS_TABLE, _EVENTS_SCHEMA, _merge_by_event, index="bucket"
    )


def _count_change_log(store: VersionedStore) -> ChangeLog:
    return ChangeLog(
        store,
        COUNT_DELTAS_TABLE,
        "year int, magnitude double, events bigint",
        _sum_deltas,
    )


def _report_effects(reports: DataFrame) -> DataFrame:
    """Derive whether each report ``overrides`` the history and which entry it ``adds``, if any."""
    effect_sql = f"""struct(updated, report_no,
        withdrawn OR {is_usable()} AS overrides,
        if(NOT withdrawn AND {is_usable()}, struct(year(day) AS year, magnitude), NULL) AS adds)"""
    dated_reports = reports.withColumn("day", parsing.to_utc_date("origin_time"))
    null_recorded_sql = f"CAST(NULL AS {_ENTRY_TYPE}) AS recorded"
    return dated_reports.selectExpr(
        "event_id", _BUCKET_EXPR, null_recorded_sql, f"{effect_sql} AS now"
    )


def _merge_by_event(rows: DataFrame) -> DataFrame:
    keys = ("event_id", "bucket")
    return rows.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in rows.drop(*keys).columns)
    )


def _compute_count_deltas(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Compute count deltas: -1 for each incoming event's previous entry, +1 for its current one.

    If the incoming ids are small enough to broadcast, no other events are shuffled.
    """
    matched = stored.join(
        broadcast_if_small(incoming.select("event_id")), "event_id", "left_semi"
    )
    after, before = (
        f"if({state}.overrides, {state}.adds, recorded)" for state in ("now", "was")
    )
    return _sum_deltas(
        _merge_by_event(
            matched.withColumn("was", F.col("now")).unionByName(incoming, True)
        )
        .selectExpr(f"stack(2, {after}, 1L, {before}, -1L) AS (entry, events)")
        .filter("entry IS NOT NULL")
        .select("entry.*", "events")
    )


def _sum_deltas(changes: DataFrame) -> DataFrame:
    totals = changes.groupBy("year", "magnitude").agg(F.sum("events").alias("events"))
    return totals.filter("events <> 0")


def _aggregate_by_year(counts: DataFrame) -> DataFrame:
    return counts.groupBy("year").agg(
        F.expr("sum(events) AS quake_count"),
        F.expr("sum(magnitude * events) / sum(events) AS avg_magnitude"),
        F.expr("max(magnitude) AS max_magnitude"),
    )
