"""Merge the history and the feed into a single catalog.

Only an event's latest report applies. A withdrawal deletes the event, and a usable report upserts
it. Otherwise the historical record, if any, is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.functions import parsing
from tremora.operators import feed, history
from tremora.operators.history import MEASURES
from tremora.operators.joins import fits_broadcast
from tremora.plans.revisions.events import event_log, upsert_delivery
from tremora.sources.tables import read_feed, read_history
from tremora.sources.versions import VersionedStore

CATALOG_TABLE = "catalog"
# The label of a store's first version, which contains only historical data.
BASELINE = "history"

_CATALOG_SCHEMA = """
    event_id string, taken_from string, event_date date, year int, latitude double,
    longitude double, depth double, magnitude double
"""


def is_usable(prefix: str = "") -> str:
    """Build a SQL predicate that a typed report's origin time and measures are all non-null.

    ``prefix`` is prepended to each column name.
    """
    return " AND ".join(
        f"{prefix}{name} IS NOT NULL" for name in ("origin_time", *MEASURES)
    )


def start_catalog(store: VersionedStore, quakes: DataFrame) -> None:
    """Initialize the catalog with each historical event's latest record, unless it exists."""
    if BASELINE in store.deliveries():
        return
    latest_records = history.get_latest_records(quakes).selectExpr(
        "event_id", "'history' AS taken_from", "day AS event_date", "year", *MEASURES
    )
    with store.commit(BASELINE) as version:
        version.overwrite(CATALOG_TABLE, latest_records)


def merge_feed(store: VersionedStore, delivery: str, reports: DataFrame) -> None:
    """Apply the inserts, updates and deletes in a delivery of raw reports to the stored catalog.

    They are appended to a change log, so the historical records are never rewritten. Duplicate or
    out-of-order reports do not affect the result, and readers see the previous catalog until the
    delivery is committed.
    """
    if BASELINE not in store.deliveries():
        raise ValueError(f"{store.location} holds no catalog; call start_catalog first")
    upsert_delivery(store, delivery, reports)


def read_catalog(store: VersionedStore) -> DataFrame:
    """Read the catalog as of the last committed delivery."""
    change_log = event_log(store)
    overrides = change_log.rows().filter(f"withdrawn OR {is_usable()}")
    superseded_ids = overrides.select("event_id")
    if fits_broadcast(change_log.changes().select("event_id")):
        superseded_ids = F.broadcast(superseded_ids)
    historical = store.deliveries()[BASELINE].read(CATALOG_TABLE, _CATALOG_SCHEMA)
    upserts = (
        overrides.filter("NOT withdrawn")
        .withColumn("event_date", parsing.to_utc_date("origin_time"))
        .selectExpr("event_id", "'feed'", "event_date", "year(event_date)", *MEASURES)
    )
    return historical.join(superseded_ids, "event_id", "left_anti").union(upserts)


def classify_changes(quakes: DataFrame, reports: DataFrame) -> DataFrame:
    """Classify the change that a merge would make for each event in the typed ``reports``."""
    historical = history.get_latest_records(quakes).select(
        "event_id", "record_no", F.struct("day", *MEASURES).alias("old")
    )
    incoming = feed.current_reports(reports).withColumn(
        "day", parsing.to_utc_date("origin_time")
    )
    has_changed = " OR ".join(f"old.{name} <> {name}" for name in ("day", *MEASURES))
    return incoming.join(historical, "event_id", "left").selectExpr(
        "event_id",
        f"""CASE WHEN withdrawn THEN 'withdrawn'
                 WHEN NOT ({is_usable()}) THEN 'unusable'
                 WHEN record_no IS NULL THEN 'new'
                 WHEN {has_changed} THEN 'revised'
                 ELSE 'unchanged' END AS change""",
        "record_no",
        "report_no",
        "old.magnitude AS old_magnitude",
        "magnitude AS new_magnitude",
    )


def catalog_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the entire feed into the historical catalog and return the stored result."""
    store = VersionedStore.temporary(spark)
    start_catalog(store, history.finite_quakes(read_history(spark, data_dir)))
    merge_feed(store, "feed", read_feed(spark, data_dir))
    return read_catalog(store)


def catalog_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge, labeling feed events as new, revised, unchanged, withdrawn or unusable."""
    quakes = history.finite_quakes(read_history(spark, data_dir))
    return classify_changes(quakes, feed.event_reports(read_feed(spark, data_dir)))
