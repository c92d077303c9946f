"""Aftershock declustering, aftershock families and swarm detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.functions import geo
from tremora.functions.parsing import SECONDS_PER_DAY
from tremora.operators import history
from tremora.operators.graph import find_roots
from tremora.operators.joins import broadcast_if_small, join_lookup
from tremora.operators.linkage import density_clusters
from tremora.operators.partners import find_min_key_neighbors
from tremora.operators.spacetime import AXES, SearchRange
from tremora.plans.quality.duplicates import group_duplicates
from tremora.sources.scratch import materialize
from tremora.sources.tables import read_history

# Search range for an event's trigger: within 50 km and the seven days up to its origin time.
TRIGGER_WINDOW = SearchRange(km=50, before=7 * SECONDS_PER_DAY, after=0)
# Neighborhood for swarm clustering: within 20 km and 12 hours.
SWARM_NEIGHBORHOOD = SearchRange(
    km=20, before=SECONDS_PER_DAY // 2, after=SECONDS_PER_DAY // 2
)


def mark_aftershocks(
    timed_quakes: DataFrame, window: SearchRange = TRIGGER_WINDOW
) -> DataFrame:
    """Flag a record as ``is_aftershock`` if a strictly stronger record lies in its window."""
    events = _to_points(timed_quakes)
    triggered = _find_triggers(events, window, any_will_do=True)
    return events.join(triggered, "record_no", "left").selectExpr(
        "record_no",
        "year",
        "magnitude",
        "parent_record_no IS NOT NULL AS is_aftershock",
    )


def independent_events_by_year(
    timed_quakes: DataFrame, window: SearchRange = TRIGGER_WINDOW
) -> DataFrame:
    """Return yearly event counts, with the count and magnitude statistics of non-aftershocks.

    Events are deduplicated to their latest record so a record cannot trigger its own correction.
    """
    events = history.get_latest_records(
        timed_quakes, ["year", "t", "latitude", "longitude", "magnitude"]
    )
    independent_magnitude = F.when(~F.col("is_aftershock"), F.col("magnitude"))
    return (
        mark_aftershocks(events, window)
        .groupBy("year")
        .agg(
            F.count("*").alias("event_count"),
            F.count(independent_magnitude).alias("independent_count"),
            F.avg(independent_magnitude).alias("avg_magnitude"),
            F.max(independent_magnitude).alias("max_magnitude"),
        )
    )


def trace_families(
    timed_quakes: DataFrame, window: SearchRange = TRIGGER_WINDOW
) -> DataFrame:
    """Return each record's parent, root mainshock, generation and family size.

    The parent is the strongest of the strictly stronger records in the window, with ties broken by
    earliest time, then lowest record number. A record with no parent is the root of its own family.
    """
    events = _to_points(timed_quakes)
    parent_links = materialize(_find_triggers(events, window, any_will_do=False))
    node_roots = find_roots(parent_links).withColumnRenamed("node", "record_no")
    descendant_counts = node_roots.groupBy(
        F.col("root").alias("root_record_no")
    ).count()
    members = (
        events.join(parent_links, "record_no", "left")
        .join(node_roots, "record_no", "left")
        .selectExpr(
            "record_no",
            "parent_record_no",
            "nvl(root, record_no) AS root_record_no",
            "nvl(steps, 0) AS generation",
        )
    )
    return join_lookup(
        members, descendant_counts, ["root_record_no"], "left"
    ).selectExpr(*members.columns, "nvl(count, 0) + 1 AS family_size")


def summarize_sequences(
    timed_quakes: DataFrame, window: SearchRange = TRIGGER_WINDOW
) -> DataFrame:
    """Return one summary row per mainshock (see :func:`trace_families`) that has aftershocks.

    Only each earthquake's preferred record is used, so corrections and other networks' reports are
    not counted as aftershocks. ``magnitude_gap`` is the magnitude difference between the mainshock
    and its strongest aftershock, which Båth's law puts near 1.2.
    """
    duplicate_groups = group_duplicates(timed_quakes).select("record_no", "preferred")
    superseded = broadcast_if_small(
        materialize(duplicate_groups.filter("NOT preferred").drop("preferred"))
    )
    events = _to_points(timed_quakes.join(superseded, "record_no", "left_anti"))
    node_roots = find_roots(
        materialize(_find_triggers(events, window, any_will_do=False))
    )
    sequences = (
        node_roots.join(events.withColumnRenamed("record_no", "node"), "node")
        .groupBy(F.col("root").alias("record_no"))
        .agg(
            F.count("*").alias("aftershock_count"),
            F.max("steps").alias("generations"),
            F.max("t").alias("last_origin"),
            F.max("magnitude").alias("strongest"),
        )
    )
    return events.join(sequences, "record_no").selectExpr(
        "record_no",
        "timestamp_seconds(t) AS origin_time",
        "magnitude",
        "aftershock_count",
        "generations",
        f"(last_origin - t) / {SECONDS_PER_DAY} AS duration_days",
        "magnitude - strongest AS magnitude_gap",
    )


def find_swarms(
    timed_quakes: DataFrame,
    neighborhood: SearchRange = SWARM_NEIGHBORHOOD,
    min_events: int = 5,
) -> DataFrame:
    """Assign each record a ``role`` and ``cluster_id`` by spatiotemporal density clustering."""
    points = _to_points(timed_quakes).withColumnRenamed("record_no", "node")
    return density_clusters(points, neighborhood, min_events).withColumnRenamed(
        "node", "record_no"
    )


def aftershock_declustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag aftershocks so that trends and models can use independent events only."""
    return mark_aftershocks(history.timed_quakes(read_history(spark, data_dir)))


def declustered_yearly_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly frequency without the duplicates and aftershocks that inflate some years."""
    return independent_events_by_year(
        history.timed_quakes(read_history(spark, data_dir))
    )


def aftershock_family_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each aftershock to its trigger and trace the chain back to the mainshock."""
    return trace_families(history.timed_quakes(read_history(spark, data_dir)))


def aftershock_sequence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each mainshock's aftershock count, sequence duration and magnitude gap."""
    return summarize_sequences(history.timed_quakes(read_history(spark, data_dir)))


def spacetime_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect swarms and sequences by density clustering, regardless of magnitude."""
    return find_swarms(history.timed_quakes(read_history(spark, data_dir)))


def _to_points(timed_quakes: DataFrame) -> DataFrame:
    points = timed_quakes.withColumns(geo.sphere_point())
    return materialize(points.select("record_no", "year", "magnitude", *AXES))


def _find_triggers(
    events: DataFrame, window: SearchRange, any_will_do: bool
) -> DataFrame:
    """Return ``record_no`` and ``parent_record_no`` for each event that has a trigger."""
    points = events.selectExpr("record_no AS node", "-magnitude AS key", *AXES)
    parent_links = find_min_key_neighbors(points, window, any_will_do=any_will_do)
    return parent_links.toDF("record_no", "parent_record_no")
