"""Detect duplicate earthquake records: repeated event ids and reports from multiple networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.functions import geo, parsing
from tremora.operators import history, spacetime
from tremora.operators.joins import broadcast_if_small, join_lookup
from tremora.operators.linkage import link_nodes
from tremora.operators.partners import drop_isolated_points
from tremora.operators.spacetime import AXES, CLIQUE_COLUMNS, SearchRange
from tremora.sources.scratch import materialize
from tremora.sources.tables import read_history

# Tolerance for matching two networks' solutions for the same earthquake: 100 km and 16 seconds.
DUPLICATE_RANGE = SearchRange(km=100, before=16, after=16)


def latest_by_id(quakes: DataFrame) -> DataFrame:
    """Return the latest record per event, with counts of ``entries`` and distinct ``variants``."""
    return (
        quakes.groupBy(
            F.lower("id").alias("event_id"), "date", "year", *history.MEASURES
        )
        .agg(F.expr("count(*) AS copies"), F.max("record_no").alias("record_no"))
        .groupBy("event_id")
        .agg(
            F.max("record_no").alias("record_no"),
            *(
                F.max_by(name, "record_no").alias(name)
                for name in ("year", *history.MEASURES)
            ),
            F.sum("copies").alias("entries"),
            F.expr("count(*) AS variants"),
        )
    )


def cross_network_pairs(
    timed_quakes: DataFrame, reach: SearchRange = DUPLICATE_RANGE
) -> DataFrame:
    """Find pairs of records from different networks that are within ``reach`` of each other."""
    points = _to_points(timed_quakes.filter("source <> ''")).select(
        "record_no", "source", *AXES
    )
    return (
        spacetime.cross_label_pairs_in_range(materialize(points), reach, "source")
        .withColumn("squared_chord", F.expr(spacetime.squared_chord("other_")))
        .select(
            F.least("record_no", "other_record_no").alias("record_no_a"),
            F.greatest("record_no", "other_record_no").alias("record_no_b"),
            F.expr("int(abs(t - other_t)) AS seconds_apart"),
            geo.arc_km("squared_chord").alias("distance_km"),
        )
    )


def group_duplicates(
    timed_quakes: DataFrame, reach: SearchRange = DUPLICATE_RANGE
) -> DataFrame:
    """Group records transitively linked by equal ids or :func:`cross_network_pairs`.

    ``group_id`` is the group's lowest record number. Its ``preferred`` record is the latest
    reviewed one, or the latest overall if none is reviewed.
    """
    records = materialize(
        _to_points(timed_quakes).select(
            "record_no",
            F.lower("id").alias("event_id"),
            "source",
            *AXES,
            parsing.has_label("status", "reviewed").alias("reviewed"),
        )
    )
    components = materialize(
        _find_record_components(records, reach).withColumnRenamed("node", "record_no")
    )
    members = materialize(
        records.select("record_no", "reviewed").join(
            broadcast_if_small(components), "record_no"
        )
    )
    groups = members.groupBy("component").agg(
        F.expr("count(*) AS size"),
        F.expr("nvl(max(if(reviewed, record_no, NULL)), max(record_no)) AS choice"),
    )
    members = materialize(
        join_lookup(members, groups, ["component"], no_larger_than=members)
    )
    return records.join(broadcast_if_small(members), "record_no", "left").selectExpr(
        "record_no",
        "nvl(component, record_no) AS group_id",
        "nvl(size, 1) AS group_size",
        "nvl(record_no = choice, true) AS preferred",
    )


def history_dedupe_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history by event id, showing where duplicates conflict."""
    return latest_by_id(history.finite_quakes(read_history(spark, data_dir)))


def duplicate_report_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find record pairs where two networks report the same earthquake, inflating the counts."""
    return cross_network_pairs(history.timed_quakes(read_history(spark, data_dir)))


def duplicate_event_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all reports of the same earthquake and flag one preferred record per group."""
    return group_duplicates(history.timed_quakes(read_history(spark, data_dir)))


def _to_points(timed_quakes: DataFrame) -> DataFrame:
    return timed_quakes.withColumns(
        {"source": F.expr("lower(nullif(source, ''))"), **geo.sphere_point()}
    )


def _find_record_components(records: DataFrame, reach: SearchRange) -> DataFrame:
    """Return the ``node`` (record number) and connected ``component`` of each linked record.

    Two kinds of groups are connected without pairwise comparison: records that share an id, and
    records in a clique cell with reports from multiple networks. Each group is linked to its first
    record. Most records have no nearby report from another network and skip the link search.
    """
    duplicate_ids = materialize(
        records.groupBy("event_id")
        .agg(F.min("record_no").alias("first_of_id"), F.count("*").alias("entries"))
        .filter("entries > 1")
    )
    id_edges = join_lookup(
        records.select("record_no", "event_id"), duplicate_ids, ["event_id"]
    )
    id_edges = materialize(id_edges.select("record_no", "first_of_id"))
    candidates = records.selectExpr(
        "record_no AS node", "source AS key", *AXES
    ).na.drop(subset="key")
    candidates = materialize(
        drop_isolated_points(candidates, reach).toDF("record_no", "source", *AXES)
    )
    candidates = candidates.withColumns(spacetime.clique_cell(reach))
    # Hashing keeps this a hash aggregation. On a collision, the search still finds the links.
    has_multiple_sources = F.min(F.xxhash64("source")) < F.max(F.xxhash64("source"))
    shared_cells = materialize(
        candidates.groupBy(*CLIQUE_COLUMNS)
        .agg(
            F.min("record_no").alias("first_of_cell"),
            has_multiple_sources.alias("is_shared"),
        )
        .filter("is_shared")
    )
    candidates = join_lookup(candidates, shared_cells, CLIQUE_COLUMNS, "left")
    cell_edges = candidates.select("record_no", "first_of_cell").na.drop()
    points = candidates.join(
        broadcast_if_small(id_edges), "record_no", "left"
    ).withColumn("node", F.coalesce("first_of_cell", "first_of_id", "record_no"))
    return link_nodes(points, reach, unlike="source", known=id_edges.union(cell_edges))
