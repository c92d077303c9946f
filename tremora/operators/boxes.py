"""Range searches over dense data that split bounding boxes until each is fully in or out of range.

Each box holds points of one label. Identical points are never split, so duplicates add no cost.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremora.functions.geo import chord_km
from tremora.operators import spacetime
from tremora.operators.graph import connected_components, relabel_components
from tremora.operators.joins import join_lookup
from tremora.operators.spacetime import AXES, SearchRange
from tremora.sources.scratch import materialize

# When summing, boxes with at most this many points are checked point by point instead of split.
FEW_POINTS = 16

_BOUND_COLUMNS = [f"{bound}_{axis}" for axis in AXES for bound in ("min", "max")]
# Minimum and maximum distance along one axis between the points of two boxes.
_MIN_DISTANCE_SQL = "greatest(min_{0} - other_max_{0}, other_min_{0} - max_{0}, 0)"
_MAX_DISTANCE_SQL = "greatest(max_{0} - other_min_{0}, other_max_{0} - min_{0})"


def build_cross_label_edges(
    points: DataFrame, reach: SearchRange, label: str
) -> DataFrame:
    """Build ``node`` edges with the same connectivity as all in-range pairs that differ in ``label``.

    ``reach`` must be symmetric. Two boxes fully in range of each other are connected by a star of
    edges. Boxes partially in range are split, unless they are already in the same component. Each
    iteration therefore emits at most one edge per node.
    """
    box_id = F.xxhash64(label, *spacetime.clique_cell(reach).values())
    points = points.select(
        F.col("node").alias("component"), label, *AXES, box_id.alias("box")
    )
    anchors = points.groupBy("box", label).agg(F.min(F.struct(*AXES)).alias("anchor"))
    # Points in a clique cell are mutually in range, so anchors of linked cells are within 3x the range.
    anchor_range = SearchRange(3 * reach.km, 3 * reach.before, 3 * reach.after)
    anchor_pairs = spacetime.cross_label_pairs_in_range(
        anchors.select("box", label, "anchor.*"), anchor_range, label
    )
    candidate_pairs = anchor_pairs.selectExpr(
        "box AS parent", "other_box AS other_parent"
    )
    points = materialize(points.withColumn("parent", F.col("box")))
    edges = []
    while True:
        component_bounds = F.min("component").alias("lead"), F.max("component").alias(
            "last"
        )
        boxes = materialize(
            points.groupBy("parent", "box").agg(*_bound_aggregates(), *component_bounds)
        )
        child_boxes = join_lookup(candidate_pairs, boxes, ["parent"])
        pairs = materialize(
            join_lookup(
                child_boxes, spacetime.add_other_prefix(boxes, []), ["other_parent"]
            )
            .filter("least(lead, other_lead) < greatest(last, other_last)")
            .filter(_is_within_range(reach, _MIN_DISTANCE_SQL))
            .withColumn("whole", _is_within_range(reach, _MAX_DISTANCE_SQL))
            .select("box", "other_box", "lead", "other_lead", "whole")
        )
        full_matches = pairs.filter("whole")
        partial_matches = pairs.filter("NOT whole")
        star_edges = _points_in_paired_boxes(points, full_matches, boxes).select(
            "component", "lead"
        )
        edges.append(
            connected_components(
                star_edges.union(full_matches.select("lead", "other_lead"))
            )
        )
        if partial_matches.isEmpty():
            return reduce(DataFrame.union, edges)
        points = materialize(
            relabel_components(
                _split_boxes(_points_in_paired_boxes(points, partial_matches, boxes)),
                edges[-1],
            )
        )
        points = points.drop("lead", "last")
        candidate_pairs = partial_matches.selectExpr(
            "box AS parent", "other_box AS other_parent"
        )


def cross_label_partial_sums(
    probes: DataFrame,
    points: DataFrame,
    reach: SearchRange,
    label: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Return probes with partial sums of ``value_cols`` over in-range points that differ in ``label``.

    Each probe appears once per partial sum and is omitted if no points are in range. Points with
    the same label and position must be pre-aggregated into one row.
    """
    output_cols = [*probes.columns, *value_cols]
    other_label = f"other_{label}"
    probes = spacetime.in_cells_within_reach(probes, reach).withColumnRenamed(
        "cell", "parent"
    )
    points = points.select(F.col(label).alias(other_label), *AXES, *value_cols)
    points = points.withColumn("parent", spacetime.cell_key(reach))
    points = points.withColumn("box", F.xxhash64("parent", other_label))
    partial_sums = []
    while True:
        sums = (F.sum(name).alias(name) for name in value_cols)
        boxes = points.groupBy("parent", "box", other_label).agg(
            *_bound_aggregates(), *sums, F.expr("count(*) n")
        )
        boxes = materialize(boxes)
        overlaps = materialize(
            join_lookup(probes, boxes, ["parent"])
            .filter(f"{label} <> {other_label} AND {reach.touches('min_', 'max_')}")
            .withColumn("whole", F.expr(reach.covers("min_", "max_")))
            .select(*output_cols, "box", "n", "whole")
        )
        leaf_overlaps = overlaps.filter(f"NOT whole AND n <= {FEW_POINTS}").drop(
            *value_cols
        )
        box_points = spacetime.add_other_prefix(
            points.select("box", *AXES, *value_cols), ["box", *value_cols]
        )
        point_matches = join_lookup(leaf_overlaps, box_points, ["box"]).filter(
            reach.holds("other_")
        )
        partial_sums += [
            overlaps.filter("whole").select(*output_cols),
            point_matches.select(*output_cols),
        ]
        unresolved = overlaps.filter(f"NOT whole AND n > {FEW_POINTS}")
        if unresolved.isEmpty():
            return reduce(DataFrame.union, partial_sums)
        boxes_to_split = boxes.select("box", *_BOUND_COLUMNS).join(
            unresolved.select("box").distinct(), "box"
        )
        points = materialize(
            _split_boxes(
                join_lookup(points, boxes_to_split, ["box"], no_larger_than=boxes)
            )
        )
        probes = unresolved.withColumnRenamed("box", "parent").select(*probes.columns)


def _bound_aggregates() -> list[Column]:
    return [F.expr(f"{name.replace('_', '(')}) AS {name}") for name in _BOUND_COLUMNS]


def _is_within_range(reach: SearchRange, distance_template: str) -> Column:
    """Check whether the per-axis distances, given as a SQL template, are within ``reach``."""
    squared_distance = " + ".join(
        f"pow({distance_template.format(axis)}, 2)" for axis in "xyz"
    )
    time_predicate = f"{distance_template.format('t')} <= {reach.after}"
    return F.expr(
        f"{time_predicate} AND {squared_distance} <= {chord_km(reach.km) ** 2}D"
    )


def _points_in_paired_boxes(
    points: DataFrame, pairs: DataFrame, boxes: DataFrame
) -> DataFrame:
    """Return the points in any box referenced by ``pairs``, joined with that box's columns."""
    box_ids = pairs.selectExpr("explode(array(box, other_box)) AS box").distinct()
    return join_lookup(
        points, boxes.join(box_ids, "box"), ["parent", "box"], no_larger_than=boxes
    )


def _split_boxes(points: DataFrame) -> DataFrame:
    """Assign points to child boxes by bisecting every axis. ``points`` must include the box bounds."""
    in_upper_half = (
        F.expr(f"{axis} - min_{axis} > max_{axis} - {axis}") for axis in AXES
    )
    child_keys = {"parent": F.col("box"), "box": F.xxhash64("box", *in_upper_half)}
    return points.withColumns(child_keys).drop(*_BOUND_COLUMNS)
