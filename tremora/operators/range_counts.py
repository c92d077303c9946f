"""Count the distinct labels in range of each probe using pre-aggregated bounding boxes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremora.operators import spacetime
from tremora.operators.joins import join_lookup
from tremora.operators.spacetime import AXES, SearchRange
from tremora.sources.scratch import materialize

# Up to this many comparisons per distinct point, a direct join is cheaper than building boxes.
FEW_COMPARISONS = 20
# Grid level at which labels are grouped into bundles. Each level halves the cell side.
_BUNDLE_LEVEL = 5
_PROBE_COLUMNS = ("label", *AXES)


def count_labels_in_range(
    probes: DataFrame, points: DataFrame, reach: SearchRange
) -> DataFrame:
    """Return each probe's count of other ``labels`` in range and their maximum ``value``.

    Both inputs need ``label`` and the ``AXES`` columns. Every probe must be one of the points and
    lie outside its own search range. Probes with no matches are omitted.

    Dense data is searched hierarchically: bundles of labels, then single labels, then points. A
    probe uses the aggregates of each bounding box fully contained in its range, and descends only
    into boxes that partially overlap it.
    """
    probes = materialize(
        spacetime.in_cells_within_reach(
            probes.select(*_PROBE_COLUMNS).distinct(), reach
        )
    )
    probe_cells = probes.select("cell").distinct()
    distinct_points = materialize(
        join_lookup(
            spacetime.with_cell_key(points, reach),
            probe_cells,
            ["cell"],
            no_larger_than=probes,
        )
        .groupBy("cell", F.col("label").alias("other"), *AXES)
        .agg(F.max("value").alias("value"))
    )
    join_keys, partial_results = ["cell"], []
    if _comparisons_per_site(probes, distinct_points) > FEW_COMPARISONS:
        label_boxes = materialize(_label_boxes(distinct_points, reach))
        for boxes, box_key in (
            (_bundle_boxes(label_boxes), "bundle"),
            (label_boxes, "other"),
        ):
            matches = materialize(
                _aggregate_box_matches(probes, boxes, reach, join_keys)
            )
            partial_results.append(
                matches.filter("NOT is_open").select(
                    *_PROBE_COLUMNS, "other", "labels", "value"
                )
            )
            join_keys = ["cell", box_key]
            probes = matches.filter("is_open").select(*_PROBE_COLUMNS, *join_keys)

    candidates = distinct_points.withColumnsRenamed(
        {axis: f"other_{axis}" for axis in AXES}
    )
    partial_results.append(
        join_lookup(candidates, probes, join_keys, split_lookup=True)
        .filter(f"other <> label AND {reach.holds('other_')}")
        .select(*_PROBE_COLUMNS, "other", F.lit(0).alias("labels"), "value")
    )
    return (
        reduce(DataFrame.union, partial_results)
        .groupBy(*_PROBE_COLUMNS)
        .agg(
            (F.sum("labels") + F.countDistinct("other")).alias("labels"),
            F.max("value").alias("value"),
        )
    )


def _comparisons_per_site(probes: DataFrame, points: DataFrame) -> float:
    return (
        probes.selectExpr("cell", "true AS is_probe")
        .union(points.selectExpr("cell", "false AS is_probe"))
        .groupBy("cell")
        .agg(
            F.expr("count_if(is_probe) AS probes"),
            F.expr("count_if(NOT is_probe) AS sites"),
        )
        .selectExpr("nvl(try_divide(sum(double(probes) * sites), sum(sites)), 0)")
        .collect()[0][0]
    )


def _label_boxes(points: DataFrame, reach: SearchRange) -> DataFrame:
    """Build a bounding box per label and cell. ``is_whole`` marks labels confined to one cell."""
    bounds = (
        F.expr(f"{agg}({axis}) AS {agg}_{axis}")
        for axis in AXES
        for agg in ("min", "max")
    )
    boxes = points.groupBy("cell", "other").agg(
        *bounds,
        F.max("value").alias("value"),
        F.min(spacetime.cell_key(reach, _BUNDLE_LEVEL)).alias("bundle"),
    )
    multi_cell_labels = materialize(boxes.groupBy("other").count().filter("count > 1"))
    is_single_cell = F.isnull("count")
    return join_lookup(boxes, multi_cell_labels, ["other"], "left").withColumns(
        {
            "is_whole": is_single_cell,
            "bundle": F.xxhash64("bundle", is_single_cell),
            "labels": F.lit(1),
        }
    )


def _bundle_boxes(labels: DataFrame) -> DataFrame:
    bounds = (
        F.expr(f"{agg}({agg}_{a}) AS {agg}_{a}") for a in AXES for agg in ("min", "max")
    )
    return labels.groupBy("cell", "bundle").agg(
        *bounds,
        F.max("value").alias("value"),
        F.bool_and("is_whole").alias("is_whole"),
        F.count("*").alias("labels"),
        F.lit(None).cast(labels.schema["other"].dataType).alias("other"),
    )


def _aggregate_box_matches(
    probes: DataFrame, boxes: DataFrame, reach: SearchRange, join_keys: list[str]
) -> DataFrame:
    """Return one row of totals per probe, plus a row for each matched box that cannot be summed.

    A fully contained box of a multi-cell label keeps its label, so the label is counted only once.
    The other unsummed boxes are flagged ``is_open`` to be searched at the next level. A probe's own
    bundle includes the probe, so it is never fully contained in the probe's range.
    """
    is_contained = F.expr(reach.covers("min_", "max_"))
    is_additive = is_contained & F.col("is_whole")

    def null_if_additive(name: str) -> Column:
        return F.when(~is_additive, F.col(name)).alias(name)

    return (
        join_lookup(boxes, probes, join_keys, split_lookup=True)
        .filter(f"other IS DISTINCT FROM label AND {reach.touches('min_', 'max_')}")
        .select(
            *_PROBE_COLUMNS,
            *map(null_if_additive, ("cell", "bundle", "other")),
            (~is_contained | (~F.col("is_whole") & F.isnull("other"))).alias("is_open"),
            F.when(is_additive, F.col("labels")).otherwise(0).alias("labels"),
            "value",
        )
        .groupBy(*_PROBE_COLUMNS, "cell", "bundle", "other", "is_open")
        .agg(F.sum("labels").alias("labels"), F.max("value").alias("value"))
    )
