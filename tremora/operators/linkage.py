"""Spatiotemporal single-linkage and DBSCAN clustering, without enumerating every edge."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremora.operators import boxes, spacetime
from tremora.operators.graph import connected_components, relabel_components
from tremora.operators.joins import join_lookup
from tremora.operators.ordered import top_per_group
from tremora.operators.partners import best_in_reach
from tremora.operators.spacetime import AXES, CLIQUE_COLUMNS, SearchRange
from tremora.sources.scratch import materialize

# Maximum number of points sampled per node and clique cell for the initial pairwise search.
SCOUTS = 6


def link_nodes(
    points: DataFrame,
    reach: SearchRange,
    unlike: str | None = None,
    known: DataFrame | None = None,
) -> DataFrame:
    """Return ``node`` and ``component`` for nodes that are connected to another node.

    ``points`` has the ``AXES`` and a ``node``; points of one node are already known to be
    connected. Two nodes are connected if they share a ``known`` edge or have a pair of points
    within the symmetric range ``reach``. If ``unlike`` names a column, the pair must differ in it.

    Callers collapse each dense clique cell into one node, which is represented by a few sampled
    points to bound the pairs per point. The sample finds nearly every edge. An exact search for
    missing edges then runs only between components that are still disconnected. A dense cell with
    a single label cannot be collapsed, so such cells are connected through bounding boxes.
    """
    labels = [unlike] if unlike else []
    points = points.select("node", *AXES, *labels)
    with_cells = points.withColumns(spacetime.clique_cell(reach))
    ranked = materialize(
        top_per_group(
            with_cells,
            ["node", *CLIQUE_COLUMNS],
            [F.xxhash64(*AXES), *labels],
            SCOUTS + 1,
        )
    )
    sample = ranked.filter(f"position <= {SCOUTS}").drop("position")
    if unlike:
        edges = _bounded_cross_label_edges(sample, reach, unlike)
    else:
        pairs = spacetime.pairs_in_range(
            sample.drop(*CLIQUE_COLUMNS), sample.drop(*CLIQUE_COLUMNS), reach
        )
        edges = pairs.filter("node < other_node").select("node", "other_node")
    components = connected_components(edges if known is None else edges.union(known))

    truncated_groups = ranked.filter(f"position > {SCOUTS}").select(
        "node", *CLIQUE_COLUMNS
    )
    if not truncated_groups.count():
        return components
    with_components = relabel_components(
        with_cells.withColumn("component", F.col("node")), components
    )
    dense_points = materialize(
        join_lookup(with_components, truncated_groups, ["node", *CLIQUE_COLUMNS])
    )
    missing_edges = _find_missing_edges(with_components, dense_points, reach, labels)
    return (
        components
        if missing_edges is None
        else connected_components(components.union(missing_edges))
    )


def _bounded_cross_label_edges(
    sample: DataFrame, reach: SearchRange, label: str
) -> DataFrame:
    """Build edges between sampled points with different labels, with a bounded number per point."""
    dense_cells = materialize(
        sample.groupBy(*CLIQUE_COLUMNS).count().filter(f"count > {SCOUTS}")
    )
    if dense_cells.isEmpty():
        pairs = spacetime.cross_label_pairs_in_range(
            sample.drop(*CLIQUE_COLUMNS), reach, label
        )
        return pairs.filter("node <> other_node").select("node", "other_node")
    sample = materialize(
        join_lookup(sample, dense_cells, CLIQUE_COLUMNS, "left").drop(*CLIQUE_COLUMNS)
    )
    sparse, dense = (
        sample.filter(f"count IS {check}").drop("count")
        for check in ("NULL", "NOT NULL")
    )
    sparse_pairs = spacetime.pairs_in_range(sample, sparse, reach).filter(
        f"{label} <> other_{label}"
    )
    return sparse_pairs.select("node", "other_node").union(
        boxes.build_cross_label_edges(dense, reach, label)
    )


def _find_missing_edges(
    all_points: DataFrame,
    dense_points: DataFrame,
    reach: SearchRange,
    labels: list[str],
) -> DataFrame | None:
    """Return edges between components with an endpoint in ``dense_points``, or ``None`` if none."""
    target_cols = {name: f"target_{name}" for name in ("component", *labels)}
    dense_points = dense_points.withColumnsRenamed(target_cols).select(
        *AXES, *target_cols.values()
    )
    bounding_boxes = (
        spacetime.with_cell_key(dense_points, reach)
        .groupBy("cell", *target_cols.values())
        .agg(
            *(
                F.expr(f"{agg}({axis}) AS {agg}_{axis}")
                for axis in AXES
                for agg in ("min", "max")
            )
        )
    )
    explode_cells = partial(spacetime.in_cells_within_reach, reach=reach)
    probes = materialize(
        join_lookup(
            all_points.select(*AXES, *target_cols),
            bounding_boxes,
            ["cell"],
            fan_out=explode_cells,
        )
        .filter(
            " AND ".join(
                f"{source} <> {target}" for source, target in target_cols.items()
            )
        )
        .filter(reach.touches("min_", "max_"))
        .select("component", *AXES, *target_cols.values())
        .distinct()
    )
    if not probes.count():
        return None
    matches = best_in_reach(
        probes.withColumns(
            {"probe": F.struct("component", *AXES), "bound": F.lit(2**31)}
        ),
        dense_points.withColumn("rank", F.hash(*AXES).cast("bigint")),
        reach,
        list(target_cols.values()),
        any_will_do=True,
    )
    edges = materialize(
        matches.select("probe.component", "target_component").distinct()
    )
    return edges if edges.count() else None


def density_clusters(
    points: DataFrame, reach: SearchRange, min_points: int
) -> DataFrame:
    """Run DBSCAN and return ``node``, ``role`` and ``cluster_id``. Each ``node`` must be unique.

    A point is ``core`` if at least ``min_points`` points, including itself, are within the
    symmetric range ``reach``. Connected core points form a cluster, identified by its lowest node.
    A non-core point in range of a core point is ``border`` and joins the lowest such cluster; the
    rest are ``noise``.

    As in Gan and Tao (2015), all points in a clique cell with at least ``min_points`` are core, so
    neighbors are counted only for points in sparse cells, of which few can be near any location.
    """
    with_cells = points.select("node", *AXES).withColumns(spacetime.clique_cell(reach))
    dense_cells = (
        with_cells.groupBy(*CLIQUE_COLUMNS)
        .agg(F.expr("min(node) AS dense_node"), F.expr("count(*) AS size"))
        .filter(f"size >= {min_points}")
        .drop("size")
    )
    points = join_lookup(
        with_cells, materialize(dense_cells), CLIQUE_COLUMNS, "left"
    ).drop(*CLIQUE_COLUMNS)
    sparse_points = points.filter("dense_node IS NULL").drop("dense_node")
    neighbor_counts = (
        spacetime.pairs_in_range(sparse_points, with_cells.select("node", *AXES), reach)
        .groupBy("node", *AXES)
        .agg(F.expr("count(*) AS neighbors"))
        .selectExpr("*", f"if(neighbors >= {min_points}, node, NULL) AS component")
    )
    dense_points = points.filter("dense_node IS NOT NULL").withColumnRenamed(
        "dense_node", "component"
    )
    points = materialize(
        neighbor_counts.unionByName(dense_points, allowMissingColumns=True)
    )

    core = points.filter("component IS NOT NULL")
    non_core = points.filter("component IS NULL")
    core = relabel_components(
        core, link_nodes(core.selectExpr("component AS node", *AXES), reach)
    )
    border_pairs = spacetime.pairs_in_range(
        non_core.filter("neighbors > 1").select("node", *AXES),
        core.select("component", *AXES),
        reach,
    )
    border_and_noise = (
        non_core.select("node", "component")
        .union(border_pairs.select("node", "other_component"))
        .groupBy("node")
        .agg(F.expr("min(component) AS cluster_id"))
        .selectExpr(
            "node", "if(cluster_id IS NULL, 'noise', 'border') AS role", "cluster_id"
        )
    )
    return border_and_noise.union(core.selectExpr("node", "'core'", "component"))
