"""Test spatiotemporal searches against brute-force pairwise comparisons.

Operator thresholds are lowered so that a few hundred points exercise the code paths for dense data.
"""

from unittest.mock import Mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.brute_force import connected_components, pairwise_distances_km
from tests.comparing import sorted_rows
from tremora.functions import geo
from tremora.operators import (
    boxes,
    joins,
    linkage,
    nearest,
    partners,
    range_counts,
    spacetime,
)
from tremora.operators.spacetime import AXES, SearchRange
from tremora.plans.quality import duplicates
from tremora.sources.scratch import materialize


def generate_points(count: int, seed: int) -> pd.DataFrame:
    """Generate points near the north pole, antimeridian and equator; a third are co-located."""
    rng = np.random.default_rng(seed)
    region = rng.integers(3, size=count)
    lat_offset, lon_offset = rng.uniform(-1, 1, (2, count))
    points = pd.DataFrame(
        {
            "node": rng.permutation(count),
            "latitude": np.minimum(
                np.choose(region, [89.6, -20, 0]) + lat_offset / 2, 90
            ),
            "longitude": (
                np.choose(
                    region, [180 * lon_offset, lon_offset / 2, 180 + lon_offset / 2]
                )
            )
            % 360
            - 180,
            "t": rng.integers(-150, 150, count),
            "label": rng.choice(list("aab"), count),
            "value": rng.integers(10, 90, count) / 10,
        }
    )
    points.loc[::3, ["latitude", "longitude", "t", "label"]] = (-20.0, 180.0, 0, "a")
    return points


def make_points_df(spark, points: pd.DataFrame):
    return materialize(
        spark.createDataFrame(pa.table(points)).withColumns(geo.sphere_point())
    )


def brute_force_neighbor_mask(points: pd.DataFrame, reach: SearchRange) -> np.ndarray:
    time_deltas = points.t.to_numpy() - points.t.to_numpy()[:, None]
    within_radius = pairwise_distances_km(points, points) <= reach.km
    return within_radius & (-reach.before <= time_deltas) & (time_deltas <= reach.after)


def mask_to_node_pairs(points: pd.DataFrame, mask: np.ndarray) -> list[tuple]:
    return sorted(map(tuple, points.node.to_numpy()[np.argwhere(mask)].tolist()))


@pytest.mark.parametrize(
    "reach",
    [SearchRange(30, 20, 0), SearchRange(3000, 3, 3), SearchRange(15_000, -1, 2)],
)
def test_pairs_in_range_matches_brute_force(spark, reach):
    points = generate_points(240, seed=1)
    points_df = make_points_df(spark, points)
    actual_df = spacetime.pairs_in_range(points_df, points_df, reach).select(
        "node", "other_node"
    )
    assert sorted_rows(actual_df) == mask_to_node_pairs(
        points, brute_force_neighbor_mask(points, reach)
    )


def test_range_searches_match_brute_force_with_salted_cells(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 60)
    points = generate_points(400, seed=1)
    search_range = SearchRange(30, 20, 20)
    points_df = make_points_df(spark, points)
    in_range = brute_force_neighbor_mask(points, search_range)
    actual_df = spacetime.pairs_in_range(points_df, points_df, search_range).select(
        "node", "other_node"
    )
    assert sorted_rows(actual_df) == mask_to_node_pairs(points, in_range)

    labels = points.label.to_numpy()
    actual_df = spacetime.cross_label_pairs_in_range(
        points_df, search_range, "label"
    ).select("node", "other_node")
    assert sorted_rows(actual_df) == mask_to_node_pairs(
        points, in_range & (labels[:, None] < labels)
    )

    probes_df = points_df.selectExpr("node AS probe", "node AS bound", *AXES)
    actual_df = partners.best_in_reach(
        probes_df, points_df.selectExpr("node AS rank", *AXES), search_range
    )
    min_neighbors = {
        node: other
        for node, other in reversed(mask_to_node_pairs(points, in_range))
        if other < node
    }
    assert sorted_rows(actual_df) == sorted(min_neighbors.items())


@pytest.mark.parametrize("any_will_do", [False, True])
def test_finds_best_match_outside_initial_candidates(spark, monkeypatch, any_will_do):
    monkeypatch.setattr(partners, "SHORTLIST", 3)
    monkeypatch.setattr(partners, "FEW_PROBES", 40)
    points = generate_points(600, seed=2)
    search_range = SearchRange(20, 100, 0)
    points_df = make_points_df(spark, points)
    actual = partners.best_in_reach(
        points_df.selectExpr("node AS probe", "node AS bound", *AXES),
        points_df.selectExpr("node AS rank", *AXES),
        search_range,
        any_will_do=any_will_do,
    )
    eligible = [
        (a, b)
        for a, b in mask_to_node_pairs(
            points, brute_force_neighbor_mask(points, search_range)
        )
        if b < a
    ]
    min_neighbors = sorted(dict(reversed(eligible)).items())
    actual = sorted_rows(actual)
    if any_will_do:
        assert set(actual) <= set(eligible) and list(dict(actual)) == list(
            dict(min_neighbors)
        )
    else:
        assert actual == min_neighbors


@pytest.mark.parametrize(
    ("per_tile", "tries"), [(10**6, 10**6), (150, 3)], ids=["in tiles", "with crowds"]
)
def test_finds_min_key_neighbors_across_tiles(spark, monkeypatch, per_tile, tries):
    monkeypatch.setattr(partners, "POINTS_PER_TILE", per_tile)
    monkeypatch.setattr(partners, "TRIES_PER_POINT", tries)
    monkeypatch.setattr(
        partners, "best_in_reach", cell_search_spy := Mock(wraps=partners.best_in_reach)
    )
    points = generate_points(600, seed=2).sort_values(["value", "t", "node"])
    search_range = SearchRange(20, 100, 0)
    nodes = points.node.to_numpy()
    values = points.value.to_numpy()
    eligible = brute_force_neighbor_mask(points, search_range) & (
        values < values[:, None]
    )
    expected = [
        (node, nodes[mask][0]) for node, mask in zip(nodes, eligible) if mask.any()
    ]
    points_df = make_points_df(spark, points).withColumnRenamed("value", "key")
    assert sorted_rows(
        partners.find_min_key_neighbors(points_df, search_range)
    ) == sorted(expected)
    assert cell_search_spy.called == (per_tile == 150)


def test_only_records_near_another_network_are_linkage_candidates(spark, monkeypatch):
    monkeypatch.setattr(
        duplicates, "link_nodes", link_nodes_spy := Mock(wraps=duplicates.link_nodes)
    )
    points = generate_points(400, seed=9)
    search_range = SearchRange(20, 10, 10)
    adjacency = brute_force_neighbor_mask(points, search_range) & (
        points.label.to_numpy() != points.label.to_numpy()[:, None]
    )
    events_df = make_points_df(spark, points).selectExpr(
        "*",
        "node AS record_no",
        "string(node) AS id",
        "label AS source",
        "'' AS status",
    )
    actual_df = duplicates.group_duplicates(events_df, search_range).select(
        "record_no", "group_id"
    )
    group_ids = connected_components(mask_to_node_pairs(points, adjacency))
    assert sorted_rows(actual_df) == [
        (node, group_ids.get(node, node)) for node in range(400)
    ]
    assert link_nodes_spy.call_args.args[0].count() == adjacency.any(axis=1).sum() < 300


@pytest.mark.parametrize("unlike", [None, "label"])
def test_finds_links_missed_by_representative_points(spark, monkeypatch, unlike):
    monkeypatch.setattr(linkage, "SCOUTS", 1)
    # Each node is a 4 km line of points; only its last point can link to the next node.
    node, point_index = np.divmod(np.arange(240), 20)
    offset_km = 23.9 * node + 4 * point_index / 19 + 5 * (node >= 8)
    points = pd.DataFrame(
        {"node": node, "latitude": 1.0, "longitude": offset_km / 111.3, "t": 0}
    )
    points["label"] = np.where(np.isin(node, [0, 2, 3, 5, 7, 9, 11]), "a", "b")
    search_range = SearchRange(20, 10, 10)
    adjacency = brute_force_neighbor_mask(points, search_range) & (
        node != node[:, None]
    )
    if unlike:
        adjacency &= points.label.to_numpy() != points.label.to_numpy()[:, None]
    expected = connected_components(mask_to_node_pairs(points, adjacency))
    assert len(set(expected.values())) == (3 if unlike else 2)
    actual_df = linkage.link_nodes(make_points_df(spark, points), search_range, unlike)
    assert sorted_rows(actual_df) == sorted(expected.items())


def test_density_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(linkage, "SCOUTS", 1)
    points = generate_points(900, seed=3)
    search_range = SearchRange(12, 80, 80)
    in_range = brute_force_neighbor_mask(points, search_range)
    core_mask = in_range.sum(axis=1) >= 4
    clusters = connected_components(
        mask_to_node_pairs(points, in_range & core_mask & core_mask[:, None])
    )
    expected = []
    for node, is_core, core_neighbor_mask in zip(
        points.node, core_mask, in_range & core_mask
    ):
        cluster = min(
            (clusters[other] for other in points.node[core_neighbor_mask]), default=None
        )
        role = "core" if is_core else "noise" if cluster is None else "border"
        expected.append((node, role, cluster))
    assert {role for _, role, _ in expected} == {"core", "border", "noise"}
    actual_df = linkage.density_clusters(make_points_df(spark, points), search_range, 4)
    assert sorted_rows(actual_df) == sorted(expected)


@pytest.mark.parametrize("few_comparisons", [0, 10**6], ids=["by boxes", "directly"])
def test_counts_distinct_labels_in_range(spark, monkeypatch, few_comparisons):
    monkeypatch.setattr(range_counts, "FEW_COMPARISONS", few_comparisons)
    original = generate_points(450, seed=4)
    original["label"] = np.where(
        original.node % 5 == 0, "scattered", original.node.astype(str)
    )
    revised = original.assign(
        latitude=original.latitude - 0.05, t=original.t + 3, value=original.value + 1
    )
    points = pd.concat([original, revised[::2]], ignore_index=True)
    search_range = SearchRange(50, -1, 100)
    points_df = make_points_df(spark, points)
    counts_df = range_counts.count_labels_in_range(
        points_df, points_df, search_range
    ).withColumnRenamed("value", "top")
    expected = set()
    for probe, in_range in zip(
        points.itertuples(), brute_force_neighbor_mask(points, search_range)
    ):
        neighbors = points[in_range & (points.label != probe.label)]
        if len(neighbors):
            expected.add(
                (probe.node, probe.t, neighbors.label.nunique(), neighbors.value.max())
            )
    actual_df = (
        materialize(counts_df)
        .join(points_df, ["label", *AXES])
        .select("node", "t", "labels", "top")
    )
    assert sorted_rows(actual_df) == sorted(expected)


@pytest.mark.parametrize(
    ("k", "point_count", "block_rows"),
    [(1, 900, 40), (10, 900, 40), (10, 900, 9999), (10, 4, 40)],
)
def test_finds_nearest_neighbors_at_any_distance(
    spark, monkeypatch, k, point_count, block_rows
):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(nearest, "FAN_OUT", 6)
    monkeypatch.setattr(nearest, "PARTY_SIZE", 20)
    points = generate_points(point_count, seed=5).rename(columns={"node": "id"})
    queries = generate_points(120, seed=6).rename(columns={"node": "id"})
    points.loc[1::6, "label"] = points.id.astype(str)
    queries.loc[1::4, "latitude"] = np.linspace(-90, 80, 30)
    queries.loc[2::5, "label"] = None
    queries.loc[119, ["latitude", "longitude", "label"]] = points.loc[1]

    expected = {}
    distance_matrix_m = np.floor(1000 * pairwise_distances_km(queries, points) + 0.5)
    for query, distances_m in zip(queries.itertuples(), distance_matrix_m):
        eligible = points.assign(away=distances_m)[points.label != query.label]
        expected[query.id] = sorted(zip(eligible.away, eligible.id, eligible.value))[:k]
    actual = nearest.nearest_neighbors(
        make_points_df(spark, queries), make_points_df(spark, points), k
    ).collect()
    assert len(actual) == len(queries)
    assert {row.id: list(map(tuple, row.neighbors)) for row in actual} == expected


def test_box_edges_give_same_components_as_brute_force(spark):
    points = generate_points(500, 7)
    search_range = SearchRange(25, 40, 40)
    adjacency = brute_force_neighbor_mask(points, search_range) & (
        points.label.to_numpy() != points.label.to_numpy()[:, None]
    )
    edges = boxes.build_cross_label_edges(
        make_points_df(spark, points), search_range, "label"
    ).collect()
    assert connected_components(edges) == connected_components(
        mask_to_node_pairs(points, adjacency)
    )


def test_box_sums_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(boxes, "FEW_POINTS", 3)
    points = (
        generate_points(500, 8)
        .drop_duplicates(["latitude", "longitude", "t"])
        .sort_values("node")
    )
    search_range = SearchRange(60, 90, 90)
    points_df = make_points_df(spark, points)
    adjacency = brute_force_neighbor_mask(points, search_range) & (
        points.label.to_numpy() != points.label.to_numpy()[:, None]
    )
    partial_sums = boxes.cross_label_partial_sums(
        points_df.drop("value"), points_df, search_range, "label", ["value"]
    ).toPandas()
    sums = partial_sums.groupby("node").value.sum().reindex(points.node, fill_value=0)
    assert np.allclose(sums, adjacency @ points.value.to_numpy())


@pytest.mark.parametrize("jitter", [0, 0.3])
def test_groups_dense_clusters_from_two_networks_with_bounded_edge_count(
    spark, monkeypatch, jitter
):
    edge_counts = []
    original_connected_components = linkage.connected_components

    def connected_components_spy(edges_df):
        edge_counts.append((edges_df := materialize(edges_df)).count())
        return original_connected_components(edges_df)

    for module in (linkage, boxes):
        monkeypatch.setattr(module, "connected_components", connected_components_spy)
    # Two 50,000-point clusters lie 78 km apart; a third, single-network cluster is far from both.
    events_df = spark.range(101_000).selectExpr(
        "id AS record_no",
        "string(id) AS id",
        "if(id < 50000, 'AA', 'BB') AS source",
        f"if(id < 100000, 0.7 * (id div 50000), 40) + {jitter} * rand(1) AS latitude",
        f"{jitter} * rand(99) AS longitude",
        "0L AS t",
        "'reviewed' AS status",
    )
    group_sizes_df = (
        duplicates.group_duplicates(events_df).groupBy("group_size").count()
    )
    assert sorted_rows(group_sizes_df) == [(1, 1000), (100_000, 100_000)]
    assert sum(edge_counts) < 3 * 101_000
