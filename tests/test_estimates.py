"""Tests for the error bounds and invariants of sketches, samples, clusters and contours."""

import re

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import points_in_polygon
from tests.comparing import query_typed_views, get_sample_dir
from tremora.errors import ConvergenceError
from tremora.operators import history
from tremora.operators.contours import contour_polygons
from tremora.plans.charts import activity, depth, points, trends
from tremora.plans.models import forecast
from tremora.plans.revisions import reporting
from tremora.plans.seismicity import regions
from tremora.sources.tables import read_history


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else get_sample_dir("sf0.01")


def assert_near_quantile(value: float, values: pd.Series, quantile: float):
    assert (values == value).any()
    assert (values < value).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= value).sum() >= (quantile - 0.001) * len(values) - 1


def test_yearly_quantiles_are_within_rank_error(spark, data_dir):
    by_year = query_typed_views(
        data_dir, "SELECT year, depth, magnitude FROM finite_quakes"
    ).groupby("year")
    actual = trends.yearly_quantiles_approx(spark, data_dir).collect()
    assert len(actual) == 2 * len(by_year)
    for row in actual:
        values = by_year.get_group(row.year)[row.measure]
        assert row.quake_count == len(values)
        for value, quantile in [(row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)]:
            assert_near_quantile(value, values, quantile)


def test_equal_count_bin_stats_are_exact_for_approximate_edges(spark, data_dir):
    quakes = query_typed_views(data_dir, "SELECT depth, magnitude FROM finite_quakes")
    previous_edge = -np.inf
    for row in (
        depth.depth_equal_count_profile(spark, data_dir).orderBy("depth_bin").collect()
    ):
        assert_near_quantile(row.upper_depth, quakes.depth, (row.depth_bin + 1) / 20)
        bin_quakes = quakes[
            quakes.depth.between(previous_edge, row.upper_depth, inclusive="right")
        ]
        assert row[2:] == pytest.approx((len(bin_quakes), *bin_quakes.mean()))
        previous_edge = row.upper_depth
    assert previous_edge == quakes.depth.max()


def test_approx_distinct_counts_are_within_tolerance_including_totals(spark, data_dir):
    exact = query_typed_views(
        data_dir,
        """SELECT net, strftime(fetched_at, '%Y-%m') AS month,
                  count(*) AS reports, count(DISTINCT event_id) AS events
           FROM typed_reports WHERE event_id IS NOT NULL GROUP BY CUBE (net, month)""",
    ).fillna("ALL")
    merged = (
        reporting.distinct_events_approx(spark, data_dir)
        .toPandas()
        .merge(exact, how="outer")
    )
    assert (merged.row_count == merged.reports).all()
    assert (
        (merged.approx_events - merged.events).abs()
        <= np.maximum(2, 0.05 * merged.events)
    ).all()


def test_stratified_sample_represents_every_block(spark, data_dir):
    quakes = query_typed_views(
        data_dir,
        """SELECT record_no, magnitude, magnitude >= 7 AS major,
                  floor(latitude / 5)::INT AS block_lat, floor(longitude / 5)::INT AS block_lon
           FROM located_quakes""",
    )
    sample = points.map_stratified_sample(spark, data_dir).toPandas()
    merged = quakes.merge(sample, how="outer")
    assert len(merged) == len(quakes) and (merged.weight[merged.major] == 1).all()
    for _, weights in merged[~merged.major].groupby(["block_lat", "block_lon"]).weight:
        assert weights.count() == min(len(weights), 50)
        assert np.allclose(weights.dropna(), len(weights) / weights.count())
    weighted_mean = np.average(sample.magnitude, weights=sample.weight)
    assert weighted_mean == pytest.approx(quakes.magnitude.mean(), abs=0.05)


def test_sample_depends_on_seed_not_partitioning(spark, awkward_dir):
    def collect_sample(df, seed):
        return set(points.sample_by_block(df, seed=seed).collect())

    quakes_df = history.located_quakes(read_history(spark, awkward_dir))
    assert (
        collect_sample(quakes_df.repartition(7), 1)
        == collect_sample(quakes_df, 1)
        != collect_sample(quakes_df, 2)
    )


def test_kmeans_assigns_epicenters_to_nearest_centroid(spark, data_dir):
    quakes = query_typed_views(
        data_dir,
        """SELECT cos(radians(latitude)) * cos(radians(longitude)) AS x,
                  cos(radians(latitude)) * sin(radians(longitude)) AS y,
                  sin(radians(latitude)) AS z, magnitude FROM located_quakes""",
    )
    clusters = (
        regions.epicenter_kmeans(spark, data_dir).orderBy("cluster_id").toPandas()
    )
    coords = quakes[["x", "y", "z"]].to_numpy()
    centroids = clusters.filter(like="center").to_numpy()
    costs = np.square(coords[:, None] - centroids).sum(axis=2)
    by_cluster = quakes.assign(cost=costs.min(axis=1)).groupby(costs.argmin(axis=1))
    assert list(clusters.quake_count) == list(by_cluster.size())
    assert np.allclose(clusters.avg_magnitude, by_cluster.magnitude.mean())
    assert np.allclose(clusters.cost, by_cluster.cost.sum())
    assert (
        np.linalg.norm(by_cluster[["x", "y", "z"]].mean() - centroids, axis=1).max()
        <= 0.01
    )
    assert clusters.cost.sum() <= np.square(coords - coords.mean(axis=0)).sum() / 10


def test_kmeans_on_small_region_returns_all_clusters_or_raises(spark):
    quakes_df = spark.range(20_000).selectExpr(
        "10 + 0.2 * rand(1) AS latitude",
        "20 + 0.2 * rand(99) AS longitude",
        "5D AS magnitude",
    )
    clusters = regions.cluster_epicenters(quakes_df).toPandas()
    assert len(clusters) == 20 and clusters.quake_count.between(600, 1500).all()
    with pytest.raises(ConvergenceError):
        regions.cluster_epicenters(quakes_df, max_iterations=1)


def assert_polygons_enclose_the_nodes_above_their_level(polygons, nodes: pd.DataFrame):
    x = nodes.cell_lon.to_numpy() + 0.5
    y = nodes.cell_lat.to_numpy() + 0.5
    assert len(polygons)
    for level, geometries in polygons.groupby("level").wkt:
        containment_counts = np.zeros(len(nodes), int)
        for wkt in geometries:
            rings = (
                text.replace(",", "").split()
                for text in re.findall(r"\(([^()]+)\)", wkt)
            )
            ring_vertices = (np.array(ring, float).reshape(-1, 2) for ring in rings)
            shell, *holes = (points_in_polygon(ring, x, y) for ring in ring_vertices)
            assert not any((hole & ~shell).any() for hole in holes)
            containment_counts += shell & ~np.any(holes, axis=0)
        assert (containment_counts == (nodes.activity > level)).all()


def test_contours_handle_saddles_holes_and_islands(spark):
    cell_lat, cell_lon = np.mgrid[76:90, 150:180].reshape(2, -1)
    concentric_rings = 10.0 * (
        np.maximum(abs(cell_lat - 83), abs(cell_lon - 156)) % 2 == 0
    )
    noise = np.random.default_rng(0).integers(10, size=len(cell_lat))
    nodes = pd.DataFrame(
        {
            "cell_lat": cell_lat,
            "cell_lon": cell_lon,
            "activity": np.where(cell_lon < 164, concentric_rings, noise),
        }
    )
    polygons = contour_polygons(
        spark.createDataFrame(nodes), "activity", [2.5, 6.5]
    ).toPandas()
    assert_polygons_enclose_the_nodes_above_their_level(polygons, nodes)
    assert polygons.hole_count.max() > 0 and (polygons.square_degrees > 0).all()


def test_activity_contours_match_smoothed_grid(spark, awkward_dir):
    nodes = activity.smoothed_activity_grid(spark, awkward_dir).toPandas()
    polygons = activity.map_activity_contours(spark, awkward_dir).toPandas()
    assert_polygons_enclose_the_nodes_above_their_level(polygons, nodes)


@pytest.mark.parametrize(
    "report",
    [
        trends.yearly_quantiles_approx,
        depth.depth_equal_count_profile,
        reporting.distinct_events_approx,
        points.map_stratified_sample,
        regions.epicenter_kmeans,
        activity.map_activity_contours,
        forecast.block_count_forecast,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, report):
    assert report(spark, empty_dir).collect() == []
