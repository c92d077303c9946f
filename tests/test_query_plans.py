"""Tests for physical plan properties that affect performance at scale."""

import pytest

from tremora.operators import history
from tremora.plans.charts import points, tiles, trends
from tremora.plans.seismicity import regions
from tremora.sources.tables import read_history


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


def test_yearly_frequency_prunes_columns_with_single_scan_and_shuffle(
    spark, awkward_dir, plan_of
):
    plan = plan_of(trends.yearly_frequency(spark, awkward_dir))
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "ReadSchema: struct<date:string,magnitude:string>" in plan
    assert "partial_avg" in plan


def test_cleaning_parses_numbers_once_and_pushes_down_filters(
    spark, awkward_dir, plan_of
):
    plan = plan_of(points.map_viewport_points(spark, awkward_dir), "formatted")
    assert plan.count("try_cast(latitude") == 1
    assert "Not(EqualTo(magnitude_type,))" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "report",
    [
        tiles.map_tile_top_markers,
        trends.yearly_strongest_events,
        points.map_stratified_sample,
    ],
)
def test_rank_limits_apply_before_shuffle(spark, awkward_dir, plan_of, report):
    lines = plan_of(report(spark, awkward_dir)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines)


@pytest.mark.parametrize(
    "report", [points.map_view_summaries, regions.zone_yearly_frequency]
)
def test_spatial_joins_are_equi_joins_without_python_udfs(
    spark, awkward_dir, plan_of, report
):
    plan = plan_of(report(spark, awkward_dir))
    assert not any(node in plan for node in ("Cartesian", "NestedLoop", "EvalPython"))


def test_zoom_filter_prunes_tile_pyramid_partitions(spark, awkward_dir, store, plan_of):
    quakes_df = history.located_quakes(read_history(spark, awkward_dir))
    zoom_df = tiles.store_tile_pyramid(quakes_df, store).filter("zoom = 3")
    assert "PartitionFilters: [isnotnull(zoom" in plan_of(zoom_df)
