"""Test that every report with an equivalent SQL query returns the same rows as that query."""

import pytest

from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    get_sample_dir,
    settings,
)
from tremora.operators import joins
from tremora.reports import reports
from tremora.sql import get_equivalent_sql

REPORTS_WITH_SQL = {
    name: report for name, report in reports().items() if get_equivalent_sql(report)
}
parametrize_reports = pytest.mark.parametrize(
    "report", REPORTS_WITH_SQL.values(), ids=REPORTS_WITH_SQL
)


@parametrize_reports
def test_matches_sql_on_edge_case_tables(spark, report, awkward_dir):
    expected = run_sql(awkward_dir, get_equivalent_sql(report))
    assert expected.num_rows > 0
    assert_same_rows(report(spark, awkward_dir), expected)


@parametrize_reports
def test_matches_sql_on_sample_tables(spark, report):
    assert_matches_sql(spark, report, get_sample_dir("sf0.001"))


@parametrize_reports
def test_matches_sql_on_empty_tables(spark, report, empty_dir):
    assert_matches_sql(spark, report, empty_dir)


@pytest.mark.parametrize(
    "name",
    [
        "aftershock_family_trees",
        "baseline_rmse",
        "catalog_merge",
        "download_ingest",
        "duplicate_event_groups",
        "feature_correlations",
        "neighbor_magnitude_estimate",
        "spacetime_density_clusters",
        "stream_aftershock_watch",
        "stream_swarm_sessions",
        "yearly_frequency_refresh",
        "zone_yearly_frequency",
    ],
)
def test_matches_sql_with_shuffle_joins(spark, name, awkward_dir, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 10)
    assert_matches_sql(spark, REPORTS_WITH_SQL[name], awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "origin_time_recovery",
        "catalog_change_report",
        "catalog_as_known_monthly",
        "download_file_audit",
        "stream_daily_activity",
    ],
)
def test_matches_sql_regardless_of_time_zone_and_ansi_mode(spark, name, awkward_dir):
    overrides = {
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.ansi.enabled": "false",
    }
    with settings(spark, overrides):
        assert_matches_sql(spark, REPORTS_WITH_SQL[name], awkward_dir)
