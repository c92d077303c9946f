"""Tests for nearest-neighbor search over historical records: read volume and edge cases."""

from unittest.mock import Mock

import pytest

from tests.comparing import measure_io_rows, sorted_rows
from tremora.operators import joins, nearest
from tremora.plans.models import neighbors
from tremora.sources.scratch import materialize
from tremora.sources.tables import create_small_dataframe

MEASURES_SCHEMA = "latitude double, longitude double, magnitude double"


@pytest.fixture(scope="module")
def scattered(spark):
    """Return 8,000 records and 2,000 reports at random locations in one region."""

    def make_points_df(count, seed, *columns):
        coord_exprs = (
            f"60 * rand({seed}) AS latitude",
            f"60 * rand({seed + 50}) AS longitude",
        )
        df = spark.range(count, numPartitions=2)
        return materialize(df.selectExpr(*columns, *coord_exprs, "5D AS magnitude"))

    return (
        make_points_df(8000, 0, "id AS record_no", "string(id) AS id"),
        make_points_df(2000, 100, "id AS report_no", "string(id) AS event_id"),
    )


@pytest.mark.parametrize(
    "search", [neighbors.estimate_from_neighbors, neighbors.closest_records]
)
def test_post_search_steps_avoid_redundant_reads(spark, scattered, search):
    rows_read, _ = measure_io_rows(spark, lambda: search(*scattered).collect())
    assert rows_read < 6 * 10_000


def test_query_and_reference_points_share_one_lookup(scattered, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 1000)
    monkeypatch.setattr(
        joins, "fits_broadcast", fits_broadcast_spy := Mock(wraps=joins.fits_broadcast)
    )
    actual_df = neighbors.closest_records(*scattered)
    assert len(actual_df.collect()) == 2000
    # One broadcast size check for the tree's only level, and one for the shared lookup.
    assert fits_broadcast_spy.call_count == 2
    plan = actual_df._jdf.queryExecution().executedPlan().executedPlan().toString()
    assert plan.count("partial_count") == 1


@pytest.fixture(scope="module")
def located(spark):
    # Synthetic edge cases: a duplicate record, a null id and an empty id.
    rows = [(1, "A", 0, 0, 2), (1, "A", 0, 0, 2), (2, None, 0, 1, 5), (3, "", 0, 2, 7)]
    return create_small_dataframe(
        spark, rows, f"record_no bigint, id string, {MEASURES_SCHEMA}"
    )


@pytest.fixture(scope="module")
def reports(spark):
    # Synthetic edge cases: a duplicate report, nulls and an out-of-range latitude.
    rows = [
        (1, "a", 0, 0, 4),
        (1, "a", 0, 0, 4),
        (2, None, 0, 1, 4),
        (3, "b", 0, 2, None),
    ]
    rows += [(4, "c", None, 0, 4), (5, "d", 91, 0, 4), (None, "e", 0, 2, 3)]
    return create_small_dataframe(
        spark, rows, f"report_no bigint, event_id string, {MEASURES_SCHEMA}"
    )


def test_estimate_from_neighbors_handles_edge_cases(located, reports):
    def collect_estimates(history_df, feed_df):
        return sorted_rows(
            neighbors.estimate_from_neighbors(history_df, feed_df).fillna(-1)
        )

    assert collect_estimates(located, reports) == [
        (-1, 3, 4, 222639),
        (1, 4, 6, 222639),
        (2, 4, 4, 111319),
    ]
    assert collect_estimates(located.limit(0), reports) == [
        (-1, 3, -1, -1),
        (1, 4, -1, -1),
        (2, 4, -1, -1),
    ]
    assert collect_estimates(located, reports.limit(0)) == []


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_closest_records_handles_edge_cases(
    located, reports, monkeypatch, broadcast_bytes
):
    def collect_closest(history_df, feed_df):
        return sorted_rows(neighbors.closest_records(history_df, feed_df).fillna(-1))

    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 1)
    monkeypatch.setattr(nearest, "PARTY_SIZE", 1)
    assert collect_closest(located, reports) == [
        (-1, 3, 0, 7),
        (1, 1, 0, 2),
        (2, 2, 0, 5),
        (3, 3, 0, 7),
    ]
    assert collect_closest(located.limit(0), reports) == [
        (n, -1, -1, -1) for n in (-1, 1, 2, 3)
    ]
    assert collect_closest(located, reports.limit(0)) == []
