"""Tests for incremental feed loads: idempotency, out-of-order data and failure recovery."""

from datetime import datetime
from functools import partial

import pytest

from tests.catalogs import make_feed_df, make_history_df, record, report
from tests.comparing import measure_io_rows, sorted_rows
from tremora.operators import history
from tremora.plans.revisions import catalog, events, yearly
from tremora.sources import changes, filesystem
from tremora.sources.versions import VersionedStore

JANUARY, APRIL, JULY = (datetime(2024, month, 2) for month in (1, 4, 7))
HISTORY_RECORDS = [
    record(1, id="A", magnitude=8),
    record(2, id="B", magnitude=5),
    record(3, id="C", magnitude=6, date="01/01/1970"),
    record(4, id="D", magnitude=4, date="01/01/1980"),
]
# Deletes event a, moves c to another year, and inserts e.
FIRST_DELIVERY = [
    report(1, APRIL, id="a", status="deleted"),
    report(2, APRIL, id="c", mag=7),
    report(3, APRIL, id="e", mag=3),
]
# Stale reports for a and e arrive late, and the latest report for c has a null magnitude.
SECOND_DELIVERY = [
    report(4, JULY, id="A", updated=JANUARY),
    report(5, JULY, id="e", updated=JANUARY, mag=9),
    report(6, JULY, id="c", mag=None),
]


@pytest.fixture
def versions(spark, tmp_path):
    return VersionedStore(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("start", "apply", "read", "after_first", "after_second"),
    [
        pytest.param(
            lambda store, quakes_df: None,
            events.upsert_delivery,
            lambda store: events.live_events(store).select("event_id", "magnitude"),
            [("c", 7), ("e", 3)],
            [("c", None), ("e", 3)],
            id="events",
        ),
        pytest.param(
            catalog.start_catalog,
            catalog.merge_feed,
            lambda store: catalog.read_catalog(store).select("event_id", "magnitude"),
            [("b", 5), ("c", 7), ("d", 4), ("e", 3)],
            [("b", 5), ("c", 6), ("d", 4), ("e", 3)],
            id="catalog",
        ),
        pytest.param(
            yearly.start_yearly_table,
            yearly.refresh_yearly_table,
            yearly.stored_yearly_table,
            [(1965, 1, 5, 5), (1980, 1, 4, 4), (2024, 2, 5, 7)],
            [(1965, 1, 5, 5), (1970, 1, 6, 6), (1980, 1, 4, 4), (2024, 1, 3, 3)],
            id="yearly",
        ),
    ],
)
def test_deliveries_are_idempotent_and_recover_from_failed_commit(
    spark, versions, monkeypatch, start, apply, read, after_first, after_second
):
    def fail_commit(*_):
        raise InterruptedError

    monkeypatch.setattr(changes, "FAN_IN", 2)
    quakes_df = history.finite_quakes(make_history_df(spark, *HISTORY_RECORDS))
    first_df = make_feed_df(spark, *FIRST_DELIVERY)
    second_df = make_feed_df(spark, *SECOND_DELIVERY)
    start(versions, quakes_df)
    apply(versions, "first", first_df)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "create_marker", fail_commit)
        apply(versions, "second", second_df)
    assert sorted_rows(read(versions)) == after_first

    resumed_store = VersionedStore(spark, versions.location)
    start(resumed_store, quakes_df)
    for label, batch_df in [
        ("first", first_df),
        ("second", second_df),
        ("first-again", first_df),
    ]:
        apply(resumed_store, label, batch_df)
    assert sorted_rows(read(resumed_store)) == after_second


@pytest.mark.parametrize("apply", [catalog.merge_feed, yearly.refresh_yearly_table])
def test_delivery_requires_initial_history_load(spark, versions, apply):
    with pytest.raises(ValueError, match="first"):
        apply(versions, "first", make_feed_df(spark, *FIRST_DELIVERY))


def test_quarterly_batches_split_at_quarter_boundary(spark):
    quarter_start = datetime(2024, 4, 1)
    fetch_times = [
        quarter_start,
        quarter_start - datetime.resolution,
        datetime(2023, 5, 1),
    ]
    feed_df = make_feed_df(spark, *(report(n, ts) for n, ts in enumerate(fetch_times)))
    quarters = [
        (label, sorted_rows(batch_df.select("report_no")))
        for label, batch_df in events.iter_quarterly_batches(feed_df)
    ]
    assert quarters == [("2023-Q2", [(2,)]), ("2024-Q1", [(1,)]), ("2024-Q2", [(0,)])]


def test_quarterly_upsert_reads_and_writes_only_batch_rows(spark, versions):
    fetch_times = [JANUARY] * 300 + [APRIL] * 20 + [JULY] * 10
    feed_df = make_feed_df(spark, *(report(n, ts) for n, ts in enumerate(fetch_times)))
    io_counts = [
        measure_io_rows(spark, partial(events.upsert_delivery, versions, *batch))
        for batch in events.iter_quarterly_batches(feed_df)
    ]
    assert io_counts == [(300, 300), (20, 20), (10, 10)]


@pytest.mark.parametrize(
    ("start", "apply"),
    [
        (catalog.start_catalog, catalog.merge_feed),
        (yearly.start_yearly_table, yearly.refresh_yearly_table),
    ],
)
def test_small_delivery_does_not_rewrite_existing_files(
    spark, versions, tmp_path, start, apply
):
    def snapshot_files():
        return {(path, path.stat().st_mtime_ns) for path in tmp_path.rglob("*.parquet")}

    start(
        versions,
        history.finite_quakes(make_history_df(spark, *map(record, range(500)))),
    )
    apply(
        versions,
        "large",
        make_feed_df(spark, *(report(n, mag=n / 100) for n in range(500))),
    )
    files_before = snapshot_files()
    small_df = make_feed_df(spark, *map(report, range(500, 510)))
    _, rows_written = measure_io_rows(
        spark, partial(apply, versions, "small", small_df)
    )
    assert files_before < snapshot_files() and rows_written <= 13


def test_small_delivery_avoids_full_history_scan(spark, versions):
    measures = (f"{n}D AS {name}" for n, name in enumerate(history.MEASURES))
    columns = (
        "id AS record_no",
        "string(id) AS id",
        "2000 AS year",
        "date('2000') AS day",
    )
    yearly.start_yearly_table(
        versions, spark.range(200_000).selectExpr(*columns, *measures)
    )
    small_df = make_feed_df(
        spark, *(report(n, id=n, status="deleted") for n in range(10))
    )
    apply_delivery = partial(yearly.refresh_yearly_table, versions, "small", small_df)
    assert measure_io_rows(spark, apply_delivery)[0] < 20_000
    assert sorted_rows(yearly.stored_yearly_table(versions)) == [(2000, 199_990, 3, 3)]
