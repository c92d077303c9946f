"""Test that streaming jobs match batch results regardless of file arrival order or restarts."""

from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import catalogs
from tests.comparing import (
    query_typed_views,
    assert_same_rows,
    measure_io_rows,
    run_sql,
    settings,
    sorted_rows,
)
from tremora.functions.aggregates import rmse
from tremora.operators import history, learning
from tremora.plans.models.inputs import recent_reports, training_quakes
from tremora.sources import changes, filesystem, tables
from tremora.sql import get_equivalent_sql
from tremora.streaming import alerts, cleaning, scoring, sequences, totals
from tremora.streaming.job import StreamJob, VersionedJob


class StreamInputDir:
    """Input directory for a single table's streaming file source."""

    def __init__(self, spark, base_dir: Path, table: str) -> None:
        self.folder = base_dir / "inbox"
        self.table = table
        self.folder.mkdir()
        self.stream = tables.stream_files(
            spark, str(self.folder), catalogs.SCHEMAS[table]
        )

    def deliver(self, rows: list[dict]) -> None:
        file_name = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(
            catalogs.make_arrow_table(self.table, rows), self.folder / file_name
        )


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def run_with_stops(spark, tmp_path, monkeypatch) -> Callable[..., StreamJob]:
    """Return a runner that streams shuffled rows in two files, recreating the job for each start.

    Versioned jobs are interrupted twice in the second micro-batch: before and after the commit.
    """
    create_marker = filesystem.create_marker

    def fail_before_commit(*_):
        raise InterruptedError

    def fail_after_commit(*args):
        create_marker(*args)
        raise InterruptedError

    def run(make_job: Callable[[str], StreamJob], rows: list[dict], table="quake_feed"):
        input_dir = StreamInputDir(spark, tmp_path, table)
        job_dir = str(tmp_path / "job")
        Random(0).shuffle(rows)
        input_dir.deliver(rows[::2])
        make_job(job_dir).catch_up(input_dir.stream)
        input_dir.deliver(rows[1::2])
        job = make_job(job_dir)
        for inject_failure in (
            (fail_before_commit, fail_after_commit)
            if isinstance(job, VersionedJob)
            else ()
        ):
            with monkeypatch.context() as patch:
                patch.setattr(filesystem, "create_marker", inject_failure)
                with pytest.raises(StreamingQueryException, match="InterruptedError"):
                    make_job(job_dir).catch_up(input_dir.stream)
        job.catch_up(input_dir.stream)
        return job

    return run


def vary_on_restart(initial_value, restart_value):
    """Return a callable that returns ``initial_value`` once, then always ``restart_value``."""
    values = iter([initial_value])
    return lambda: next(values, restart_value)


def assert_gives_batch_result(job, report, data_dir):
    assert_same_rows(job.result(), run_sql(data_dir, get_equivalent_sql(report)))


@pytest.mark.parametrize(
    ("job_type", "report"),
    [
        (alerts.StrongEventAlerts, alerts.stream_strong_event_alerts),
        (sequences.SwarmSessions, sequences.stream_swarm_sessions),
        (sequences.AftershockWatch, sequences.stream_aftershock_watch),
    ],
)
def test_late_reports_update_earlier_results(
    spark, run_with_stops, awkward_dir, job_type, report
):
    job = run_with_stops(
        lambda job_dir: job_type(spark, job_dir), catalogs.make_edge_case_feed()
    )
    assert_gives_batch_result(job, report, awkward_dir)


def test_each_report_is_accepted_or_quarantined_once(
    spark, run_with_stops, awkward_dir
):
    reports = catalogs.make_edge_case_feed()
    job = run_with_stops(
        lambda job_dir: cleaning.RecentEventsCleaner(spark, job_dir), reports
    )
    assert_gives_batch_result(job, cleaning.stream_recent_clean, awkward_dir)
    quarantined_df = job.quarantine().where("reasons <> '' AND raw_json IS NOT NULL")
    processed_df = (
        job.result().select("report_no").union(quarantined_df.select("report_no"))
    )
    assert sorted_rows(processed_df) == sorted(
        {(report["report_no"],) for report in reports}
    )


def test_reports_over_a_week_late_go_to_late_reports_table(
    spark, run_with_stops, awkward_dir
):
    job = run_with_stops(
        lambda job_dir: totals.DailyActivity(spark, job_dir),
        catalogs.make_edge_case_feed(),
    )
    assert_gives_batch_result(job, totals.stream_daily_activity, awkward_dir)
    expected = query_typed_views(
        awkward_dir, "FROM reports WHERE fetched_at > origin_time + INTERVAL 7 DAY"
    )
    assert (
        sorted(job.late_reports().toPandas().report_no)
        == sorted(expected.report_no)
        != []
    )


def test_nan_magnitude_retracts_published_year_in_running_job(spark, tmp_path):
    input_dir = StreamInputDir(spark, tmp_path, "quake_history")
    job = totals.YearlyFrequency(spark, str(tmp_path / "job"))
    query = job.start(input_dir.stream, every="100 milliseconds")
    try:
        for magnitude, expected in [("5", [(1965, 1, 5, 5)]), ("NaN", [])]:
            input_dir.deliver([catalogs.record(1, magnitude=magnitude)])
            query.processAllAvailable()
            assert sorted_rows(job.result()) == expected
    finally:
        query.stop()


@pytest.mark.parametrize(
    ("job_type", "clean", "report"),
    [
        (
            alerts.CellRecordAlerts,
            history.located_quakes,
            alerts.stream_cell_record_alerts,
        ),
        (totals.LiveDepthProfile, history.finite_quakes, totals.stream_depth_profile),
    ],
)
def test_restarts_reuse_initial_history_snapshot(
    spark, run_with_stops, awkward_dir, job_type, clean, report
):
    quakes_df = clean(tables.read_history(spark, awkward_dir))
    get_history = vary_on_restart(quakes_df, quakes_df.limit(0))
    job = run_with_stops(
        lambda job_dir: job_type(get_history(), job_dir), catalogs.make_edge_case_feed()
    )
    assert_gives_batch_result(job, report, awkward_dir)


def test_streaming_scores_match_batch_scores_from_a_single_model(
    spark, run_with_stops, learnable_dir
):
    training_df = training_quakes(spark, learnable_dir)
    get_training_df = vary_on_restart(training_df, training_df.limit(0))
    job = run_with_stops(
        lambda job_dir: scoring.MagnitudeScorer(get_training_df(), job_dir),
        catalogs.make_learnable_feed(),
    )

    reports_df = recent_reports(
        spark, learnable_dir, F.to_date("fetched_at").alias("fetched_date")
    )
    scored_df = learning.score(
        learning.train_forest(training_df), reports_df.distinct()
    )
    assert_same_rows(job.predictions(), scored_df)
    daily_metrics_df = scored_df.groupBy("fetched_date").agg(
        F.count("*").alias("report_count"),
        F.avg("magnitude").alias("mean_magnitude"),
        F.avg("prediction").alias("mean_prediction"),
        rmse("prediction").alias("rmse"),
    )
    assert_same_rows(job.result(), daily_metrics_df)
    assert_same_rows(
        scoring.stream_magnitude_scoring(spark, learnable_dir), daily_metrics_df
    )


@pytest.mark.parametrize(
    ("job_type", "report"),
    [
        (sequences.SwarmSessions, sequences.stream_swarm_sessions),
        (sequences.AftershockWatch, sequences.stream_aftershock_watch),
    ],
)
def test_micro_batch_io_does_not_grow_with_history(
    spark, tmp_path, monkeypatch, job_type, report
):
    monkeypatch.setattr(changes, "FAN_IN", 10)
    input_dir = StreamInputDir(spark, tmp_path, "quake_feed")
    job = job_type(spark, str(tmp_path / "job"))
    all_rows, io_counts = [], []
    for batch_id in range(12):
        # The last two batches revisit the earliest dates; the first of the two triggers compaction.
        start = datetime(2024, 1, 1, 22) + timedelta(
            days=9 * (batch_id % 10), hours=batch_id // 10
        )
        origin_times = [start + timedelta(minutes=10 * n) for n in range(20)] + [
            start.replace(1990)
        ]
        rows = [
            catalogs.report(100 * batch_id + n, time=ts, mag=6)
            for n, ts in enumerate(origin_times)
        ]
        all_rows += rows
        input_dir.deliver(rows)
        io_counts.append(measure_io_rows(spark, lambda: job.catch_up(input_dir.stream)))
    for row_counts in zip(*io_counts):
        assert max(row_counts[5:10]) <= max(row_counts[1:5])
    assert_gives_batch_result(
        job, report, catalogs.write_tables(tmp_path, quake_feed=all_rows)
    )


def test_long_running_swarm_session_is_counted_incrementally(spark, tmp_path):
    def make_report(report_no, offset_minutes, event_id, mag=3):
        origin_time = datetime(2024, 1, 1) + timedelta(minutes=offset_minutes)
        return catalogs.report(report_no, time=origin_time, id=f"e{event_id}", mag=mag)

    input_dir = StreamInputDir(spark, tmp_path, "quake_feed")
    job = sequences.SwarmSessions(spark, str(tmp_path / "job"))
    # Two long swarms, ten hours apart, that share fifty events.
    swarms = [make_report(n, n, n) for n in range(20_000)]
    swarms += [make_report(20_000 + n, 20_600 + 50 * n, 19_950 + n) for n in range(100)]
    new_events = [make_report(30_000 + n, 7000 * n - 60, 30_000 + n) for n in range(3)]
    revision_only = [make_report(31_000, 9000, 5, mag=7)]
    merge_and_revision = [
        make_report(32_000, 20_300, 32_000),
        make_report(32_001, 10, 20_040),
    ]
    batches = [swarms, new_events, revision_only, merge_and_revision]
    rows_read = []
    for rows in batches:
        input_dir.deliver(rows)
        rows_read.append(
            measure_io_rows(spark, lambda: job.catch_up(input_dir.stream))[0]
        )
    assert rows_read[1] < 2000
    assert [swarm.event_count for swarm in job.result().collect()] == [20_054]
    data_dir = catalogs.write_tables(tmp_path, quake_feed=sum(batches, []))
    assert_gives_batch_result(job, sequences.stream_swarm_sessions, data_dir)


def test_backlog_is_rate_limited_and_rocksdb_holds_one_row_per_report(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_BATCH_BYTES_PER_CORE", 1)
    input_dir = StreamInputDir(spark, tmp_path, "quake_feed")
    job = cleaning.RecentEventsCleaner(spark)
    for first_report_no in (0, 20, 40):
        input_dir.deliver(
            [catalogs.report(first_report_no + n % 30) for n in range(50)]
        )
    query = job.start(input_dir.stream)
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [50, 50, 50]
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.numRowsTotal == job.result().count() == 70
    assert "rocksdbGetCount" in state_operator.customMetrics
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
