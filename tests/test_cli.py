"""End-to-end tests for each CLI command, from arguments to output tables."""

from pathlib import Path

import pytest

from tests.comparing import query_typed_views
from tests.test_batch_jobs import write_inputs
from tremora import cli
from tremora.reports import reports
from tremora.sources.versions import VersionedStore
from tremora.streaming.totals import LiveDepthProfile


@pytest.fixture
def run(spark):
    """Return a function that runs a CLI command in the test Spark session."""
    return lambda command: cli.main(command.split())


def test_every_report_is_listed(capsys):
    assert cli.main(["list"]) == 0
    assert set(reports()) <= set(capsys.readouterr().out.split())


def test_every_report_is_documented():
    text = (Path(__file__).parents[1] / "docs" / "reports.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in reports() if f"`{name}`" not in text] == []


def test_dashboard_reads_etl_output(spark, run, tmp_path):
    history_path, recent_path = write_inputs(tmp_path)
    store_args = (
        f"--store {tmp_path}/store --format orc --option compression=zlib --titles"
    )
    assert (
        run(
            f"etl --history {history_path} --recent {recent_path} {store_args} --prediction-year 2030"
        )
        == 0
    )
    assert (
        run(f"dashboard {store_args} --output {tmp_path}/charts --output-format json")
        == 0
    )
    markers_df = spark.read.json(f"{tmp_path}/charts/map")
    assert sorted(row.year for row in markers_df.collect()) == [
        1965,
        1966,
        1968,
        2030,
        2030,
    ]


def test_etl_partitions_cleaned_table_by_year(run, tmp_path):
    history_path, recent_path = write_inputs(tmp_path)
    assert (
        run(
            f"etl --history {history_path} --recent {recent_path} --store {tmp_path} --by-year"
        )
        == 0
    )
    partitions = sorted(path.name for path in tmp_path.glob("quakes/year=*"))
    assert partitions == ["year=1965", "year=1966", "year=1968"]


def test_invalid_input_logs_error_and_exits_nonzero(run, tmp_path, caplog):
    history_path, _ = write_inputs(tmp_path)
    assert (
        run(
            f"etl --history {history_path} --recent {history_path} --store {tmp_path}/store"
        )
        == 1
    )
    assert "lacks the column(s) mag" in caplog.text


def test_report_writes_to_new_directory(spark, run, awkward_dir, tmp_path):
    assert (
        run(
            f"report depth_magnitude_heatmap --data {awkward_dir} --output {tmp_path}/out"
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 400


def test_ingest_loads_valid_file_and_rejects_invalid_file(run, store, tmp_path):
    write_inputs(tmp_path)
    assert run(f"ingest --files {tmp_path}/*.csv --store {store.location}") == 0
    assert store.read("recent_events").count() == 3
    (rejected,) = (
        store.read("rejected_files").join(store.read("file_audit"), "file_id").collect()
    )
    assert (
        rejected.file_path.endswith("history.csv")
        and rejected.reason == "missing_columns:mag"
    )


@pytest.mark.parametrize(
    ("choice", "table"),
    [
        ("quarantine", "quakes_quarantine"),
        ("downloads", "recent_events"),
        ("versions", "event_versions"),
        ("tiles", "map_tiles"),
        ("scales", "moment_magnitudes"),
    ],
)
def test_publish_writes_selected_table(run, awkward_dir, store, choice, table):
    assert run(f"publish {choice} --data {awkward_dir} --store {store.location}") == 0
    assert not store.read(table).isEmpty()


def test_deliver_applies_quarterly_and_labeled_batches(
    spark, run, learnable_dir, awkward_dir, tmp_path
):
    command = f"deliver catalog --data {learnable_dir} --location {tmp_path}"
    assert (
        run(command)
        == run(f"{command} --delivery extra {awkward_dir}/quake_feed.parquet")
        == 0
    )
    applied = VersionedStore(spark, str(tmp_path)).deliveries()
    assert list(applied) == ["history", "2024-Q1", "extra"]


def test_fill_imputes_magnitudes_with_trained_model(
    run, learnable_dir, store, tmp_path
):
    model_args = f"--data {learnable_dir} --model {tmp_path}/model"
    assert (
        run(f"train {model_args} --trees 3")
        == run(f"fill {model_args} --store {store.location}")
        == 0
    )
    assert not store.read("estimated_magnitudes").isEmpty()


def test_retrain_saves_one_version_per_quarter(spark, run, learnable_dir, tmp_path):
    assert run(f"retrain --data {learnable_dir} --location {tmp_path} --trees 3") == 0
    assert list(VersionedStore(spark, str(tmp_path)).deliveries()) == ["2024-01-01"]


def test_stream_stops_after_processing_available_data(
    spark, run, awkward_dir, tmp_path
):
    path_args = f"--data {awkward_dir} --location {tmp_path}"
    assert run(f"stream depth-profile {path_args} --max-files 1") == 0
    profile = LiveDepthProfile(spark.range(0), str(tmp_path)).result().toPandas()
    input_reports = query_typed_views(awkward_dir, "FROM scorable_reports")
    assert profile.report_count.sum() == input_reports.report_no.nunique()
