"""End-to-end tests for the ETL and dashboard jobs, from CSV files to stored tables."""

import logging
import math
from pathlib import Path

import pytest

from tests.brute_force import rms
from tests.comparing import query_typed_views, assert_same_rows, sorted_rows
from tremora.errors import EmptyInputError, MissingColumnsError
from tremora.plans.batch import dashboard, etl
from tremora.sources.store import TableStore

# Synthetic records, most of them deliberately incomplete or malformed.
HISTORY_CSV = """\
Date,Time,Latitude,Longitude,Type,Depth,Depth Error,Magnitude,ID
02/01/1965,13:44:18,19.246,145.616,Earthquake,131.6,,6.0,A
04/01/1965,,1.863,127.352,,80,,5.8,B
"05/01/1965", x ,-20.579,-173.972,"","20",,6.2,C
08/01/1966,a,-59.076,-23.557,Earthquake,15,,5.8,D
09/01/1966,a,11.938,126.427,Earthquake,,,,E
bad,a,11.938,126.427,Earthquake,15,,9.9,F
02/01/1967,a,11.938,126.427,Earthquake,15,,,G
13/01/1968,a,90,0,Earthquake,Infinity,,7.0,H
"""
RECENT_CSV = """\
place,time,latitude,longitude,depth,mag
"3 km N of ""Añasco"", PR",2024-01-01T00:00:00.000Z,18.3,-67.1,12,5.0
,whenever, 10 ,2e1,100,7.0
,,10,20,100,7.0
,2024-01-01T00:00:00.000Z,10,20,100,"6,0"
,2024-01-01T00:00:00.000Z,10,20,Infinity,6.0
"""


def write_inputs(
    input_dir: Path, history: str = HISTORY_CSV, recent: str = RECENT_CSV
) -> tuple[str, str]:
    (input_dir / "history.csv").write_text(history, encoding="utf-8")
    (input_dir / "recent.csv").write_text(recent, encoding="utf-8")
    return str(input_dir / "history.csv"), str(input_dir / "recent.csv")


def list_store_files(store: TableStore) -> set[Path]:
    return set(Path(store.location).rglob("*"))


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> TableStore:
    base_dir = tmp_path_factory.mktemp("loaded")
    store = TableStore(spark, str(base_dir / "store"))
    etl.run_etl(*write_inputs(base_dir), store)
    return store


def test_cleaned_table_contains_only_complete_records(loaded):
    assert sorted_rows(loaded.read(etl.QUAKES_TABLE)) == [
        ("02/01/1965", 19.246, 145.616, "Earthquake", 131.6, 6.0, "A", 1965),
        ("08/01/1966", -59.076, -23.557, "Earthquake", 15.0, 5.8, "D", 1966),
        ("13/01/1968", 90.0, 0.0, "Earthquake", math.inf, 7.0, "H", 1968),
    ]


def test_yearly_counts_include_incomplete_records(loaded):
    expected = [(1965, 3, 6.0, 6.2), (1966, 2, 5.8, 5.8), (1968, 1, 7.0, 7.0)]
    assert sorted_rows(loaded.read(etl.FREQUENCY_TABLE)) == expected


def test_predictions_include_year_and_overall_rmse(loaded):
    predictions = loaded.read(etl.PREDICTIONS_TABLE).toPandas().sort_values("latitude")
    assert list(predictions.latitude) == [10, 18.3] and set(predictions.year) == {2024}
    assert predictions.prediction_magnitude.between(5.8, 6.0).all()
    assert list(predictions.rmse) == pytest.approx(
        [rms(predictions.prediction_magnitude - [7, 5])] * 2
    )


def test_rerun_after_partial_failure_matches_clean_run(
    loaded, store, tmp_path, monkeypatch, caplog
):
    original_overwrite = TableStore.overwrite

    def fail_on_predictions_write(self, name, df, *args):
        if name == etl.PREDICTIONS_TABLE:
            raise InterruptedError
        return original_overwrite(self, name, df, *args)

    caplog.set_level(logging.INFO, "tremora")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableStore, "overwrite", fail_on_predictions_write)
        etl.run_etl(*write_inputs(tmp_path, HISTORY_CSV.replace("196", "197")), store)
    assert "failed" in caplog.text
    etl.run_etl(*write_inputs(tmp_path), store)
    assert "RMSE" in caplog.text
    for table in (etl.QUAKES_TABLE, etl.FREQUENCY_TABLE, etl.PREDICTIONS_TABLE):
        assert_same_rows(store.read(table), loaded.read(table))


@pytest.mark.parametrize(
    ("inputs", "error", "message"),
    [
        (
            {"history": HISTORY_CSV.replace("Magnitude", "Size")},
            MissingColumnsError,
            "magnitude",
        ),
        ({"recent": RECENT_CSV.replace(",mag", ",size")}, MissingColumnsError, "mag"),
        (
            {"history": HISTORY_CSV.replace("Earthquake", "")},
            EmptyInputError,
            "nothing to train on",
        ),
        ({"recent": RECENT_CSV.splitlines()[0]}, EmptyInputError, "nothing to score"),
    ],
)
def test_invalid_input_fails_before_any_table_is_written(
    loaded, tmp_path, inputs, error, message
):
    files_before = list_store_files(loaded)
    with pytest.raises(error, match=message):
        etl.run_etl(*write_inputs(tmp_path, **inputs), loaded)
    assert list_store_files(loaded) == files_before


def test_date_pattern_is_configurable(spark, store, tmp_path):
    history_df = etl.read_history_csv(spark, write_inputs(tmp_path)[0])
    quakes_df = etl.load_quakes(
        history_df, store, etl.EtlSettings(date_pattern="MM/dd/yyyy")
    )
    assert sorted_rows(quakes_df.select("id")) == [("A",), ("D",)]


def test_store_summary_reports_row_counts_and_year_ranges(loaded):
    summary_df = etl.summarize_store(loaded).drop("mean_magnitude", "rmse")
    assert sorted_rows(summary_df) == [
        ("prediction_results", 2, 2024, 2024),
        ("quakes", 3, 1965, 1968),
        ("quakes_freq", 3, 1965, 1968),
    ]


def test_dashboard_job_writes_datasets_without_modifying_source_store(loaded, store):
    files_before = list_store_files(loaded)
    dashboard.run_dashboard(loaded, store)
    assert list_store_files(loaded) == files_before
    markers = store.read("map").toPandas()
    assert markers.groupby("layer").size().to_dict() == {
        "historical": 3,
        "predicted": 2,
    }
    assert markers.y.isna().sum() == 1 and (markers.mag_size == 4 * markers.mag).all()
    assert [row.year for row in store.read("trend").collect()] == sorted(
        [1965, 1966, 1968] * 2
    )
    assert sorted_rows(store.read("depth")) == [
        (0, 15.0, 5.8, 1, 5.8, 6.0),
        (19, 131.6, 6.0, 1, 5.8, 6.0),
    ]


def test_dashboard_accepts_title_case_column_names_and_surrogate_keys(loaded, store):
    for table in (etl.QUAKES_TABLE, etl.FREQUENCY_TABLE, etl.PREDICTIONS_TABLE):
        df = loaded.read(table)
        display_names = (
            name.replace("_", " ").title().replace("Avg", "AVG") for name in df.columns
        )
        df.toDF(*display_names).selectExpr("uuid() AS _id", "*").write.parquet(
            store.path(table)
        )
    expected = dashboard.chart_datasets(loaded)
    for name, df in dashboard.chart_datasets(store).items():
        assert_same_rows(df, expected[name])


def test_dashboard_summary_matches_reference_on_dirty_data(spark, learnable_dir):
    summary = (
        dashboard.dashboard_datasets(spark, learnable_dir)
        .toPandas()
        .set_index("dataset")
    )
    magnitudes = query_typed_views(
        learnable_dir, "SELECT magnitude FROM complete_quakes"
    ).magnitude
    assert list(summary.loc["map_historical"]) == [
        len(magnitudes),
        magnitudes.min(),
        magnitudes.max(),
    ]
    assert summary.row_count["map_predicted"] == len(
        query_typed_views(learnable_dir, "FROM scorable_reports")
    )
    assert summary.row_count["trend"] == 2 * len(
        query_typed_views(learnable_dir, "FROM yearly_table")
    )
    assert summary.row_count["depth"] == 20
    assert (summary.low >= magnitudes.min()).all() and (
        summary.high <= magnitudes.max()
    ).all()


def test_both_map_layers_preserve_all_rows(spark, learnable_dir):
    markers = (
        dashboard.map_layers(spark, learnable_dir)
        .orderBy("layer", "source_no")
        .toPandas()
    )
    expected = query_typed_views(
        learnable_dir,
        """SELECT *, 6378137 * radians(longitude) AS x, CASE WHEN abs(latitude) < 90
                     THEN 6378137 * asinh(tan(radians(latitude))) END AS y
           FROM (SELECT 'historical' AS layer, record_no AS source_no, year, latitude, longitude
                 FROM complete_quakes UNION ALL
                 SELECT 'predicted', report_no, 2024, latitude, longitude FROM scorable_reports)""",
    ).sort_values(["layer", "source_no"])
    for column in ("layer", "source_no", "year", "x", "y"):
        assert list(markers[column]) == pytest.approx(
            list(expected[column]), nan_ok=True
        )
    assert (markers.mag_size == 4 * markers.mag).all()
