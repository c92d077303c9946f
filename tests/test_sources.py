"""Test CSV I/O, table stores, versioning and scratch storage."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.comparing import assert_same_rows, measure_io_rows, settings, sorted_rows
from tremora.errors import MissingColumnsError
from tremora.sources import changes, csv_files, filesystem, scratch
from tremora.sources.store import TableStore
from tremora.sources.tables import create_small_dataframe
from tremora.sources.versions import VersionedStore


def test_csv_round_trip_preserves_text(spark, tmp_path):
    texts = [
        " padded ",
        'a "quoted", word',
        "back\\slash\\",
        "Añasco 東京",
        "two\nlines",
        None,
    ]
    df = create_small_dataframe(
        spark, [(text, "next") for text in texts], "text string, other string"
    )
    csv_files.write_csv(df, str(tmp_path / "csv"))
    assert_same_rows(
        csv_files.read_csv(spark, str(tmp_path / "csv"), multiline=True), df
    )


@pytest.mark.parametrize(
    "field", ['"two\nlines"', '"say ""\n"" twice"', '5" of snow', '"a,""b"']
)
def test_csv_is_splittable_unless_it_has_a_quoted_newline(
    spark, tmp_path, caplog, field
):
    path = tmp_path / "input.csv"
    path.write_text(f"id,place,mag\n1,{field},5\n2,plain,6\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16"}):
        df = csv_files.read_csv(spark, str(path))
        assert sorted_rows(df.select("id", "mag")) == [("1", "5"), ("2", "6")]
        assert (
            (df.rdd.getNumPartitions() == 1)
            == ("input.csv" in caplog.text)
            == ("\n" in field)
        )


def test_read_csv_converts_headers_to_snake_case_and_reports_missing_columns(
    spark, tmp_path
):
    path = tmp_path / "input.csv"
    path.write_text("Depth Error,magType,ID\n1,mb,x\n")
    assert csv_files.read_csv(spark, str(path)).columns == [
        "depth_error",
        "mag_type",
        "id",
    ]
    with pytest.raises(
        MissingColumnsError, match=r"input.csv lacks the column\(s\) depth, mag;"
    ):
        csv_files.read_csv(spark, str(path), ["id", "depth", "mag"])


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_store_overwrites_table_and_drops_surrogate_key(spark, tmp_path, file_format):
    store = TableStore(spark, str(tmp_path), file_format)
    store.overwrite("numbers", spark.range(10))
    store.overwrite("numbers", spark.range(2).selectExpr("id", "uuid() AS _id"))
    assert sorted_rows(store.read("numbers")) == [(0,), (1,)]


def test_store_passes_table_name_as_data_source_option(spark, tmp_path):
    store = TableStore(spark, format="json", table_option="path")
    assert store.overwrite(str(tmp_path / "numbers"), spark.range(2)).count() == 2


def test_overwrite_removes_stale_partitions(spark, store):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        store.overwrite(
            "parts", spark.range(3).selectExpr("id", "id AS part"), ["part"]
        )
        actual_df = store.overwrite(
            "parts", spark.range(1).selectExpr("id", "id AS part"), ["part"]
        )
    assert sorted_rows(actual_df) == [(0, 0)]


def test_version_is_visible_only_after_commit(spark, tmp_path):
    versioned_store = VersionedStore(spark, str(tmp_path))
    assert versioned_store.latest() is None
    with versioned_store.commit("2024-Q1") as version:
        version.overwrite("numbers", spark.range(1))
    with pytest.raises(InterruptedError), versioned_store.commit("2024-Q2") as version:
        version.overwrite("numbers", spark.range(2))
        raise InterruptedError
    reopened_store = VersionedStore(spark, str(tmp_path))
    assert list(reopened_store.deliveries()) == ["2024-Q1"]
    assert reopened_store.latest().read("numbers").count() == 1


@pytest.mark.parametrize("label", ["first", "../elsewhere", ""])
def test_commit_rejects_duplicate_and_unsafe_labels(spark, tmp_path, label):
    versioned_store = VersionedStore(spark, str(tmp_path))
    with versioned_store.commit("first"):
        pass
    with pytest.raises(ValueError), versioned_store.commit(label):
        pass


def test_retention_expires_only_versions_from_current_writer(spark, tmp_path):
    with VersionedStore(spark, str(tmp_path)).commit("earlier-run") as version:
        version.overwrite("numbers", spark.range(1))
    versioned_store = VersionedStore(spark, str(tmp_path), keep=1)
    for label in "abc":
        with versioned_store.commit(label) as version:
            version.overwrite("numbers", spark.range(1))
    assert list(versioned_store.deliveries()) == ["earlier-run", "a", "b", "c"]
    assert len(list(tmp_path.glob("*/numbers"))) == 2
    assert versioned_store.outdated() == [
        versioned_store.deliveries()["earlier-run"].location
    ]


def test_change_log_compacts_files_and_counts_each_change_once(
    spark, tmp_path, monkeypatch
):
    def sum_ids(df):
        return df.selectExpr("sum(id) AS id")

    monkeypatch.setattr(changes, "FAN_IN", 2)
    versioned_store = VersionedStore(spark, str(tmp_path))
    change_log = changes.ChangeLog(versioned_store, "total", "id bigint", sum_ids)
    for n in range(7):
        with versioned_store.commit(str(n)) as version:
            change_df = create_small_dataframe(spark, [(2**n,)], "id bigint")
            assert sorted_rows(change_log.append(version, change_df)) == [(2**n,)]
        assert sorted_rows(change_log.rows()) == [(2 ** (n + 1) - 1,)]
        assert len(change_log.changes().inputFiles()) == 1 + n.bit_count()


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        files = scratch.materialize(outer_df).inputFiles()
    assert files and not any(filesystem.exists(spark, file) for file in files)
    assert outer_df.count() == scratch.materialize(outer_df).count() == 3


def test_materialized_partitions_are_read_independently(spark):
    df = spark.range(100).selectExpr("if(id % 50 = 0, 'rare', 'usual') AS kind", "id")
    with settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "1"}):
        rare_df, usual_df, absent_df = scratch.materialize_partitions(
            df, "kind", ["rare", "usual", "absent"]
        )
        assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "1"
    assert (sorted_rows(rare_df), usual_df.count(), absent_df.count()) == (
        [(0,), (50,)],
        98,
        0,
    )
    assert measure_io_rows(spark, rare_df.collect) == (2, 0)


def test_materialize_steps_keeps_only_input_and_final_tables(spark):
    files = []

    def increment_ids(df):
        incremented_df = scratch.materialize(df.selectExpr("id + 1 AS id"))
        files.extend([*df.inputFiles(), *incremented_df.inputFiles()])
        return incremented_df

    input_df = scratch.materialize(spark.range(3))
    assert sorted_rows(scratch.materialize_steps(input_df, [increment_ids] * 3)) == [
        (3,),
        (4,),
        (5,),
    ]
    assert {file for file in files if filesystem.exists(spark, file)} == set(
        input_df.inputFiles()
    )
    assert scratch.materialize_steps(input_df, []) is input_df


def test_checkpoint_dir_is_required_on_a_cluster():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.checkpoint_root(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert scratch.checkpoint_root(cluster_session) == "hdfs:///shared"


def test_scratch_tables_are_written_under_checkpoint_dir(spark):
    root = Path(scratch.checkpoint_root(spark).removeprefix("file:"))
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(root.as_uri()) for file in files)
