"""Tests that data quality jobs quarantine invalid records with a reason and lose no data."""

from tests import catalogs
from tests.comparing import assert_same_rows, settings, sorted_rows
from tremora.plans.batch import etl
from tremora.plans.quality import downloads, records
from tremora.sources.tables import read_download_lines, read_history


def test_each_record_is_cleaned_or_quarantined_with_raw_values(
    spark, store, awkward_dir
):
    raw_df = read_history(spark, awkward_dir)
    cleaned_df = etl.load_quakes(raw_df, store)
    records.quarantine_records(raw_df, store)
    quarantined_df = store.read(records.QUARANTINE_TABLE)
    assert_same_rows(
        quarantined_df.select(*raw_df.columns),
        raw_df.join(cleaned_df, "record_no", "left_anti"),
    )


def test_rejected_record_lists_all_validation_errors(spark):
    # Deliberately corrupted for the test.
    invalid_record = catalogs.record(
        1, date="2/1/1965", depth="NaN", magnitude="", type=" "
    )
    rejected_df = records.rejected_records(
        catalogs.make_history_df(spark, invalid_record, catalogs.record(2))
    )
    assert sorted_rows(rejected_df.select("record_no", "reasons", "fault_count")) == [
        (1, "date:malformed,depth:nan,magnitude:missing", 3)
    ]


def test_line_numbers_follow_file_order_across_partitions(spark, tmp_path):
    files = {
        "long.csv": [f"line {n}" * (n % 3) for n in range(500)],
        "short.csv": ["only line"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        numbered_df = downloads.read_files_by_line(spark, str(tmp_path))
    assert sorted_rows(numbered_df.drop("file_id")) == [
        (f"file:{tmp_path / name}", line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def test_rejected_files_and_lines_are_quarantined_with_reasons(
    spark, store, awkward_dir
):
    lines_df = read_download_lines(spark, awkward_dir)
    accepted_df = downloads.ingest_downloads(lines_df, store)
    rejected_df = store.read(downloads.REJECTED_LINES_TABLE)
    key_cols = ("file_id", "line_no")
    assert_same_rows(
        accepted_df.select(*key_cols)
        .union(rejected_df.select(*key_cols))
        .filter("line_no > 1"),
        lines_df.select(*key_cols).filter("line_no > 1"),
    )
    assert dict(
        store.read(downloads.REJECTED_FILES_TABLE).select("file_id", "reason").collect()
    ) == {
        3: "missing_columns:latitude,mag",
        8: "missing_columns:time,latitude,longitude,depth,mag",
        **dict.fromkeys([4, 5, 6, 99], "unreadable_header"),
    }
    assert {row.reason for row in rejected_df.filter("file_id = 0").collect()} == {
        "depth:missing,mag:missing",
        "time:missing",
        "depth:nan,mag:malformed",
        "bad_quotes",
        "blank_line",
        "repeated_header",
    }
