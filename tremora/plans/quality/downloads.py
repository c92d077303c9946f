"""Audit and ingest raw CSV downloads whose headers differ from file to file.

The input has one row per line. Each line is joined to its file's header and parsed independently,
so even a very large file is never collected into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.functions import parsing
from tremora.functions.csv_lines import is_well_quoted, split_raw_fields, unquoted
from tremora.operators import feed
from tremora.operators.columns import with_columns_once
from tremora.operators.joins import join_lookup
from tremora.operators.ordered import row_number, scan
from tremora.sources.scratch import materialize
from tremora.sources.store import TableStore
from tremora.sources.tables import read_download_lines

ACCEPTED_TABLE = "recent_events"
FILE_AUDIT_TABLE = "file_audit"
REJECTED_FILES_TABLE = "rejected_files"
REJECTED_LINES_TABLE = "rejected_lines"

_REQUIRED_COLUMNS = tuple(feed.HISTORICAL_NAMES)
_SELECTED_COLUMNS = (*_REQUIRED_COLUMNS, "place")
_LINE_KINDS = {
    "blank_lines": "nvl(line_text, '') = ''",
    "repeated_headers": "line_text = header",
    "bad_quote_lines": "NOT well_quoted",
    "short_lines": "size(fields) < header_fields",
    "long_lines": "size(fields) > header_fields",
    "good_lines": "true",
}


def read_files_by_line(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under ``path`` as numbered lines.

    ``file_id`` is a hash of ``file_path``. Large files are read and numbered in parallel.
    """
    lines = spark.read.text(path).select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line_text"),
    )
    numbered = scan(
        lines, ["file_id"], ["file_block_start", "read_order"], line_no=row_number()
    )
    return numbered.select("file_id", "file_path", "line_no", "line_text")


def read_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header text, field count and the index of each selected column.

    Files without a line 1 are omitted. An empty or badly quoted header has zero fields.
    """
    without_bom = F.regexp_replace("line_text", "^\N{BYTE ORDER MARK}", "")
    first_lines = lines.filter("line_no = 1").select(
        "file_id", without_bom.alias("line_text")
    )
    missing_sql = ", ".join(
        f"if({name}_at < 0, '{name}', NULL)" for name in _REQUIRED_COLUMNS
    )
    column_names = F.transform("fields", lambda field: F.lower(unquoted(field)))
    is_readable = F.expr("line_text <> '' AND well_quoted")
    return (
        _with_fields(first_lines)
        .withColumn("names", F.when(is_readable, column_names).otherwise(F.array()))
        .selectExpr(
            "file_id",
            "line_text AS header",
            "size(names) AS header_fields",
            *(
                f"int(array_position(names, '{name}')) - 1 AS {name}_at"
                for name in _SELECTED_COLUMNS
            ),
        )
        .selectExpr("*", f"concat_ws(',', {missing_sql}) AS missing_columns")
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Report each file's missing columns and count its non-header lines by category."""
    cases = " ".join(
        f"WHEN {condition} THEN '{kind}'" for kind, condition in _LINE_KINDS.items()
    )
    return (
        _with_fields(_with_headers(lines))
        .withColumn("kind", F.expr(f"CASE WHEN line_no <= 1 THEN 'header' {cases} END"))
        .groupBy("file_id", "header_fields", "missing_columns")
        .agg(*(F.count_if(F.col("kind") == kind).alias(kind) for kind in _LINE_KINDS))
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse all lines except valid headers into typed rows, with a ``reason`` on rejected ones.

    ``file_fault`` is set on all lines of a file whose header is invalid.
    """
    file_error_sql = """CASE WHEN header_fields = 0 THEN 'unreadable_header'
                         WHEN missing_columns <> '' THEN 'missing_columns:' || missing_columns
                    END"""
    reason_sql = """CASE WHEN file_fault IS NOT NULL THEN file_fault
                     WHEN nvl(line_text, '') = '' THEN 'blank_line'
                     WHEN line_text = header THEN 'repeated_header'
                     WHEN NOT well_quoted THEN 'bad_quotes'
                     WHEN faults <> '' THEN faults
                END"""
    body_lines = (
        _with_headers(lines)
        .withColumn("file_fault", F.expr(file_error_sql))
        .filter("line_no > 1 OR file_fault IS NOT NULL")
    )
    raw_columns = {
        name: unquoted(F.get("fields", f"{name}_at")) for name in _SELECTED_COLUMNS
    }
    return (
        with_columns_once(_with_fields(body_lines), raw_columns)
        .withColumn("faults", feed.rejection_reasons())
        .withColumn("reason", F.expr(reason_sql))
        .select(
            "file_id",
            "line_no",
            F.col("time").alias("date"),
            *(
                parsing.parse_number(raw_name).alias(name)
                for name, raw_name in feed.MEASURE_COLUMNS.items()
            ),
            "place",
            "reason",
            "file_fault",
            F.expr("if(reason IS NULL, NULL, line_text) AS line_text"),
        )
    )


def ingest_downloads(lines: DataFrame, store: TableStore) -> DataFrame:
    """Overwrite the table of accepted events and both quarantine tables; return the events."""
    parsed = materialize(parse_lines(lines))
    rejected = parsed.filter("reason IS NOT NULL")
    rejected_files = rejected.filter("file_fault IS NOT NULL").groupBy(
        "file_id", "reason"
    )
    tables = {
        ACCEPTED_TABLE: parsed.filter("reason IS NULL").drop(
            "reason", "file_fault", "line_text"
        ),
        REJECTED_FILES_TABLE: rejected_files.agg(F.count("*").alias("line_count")),
        REJECTED_LINES_TABLE: rejected.select(
            "file_id", "line_no", "line_text", "reason"
        ),
    }
    return store.overwrite_all(tables)[ACCEPTED_TABLE]


def ingest_files(path: str, store: TableStore) -> DataFrame:
    """Ingest the files under ``path`` and write an audit table that includes each file's path."""
    lines = materialize(read_files_by_line(store.spark, path))
    file_paths = lines.filter("line_no = 1").select("file_id", "file_path")
    store.overwrite(FILE_AUDIT_TABLE, file_paths.join(audit_files(lines), "file_id"))
    return ingest_downloads(lines, store)


def download_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the header and line structure of each download before ingestion."""
    return audit_files(read_download_lines(spark, data_dir))


def download_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all downloads into one typed table of recent events, quarantining invalid input."""
    return ingest_downloads(
        read_download_lines(spark, data_dir), TableStore.temporary(spark)
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    split_lines = with_columns_once(lines, {"fields": split_raw_fields("line_text")})
    return split_lines.withColumn("well_quoted", is_well_quoted("line_text", "fields"))


def _with_headers(lines: DataFrame) -> DataFrame:
    joined = join_lookup(lines, materialize(read_headers(lines)), ["file_id"], "left")
    return joined.fillna(
        {"header_fields": 0, "missing_columns": ",".join(_REQUIRED_COLUMNS)}
    )
