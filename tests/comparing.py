"""Helpers for comparing Spark results against equivalent DuckDB SQL queries."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tremora.sql import get_equivalent_sql, with_row_sets

TABLES = ("quake_history", "quake_feed", "download_lines", "seismic_zones", "map_views")


def require_env_dir(env_var: str) -> Path:
    """Return the directory set in ``env_var``, or skip the calling test if it is unset."""
    if env_var not in os.environ:
        pytest.skip(f"set {env_var} to run this test, as the README describes")
    return Path(os.environ[env_var])


def get_sample_dir(scale: str) -> str:
    """Return the directory of the shared sample tables for the given scale."""
    return str(require_env_dir("TEST_DATA_DIR") / scale)


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def measure_io_rows(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Run ``action`` and return its input and output row counts from Spark task metrics."""
    jvm_context = spark._jsc.sc()
    first_job_id = jvm_context.dagScheduler().nextJobId()
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, jvm_context.dagScheduler().nextJobId())
    )
    # Spark evicts skipped stages from the status store first; they process no rows.
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    attempts = [
        jvm_context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]
    return sum(a.inputRecords() for a in attempts), sum(
        a.outputRecords() for a in attempts
    )


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a standalone DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(query).to_arrow_table()


def query_typed_views(data_dir: str, query: str) -> pd.DataFrame:
    """Run a query against the typed views and return a pandas DataFrame."""
    return run_sql(data_dir, with_row_sets(query)).to_pandas()


def sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in ascending order."""
    return [tuple(row) for row in df.orderBy(*df.columns).collect()]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats to nine digits."""
    actual = _strip_timezones(actual)
    expected = _strip_timezones(expected)
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(
        sorted(_to_tuples(actual), key=_row_sort_key),
        sorted(_to_tuples(expected), key=_row_sort_key),
    ):
        assert all(map(_values_match, got, wanted)), f"{got} != {wanted}"


def assert_matches_sql(spark: SparkSession, report: Callable, data_dir: str) -> None:
    """Assert that a report returns the same result as its equivalent SQL query."""
    assert_same_rows(
        report(spark, data_dir), run_sql(data_dir, get_equivalent_sql(report))
    )


def _strip_timezones(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    column_types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, column_types)))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [
        str(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return got == wanted
