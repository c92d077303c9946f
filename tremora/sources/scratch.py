"""Intermediate tables in the cluster's shared checkpoint directory.

Scratch tables survive executor loss, truncate the lineage of iterative jobs, and give the optimizer
accurate size statistics. Each application gets its own directory, which is deleted on exit.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tremora.sources import filesystem

_MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_ROW_GROUP_BYTES = 128 * 2**20

_application_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path, valid until the application or current :func:`scratch_scope` exits."""
    return f"{_scope_folder.get() or _get_or_create_application_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created within the context.

    Long-running applications should wrap each unit of work in a scope and write its results
    elsewhere before the scope exits.
    """
    with filesystem.temporary_folder(
        spark, _get_or_create_application_folder(spark)
    ) as scope_dir:
        token = _scope_folder.set(scope_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once."""
    return _write_and_reload(df, scratch_path(df.sparkSession, "table"), compression)


def materialize_partitions(
    df: DataFrame, column: str, values: Sequence[str]
) -> list[DataFrame]:
    """Materialize ``df`` partitioned by ``column`` and return a DataFrame for each of ``values``.

    Intended for a small number of values. Each result scans only its own partition. Concurrent
    output writers are enabled during the write, since Spark would otherwise sort by ``column``.
    Row groups are sized so that all open files together buffer no more than a single file would.
    """
    spark = df.sparkSession
    path = scratch_path(df.sparkSession, "table")
    write_options = {
        "parquet.enable.dictionary": "false",
        "parquet.block.size": _ROW_GROUP_BYTES // len(values),
    }
    previous_max_writers = spark.conf.get(_MAX_CONCURRENT_WRITERS_KEY)
    # Allow one extra writer: Spark falls back to sorting as soon as the limit is reached.
    spark.conf.set(_MAX_CONCURRENT_WRITERS_KEY, len(values) + 1)
    try:
        df.write.options(**write_options).partitionBy(column).parquet(path)
    finally:
        spark.conf.set(_MAX_CONCURRENT_WRITERS_KEY, previous_max_writers)
    stored_df = spark.read.schema(df.schema).parquet(path)
    return [
        stored_df.filter(stored_df[column] == value).drop(column) for value in values
    ]


def materialize_steps(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply ``steps`` in order, materializing each result, and return the final DataFrame.

    Once a step's result is written, its scratch tables and the previous result are deleted, so peak
    storage depends on the largest step, not the number of steps. The input ``df`` is left intact.
    """
    spark, paths = df.sparkSession, []
    for step in steps:
        paths.append(scratch_path(spark, "table"))
        with scratch_scope(spark):
            df = _write_and_reload(step(df), paths[-1])
        if len(paths) > 1:
            fs, hadoop_path = filesystem.get_filesystem_and_path(spark, paths.pop(0))
            fs.delete(hadoop_path, True)
    return df


def _write_and_reload(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    # Intermediate data is mostly keys and coordinates, so dictionary encoding only adds overhead.
    df.write.option("parquet.enable.dictionary", "false").parquet(
        path, compression=compression
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_or_create_application_folder(spark: SparkSession) -> str:
    with _lock:
        root = checkpoint_root(spark).rstrip("/")
        key = (spark.sparkContext.applicationId, root)
        if key not in _application_folders:
            _application_folders[key] = filesystem.make_application_folder(spark, root)
        return _application_folders[key]
