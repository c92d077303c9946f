"""Readers for the raw catalog tables, each stored as ``<name>.parquet`` (a file or directory).

Explicit schemas avoid a schema inference job and can be reused for streaming reads.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

HISTORY_SCHEMA = """
    record_no bigint, date string, time string, latitude string, longitude string, type string,
    depth string, depth_error string, depth_seismic_stations string, magnitude string,
    magnitude_type string, magnitude_error string, magnitude_seismic_stations string,
    azimuthal_gap string, root_mean_square string, id string, source string,
    location_source string, magnitude_source string, status string
"""
FEED_SCHEMA = """
    report_no bigint, fetched_at timestamp_ntz, time string, latitude string, longitude string,
    depth string, mag string, mag_type string, nst string, gap string, rms string, net string,
    id string, updated string, place string, type string, status string
"""
DOWNLOAD_LINES_SCHEMA = "file_id bigint, line_no bigint, line_text string"
ZONES_SCHEMA = """
    zone_id bigint, zone_name string, outline array<struct<longitude: double, latitude: double>>
"""
MAP_VIEWS_SCHEMA = """
    view_id bigint, view_name string, x_min double, x_max double, y_min double, y_max double
"""

_BATCH_BYTES_PER_CORE = 128 * 2**20


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical catalog: one row of raw strings per record, numbered by ``record_no``."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(
        f"{data_dir}/quake_history.parquet"
    )


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recent events feed: one row of raw strings per delivered event version."""
    return spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir}/quake_feed.parquet")


def read_download_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed CSV downloads: one row per line of each file."""
    return spark.read.schema(DOWNLOAD_LINES_SCHEMA).parquet(
        f"{data_dir}/download_lines.parquet"
    )


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the seismic zone polygons used for reporting."""
    return spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/seismic_zones.parquet")


def read_map_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bounding boxes of saved map views, in Web Mercator meters."""
    return spark.read.schema(MAP_VIEWS_SCHEMA).parquet(f"{data_dir}/map_views.parquet")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it does not require a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def stream_files(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Read the Parquet files under ``path`` as a stream.

    Micro-batches are capped at about one input split per core unless ``options`` sets a limit.
    """
    if "maxFilesPerTrigger" not in options:
        max_batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        options.setdefault("maxBytesPerTrigger", str(max_batch_bytes))
    return spark.readStream.schema(schema).options(**options).parquet(path)


def stream_history(spark: SparkSession, data_dir: str, **options: str) -> DataFrame:
    """Read the historical catalog as a file stream."""
    path = _parquet_glob(data_dir, "quake_history")
    return stream_files(spark, path, HISTORY_SCHEMA, **options)


def stream_feed(spark: SparkSession, data_dir: str, **options: str) -> DataFrame:
    """Read the feed as a file stream."""
    path = _parquet_glob(data_dir, "quake_feed")
    return stream_files(spark, path, FEED_SCHEMA, **options)


def _parquet_glob(data_dir: str, name: str) -> str:
    # The file stream source rejects a single file path but accepts a glob that matches it.
    return f"{data_dir}/{{{name}}}.parquet"
