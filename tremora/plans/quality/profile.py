"""Profile raw string columns for completeness, cardinality and numeric content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.functions import parsing
from tremora.sources.tables import read_feed, read_history

_DECIMAL_PATTERN = r"^\s*[+-]?[\d.]+([eE][+-]?\d+)?[dDfF]?\s*\z"


def profile_text_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row of exact statistics per string column, computed in a single scan.

    Values are pre-aggregated, so a frequent value is shuffled once per task and parsed only once.
    """
    column_names = [name for name, dtype in df.dtypes if dtype == "string"]
    values = df.select(
        F.posexplode(F.array(*column_names)).alias("place", "text"), F.lit(1).alias("n")
    )
    # A zero-count row per column keeps every column in the result when the table is empty.
    placeholders = df.sparkSession.range(0, len(column_names), 1, 1).selectExpr(
        "int(id)", "NULL", "0"
    )
    # Pre-filter with a regex: failed casts are slow, and most values are clearly not numeric.
    numeric_text = F.when(F.col("text").rlike(_DECIMAL_PATTERN), F.col("text"))
    return (
        values.union(placeholders)
        .groupBy("place", "text")
        .agg(F.sum("n").alias("n"))
        .withColumn("numeric_text", numeric_text)
        .withColumn("value", parsing.parse_finite_number("numeric_text"))
        .groupBy("place")
        .agg(
            F.lit(table_name).alias("table_name"),
            F.get(F.lit(column_names), "place").alias("column_name"),
            F.expr("sum(n) AS row_count"),
            F.expr("sum(if(text <> '', 0, n)) AS missing_count"),
            F.expr("count_if(text <> '') AS distinct_count"),
            F.expr("max(length(text)) AS max_length"),
            F.expr("sum(if(value IS NULL, 0, n)) AS finite_count"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
        )
        .drop("place")
    )


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both inputs' string columns to assess data loss from casting and dropping nulls."""
    return profile_text_columns(read_history(spark, data_dir), "quake_history").union(
        profile_text_columns(read_feed(spark, data_dir), "quake_feed")
    )
