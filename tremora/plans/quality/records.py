"""Data quality checks that explain which historical records cleaning drops or keeps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.functions import parsing
from tremora.functions.faults import (
    day_fault,
    format_validation_errors,
    number_fault,
    text_fault,
)
from tremora.operators import history
from tremora.sources.store import TableStore
from tremora.sources.tables import read_history

QUARANTINE_TABLE = "quakes_quarantine"
# Placeholder depths, in km, that networks report when they cannot resolve the actual depth.
DEFAULT_DEPTHS = (10, 33)


def rejected_records(records: DataFrame) -> DataFrame:
    """Return raw records dropped by cleaning, with ``reasons`` like ``date:malformed,id:missing``."""
    validation_errors = format_validation_errors(
        date=day_fault,
        latitude=number_fault,
        longitude=number_fault,
        type=text_fault,
        depth=number_fault,
        magnitude=number_fault,
        magnitude_type=text_fault,
        id=text_fault,
    )
    return (
        records.filter(~history.is_complete())
        .withColumn("reasons", validation_errors)
        .withColumn("fault_count", F.size(F.split("reasons", ",")))
    )


def quarantine_records(records: DataFrame, store: TableStore) -> DataFrame:
    """Overwrite the quarantine table with the :func:`rejected_records`, and return it."""
    return store.overwrite(QUARANTINE_TABLE, rejected_records(records))


def recover_origin_times(records: DataFrame) -> DataFrame:
    """Parse origin times leniently, accepting unpadded or month-first dates and ISO timestamps.

    Day-first parsing takes precedence; ``ambiguous`` flags dates that also parse month-first to a
    different date.
    """

    def parse_slash_date(month_index: int, day_index: int) -> Column:
        return F.expr(
            f"try_cast(concat_ws('-', parts[2], parts[{month_index}], parts[{day_index}]) AS date)"
        )

    is_slash_date = r"date RLIKE r'^\d\d?/\d\d?/(?!0000)\d{4}\z'"
    parsed = (
        records.selectExpr("record_no", "trim(date) AS date", "trim(time) AS time")
        .withColumn("parts", F.expr(f"if({is_slash_date}, split(date, '/'), NULL)"))
        .select(
            "record_no",
            F.when(
                F.expr("int(parts[1]) <= 12"),
                parse_slash_date(month_index=1, day_index=0),
            ).alias("day_first"),
            F.when(
                F.expr("int(parts[0]) <= 12"),
                parse_slash_date(month_index=0, day_index=1),
            ).alias("month_first"),
            parsing.parse_iso_timestamp("date").alias("iso"),
            F.when(
                parsing.is_valid_time("time"), parsing.parse_second_of_day("time")
            ).alias("clock"),
        )
    )
    date_format_sql = """CASE WHEN day_first IS NOT NULL THEN 'day_first'
                        WHEN month_first IS NOT NULL THEN 'month_first'
                        WHEN iso IS NOT NULL THEN 'iso'
                        ELSE 'none' END"""
    midnight_seconds = (
        f"unix_date(coalesce(day_first, month_first)) * {parsing.SECONDS_PER_DAY}L"
    )
    return parsed.select(
        "record_no",
        F.expr(date_format_sql).alias("date_form"),
        F.coalesce("day_first", "month_first", parsing.to_utc_date("iso")).alias(
            "origin_date"
        ),
        F.expr(
            f"coalesce(iso, timestamp_seconds({midnight_seconds} + clock)) AS origin_time"
        ),
        F.expr("(day_first <> month_first) IS TRUE AS ambiguous"),
    )


def reconcile_years(dated_records: DataFrame) -> DataFrame:
    """Break down each year's count into rows kept by cleaning and rows dropped, by reason."""
    missing_position = " OR ".join(
        f"nanvl({name}, NULL) IS NULL" for name in history.MEASURES[:3]
    )
    has_labels = " AND ".join(f"{name} <> ''" for name in history.LABELS)
    outcome_sql = f"""CASE WHEN nanvl(magnitude, NULL) IS NULL THEN 'lost_magnitude'
                    WHEN {missing_position} THEN 'lost_position'
                    WHEN {has_labels} THEN 'clean_rows'
                    ELSE 'lost_labels' END"""
    outcomes = ("lost_magnitude", "lost_position", "lost_labels", "clean_rows")
    return (
        dated_records.withColumn("fate", F.expr(outcome_sql))
        .groupBy("year")
        .agg(
            F.expr("count(*) AS counted_rows"),
            *(F.expr(f"count_if(fate = '{name}') AS {name}") for name in outcomes),
            F.expr("nanvl(avg(magnitude), NULL) IS NOT NULL AS in_frequency_table"),
        )
    )


def find_out_of_range_records(quakes: DataFrame) -> DataFrame:
    """Find cleaned records with an infinite measure, or coordinates out of range or on a pole."""
    checks = {
        "infinite": ~parsing.all_finite(*history.MEASURES),
        "latitude_range": F.expr("abs(latitude) > 90"),
        "pole": F.expr("abs(latitude) = 90"),
        "longitude_range": F.expr("abs(longitude) > 180"),
    }
    failed_checks = F.concat_ws(
        ",", *(F.when(failed, name) for name, failed in checks.items())
    )
    return quakes.select(
        "record_no", failed_checks.alias("problems"), "latitude", "longitude"
    ).filter("problems <> ''")


def default_depths_by_network(quakes: DataFrame) -> DataFrame:
    """Compute the share of default depths per network and decade.

    Also returns the mean depth with and without the defaults.
    """
    is_default = F.col("depth").isin(*DEFAULT_DEPTHS)
    return quakes.groupBy(history.source_name(), history.decade()).agg(
        F.count("*").alias("quake_count"),
        F.avg(is_default.cast("int")).alias("default_share"),
        F.avg("depth").alias("mean_depth"),
        F.avg(F.when(~is_default, F.col("depth"))).alias("mean_resolved_depth"),
    )


def history_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every record that cleaning drops, and list the reasons."""
    quarantined = quarantine_records(
        read_history(spark, data_dir), TableStore.temporary(spark)
    )
    return quarantined.select("record_no", "reasons", "fault_count")


def origin_time_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover full origin times, including for records whose date fails strict parsing."""
    return recover_origin_times(read_history(spark, data_dir))


def yearly_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the yearly table's record counts with the lower counts in the cleaned table."""
    return reconcile_years(history.dated_records(read_history(spark, data_dir)))


def cleaned_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that pass cleaning but would break or distort the map, bins or model."""
    return find_out_of_range_records(
        history.complete_quakes(read_history(spark, data_dir))
    )


def default_depth_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of placeholder depths in the depth chart and the model's input."""
    return default_depths_by_network(
        history.finite_quakes(read_history(spark, data_dir))
    )
