"""Activity by place name, parsed from the feed's free-text descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.operators import feed
from tremora.sources.tables import read_feed

# Matches the lowercased offset prefix of a description like "12 km NNE of Añasco, Puerto Rico".
_OFFSET_PATTERN = "^([0-9]{1,5}) km [nesw]{1,3} of "


def with_place_parts(df: DataFrame) -> DataFrame:
    """Parse ``place`` into ``region``, ``locality`` and ``distance_km`` columns.

    Text after a semicolon is a remark and is ignored. The region is the text after the last comma,
    or the whole name if there is no comma. Names are lowercased and default to ``unknown``.
    """
    description = F.lower(F.trim(F.substring_index("place", ";", 1)))
    place_name = F.regexp_replace(description, _OFFSET_PATTERN, "")
    region = F.substring_index(place_name, ",", -1)
    locality = F.left(place_name, F.length(place_name) - F.length(region) - 1)
    name_cols = {
        name: F.coalesce(F.nullif(F.trim(part), F.lit("")), F.lit("unknown"))
        for name, part in (("region", region), ("locality", locality))
    }
    distance = F.regexp_extract(description, _OFFSET_PATTERN, 1).try_cast("int")
    return df.withColumns({**name_cols, "distance_km": distance})


def activity_by_place(reports: DataFrame) -> DataFrame:
    """Aggregate the raw feed's current events by region and locality, with ``ALL`` subtotals."""
    events = (
        feed.event_reports(reports, "place")
        .groupBy("event_id")
        .agg(feed.latest_report("withdrawn", "magnitude", "place").alias("now"))
        .filter("NOT now.withdrawn")
        .select("now.magnitude", "now.place")
    )
    return (
        with_place_parts(events)
        .groupingSets([["region", "locality"], ["region"]], "region", "locality")
        .agg(
            F.count("*").alias("event_count"),
            F.avg("magnitude").alias("avg_magnitude"),
            F.max("magnitude").alias("max_magnitude"),
            F.min("distance_km").alias("nearest_km"),
        )
        .fillna("ALL", ["locality"])
    )


def place_name_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report current events by the region and locality parsed from the feed's descriptions."""
    return activity_by_place(read_feed(spark, data_dir))
