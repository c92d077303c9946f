"""Feed metrics: point-in-time totals, revisions, reporting delays and distinct event counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremora.functions import parsing
from tremora.operators import feed
from tremora.operators.ordered import exact_median, gap_statistics
from tremora.sources.scratch import materialize
from tremora.sources.tables import read_feed

# With 2^14 buckets, a distinct count has a standard error of about 0.8%.
SKETCH_BITS = 14
_MICROS_PER_HOUR = 3_600_000_000


def month_end_totals(reports: DataFrame) -> DataFrame:
    """Compute point-in-time totals from the typed ``reports`` as of each month end.

    An event's state is computed only for months in which it has a report. States with the same
    validity interval are aggregated before being exploded to one row per month, so the cost does
    not scale with events times months.
    """
    reports = reports.withColumn("month", F.expr("trunc(date(fetched_at), 'month')"))
    month_range = reports.agg(
        F.expr("sequence(min(month), max(month), INTERVAL 1 MONTH) AS months")
    )
    month_starts = month_range.collect()[0].months or []
    calendar = F.lit(month_starts).cast("array<date>")

    event_window = Window.partitionBy("event_id").orderBy("month")
    interval_totals = (
        reports.filter("event_id IS NOT NULL")
        .groupBy("event_id", "month")
        .agg(feed.latest_report("withdrawn", "magnitude").alias("state"))
        .withColumn("state", F.max("state").over(event_window))
        .withColumn("until", F.lead("month").over(event_window))
        .withColumn("magnitude", F.expr("if(state.withdrawn, NULL, state.magnitude)"))
        .groupBy(F.col("month").alias("since"), "until")
        .agg(
            F.expr("count_if(NOT state.withdrawn) AS live"),
            F.expr("count_if(state.withdrawn) AS withdrawn"),
            F.expr("count(magnitude) AS measured"),
            F.expr("sum(magnitude) AS total"),
            F.expr("max(magnitude) AS strongest"),
        )
        .withColumn("month", F.explode(calendar))
        .filter("month >= since AND (month < until) IS NOT FALSE")
    )
    month_spine = reports.sparkSession.range(1).select(
        F.explode(calendar).alias("month")
    )
    return (
        interval_totals.unionByName(month_spine, allowMissingColumns=True)
        .groupBy("month")
        .agg(
            F.expr("nvl(sum(live), 0) AS live_events"),
            F.expr("nvl(sum(withdrawn), 0) AS withdrawn_events"),
            F.expr("try_divide(sum(total), sum(measured)) AS avg_magnitude"),
            F.expr("max(strongest) AS max_magnitude"),
        )
    )


def revisions_by_network(reports: DataFrame) -> DataFrame:
    """Summarize reporting delay and magnitude revisions by each event's first reporting network."""
    delay_sql = "unix_millis(updated) - unix_millis(origin_time) AS delay_ms"
    events = materialize(
        reports.na.drop(subset=["origin_time", "updated", "magnitude"])
        .groupBy("event_id")
        .agg(
            F.expr(
                f"min(struct(updated, report_no, net, magnitude, {delay_sql})) AS earliest"
            ),
            feed.latest_report("magnitude").alias("newest"),
        )
        .selectExpr(
            "earliest.net",
            "earliest.delay_ms",
            "abs(newest.magnitude - earliest.magnitude) AS change",
        )
    )
    revision_stats = events.groupBy("net").agg(
        F.expr("count(*) AS event_count"),
        F.expr("count_if(change > 0) AS revised_events"),
        F.expr("avg(change) AS mean_abs_change"),
    )
    return revision_stats.join(
        exact_median(events, ["net"], "delay_ms", "median_ms"), "net"
    ).selectExpr(*revision_stats.columns, "median_ms / 1000 AS median_delay_seconds")


def fetch_gaps_by_network(reports: DataFrame) -> DataFrame:
    """Compute the median and longest gap between fetches containing each network's typed reports.

    ``silent_hours`` is the time from a network's last fetch to the last fetch in the feed. If this
    trailing gap is the longest, it is reported as the longest gap with a null end time.
    """
    fetches = reports.select(
        "net", F.unix_micros(parsing.ntz_to_utc_timestamp("fetched_at")).alias("micros")
    )
    fetches = materialize(fetches.distinct())
    trailing_gap = fetches.agg(F.max("micros")).scalar() - F.col("last")
    return (
        fetches.groupBy("net")
        .agg(F.count("*").alias("fetch_count"), F.max("micros").alias("last"))
        .join(gap_statistics(fetches, ["net"], "micros"), "net", "left")
        .withColumn("silence", trailing_gap)
        .selectExpr(
            "net",
            "fetch_count",
            f"median_gap / {_MICROS_PER_HOUR} AS median_gap_hours",
            f"greatest(max_gap, silence) / {_MICROS_PER_HOUR} AS longest_gap_hours",
            "timestamp_micros(if(max_gap > silence, max_gap_end, NULL)) AS longest_gap_end",
            "timestamp_micros(last) AS last_heard",
            f"silence / {_MICROS_PER_HOUR} AS silent_hours",
        )
    )


def estimate_distinct_events(reports: DataFrame) -> DataFrame:
    """Count reports and estimate distinct events by network and month, with ``ALL`` totals.

    One HyperLogLog sketch is built per network and month. Totals are unions of those sketches, so
    an event reported in several months is not double-counted.
    """
    month = F.expr("substr(string(date(fetched_at)), 1, 7) AS month")
    return (
        reports.groupBy("net", month)
        .agg(
            F.expr("count(*) AS reports"),
            F.hll_sketch_agg("event_id", SKETCH_BITS).alias("ids"),
        )
        .cube("net", "month")
        .agg(
            F.sum("reports").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("approx_events"),
        )
        .fillna("ALL", ["net", "month"])
    )


def catalog_as_known_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recent catalog's totals as of each month end, ignoring later revisions."""
    return month_end_totals(feed.typed_reports(read_feed(spark, data_dir)))


def network_revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each network's reporting delay and subsequent magnitude revisions."""
    return revisions_by_network(feed.event_reports(read_feed(spark, data_dir)))


def network_silence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each network's reporting gaps to distinguish outages from periods of low activity."""
    return fetch_gaps_by_network(feed.typed_reports(read_feed(spark, data_dir)))


def distinct_events_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct event counts alongside the report counts."""
    return estimate_distinct_events(feed.event_reports(read_feed(spark, data_dir)))
