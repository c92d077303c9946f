"""Streaming earthquake sequence detection: swarms per grid cell and aftershocks of strong events.

A late report may merge two sessions, or be an aftershock of a months-old event. Session windows and
stream-stream joins would need a watermark, which would drop that report. Instead, these jobs store
reports indexed by origin day. Each micro-batch reads only the days covered by the affected sessions
or mainshocks, and writes updates only for those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.functions import geo
from tremora.operators import feed, spacetime
from tremora.operators.joins import join_lookup
from tremora.operators.range_counts import count_labels_in_range
from tremora.operators.spacetime import AXES, SearchRange
from tremora.sources.changes import ChangeLog
from tremora.sources.scratch import materialize
from tremora.sources.store import TableStore
from tremora.sources.tables import stream_feed
from tremora.streaming.alerts import STRONG_MAGNITUDE
from tremora.streaming.job import VersionedJob

_HOUR_MS = 3_600_000
_DAY_MS = 24 * _HOUR_MS
_CELL_COLUMNS = ("cell_lat", "cell_lon")
_EVENT_KEY_EXPR = "xxhash64(cell_lat, cell_lon, event_id) AS event_key"
# The field order makes max() select the latest version of the session with the most events.
_CORE_STRUCT_EXPR = "struct(event_count, batch, first, last)"


class SwarmSessions(VersionedJob):
    """Sessionizes reports per one-degree grid cell, with a maximum gap of six hours.

    Time is bucketed into slots the size of that gap, so all reports in a slot share a session.
    Merging slots rather than reports limits the input to four slots per cell per day. A session is
    stored once for each day it spans and supersedes any earlier sessions merged into it.

    A session in a busy cell may never close, so long sessions are counted incrementally. The stored
    session becomes the ``core`` of the merged one, and only the added events are deduplicated
    against its members.
    """

    max_pause_ms = 6 * _HOUR_MS
    min_events = 3
    long_session_ms = 2 * _DAY_MS
    _span_schema = """cell_lat int, cell_lon int, day bigint, first bigint, last bigint,
                      max_magnitude double"""

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        super().__init__(spark, location)
        self._sightings = ChangeLog(
            self.versions,
            "sightings",
            f"{self._span_schema}, slot bigint, event_id string",
            self._one_per_slot_and_event,
            index="day",
        )
        self._members = ChangeLog(
            self.versions,
            "members",
            "cell_lat int, cell_lon int, slot bigint, event_id string, event_key bigint",
            lambda members: members.distinct(),
            index="event_key",
        )
        self._sessions = ChangeLog(
            self.versions,
            "sessions",
            f"{self._span_schema}, event_count bigint, batch bigint",
            lambda sessions: self._under_each_day(self._merge(sessions)),
            index="day",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            _select_valid_reports(stream_df)
            .withColumns({**geo.degree_cell(), "slot": F.expr(self._slot("t"))})
            .selectExpr(
                *_CELL_COLUMNS,
                f"{self._day('slot')} AS day",
                "slot",
                "event_id",
                "t AS first",
                "t AS last",
                "magnitude AS max_magnitude",
            )
        )

    def apply(self, batch: DataFrame, batch_id: int, version: TableStore) -> None:
        new_events = self._sightings.append(
            version, self._one_per_slot_and_event(batch)
        )
        self._members.append(
            version,
            new_events.selectExpr(*_CELL_COLUMNS, "slot", "event_id", _EVENT_KEY_EXPR),
        )
        batch_id_col = F.expr(f"{batch_id}L AS batch")
        slot_intervals = new_events.groupBy(*_CELL_COLUMNS, "slot").agg(
            *_time_range_aggs(), _max_magnitude_agg(), batch_id_col
        )
        adjacent_days_expr = f"explode(sequence({self._day('slot - 1')}, {self._day('slot + 1')})) AS day"
        lookup_keys = slot_intervals.selectExpr(*_CELL_COLUMNS, adjacent_days_expr)
        stored_sessions = self._sessions.changes_at(lookup_keys).join(
            lookup_keys, [*_CELL_COLUMNS, "day"], "left_semi"
        )
        core_expr = f"if(last - first > {self.long_session_ms}, {_CORE_STRUCT_EXPR}, NULL) AS core"
        intervals = stored_sessions.selectExpr("*", core_expr).unionByName(
            slot_intervals, allowMissingColumns=True
        )
        merged_sessions = self._merge(intervals, "core")
        affected_sessions = materialize(merged_sessions.filter(f"batch = {batch_id}"))
        self._sessions.append(
            version,
            self._under_each_day(self._count_events(affected_sessions, new_events)),
        )

    def result(self) -> DataFrame:
        start_day_rows = self._sessions.changes().filter(
            f"day = {self._day(self._slot('first'))}"
        )
        swarms = self._merge(start_day_rows.filter(f"event_count >= {self.min_events}"))
        return swarms.selectExpr(
            *_CELL_COLUMNS,
            "timestamp_millis(first) AS first_origin",
            "timestamp_millis(last) AS last_origin",
            "event_count",
            "max_magnitude",
        )

    def _slot(self, millis_expr: str) -> str:
        return f"floor({millis_expr} / {self.max_pause_ms})"

    def _day(self, slot: str) -> str:
        return f"floor(({slot}) * {self.max_pause_ms} / {_DAY_MS})"

    def _one_per_slot_and_event(self, reports: DataFrame) -> DataFrame:
        return reports.groupBy(*_CELL_COLUMNS, "day", "slot", "event_id").agg(
            *_time_range_aggs(), _max_magnitude_agg()
        )

    def _under_each_day(self, sessions: DataFrame) -> DataFrame:
        day_bounds = ", ".join(
            self._day(self._slot(bound)) for bound in ("first", "last")
        )
        return sessions.selectExpr("*", f"explode(sequence({day_bounds})) AS day")

    def _merge(self, intervals: DataFrame, *extra_metric_columns: str) -> DataFrame:
        """Merge intervals into sessions. Sessions only grow, so keep the maximum of each metric."""
        window_spec = "PARTITION BY cell_lat, cell_lon ORDER BY first, last"
        prev_max_end_expr = f"max(last) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        metric_columns = (
            "event_count",
            "max_magnitude",
            "batch",
            *extra_metric_columns,
        )
        metric_aggs = (F.max(name).alias(name) for name in metric_columns)
        return (
            intervals.selectExpr(
                "*", f"first - {prev_max_end_expr} > {self.max_pause_ms} AS after_pause"
            )
            .selectExpr("*", f"count_if(after_pause) OVER ({window_spec}) AS session")
            .groupBy(*_CELL_COLUMNS, "session")
            .agg(*_time_range_aggs(), *metric_aggs)
            .drop("session")
        )

    def _count_events(self, sessions: DataFrame, new_events: DataFrame) -> DataFrame:
        """Count distinct events per session: its core's count, if any, plus events not in it."""
        session_columns = [
            *_CELL_COLUMNS,
            "first",
            "last",
            "batch",
            "max_magnitude",
            "core",
        ]
        explode_slots_expr = (
            f"explode(sequence({self._slot('first')}, {self._slot('last')})) AS slot"
        )
        is_in_core = (
            f"slot BETWEEN {self._slot('core.first')} AND {self._slot('core.last')}"
        )
        session_slots = sessions.selectExpr(*session_columns, explode_slots_expr)
        is_outside_core = f"({is_in_core}) IS NOT TRUE"
        days_to_read = session_slots.filter(is_outside_core).selectExpr(
            f"{self._day('slot')} AS day"
        )
        event_exprs = [*_CELL_COLUMNS, "slot", "event_id", _EVENT_KEY_EXPR]
        stored_events = self._sightings.changes_at(days_to_read).selectExpr(
            *event_exprs, "false AS is_new"
        )
        candidate_events = materialize(
            join_lookup(
                stored_events.union(new_events.selectExpr(*event_exprs, "true")),
                session_slots,
                [*_CELL_COLUMNS, "slot"],
            )
            .filter(f"is_new OR {is_outside_core}")
            .select(*session_columns, "event_id", "event_key")
            .distinct()
        )
        candidates_with_core = candidate_events.filter("core IS NOT NULL")
        join_keys = [*_CELL_COLUMNS, "event_id", "event_key"]
        already_counted = join_lookup(
            self._members.changes_at(candidates_with_core),
            candidates_with_core,
            join_keys,
        ).filter(is_in_core)
        return (
            candidate_events.join(already_counted, [*join_keys, "first"], "left_anti")
            .unionByName(sessions.select(*session_columns), allowMissingColumns=True)
            .groupBy(*session_columns)
            .agg(F.expr("nvl(core.event_count, 0) + count(event_id) AS event_count"))
            .drop("core")
        )


class AftershockWatch(VersionedJob):
    """Counts the aftershocks of each mainshock, defined as a report of magnitude 6 or more.

    An aftershock is any other event within 100 km that occurs up to 24 hours after the mainshock.
    """

    window = SearchRange(km=100, before=-1, after=24 * _HOUR_MS)
    _report_schema = """report_no bigint, event_id string, magnitude double, t bigint,
                        x double, y double, z double, day bigint"""

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        super().__init__(spark, location)
        watch_schema = f"{self._report_schema}, follower_events bigint, max_follower_magnitude double"
        self._watches = ChangeLog(
            self.versions,
            "watches",
            watch_schema,
            _get_max_aftershock_counts,
            index="day",
        )
        self._reports = ChangeLog(
            self.versions,
            "reports",
            self._report_schema,
            lambda df: df.distinct(),
            index="day",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        reports = _select_valid_reports(stream_df).filter("magnitude IS NOT NULL")
        points = reports.withColumns(
            {**geo.sphere_point(), "day": F.floor(F.col("t") / _DAY_MS)}
        )
        return points.select("report_no", "event_id", "magnitude", *AXES, "day")

    def apply(self, batch: DataFrame, batch_id: int, version: TableStore) -> None:
        new_reports = self._reports.append(version, batch.distinct())
        active_cells = (
            spacetime.with_cell_key(new_reports, self.window).select("cell").distinct()
        )
        stored_mainshocks = self._watches.changes_at(
            _get_days_in_window(new_reports, before=self.window.after)
        )
        mainshock_cells = spacetime.in_cells_within_reach(
            stored_mainshocks, self.window
        )
        matched_mainshocks = mainshock_cells.join(
            active_cells, "cell", "left_semi"
        ).select(*new_reports.columns)
        new_mainshocks = new_reports.filter(F.col("magnitude") >= STRONG_MAGNITUDE)
        affected_mainshocks = materialize(
            new_mainshocks.union(matched_mainshocks).distinct()
        )
        stored_reports = self._reports.changes_at(
            _get_days_in_window(affected_mainshocks, after=self.window.after)
        )
        self._watches.append(
            version,
            count_aftershocks(
                affected_mainshocks, stored_reports.union(new_reports), self.window
            ),
        )

    def result(self) -> DataFrame:
        return self._watches.rows().drop(*AXES, "day")


def count_aftershocks(
    mainshocks: DataFrame, reports: DataFrame, window: SearchRange
) -> DataFrame:
    """Add aftershock count and max magnitude to ``mainshocks``, which must be in ``reports``."""
    column_mapping = {"event_id": "label", "magnitude": "value"}
    aftershock_stats = count_labels_in_range(
        mainshocks.withColumnsRenamed(column_mapping),
        reports.withColumnsRenamed(column_mapping),
        window,
    ).withColumnsRenamed(
        {
            "label": "event_id",
            "labels": "follower_events",
            "value": "max_follower_magnitude",
        }
    )
    mainshocks_with_stats = join_lookup(
        mainshocks, materialize(aftershock_stats), ["event_id", *AXES], "left"
    )
    return mainshocks_with_stats.fillna({"follower_events": 0})


def stream_swarm_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return its swarms: per-cell sessions with at least three events."""
    return SwarmSessions(spark).catch_up(stream_feed(spark, data_dir))


def stream_aftershock_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return each mainshock report with its aftershock statistics."""
    return AftershockWatch(spark).catch_up(stream_feed(spark, data_dir))


def _select_valid_reports(stream_df: DataFrame) -> DataFrame:
    """Keep reports with an event ID, valid coordinates and origin time (as ``t``, in epoch ms)."""
    reports = feed.event_reports(stream_df).filter(
        geo.is_valid_coordinate() & F.isnotnull("origin_time")
    )
    return reports.withColumn("t", F.unix_millis("origin_time"))


def _max_magnitude_agg() -> Column:
    return F.max("max_magnitude").alias("max_magnitude")


def _time_range_aggs() -> list[Column]:
    return [F.min("first").alias("first"), F.max("last").alias("last")]


def _get_days_in_window(
    reports: DataFrame, before: int = 0, after: int = 0
) -> DataFrame:
    """Return each ``day`` overlapping ``[t - before, t + after]`` per report; offsets are in ms."""
    day_bounds = (
        F.floor((F.col("t") + offset_ms) / _DAY_MS) for offset_ms in (-before, after)
    )
    return reports.select(F.explode(F.sequence(*day_bounds)).alias("day"))


def _get_max_aftershock_counts(watches: DataFrame) -> DataFrame:
    """Return each mainshock's max metrics, which are its latest as aftershocks are only added."""
    metric_columns = ("follower_events", "max_follower_magnitude")
    report_columns = watches.drop(*metric_columns).columns
    return watches.groupBy(*report_columns).agg(
        *(F.max(name).alias(name) for name in metric_columns)
    )
