"""Best-match search in space and time, without enumerating all pairs in dense cells.

Probes are compared only with each cell's shortlist of top-ranked points. A cell is resolved if one
of those is in range, or if the last one cannot improve on the probe's current best match. A cell
with many unresolved probes is subdivided and searched again; one with few is searched exhaustively.

Self-joins first search within tiles that are many times wider than the search range. This shuffles
little more than one copy of each point, and resolves all points outside dense regions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tremora.functions.geo import chord_km
from tremora.kernels.tiles import find_partners
from tremora.operators.joins import join_lookup
from tremora.operators.ordered import top_per_group
from tremora.operators.spacetime import (
    AXES,
    SearchRange,
    add_other_prefix,
    fan_out,
    with_cell_key,
)
from tremora.sources.scratch import materialize

# Number of top-ranked points per cell that a probe is compared with before the cell is subdivided.
SHORTLIST = 32
# Cells with at most this many unresolved probes are searched exhaustively rather than subdivided.
FEW_PROBES = 1024
# At this subdivision depth, cells are centimeters wide and are always searched exhaustively.
_MAX_LEVEL = 24
# Limits on a task's work: maximum points per tile and maximum comparisons per point.
POINTS_PER_TILE = 500_000
TRIES_PER_POINT = 500
# Tile width in cells. The minimum duration keeps the tile count low when the time range is short.
_TILE_CELLS = 8
_MIN_TILE_DURATION = 2**22


def find_min_key_neighbors(
    points: DataFrame, reach: SearchRange, *, any_will_do: bool = False
) -> DataFrame:
    """Return ``node`` and ``partner`` for each point with a lower-``key`` neighbor in range.

    ``partner`` is the first such neighbor by key, time and node; with ``any_will_do`` it may be any
    of them. ``points`` has the ``AXES``, a unique integer ``node`` and a finite ``key``.
    """
    # Adding zero normalizes -0.0 to 0.0.
    points = points.selectExpr("node", "key + 0D AS key", *AXES)
    unresolved_col = F.when(F.isnull("partner"), F.struct("key", *AXES)).alias("open")
    tile_results = materialize(
        _search_tiles(points, reach, False).select("node", "partner", unresolved_col)
    )
    resolved = tile_results.filter("partner IS NOT NULL").select("node", "partner")
    unresolved = tile_results.filter("partner IS NULL").select("node", "open.*")
    if unresolved.isEmpty():
        return resolved

    # The bound sorts before every point with the same key, so only strictly lower keys match.
    bound = f"struct(key, {-(2**63)}L AS t, {-(2**63)}L AS node) AS bound"
    probes = unresolved.selectExpr("node AS probe", *AXES, bound)
    cells = materialize(fan_out(probes, reach, 0).select("cell").distinct())
    candidates = join_lookup(with_cell_key(points, reach), cells, ["cell"])
    candidates = materialize(
        candidates.selectExpr(*AXES, "struct(key, t, node) AS rank")
    )
    best_matches = best_in_reach(probes, candidates, reach, any_will_do=any_will_do)
    return resolved.union(best_matches.select("probe", "rank.node"))


def drop_isolated_points(points: DataFrame, reach: SearchRange) -> DataFrame:
    """Drop points that are proven to have no neighbor in range with a different ``key``."""
    return _search_tiles(points.select("node", "key", *AXES), reach, True).drop(
        "partner"
    )


def best_in_reach(
    probes: DataFrame,
    points: DataFrame,
    reach: SearchRange,
    keys: Sequence[str] = (),
    *,
    any_will_do: bool = False,
) -> DataFrame:
    """For each ``probe``, return the lowest ``rank`` below its ``bound`` among the points in range.

    Both inputs have the ``AXES`` and are joined on ``keys``. Unmatched probes are omitted.
    With ``any_will_do``, a probe stops at its first match, which may not have the lowest rank.
    """
    probe_keys = ["probe", *keys]
    cell_keys = ["cell", *keys]
    matches = []
    for level in range(_MAX_LEVEL + 1):
        points = with_cell_key(points, reach, level)
        candidates = _search_shortlists(probes, points, reach, level, cell_keys)
        candidates = materialize(_prune_candidates(candidates, probe_keys, any_will_do))
        matches.append(candidates.filter("NOT is_open").select(*probe_keys, "rank"))
        probes = candidates.filter("is_open").drop("is_open", "rank")

        probe_counts = probes.groupBy(*cell_keys).agg(F.count("*").alias("open_probes"))
        max_probe_count = probe_counts.agg(F.max("open_probes")).collect()[0][0]
        if max_probe_count is None:
            break
        if max_probe_count <= FEW_PROBES or level == _MAX_LEVEL:
            matches.append(_search_exhaustively(probes, points, reach, keys))
            break
        hot_cells = materialize(probe_counts.filter(f"open_probes > {FEW_PROBES}"))
        probes = join_lookup(probes, hot_cells, cell_keys, "left")
        matches.append(
            _search_exhaustively(
                probes.filter("open_probes IS NULL"), points, reach, keys
            )
        )
        probes = probes.filter("open_probes IS NOT NULL").drop("open_probes")
        points_by_location = join_lookup(points, hot_cells, cell_keys).groupBy(
            *AXES, *keys
        )
        points = materialize(points_by_location.agg(F.min("rank").alias("rank")))
    return (
        reduce(DataFrame.union, matches)
        .groupBy(*probe_keys)
        .agg(F.min("rank").alias("rank"))
    )


def _search_tiles(points: DataFrame, reach: SearchRange, unlike: bool) -> DataFrame:
    """Return matched points with their ``partner``, and unresolved dense-region points with null."""
    replicas = _replicate_to_tiles(points, reach)
    dense_tiles = materialize(
        replicas.groupBy("tile").count().filter(f"count > {POINTS_PER_TILE}")
    )
    replicas = join_lookup(replicas, dense_tiles, ["tile"], "left")
    unresolved = replicas.filter("count IS NOT NULL AND is_own").select(
        *points.columns,
        F.lit(None).cast(points.schema["node"].dataType).alias("partner"),
    )
    search = partial(
        find_partners,
        reach=(chord_km(reach.km), reach.before, reach.after),
        unlike=unlike,
        tries_per_point=TRIES_PER_POINT,
    )
    tiles = replicas.filter("count IS NULL").drop("count").repartition("tile")
    return (
        tiles.sortWithinPartitions("tile")
        .mapInArrow(search, unresolved.schema)
        .union(unresolved)
    )


def _replicate_to_tiles(points: DataFrame, reach: SearchRange) -> DataFrame:
    """Replicate each point to its own ``tile`` (flagged ``is_own``) and any that may match it."""
    replicas, own_tile_conditions = points, []
    for axis in AXES:
        width = _TILE_CELLS * reach.cell_side(axis, 0)
        if axis == "t":
            width = max(width, _MIN_TILE_DURATION)
            pad_low = max(reach.after, 0)
            pad_high = max(reach.before, 0)
        else:
            pad_low, pad_high = reach.extent(axis)
        first = f"floor(({axis} - {pad_low}) / {width}D)"
        last = f"floor(({axis} + {pad_high}) / {width}D)"
        replicas = replicas.withColumn(
            f"tile_{axis}", F.expr(f"explode(sequence({first}, {last}))")
        )
        own_tile_conditions.append(f"tile_{axis} = floor({axis} / {width}D)")
    tile_key = F.xxhash64(*(f"tile_{axis}" for axis in AXES)).alias("tile")
    return replicas.select(
        *points.columns,
        tile_key,
        F.expr(" AND ".join(own_tile_conditions)).alias("is_own"),
    )


def _search_shortlists(
    probes: DataFrame,
    points: DataFrame,
    reach: SearchRange,
    level: int,
    cell_keys: Sequence[str],
) -> DataFrame:
    """Return the best in-range ``rank`` on the shortlist for each probe and cell.

    If a full shortlist has no point in range, the cell is unresolved (``is_open``) and ``rank`` is
    that of the last shortlisted point, a lower bound for the rest of the cell.
    """
    shortlists = add_other_prefix(
        top_per_group(points, cell_keys, ["rank"], SHORTLIST), cell_keys
    )
    in_range = F.expr(reach.holds("other_"))
    explode_cells = partial(fan_out, reach=reach, level=level)
    return (
        join_lookup(
            probes, shortlists, cell_keys, no_larger_than=points, fan_out=explode_cells
        )
        .filter(in_range | (F.col("other_position") == SHORTLIST))
        .filter("other_rank < bound")
        .groupBy(*explode_cells(probes).columns)
        .agg(
            _first_listed("other_rank", points.schema["rank"].dataType).alias("rank"),
            F.bool_and(~in_range).alias("is_open"),
        )
    )


def _first_listed(column: str, kind: DataType) -> Column:
    # Aggregate each field separately, since aggregating a struct would make Spark sort all matches.
    if not isinstance(kind, StructType):
        return F.min_by(column, "other_position")
    return F.struct(
        *(_first_listed(f"{column}.{f.name}", f.dataType).alias(f.name) for f in kind)
    )


def _prune_candidates(
    candidates: DataFrame, probe_keys: Sequence[str], any_will_do: bool
) -> DataFrame:
    """Keep each probe's best match (its new ``bound``) and unresolved cells that may improve it."""
    match_rank = F.when(~F.col("is_open"), F.col("rank"))
    return (
        candidates.withColumn(
            "best", F.min(match_rank).over(Window.partitionBy(*probe_keys))
        )
        .filter(
            "best IS NULL OR rank = best"
            if any_will_do
            else "best IS NULL OR rank <= best"
        )
        .withColumn("bound", F.coalesce("best", "bound"))
        .drop("best")
    )


def _search_exhaustively(
    probes: DataFrame, points: DataFrame, reach: SearchRange, keys: Sequence[str]
) -> DataFrame:
    cell_keys = ["cell", *keys]
    return (
        join_lookup(add_other_prefix(points, cell_keys), probes, cell_keys)
        .filter(f"{reach.holds('other_')} AND other_rank < bound")
        .selectExpr("probe", *keys, "other_rank AS rank")
    )
