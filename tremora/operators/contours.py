"""Contour polygons on the global one-degree grid, computed with marching squares.

Nodes lie at cell centers. Missing nodes and nodes outside the map are treated as 0, so every
contour is closed and no polygon crosses the antimeridian. Data volume is bounded by the grid: each
level has at most two segments for each of the 181 x 361 squares, regardless of catalog size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremora.kernels.graphs import chain_rings
from tremora.operators.shapes import join_polygons
from tremora.sources.scratch import materialize

# A square's corners as (east, north) offsets, counterclockwise. Side i starts at corner i.
_CORNER_OFFSETS = ((0, 0), (1, 0), (1, 1), (0, 1))


def contour_rings(
    grid: DataFrame, value_col: str, levels: Sequence[float]
) -> DataFrame:
    """Return closed ``outline`` rings per positive level, oriented with higher values on the left.

    ``area`` is the signed area in square degrees: positive for exterior rings, negative for holes.
    """
    if any(level <= 0 for level in levels):
        raise ValueError("contour levels must be positive")
    segments = _contour_segments(grid, value_col, levels)
    next_vertices = "concat(slice(outline, 2, size(outline)), slice(outline, 1, 1))"
    shoelace_term = "(a, b) -> a.longitude * b.latitude - b.longitude * a.latitude"
    area = f"aggregate(zip_with(outline, {next_vertices}, {shoelace_term}), 0D, (sum, x) -> sum + x) / 2"
    return (
        segments.groupBy("level")
        .applyInArrow(chain_rings, f"{segments.schema.toDDL()}, ring_no int, step int")
        .groupBy("level", "ring_no")
        .agg(
            F.expr(
                "collect_list(struct(step, struct(longitude, latitude) AS corner)) AS steps"
            )
        )
        .selectExpr("level", "ring_no", "sort_array(steps).corner AS outline")
        .withColumn("area", F.expr(area))
    )


def contour_polygons(
    grid: DataFrame, value_col: str, levels: Sequence[float]
) -> DataFrame:
    """Return one WKT polygon, with its holes, for each connected region above each level."""
    format_vertex = "c -> format_string('%.4f %.4f', c.longitude, c.latitude)"
    ring_wkt = f"array_join(transform(concat(outline, slice(outline, 1, 1)), {format_vertex}), ', ')"
    rings = materialize(
        contour_rings(grid, value_col, levels).withColumn("text", F.expr(ring_wkt))
    )
    shells = rings.filter("area >= 0")
    holes = rings.filter("area < 0").selectExpr(
        "level", "ring_no", "area", "text", "inline(slice(outline, 1, 1))"
    )
    # Assign each hole to the smallest enclosing shell at the same level.
    keyed_shells = shells.selectExpr("struct(area, level, ring_no) AS shell", "outline")
    assigned_holes = (
        join_polygons(holes, keyed_shells, "shell")
        .filter("shell.level = level")
        .groupBy("level", "ring_no", "area", "text")
        .agg(F.expr("min(shell).ring_no AS polygon_no"))
    )
    sorted_rings = "sort_array(collect_list(struct(area < 0, ring_no, text))).text"
    return (
        assigned_holes.union(
            shells.select("level", "ring_no", "area", "text", "ring_no")
        )
        .groupBy("level", "polygon_no")
        .agg(
            F.expr("int(count(*) - 1) AS hole_count"),
            F.expr("sum(area) AS square_degrees"),
            F.expr(
                f"concat('POLYGON ((', array_join({sorted_rings}, '), ('), '))') AS wkt"
            ),
        )
    )


def _contour_segments(
    grid: DataFrame, value_col: str, levels: Sequence[float]
) -> DataFrame:
    """Return one row per contour segment, with its entry and exit side ids and its start point."""
    east_offsets, north_offsets = (
        f"array{offsets}" for offsets in zip(*_CORNER_OFFSETS)
    )
    corner_values = (
        f"nvl(max(if(corner = {i}, `{value_col}`, NULL)), 0D)" for i in range(4)
    )
    squares = (
        grid.selectExpr("*", "explode(sequence(0, 3)) AS corner")
        .groupBy(
            F.expr(f"cell_lon - {east_offsets}[corner] AS west"),
            F.expr(f"cell_lat - {north_offsets}[corner] AS south"),
        )
        .agg(F.expr(f"array({', '.join(corner_values)}) AS v"))
    )

    def is_above_level(corner_offset: int) -> str:
        return f"v[(side + {corner_offset}) % 4] > level"

    def encode_side_id(side: str) -> str:
        # Encode twice the side's midpoint, so both squares sharing the side get the same id.
        x = f"2 * west + {east_offsets}[{side}] + {east_offsets}[({side} + 1) % 4]"
        y = f"2 * south + {north_offsets}[{side}] + {north_offsets}[({side} + 1) % 4]"
        return f"1000 * ({y}) + {x}"

    def interpolate_crossing(origin: str, offsets: str, limit: int) -> str:
        fraction = "(v[side] - level) / (v[side] - v[(side + 1) % 4])"
        crossing_offset = f"{offsets}[side] + {fraction} * ({offsets}[(side + 1) % 4] - {offsets}[side])"
        return (
            f"greatest({-limit}, least({origin} + 0.5D + {crossing_offset}, {limit}))"
        )

    # A contour enters through a high-to-low side and exits through a low-to-high side.
    # A saddle has two of each; the mean corner value decides whether its high corners are connected.
    center_above_level = "aggregate(v, 0D, (s, x) -> s + x) / 4 > level"
    exit_offset = f"""CASE WHEN {is_above_level(2)} AND ({is_above_level(3)} OR {center_above_level}) THEN 1
                     WHEN {is_above_level(3)} THEN 2
                     ELSE 3 END"""
    return (
        squares.withColumn("level", F.explode(F.lit(sorted(set(map(float, levels))))))
        .selectExpr("*", "explode(sequence(0, 3)) AS side")
        .filter(f"{is_above_level(0)} AND NOT {is_above_level(1)}")
        .selectExpr("*", f"(side + {exit_offset}) % 4 AS exit_side")
        .selectExpr(
            "level",
            f"{encode_side_id('side')} AS tail",
            f"{encode_side_id('exit_side')} AS head",
            f"{interpolate_crossing('west', east_offsets, 180)} AS longitude",
            f"{interpolate_crossing('south', north_offsets, 90)} AS latitude",
        )
    )
