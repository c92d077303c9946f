"""Point-in-rectangle and point-in-polygon spatial joins, implemented as equi-joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremora.operators.joins import join_lookup

_GRID_SIDE = 32
_VERTICES_PER_STRIP = 2
_MAX_STRIPS = 512


def join_rectangles(
    points: DataFrame, rectangles: DataFrame, x: str, y: str, extent: float
) -> DataFrame:
    """Join each point to the rectangles (``x_min`` to ``y_max``, inclusive) that contain it.

    Rectangles with inverted, null or NaN bounds match nothing. Rectangles are indexed by the cells
    they overlap on a grid from ``-extent`` to ``extent``, whose outer cells are unbounded, so a
    point is tested only against the rectangles in its own cell.
    """

    def cell_index_sql(column: str) -> str:
        index = f"floor(({column} + {extent}D) / {2 * extent / _GRID_SIDE}D)"
        return f"int(greatest(0, least({index}, {_GRID_SIDE - 1})))"

    for axis, coordinate in (("x", x), ("y", y)):
        min_col, max_col = f"{axis}_min", f"{axis}_max"
        rectangles = rectangles.filter(
            f"{min_col} <= {max_col} AND NOT isnan({max_col})"
        ).selectExpr(
            "*",
            f"explode(sequence({cell_index_sql(min_col)}, {cell_index_sql(max_col)})) AS square_{axis}",
        )
        points = points.selectExpr(
            "*", f"{cell_index_sql(coordinate)} AS square_{axis}"
        )
    return (
        join_lookup(points, rectangles, ["square_x", "square_y"])
        .filter(f"x_min <= {x} AND {x} <= x_max AND y_min <= {y} AND {y} <= y_max")
        .drop("square_x", "square_y")
    )


def join_polygons(points: DataFrame, polygons: DataFrame, key: str) -> DataFrame:
    """Join each point to the ``key`` of every polygon that contains it, boundary included.

    An ``outline`` is a ring of vertices in planar longitude-latitude coordinates, evaluated with
    the even-odd rule. Outlines with fewer than three vertices, or with a null or non-finite
    coordinate, match nothing. Each polygon is split into horizontal strips, so a point inside its
    bounding box is tested against the few edges in one strip instead of the whole outline.
    """
    is_finite = "abs(c.longitude) < double('inf') AND abs(c.latitude) < double('inf')"
    polygons = polygons.filter(
        f"size(outline) >= 3 AND forall(outline, c -> ({is_finite}) IS TRUE)"
    ).selectExpr(
        key,
        "outline",
        "array_min(outline.longitude) AS x_min",
        "array_max(outline.longitude) AS x_max",
        "array_min(outline.latitude) AS y_min",
        "array_max(outline.latitude) AS y_max",
        f"least(size(outline) div {_VERTICES_PER_STRIP}, {_MAX_STRIPS}) AS strips",
    )
    candidates = join_rectangles(
        points, polygons.drop("outline"), "longitude", "latitude", 180
    )
    candidates = candidates.selectExpr(
        *points.columns, key, f"{_strip_index_sql('latitude')} AS strip"
    )

    cross_product = (
        "(e.top.longitude - e.foot.longitude) * (latitude - e.foot.latitude)"
        " - (e.top.latitude - e.foot.latitude) * (longitude - e.foot.longitude)"
    )
    ray_crosses_edge = f"e.foot.latitude <= latitude AND latitude < e.top.latitude AND {cross_product} > 0"
    is_on_edge = f"""e.foot.latitude <= latitude AND latitude <= e.top.latitude AND {cross_product} = 0
        AND least(e.foot.longitude, e.top.longitude) <= longitude
        AND longitude <= greatest(e.foot.longitude, e.top.longitude)"""
    return (
        join_lookup(candidates, _edges_by_strip(polygons, key), [key, "strip"])
        .filter("west <= longitude AND longitude <= east")
        .filter(
            f"size(filter(edges, e -> {ray_crosses_edge})) % 2 = 1 OR exists(edges, e -> {is_on_edge})"
        )
        .select(*points.columns, key)
    )


def _strip_index_sql(latitude: str) -> str:
    height_fraction = (
        f"nanvl(nvl(try_divide({latitude} - y_min, y_max - y_min), 0D), 0D)"
    )
    return f"floor({height_fraction} * strips)"


def _edges_by_strip(polygons: DataFrame, key: str) -> DataFrame:
    # Orient each edge from its lower to its upper vertex, so winding order does not matter.
    edges = """zip_with(
        outline,
        concat(slice(outline, 2, size(outline)), slice(outline, 1, 1)),
        (a, b) -> if(a.latitude <= b.latitude,
                     named_struct('foot', a, 'top', b),
                     named_struct('foot', b, 'top', a)))"""
    strips = f"sequence({_strip_index_sql('edge.foot.latitude')}, {_strip_index_sql('edge.top.latitude')})"
    return (
        polygons.selectExpr(
            key, "y_min", "y_max", "strips", f"explode({edges}) AS edge"
        )
        .selectExpr(key, "edge", f"explode({strips}) AS strip")
        .groupBy(key, "strip")
        .agg(
            F.collect_list("edge").alias("edges"),
            F.min(F.least("edge.foot.longitude", "edge.top.longitude")).alias("west"),
            F.max(F.greatest("edge.foot.longitude", "edge.top.longitude")).alias(
                "east"
            ),
        )
    )
