"""Aggregate events by map tile so the map does not have to render every point."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.functions import aggregates, geo
from tremora.operators import history
from tremora.operators.ordered import top_per_group
from tremora.plans.charts.points import marker_size
from tremora.sources.store import TableStore
from tremora.sources.tables import read_history

# Maximum absolute latitude covered by the map tiles.
MAP_EDGE_LATITUDE = 85.05
_TILE_KEY = ("zoom", "tile_x", "tile_y")


def tile_pyramid(quakes: DataFrame, max_zoom: int = 10) -> DataFrame:
    """Compute event counts and magnitude statistics per non-empty tile at zooms 0 to ``max_zoom``.

    Events are aggregated once at the highest zoom level, then rolled up to the lower levels.
    """
    max_zoom_tiles = (
        _assign_tiles(quakes, max_zoom)
        .groupBy(*_TILE_KEY)
        .agg(*aggregates.magnitude_summary())
    )
    return (
        _expand_to_zoom_levels(max_zoom_tiles, range(max_zoom + 1))
        .groupBy(*_TILE_KEY)
        .agg(*aggregates.merged_magnitude_summary())
    )


def store_tile_pyramid(
    quakes: DataFrame, store: TableStore, max_zoom: int = 10
) -> DataFrame:
    """Overwrite and return ``map_tiles``, partitioned by zoom to allow partition pruning."""
    return store.overwrite(
        "map_tiles", tile_pyramid(quakes, max_zoom), partition_by=["zoom"]
    )


def strongest_by_tile(
    quakes: DataFrame, zoom_levels: Sequence[int] = (2, 5, 8), k: int = 10
) -> DataFrame:
    """Return the top ``k`` events by magnitude per tile at each of the ``zoom_levels``.

    An event in a tile's top ``k`` is also in the top ``k`` of the child tile containing it. The full
    input is therefore ranked only at the highest zoom, and the other levels re-rank those results.
    """
    order_by = [F.desc("magnitude"), "record_no"]
    candidates = top_per_group(
        _assign_tiles(quakes, max(zoom_levels)), _TILE_KEY[1:], order_by, k
    )
    return top_per_group(
        _expand_to_zoom_levels(candidates, zoom_levels), _TILE_KEY, order_by, k
    ).select(*_TILE_KEY, "position", "record_no", "magnitude", marker_size())


def map_tile_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write tile summaries for zooms 0 to 10, partitioned by zoom, and return the stored table."""
    quakes = history.located_quakes(read_history(spark, data_dir))
    return store_tile_pyramid(quakes, TableStore.temporary(spark))


def map_tile_top_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return markers for the ten strongest events per tile at low, medium and high zoom."""
    return strongest_by_tile(history.located_quakes(read_history(spark, data_dir)))


def _assign_tiles(quakes: DataFrame, zoom: int) -> DataFrame:
    in_bounds = quakes.filter(f"abs(latitude) <= {MAP_EDGE_LATITUDE}D")
    return in_bounds.withColumns({"zoom": F.lit(zoom), **geo.map_tile(zoom)})


def _expand_to_zoom_levels(tiles: DataFrame, zoom_levels: Iterable[int]) -> DataFrame:
    exploded = tiles.withColumn("coarser", F.explode(F.lit(list(zoom_levels))))
    parent_coords = {
        name: F.expr(f"shiftright({name}, zoom - coarser)") for name in _TILE_KEY[1:]
    }
    return exploded.withColumns({**parent_coords, "zoom": F.col("coarser")}).drop(
        "coarser"
    )
