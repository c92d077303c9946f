"""Activity by region: analyst-defined zones and regions derived from the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.errors import ConvergenceError
from tremora.functions import aggregates, geo
from tremora.operators import history, learning
from tremora.operators.graph import connected_components, relabel_components
from tremora.operators.joins import join_lookup
from tremora.operators.shapes import join_polygons
from tremora.sources.scratch import materialize
from tremora.sources.tables import read_history, read_zones

# Number of columns in the 0.1-degree grid.
_GRID_COLUMNS = 3600
# k-means has converged when no center moves more than this fraction of the epicenters' spread.
_CONVERGENCE_TOLERANCE = 0.005


def frequency_by_zone(quakes: DataFrame, zones: DataFrame) -> DataFrame:
    """Return count, mean and max magnitude per zone and year. Zones may overlap and leave gaps."""
    events = quakes.select("record_no", "latitude", "longitude", "year", "magnitude")
    yearly = (
        join_polygons(events, zones, "zone_id")
        .groupBy("zone_id", "year")
        .agg(*aggregates.magnitude_summary())
    )
    return yearly.join(zones, "zone_id").select(
        "zone_id", "year", "zone_name", *yearly.columns[2:]
    )


def dense_regions(quakes: DataFrame, factor: int = 2) -> DataFrame:
    """Group adjacent 0.1-degree cells with at least ``factor`` times the mean count into regions.

    Cells are adjacent if they share a side or a corner, including across the antimeridian but not
    across a pole. A region is identified by its first cell, ordered by row and then column.
    """
    normalized = quakes.withColumn(
        "longitude", F.expr("if(longitude = 180, -180D, longitude)")
    )
    counts = (
        normalized.withColumns(geo.fine_cell(10))
        .groupBy("grid_row", "grid_col")
        .agg(F.expr("count(*) AS quake_count"))
    )
    threshold = counts.agg(F.avg("quake_count") * factor).scalar()
    dense_cells = materialize(counts.filter(F.col("quake_count") >= threshold))

    def cell_id_sql(row_offset: int, col_offset: int) -> str:
        column = f"pmod(grid_col + {_GRID_COLUMNS // 2 + col_offset}, {_GRID_COLUMNS})"
        return f"(grid_row + {row_offset}L) * {_GRID_COLUMNS} + {column}"

    cells = dense_cells.selectExpr("*", f"{cell_id_sql(0, 0)} AS component")
    forward_neighbors = ", ".join(
        cell_id_sql(*offset) for offset in ((0, 1), (1, -1), (1, 0), (1, 1))
    )
    edges = cells.selectExpr(
        "component", f"explode(array({forward_neighbors})) AS neighbor"
    ).join(cells.selectExpr("component AS neighbor"), "neighbor")
    members = relabel_components(cells, connected_components(edges))
    regions = members.groupBy("component").agg(
        F.expr(f"int(floor(component / {_GRID_COLUMNS})) AS region_row"),
        F.expr(
            f"int(pmod(component, {_GRID_COLUMNS})) - {_GRID_COLUMNS // 2} AS region_col"
        ),
        F.expr("count(*) AS region_cells"),
        F.expr("sum(quake_count) AS region_quakes"),
    )
    return join_lookup(members, regions, ["component"]).drop("component")


def cluster_epicenters(
    quakes: DataFrame, k: int = 20, seed: int = learning.SEED, max_iterations: int = 300
) -> DataFrame:
    """Run k-means on the unit sphere and summarize each non-empty cluster.

    Returns each cluster's center, event count, mean magnitude and cost. The centers are fitted to
    all epicenters, with identical ones merged into a single weighted point. Raises
    :class:`ConvergenceError` if the fit does not converge within ``max_iterations``.
    """
    sites = materialize(
        quakes.groupBy("latitude", "longitude")
        .agg(F.expr("count(*) AS weight"), F.expr("sum(magnitude) AS magnitudes"))
        .sortWithinPartitions("latitude", "longitude")
        .withColumns(geo.sphere_point(radius=1.0))
    )
    return _assign_to_centers(sites, _fit_centers(sites, k, seed, max_iterations))


def zone_yearly_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly event frequency for each seismic zone."""
    quakes = history.located_quakes(read_history(spark, data_dir))
    return frequency_by_zone(quakes, read_zones(spark, data_dir))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify active seismic belts as connected components of dense cells."""
    return dense_regions(history.located_quakes(read_history(spark, data_dir)))


def epicenter_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all epicenters into twenty geographic regions for reports and models."""
    return cluster_epicenters(history.located_quakes(read_history(spark, data_dir)))


def _fit_centers(
    sites: DataFrame, k: int, seed: int, max_iterations: int
) -> list[Sequence[float]]:
    spread = sites.selectExpr("sqrt(var_pop(x) + var_pop(y) + var_pop(z))").first()[0]
    if spread is None:
        return [(0.0, 0.0, 0.0)]
    k_means = KMeans(
        k=k, seed=seed, weightCol="weight", tol=_CONVERGENCE_TOLERANCE * spread + 1e-12
    )
    points = sites.select(array_to_vector(F.array(*"xyz")).alias("features"), "weight")
    model = k_means.setMaxIter(max_iterations + 1).fit(points)
    if model.summary.numIter > max_iterations:
        raise ConvergenceError(
            f"k-means has not settled in {max_iterations} iterations"
        )
    return [center.tolist() for center in model.clusterCenters()]


def _assign_to_centers(
    sites: DataFrame, centers: Sequence[Sequence[float]]
) -> DataFrame:
    squared_distances = (
        " + ".join(
            f"({axis} - {coord}D) * ({axis} - {coord}D)"
            for axis, coord in zip("xyz", center)
        )
        for center in centers
    )
    center_cols = (
        F.expr(
            f"array({', '.join(f'{coord}D' for coord in coords)})[cluster_id] AS center_{axis}"
        )
        for axis, coords in zip("xyz", zip(*centers))
    )
    return (
        sites.withColumn("costs", F.expr(f"array({', '.join(squared_distances)})"))
        .withColumn("cost", F.array_min("costs"))
        .withColumn("cluster_id", F.expr("int(array_position(costs, cost)) - 1"))
        .groupBy("cluster_id")
        .agg(
            *center_cols,
            F.expr("sum(weight) AS quake_count"),
            F.expr("sum(magnitudes) / sum(weight) AS avg_magnitude"),
            F.expr("sum(weight * cost) AS cost"),
        )
    )
