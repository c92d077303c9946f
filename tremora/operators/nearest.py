"""Exact k-nearest-neighbor search on the globe, with no distance limit.

Points and queries are range-partitioned together along a Z-order curve and split into blocks of
equal row count, so dense areas get more, smaller blocks. Each query searches its local block first.
Most are resolved there, because the cube extending to the k-th neighbor lies within the block's
Z-order range (Connor and Kumar, 2010). The rest traverse a tree of the blocks' bounding boxes, one
join per level, and search the blocks that intersect their search radius.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremora.functions import geo
from tremora.kernels.neighbors import (
    TIE_TOLERANCE_KM,
    search_home_blocks,
    search_remote_block,
)
from tremora.operators.joins import join_lookup
from tremora.operators.ordered import top_per_group
from tremora.operators.spacetime import min_squared_distance, max_squared_distance
from tremora.sources.scratch import materialize, materialize_partitions

BLOCK_ROWS = 131_072
FAN_OUT = 64
PARTY_SIZE = 16_384

_NEIGHBORS_SCHEMA = (
    "neighbors array<struct<distance_m: bigint, point_id: bigint, value: double>>"
)
_ROW_COLUMNS = ("id", "label", "value", "x", "y", "z", "key")
_ROW_KINDS = ("outline", "point", "settled", "unsettled")
_BOUNDS = tuple((agg, axis) for agg in ("min", "max") for axis in "xyz")


def nearest_neighbors(queries: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """Return each query's ``id``, ``value`` and ``k`` nearest points, or all if there are fewer.

    Both inputs have a unique ``id``, ``latitude``, ``longitude``, a numeric ``value`` that is
    passed through, and a string ``label``. A query excludes points with the same non-null label.
    ``neighbors`` lists ``distance_m`` (great-circle, in whole meters), ``point_id`` and ``value``,
    sorted by distance with ties broken by lowest id.
    """
    combined = _prune_colocated_points(
        materialize(_union_with_z_order(queries, points)), k
    )
    local_results = _search_local_blocks(combined, k)
    summaries, block_points, resolved, unresolved = materialize_partitions(
        local_results, "kind", _ROW_KINDS
    )
    blocks = materialize(_describe_blocks(summaries))
    num_partitions, stride = blocks.selectExpr(
        "max(part) + 1", "max(number) + 1"
    ).collect()[0]
    if num_partitions is None:
        return resolved.union(unresolved).select("id", "value", "neighbors")

    box_id = F.expr(f"if(number < {stride}, part * {stride} + number, -1)")
    frontier = unresolved.select(
        *_ROW_COLUMNS, "radius", box_id.alias("home"), F.expr("0L AS box")
    )
    spans = [1]
    while spans[-1] * FAN_OUT < num_partitions * stride:
        spans.append(spans[-1] * FAN_OUT)
    for span in reversed(spans):
        frontier = materialize(
            _expand_frontier(
                frontier, _build_tree_level(blocks.withColumn("box", box_id), span), k
            )
        )

    candidates = block_points.select(*_ROW_COLUMNS, box_id.alias("box"))
    remote_results = _search_remote_blocks(
        frontier.filter("box <> home"), candidates, blocks, k
    )
    merged = (
        unresolved.select("id", "value", "neighbors")
        .unionByName(remote_results, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.max("value"),
            F.expr(f"slice(sort_array(flatten(collect_list(neighbors))), 1, {k})"),
        )
    )
    return resolved.select("id", "value", "neighbors").union(merged)


def _z_order(offset: str = "0") -> str:
    """Build SQL for the Z-order key of ``x``, ``y``, ``z``, each plus ``offset``, in 8 m steps."""
    coords = (
        f"floor(greatest(0, least(({a} + {offset} + 8192) * 128, {2**21 - 1})))"
        for a in "xyz"
    )
    # Parsing binary digits as octal spaces them three bits apart, so the axes can be interleaved.
    return " + ".join(
        f"{2**i} * bigint(conv(bin({n}), 8, 10))" for i, n in enumerate(coords)
    )


def _union_with_z_order(queries: DataFrame, points: DataFrame) -> DataFrame:
    columns = (
        "bigint(id) AS id",
        "string(label) AS label",
        "double(value) AS value",
        "latitude",
        "if(abs(latitude) = 90, 0D, longitude) AS longitude",
    )
    return (
        points.selectExpr("true AS is_point", *columns)
        .union(queries.selectExpr("false AS is_point", *columns))
        .withColumns(geo.sphere_point())
        .withColumn("key", F.expr(_z_order()))
        .select("is_point", *_ROW_COLUMNS)
    )


def _prune_colocated_points(df: DataFrame, k: int) -> DataFrame:
    """Where many points share a location, keep only those that could be in some query's top ``k``.

    A query excludes one label, so keeping the top ``k`` per label, then the top ``2k``, is enough.
    """
    counts = df.filter("is_point").groupBy("key").count()
    hot_keys = materialize(counts.filter(f"count > {max(4 * k, BLOCK_ROWS // 1024)}"))
    if not hot_keys.count():
        return df
    with_counts = join_lookup(df, hot_keys, ["key"], "left")
    is_colocated = F.expr("is_point AND count IS NOT NULL")
    top_per_label = top_per_group(
        with_counts.filter(is_colocated), [*"xyz", "label"], ["id"], k
    )
    top_points = top_per_group(top_per_label, [*"xyz"], ["id"], 2 * k)
    return (
        with_counts.filter(~is_colocated)
        .select(*df.columns)
        .union(top_points.select(*df.columns))
    )


def _search_local_blocks(df: DataFrame, k: int) -> DataFrame:
    """Assign each row a block and a ``kind``, and find each query's neighbors within its block.

    A few summary rows are added per block. In these, ``held`` is the point count, ``assured`` is
    the number eligible for any query label, and ``only_label`` is set if all share one label.
    """
    search = partial(
        search_home_blocks, block_rows=BLOCK_ROWS, k=k, globe_km=geo.EARTH_RADIUS_KM
    )
    schema = f"""{df.schema.toDDL()}, {_NEIGHBORS_SCHEMA}, first_key bigint, last_key bigint,
                 held bigint, assured bigint, only_label string, number bigint"""
    radius = f"nvl(get(neighbors, {k - 1}).distance_m / 1000 + {TIE_TOLERANCE_KM}D, double('inf'))"
    within_block = (
        f"first_key < {_z_order('-radius')} AND {_z_order('radius')} < last_key"
    )
    kind = f"""CASE WHEN held IS NOT NULL THEN 'outline' WHEN is_point THEN 'point'
                    WHEN {within_block} THEN 'settled' ELSE 'unsettled' END"""
    return (
        df.repartitionByRange("key", "id")
        .sortWithinPartitions("key")
        .mapInArrow(search, schema)
        .selectExpr("*", "spark_partition_id() AS part", f"{radius} AS radius")
        .selectExpr("*", f"{kind} AS kind")
        .drop("is_point", "first_key", "last_key")
    )


def _describe_blocks(summaries: DataFrame) -> DataFrame:
    bounds = (F.expr(f"{agg}({axis}) AS {agg}_{axis}") for agg, axis in _BOUNDS)
    return summaries.groupBy("part", "number", "held", "assured", "only_label").agg(
        *bounds
    )


def _build_tree_level(blocks: DataFrame, span: int) -> DataFrame:
    """Build the tree level whose bounding boxes each cover ``span`` consecutive blocks."""
    if span == 1:
        return blocks
    has_single_label = (
        "count(only_label) = count(*) AND min(only_label) = max(only_label)"
    )
    return blocks.groupBy(F.expr(f"box div {span} AS box")).agg(
        F.expr("sum(held) AS held"),
        F.expr("sum(assured) AS assured"),
        F.expr(f"if({has_single_label}, min(only_label), NULL) AS only_label"),
        *(F.expr(f"{agg}({agg}_{axis}) AS {agg}_{axis}") for agg, axis in _BOUNDS),
    )


def _expand_frontier(frontier: DataFrame, boxes: DataFrame, k: int) -> DataFrame:
    """Advance each query to the child boxes that may still contain a neighbor.

    A box guaranteed to contain ``k`` eligible points caps the radius at its farthest corner.
    """
    children = boxes.selectExpr("*", f"box div {FAN_OUT} AS parent")
    in_radius = f"{min_squared_distance('min_', 'max_')} <= radius * radius"
    max_sq_distance = max_squared_distance("min_", "max_")
    has_k_eligible = f"if(only_label IS NULL, assured, held) >= {k}"
    upper_bound = f"min(if({has_k_eligible}, sqrt({max_sq_distance}), NULL)) OVER (PARTITION BY id)"
    return (
        join_lookup(frontier.withColumnRenamed("box", "parent"), children, ["parent"])
        .filter(f"{in_radius} AND (only_label = label) IS NOT TRUE")
        .withColumn(
            "radius", F.expr(f"least(radius, {upper_bound} + {TIE_TOLERANCE_KM}D)")
        )
        .filter(in_radius)
        .select(*frontier.columns)
    )


def _search_remote_blocks(
    queries: DataFrame, points: DataFrame, blocks: DataFrame, k: int
) -> DataFrame:
    """Search remote blocks, replicating any block with many queries across salt buckets."""
    bucket_counts = queries.groupBy("box").agg(
        F.ceil(F.count("*") / PARTY_SIZE).alias("parties")
    )
    # Share one lookup join so its size is checked once. Each side still scans only its own input.
    combined = points.selectExpr("*", "true AS is_point").unionByName(
        queries.selectExpr("*", "false AS is_point"), allowMissingColumns=True
    )
    joined = join_lookup(combined, bucket_counts, ["box"], no_larger_than=blocks)
    salted_queries = joined.filter("NOT is_point").selectExpr(
        *_ROW_COLUMNS, "radius", "box", "pmod(xxhash64(id), parties) AS party"
    )
    # The two sides of a cogroup must not share column references, so re-alias them with toDF.
    replicated_points = (
        joined.toDF(*joined.columns)
        .filter("is_point")
        .selectExpr(*_ROW_COLUMNS, "box", "explode(sequence(0L, parties - 1)) AS party")
    )
    earth_radius_km = geo.EARTH_RADIUS_KM

    def search_block(block: pa.Table, query_batch: pa.Table) -> pa.Table:
        return search_remote_block(block, query_batch, k, earth_radius_km)

    cogrouped = replicated_points.groupBy("box", "party").cogroup(
        salted_queries.groupBy("box", "party")
    )
    return cogrouped.applyInArrow(search_block, f"id bigint, {_NEIGHBORS_SCHEMA}")
