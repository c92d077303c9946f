"""Connected components and tree roots for graphs with arbitrarily long paths and high-degree nodes.

Each iteration is materialized to a scratch table. This truncates lineage and limits recomputation
after an executor failure to one iteration.
"""

from __future__ import annotations

import math
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremora.kernels.graphs import local_components
from tremora.operators.joins import join_lookup
from tremora.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the two-column ``edges`` with its ``component`` (the lowest node id in it).

    Each task contracts its edges locally. When tasks assign different roots to a node, those roots
    form the edges of the next, smaller graph. That graph is range-partitioned by node, which
    co-locates a node's edges but lets a high-degree node span tasks. This is the minimum-selection
    scheme of Lulli et al. (2017) with local contraction added.
    """
    label_levels = []
    edges = edges.toDF("a", "b")
    while True:
        labels = materialize(_contract_locally(edges))
        label_levels.append(labels.filter("is_first").select("node", "component"))
        conflicts = labels.filter("root <> component")
        num_conflicts = conflicts.count()
        if not num_conflicts:
            break
        edges = (
            conflicts.selectExpr("stack(2, root, component, component, root) AS (a, b)")
            .distinct()
            .repartitionByRange(math.ceil(2 * num_conflicts / EDGES_PER_TASK), "a", "b")
        )
    return reduce(
        lambda coarse, fine: materialize(relabel_components(fine, coarse)),
        reversed(label_levels),
    )


def relabel_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Remap ``component`` using the node-to-component table ``components``, keeping unmatched values."""
    lookup = components.selectExpr("node AS component", "component AS _merged")
    return (
        join_lookup(df, lookup, ["component"], "left")
        .withColumn("component", F.coalesce("_merged", "component"))
        .select(*df.columns)
    )


def find_roots(parent_edges: DataFrame) -> DataFrame:
    """Return ``node``, ``root`` and ``steps`` for each child in an acyclic (child, parent) edge list.

    Uses pointer jumping, so a path of length n takes log n iterations.
    """
    unresolved = parent_edges.toDF("node", "root").selectExpr(
        "*", "1 AS steps", "false AS arrived"
    )
    resolved: list[DataFrame] = []
    while True:
        ancestors = reduce(DataFrame.union, resolved, unresolved).selectExpr(
            "node AS root",
            "root AS next_root",
            "steps AS more_steps",
            "arrived AS next_arrived",
        )
        updated = materialize(
            join_lookup(unresolved, ancestors, ["root"], "left").selectExpr(
                "node",
                "coalesce(next_root, root) AS root",
                "steps + coalesce(more_steps, 0) AS steps",
                "coalesce(next_arrived, true) AS arrived",
            )
        )
        resolved.append(updated.filter("arrived"))
        unresolved = updated.filter("NOT arrived")
        if not unresolved.count():
            return reduce(DataFrame.union, resolved).drop("arrived")


def _contract_locally(edges: DataFrame) -> DataFrame:
    # Sort so that edge batches are deterministic and a retried task reproduces the lost output.
    roots = edges.sortWithinPartitions("a", "b").mapInArrow(
        partial(local_components, max_edges=EDGES_PER_TASK), "node bigint, root bigint"
    )
    # Each node is emitted at most once per batch of edges, which bounds the window partition size.
    return roots.selectExpr(
        "*",
        "first(root) OVER (PARTITION BY node ORDER BY root) AS component",
        "row_number() OVER (PARTITION BY node ORDER BY root) = 1 AS is_first",
    )
