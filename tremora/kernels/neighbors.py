"""k-nearest-neighbor search within one block of :mod:`tremora.operators.nearest`.

Positions lie on a sphere of radius ``globe_km``. A query's ``radius`` bounds its search.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tremora.kernels.chunks import iter_chunks

# Distances that round to the same meter are ties, so search slightly beyond the k-th point.
TIE_TOLERANCE_KM = 0.002

_BRANCHING_FACTOR = 8
_PAIRS_PER_BATCH = 8192
# If at least this many points share a query's label, search a tree that excludes those points.
_COMMON_LABEL_THRESHOLD = 256
_NO_POINT_LABEL, _NO_QUERY_LABEL = -1, -2


class _BoxTreeLevel(NamedTuple):
    """One tree level of bounding boxes around consecutive points.

    Corners are indexed by axis, parent and branch. ``held`` is the point count of each box.
    """

    low: np.ndarray
    high: np.ndarray
    held: np.ndarray


def search_home_blocks(
    batches: Iterable[pa.RecordBatch], block_rows: int, k: int, globe_km: float
) -> Iterator[pa.RecordBatch]:
    """Split sorted points and queries into blocks and run each query against its own block.

    Each block yields its queries (with the block's first and last key), then its summary rows
    from :func:`_summarize_block`, then its points.
    """
    for block_number, block in enumerate(iter_chunks(batches, block_rows)):
        points = block.filter(block["is_point"])
        queries = block.filter(pc.invert(block["is_point"]))
        unbounded_queries = queries.append_column(
            "radius", pa.repeat(np.inf, len(queries))
        )
        neighbors = _search_knn(points, unbounded_queries, k, globe_km)
        key_range = {"first_key": block["key"][0], "last_key": block["key"][-1]}
        results = _with_constant_columns(
            queries.append_column("neighbors", neighbors), key_range
        )
        tables = [results, _summarize_block(points), points]
        output = pa.concat_tables(tables, promote_options="default")
        output = _with_constant_columns(output, {"number": pa.scalar(block_number)})
        yield from output.to_batches()


def search_remote_block(
    points: pa.Table, queries: pa.Table, k: int, globe_km: float
) -> pa.Table:
    """Search one block for the neighbors of queries that belong to other blocks."""
    neighbors = _search_knn(points.sort_by("key"), queries, k, globe_km)
    return pa.table({"id": queries["id"], "neighbors": neighbors})


def _summarize_block(points: pa.Table) -> pa.Table:
    """Return the extreme points on each axis, with the block's point count and label statistics."""
    label_counts = pc.value_counts(points["label"].drop_null())
    min_eligible = len(points) - label_counts.field("counts").to_numpy().max(initial=0)
    has_single_label = points.num_rows > 0 and min_eligible == 0
    summary = {
        "held": pa.scalar(len(points)),
        "assured": pa.scalar(min_eligible),
        "only_label": (
            points["label"][0] if has_single_label else pa.scalar(None, pa.string())
        ),
    }
    if points.num_rows > 0:
        axes = (points[axis].to_numpy() for axis in "xyz")
        points = points.take(
            [arg_fn(axis) for axis in axes for arg_fn in (np.argmin, np.argmax)]
        )
    return _with_constant_columns(points, summary)


def _with_constant_columns(
    table: pa.Table, constants: dict[str, pa.Scalar]
) -> pa.Table:
    for name, constant in constants.items():
        table = table.append_column(name, pa.repeat(constant, len(table)))
    return table


def _search_knn(
    points: pa.Table, queries: pa.Table, k: int, globe_km: float
) -> pa.ListArray:
    """Return each query's ``k`` nearest neighbors within its ``radius``.

    ``points`` must be sorted by their space-filling curve key.
    """
    query_labels = pc.unique(queries["label"].drop_null())
    points = _with_label_codes(points, query_labels, _NO_POINT_LABEL)
    queries = _with_label_codes(queries, query_labels, _NO_QUERY_LABEL)
    is_common = _count_label_matches(points, queries) >= _COMMON_LABEL_THRESHOLD
    excluded_labels = np.where(is_common, queries["label"].to_numpy(), _NO_QUERY_LABEL)

    distances, indices = np.full((2, len(queries), k), -1)
    for label in np.unique(excluded_labels):
        query_rows = np.flatnonzero(excluded_labels == label)
        candidate_rows = np.flatnonzero(points["label"].to_numpy() != label)
        for query_idx, rank, meters, point_idx in _iter_nearest_neighbors(
            points.take(candidate_rows), queries.take(query_rows), k, globe_km
        ):
            distances[query_rows[query_idx], rank] = meters
            indices[query_rows[query_idx], rank] = candidate_rows[point_idx]

    found = indices >= 0
    fields = [
        distances[found],
        *(points[c].to_numpy()[indices[found]] for c in ("id", "value")),
    ]
    neighbors = pa.StructArray.from_arrays(fields, ["distance_m", "point_id", "value"])
    offsets = np.append(0, found.sum(axis=1).cumsum()).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, neighbors)


def _iter_nearest_neighbors(
    points: pa.Table, queries: pa.Table, k: int, globe_km: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of neighbors as (query index, rank, distance in meters, point index) arrays."""
    if points.num_rows == 0 or queries.num_rows == 0:
        return
    p, q = (
        np.stack([table[axis].to_numpy() for axis in "xyz"])
        for table in (points, queries)
    )
    point_ids = points["id"].to_numpy()
    p_label = points["label"].to_numpy()
    q_label = queries["label"].to_numpy()
    min_points = k + _count_label_matches(points, queries)

    # Points adjacent to a query on the curve give an initial radius, usually a tight bound.
    radius = queries["radius"].to_numpy().copy()
    if len(points) >= (window := 2 * k + 4):
        center = np.searchsorted(points["key"].to_numpy(), queries["key"].to_numpy())
        nearby = np.clip(center - window // 2, 0, len(points) - window)[
            :, None
        ] + np.arange(window)
        chords = _vector_norm(p.take(nearby, axis=1) - q[:, :, None])
        chords[p_label[nearby] == q_label[:, None]] = np.inf
        radius = np.minimum(
            radius, np.partition(chords, k - 1)[:, k - 1] + TIE_TOLERANCE_KM
        )

    tree = _build_box_tree(p)
    stack = [(len(tree), np.arange(len(queries)), np.zeros(len(queries), int))]
    while stack:
        height, q_idx, box = stack.pop()
        if len(q_idx) > _PAIRS_PER_BATCH and q_idx[0] != q_idx[-1]:
            mid = np.searchsorted(q_idx, (q_idx[0] + q_idx[-1] + 1) // 2)
            stack += [
                (height, q_idx[:mid], box[:mid]),
                (height, q_idx[mid:], box[mid:]),
            ]
            continue
        level = tree[height - 1]
        q_xyz = q.take(q_idx, axis=1)[:, :, None]
        to_low = level.low.take(box, axis=1) - q_xyz
        to_high = q_xyz - level.high.take(box, axis=1)
        dist = _vector_norm(np.maximum(np.maximum(to_low, to_high), 0))
        max_dist = _vector_norm(np.minimum(to_low, to_high))
        max_dist[level.held[box] < min_points[q_idx, None]] = np.inf
        np.minimum.at(radius, q_idx, max_dist.min(axis=1) + TIE_TOLERANCE_KM)
        pair, branch = np.nonzero(dist <= radius[q_idx, None])
        q_idx = q_idx[pair]
        box = box[pair] * _BRANCHING_FACTOR + branch
        dist = dist[pair, branch]
        if height > 1:
            stack.append((height - 1, q_idx, box))
            continue
        # At the leaf level, each box is a single point.
        meters = np.floor(
            2000 * globe_km * np.arcsin(np.minimum(dist / (2 * globe_km), 1)) + 0.5
        )
        order = np.lexsort((point_ids[box], meters, q_idx))
        order = order[(p_label[box] != q_label[q_idx])[order]]
        rank = np.arange(len(order)) - np.searchsorted(q_idx[order], q_idx[order])
        top_k = order[rank < k]
        yield q_idx[top_k], rank[rank < k], meters[top_k], box[top_k]


def _build_box_tree(xyz: np.ndarray) -> list[_BoxTreeLevel]:
    """Build the bounding-box tree levels, leaves first. Padding boxes have NaN corners."""
    tree = []
    low = xyz
    high = xyz
    counts = np.ones(xyz.shape[1], int)
    while not tree or len(counts) > 1:
        padding = (0, -len(counts) % _BRANCHING_FACTOR)
        corners = np.pad([low, high], [(0, 0), (0, 0), padding], constant_values=np.nan)
        low, high = corners.reshape(2, 3, -1, _BRANCHING_FACTOR)
        counts = np.pad(counts, padding).reshape(-1, _BRANCHING_FACTOR)
        tree.append(_BoxTreeLevel(low, high, counts))
        low = np.nanmin(low, axis=2)
        high = np.nanmax(high, axis=2)
        counts = counts.sum(axis=1)
    return tree


def _with_label_codes(table: pa.Table, labels: pa.Array, default_code: int) -> pa.Table:
    codes = pc.index_in(table["label"], labels).fill_null(default_code)
    return table.drop_columns("label").append_column("label", codes).combine_chunks()


def _count_label_matches(points: pa.Table, queries: pa.Table) -> np.ndarray:
    """Count the points that share each query's label."""
    p_label = np.sort(points["label"].to_numpy())
    q_label = queries["label"].to_numpy()
    return np.searchsorted(p_label, q_label, "right") - np.searchsorted(
        p_label, q_label, "left"
    )


def _vector_norm(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("i...,i...->...", vectors, vectors))
