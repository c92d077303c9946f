"""Graph kernels for local connected components and ring assembly within a contour level."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from tremora.kernels.chunks import iter_chunks


def local_components(
    batches: Iterable[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    """Map each node to the smallest node in its connected component, per ``max_edges`` chunk."""
    for chunk in iter_chunks(batches, max_edges):
        edges = np.stack([column.to_numpy() for column in chunk.columns])
        nodes, endpoints = np.unique(edges, return_inverse=True)
        endpoints = endpoints.reshape(edges.shape)
        parent = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        yield pa.record_batch({"node": nodes, "root": nodes[parent]})


def chain_rings(segments: pa.Table) -> pa.Table:
    """Add ``ring_no`` and ``step`` to segments that form closed loops from ``tail`` to ``head``."""
    segments = segments.sort_by("tail")
    next_segment = np.searchsorted(
        segments["tail"].to_numpy(), segments["head"].to_numpy()
    )
    ring_no = np.zeros(segments.num_rows, np.int32)
    step = np.zeros(segments.num_rows, np.int32)
    n_rings = 0
    for start in range(segments.num_rows):
        n_rings += not ring_no[start]
        current, position = start, 0
        while not ring_no[current]:
            ring_no[current], step[current] = n_rings, position
            current = next_segment[current]
            position = position + 1
    return segments.append_column("ring_no", [ring_no]).append_column("step", [step])
