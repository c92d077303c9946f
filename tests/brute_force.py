"""Brute-force reference implementations for verifying the operators."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd


def pairwise_distances_km(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    """Return the haversine distance from each row of ``a`` to each row of ``b``."""
    lat_a, lon_a = np.radians(a[["latitude", "longitude"]].to_numpy().T[:, :, None])
    lat_b, lon_b = np.radians(b[["latitude", "longitude"]].to_numpy().T)
    lat_term = np.sin((lat_b - lat_a) / 2) ** 2
    lon_term = np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6378.137 * np.arcsin(np.sqrt(np.minimum(lat_term + lon_term, 1)))


def connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node in ``edges`` to the smallest node in its component, using union-find."""
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def points_in_polygon(ring: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return a mask of the points inside a closed ``ring`` of (x, y) vertices, by ray casting."""
    inside = np.zeros(len(x), bool)
    for (x0, y0), (x1, y1) in zip(ring, ring[1:]):
        if y0 != y1:
            inside ^= ((y0 > y) != (y1 > y)) & (
                x < x0 + (y - y0) * (x1 - x0) / (y1 - y0)
            )
    return inside


def rms(errors: Iterable[float]) -> float:
    """Return the root mean square of ``errors``."""
    return float(np.sqrt(np.mean(np.square(errors))))
