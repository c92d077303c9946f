"""Exact spatiotemporal range searches using a grid index.

A point has an integer time ``t`` and a position ``x``, ``y``, ``z`` in km (see
:func:`tremora.functions.geo.sphere_point`). Each point lies in one cell of a four-dimensional grid.
A *probe* (query point) is replicated to the few cells that its search range overlaps, then
equi-joined to the points on the cell key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremora.functions.geo import EARTH_RADIUS_KM, chord_km
from tremora.operators.joins import join_lookup
from tremora.sources.scratch import materialize

AXES = ("t", "x", "y", "z")
CLIQUE_COLUMNS = ("clique_t", "clique_x", "clique_y", "clique_z")

_CELL_INDEX_COLUMNS = ("cell_t", "cell_x", "cell_y", "cell_z")
_TOLERANCE_KM = 1e-6


@dataclass(frozen=True)
class SearchRange:
    """A radius of ``km`` and a time window from ``t - before`` to ``t + after``, all inclusive."""

    km: float
    before: int
    after: int

    def cell_side(self, axis: str, level: int) -> float:
        """Return the cell side length along ``axis``, which is halved at each level.

        At level 0 it is twice the range's width, so a probe overlaps about four cells.
        """
        width = (
            max(self.before + self.after, 1) if axis == "t" else 2 * chord_km(self.km)
        )
        return 2 * width / 2**level

    def extent(self, axis: str) -> tuple[str, str]:
        """Return SQL for the maximum backward and forward extent of the row's range on ``axis``."""
        if axis == "t":
            return f"{self.before}D", f"{self.after}D"
        # The range is a spherical cap, so it is thin along an axis that points at the row.
        chord = chord_km(self.km) + _TOLERANCE_KM
        sin_angle = f"sqrt(greatest(1 - {axis} * {axis} / {EARTH_RADIUS_KM**2}D, 0D))"
        max_offset = f"({chord}D * {sin_angle} + {chord**2 / (2 * EARTH_RADIUS_KM) + _TOLERANCE_KM}D)"
        return max_offset, max_offset

    def holds(self, prefix: str) -> str:
        """Return SQL testing whether the row's range contains the point in the prefixed columns."""
        return (
            f"{prefix}t - t >= {-self.before} AND {prefix}t - t <= {self.after}"
            f" AND {squared_chord(prefix)} <= {chord_km(self.km) ** 2}D"
        )

    def touches(self, min_prefix: str, max_prefix: str) -> str:
        """Return SQL testing whether the row's range intersects the box in the prefixed columns."""
        return (
            f"{max_prefix}t - t >= {-self.before} AND {min_prefix}t - t <= {self.after}"
            f" AND {min_squared_distance(min_prefix, max_prefix)} <= {(chord_km(self.km) + _TOLERANCE_KM) ** 2}D"
        )

    def covers(self, min_prefix: str, max_prefix: str) -> str:
        """Return SQL testing whether the row's range contains the box in the prefixed columns."""
        return (
            f"{min_prefix}t - t >= {-self.before} AND {max_prefix}t - t <= {self.after}"
            f" AND {max_squared_distance(min_prefix, max_prefix)} <= {(chord_km(self.km) - _TOLERANCE_KM) ** 2}D"
        )


def squared_chord(prefix: str) -> str:
    """Return SQL for the squared Euclidean distance to the point in the prefixed columns."""
    return " + ".join(
        f"({axis} - {prefix}{axis}) * ({axis} - {prefix}{axis})" for axis in "xyz"
    )


def min_squared_distance(min_prefix: str, max_prefix: str) -> str:
    """Return SQL for the squared Euclidean distance to a bounding box (0 inside the box)."""
    return " + ".join(
        f"pow(greatest({min_prefix}{a} - {a}, {a} - {max_prefix}{a}, 0D), 2)"
        for a in "xyz"
    )


def max_squared_distance(min_prefix: str, max_prefix: str) -> str:
    """Return SQL for the squared Euclidean distance to the farthest corner of a bounding box."""
    return " + ".join(
        f"pow(greatest({a} - {min_prefix}{a}, {max_prefix}{a} - {a}), 2)" for a in "xyz"
    )


def clique_cell(reach: SearchRange) -> dict[str, Column]:
    """Return the ``CLIQUE_COLUMNS``, which index cells whose points are all mutually in range."""
    cube_side = chord_km(reach.km) / math.sqrt(3) - _TOLERANCE_KM
    sides = (min(reach.before, reach.after) + 1, cube_side, cube_side, cube_side)
    return {
        name: F.expr(f"floor({axis} / {side}D)")
        for name, axis, side in zip(CLIQUE_COLUMNS, AXES, sides)
    }


def cell_key(reach: SearchRange, level: int = 0) -> Column:
    """Hash a point's four cell indexes into a single key, which is faster to join on.

    Hash collisions only add candidates, which the exact range filter then rejects.
    """
    indexes = (f"floor({axis} / {reach.cell_side(axis, level)}D)" for axis in AXES)
    return F.expr(f"xxhash64({', '.join(indexes)})")


def with_cell_key(points: DataFrame, reach: SearchRange, level: int = 0) -> DataFrame:
    """Add a ``cell`` column with the key of each point's grid cell."""
    return points.withColumn("cell", cell_key(reach, level))


def in_cells_within_reach(probes: DataFrame, reach: SearchRange) -> DataFrame:
    """Explode each probe into one row per ``cell`` that its search range overlaps."""
    return fan_out(probes, reach, level=0).drop(*_CELL_INDEX_COLUMNS)


def pairs_in_range(
    probes: DataFrame, points: DataFrame, reach: SearchRange
) -> DataFrame:
    """Join each probe to every point in its range, prefixing the point's columns with ``other_``.

    The result grows with the product of the two densities. Use this when all pairs are needed or
    one side is known to be sparse, and :mod:`tremora.operators.partners` when one match is enough.
    """
    candidates = add_other_prefix(with_cell_key(points, reach), ["cell"])
    explode_to_cells = partial(in_cells_within_reach, reach=reach)
    pairs = join_lookup(
        probes, candidates, ["cell"], split_lookup=True, fan_out=explode_to_cells
    )
    return pairs.filter(reach.holds("other_")).drop("cell")


def cross_label_pairs_in_range(
    points: DataFrame, reach: SearchRange, label_col: str
) -> DataFrame:
    """Return each pair of differently labeled ``points`` within a symmetric range exactly once.

    Each probe is first joined to the distinct labels in its cells, then only to points with other
    labels. Points that share a label are never compared, however many fall in the same cell.
    """
    candidates = add_other_prefix(with_cell_key(points, reach), ["cell"])
    join_keys = ["cell", f"other_{label_col}"]
    cell_labels = candidates.select(*join_keys)
    explode_to_cells = partial(in_cells_within_reach, reach=reach)
    probes = join_lookup(
        points,
        cell_labels.distinct(),
        ["cell"],
        no_larger_than=cell_labels,
        fan_out=explode_to_cells,
    )
    keyed_probes = materialize(probes.filter(f"{label_col} < other_{label_col}"))
    pairs = join_lookup(candidates, keyed_probes, join_keys, split_lookup=True)
    return pairs.filter(reach.holds("other_")).drop("cell")


def fan_out(probes: DataFrame, reach: SearchRange, level: int) -> DataFrame:
    """Replicate probes to the cells in range, limited to the parent cell when ``level > 0``."""
    radius = chord_km(reach.km) + _TOLERANCE_KM
    axis_distances = []
    for axis, index in zip(AXES, _CELL_INDEX_COLUMNS):
        side = f"{reach.cell_side(axis, level)}D"
        backward, forward = reach.extent(axis)
        first = f"floor(({axis} - {backward}) / {side})"
        last = f"floor(({axis} + {forward}) / {side})"
        if level:
            first = f"greatest({first}, 2 * {index})"
            last = f"least({last}, 2 * {index} + 1)"
        probes = probes.withColumn(index, F.expr(f"explode(sequence({first}, {last}))"))
        if axis != "t":
            axis_distances.append(
                f"greatest({index} * {side} - {axis}, {axis} - ({index} + 1) * {side}, 0D)"
            )
    intersects_cell = (
        " + ".join(f"{dist} * {dist}" for dist in axis_distances) + f" <= {radius**2}D"
    )
    return probes.filter(intersects_cell).withColumn(
        "cell", F.xxhash64(*_CELL_INDEX_COLUMNS)
    )


def add_other_prefix(points: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Prefix every column except the ``join_keys`` with ``other_``."""
    return points.toDF(
        *(name if name in join_keys else f"other_{name}" for name in points.columns)
    )
