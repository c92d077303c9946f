"""Grid-based search for each point's partner within its tile."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tremora.kernels.chunks import iter_group_aligned_chunks

_PAIRS_PER_BATCH = 2**16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15).view(np.int64)
_TOLERANCE_KM = 1e-6


def find_partners(
    batches: Iterable[pa.RecordBatch],
    reach: tuple[float, int, int],
    unlike: bool,
    tries_per_point: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the ``is_own`` rows that have a ``partner``, or a null one if the search is unfinished.

    Input must be sorted by ``tile``. ``reach`` is (maximum chord distance in km, lookback time,
    lookahead time). The partner is the first ``node`` in range with a lower ``key``, ordered by
    key, time and node. With ``unlike``, it is any node in range with a different key.
    """
    for chunk in iter_group_aligned_chunks(batches, "tile"):
        chunk = chunk.sort_by([(name, "ascending") for name in ("key", "t", "node")])
        partner, is_unfinished = _search_partners(
            chunk, reach, unlike, tries_per_point * len(chunk)
        )
        partner_nodes = pa.array(chunk["node"].to_numpy()[partner], mask=is_unfinished)
        result = chunk.drop_columns(["tile", "is_own"]).append_column(
            "partner", partner_nodes
        )
        yield from result.filter(is_unfinished | (partner >= 0)).to_batches()


def _search_partners(
    table: pa.Table, reach: tuple[float, int, int], unlike: bool, budget: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's partner index (-1 for none) and a mask of unfinished searches.

    Each probe row scans its candidate cells in sort order until no better match is possible or
    the shared comparison ``budget`` is exhausted.
    """
    max_chord, lookback, lookahead = reach
    t, *xyz = (table[axis].to_numpy() for axis in "txyz")
    key = pc.dictionary_encode(table["key"].combine_chunks()).indices.to_numpy()
    bound = np.full(len(table), len(table)) if unlike else np.searchsorted(key, key)
    best = bound.copy()
    rows_by_cell, probe, cursor, end = _find_candidate_cells(table, reach)
    width = 1
    while True:
        is_active = (cursor < end) & (
            rows_by_cell.take(cursor, mode="clip") < best[probe]
        )
        if unlike:
            is_active &= best[probe] == len(table)
        probe = probe[is_active]
        cursor = cursor[is_active]
        end = end[is_active]
        if not len(probe) or budget <= 0:
            return (
                np.where(best < bound, best, -1),
                np.bincount(probe, minlength=len(table)) > 0,
            )
        width = max(1, min(2 * width, _PAIRS_PER_BATCH // len(probe)))
        query = probe[:, None]
        candidates = rows_by_cell[
            np.minimum(cursor[:, None] + np.arange(width), end[:, None] - 1)
        ]
        dt = t[candidates] - t[query]
        is_match = (
            sum(np.square(axis[query] - axis[candidates]) for axis in xyz)
            <= max_chord**2
        )
        is_match &= (
            (dt >= -lookback) & (dt <= lookahead) & (key[query] != key[candidates])
        )
        np.minimum.at(
            best, probe, np.where(is_match, candidates, len(table)).min(axis=1)
        )
        cursor = cursor + width
        budget = budget - candidates.size


def _find_candidate_cells(
    table: pa.Table, reach: tuple[float, int, int]
) -> tuple[np.ndarray, ...]:
    """Index rows by grid cell and find the cells within ``reach`` of each probe row.

    Returns the row indices sorted by cell and, for each (probe, cell) pair, the probe's row index
    and the cell's start and end offsets into those indices.

    Cells are identified by hash. A collision only adds candidates that are filtered out later.
    """
    max_chord, lookback, lookahead = reach
    extents = {
        "t": (lookback, lookahead),
        **dict.fromkeys("xyz", (max_chord + _TOLERANCE_KM,) * 2),
    }
    probe = np.flatnonzero(table["is_own"].to_numpy())
    cell_hash = table["tile"].to_numpy()
    probe_hash = cell_hash[probe]
    for axis, (back, ahead) in extents.items():
        coords, cell_size = table[axis].to_numpy(), max(back + ahead, 1)
        first, last = (
            ((coords[probe] + d) // cell_size).astype(np.int64) for d in (-back, ahead)
        )
        n_cells = last - first + 1
        index = np.arange(n_cells.sum()) + np.repeat(
            first - n_cells.cumsum() + n_cells, n_cells
        )
        probe, probe_hash = (
            np.repeat(probe, n_cells),
            np.repeat(probe_hash, n_cells) * _HASH_MULTIPLIER + index,
        )
        cell_hash = cell_hash * _HASH_MULTIPLIER + (coords // cell_size).astype(
            np.int64
        )
    rows_by_cell = np.argsort(cell_hash, kind="stable")
    cells, starts = np.unique(cell_hash[rows_by_cell], return_index=True)
    cell_idx = pc.index_in(probe_hash, pa.array(cells)).fill_null(-1).to_numpy()
    probe, cell_idx = probe[cell_idx >= 0], cell_idx[cell_idx >= 0]
    return (
        rows_by_cell,
        probe,
        starts[cell_idx],
        np.append(starts, len(table))[cell_idx + 1],
    )
