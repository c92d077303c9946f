"""Rate model kernels that count nearby prior events by time lag and compute rates from them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tremora.kernels.chunks import iter_group_aligned_chunks

# Each entry bit-packs an event count, a magnitude class and a minute offset within the period.
COUNT_SHIFT, CLASS_SHIFT = 21, 18

_TIME_BITS = CLASS_SHIFT + 2
_ROWS_PER_BATCH = 4096


def count_by_lag(
    batches: Iterable[pa.RecordBatch],
    grid: tuple[int, int],
    sides: Sequence[int],
    classes: int,
    lag_limits: Sequence[int],
) -> Iterator[pa.RecordBatch]:
    """Yield ``events`` and packed prior-event ``counts`` for each minute in the ``is_own`` rows.

    Counts are floats indexed by box (the cell itself, then a 3x3 neighborhood of squares for each
    side length), magnitude class and lag bin. The last lag bin is open-ended and starts one period
    back. Input rows must be sorted by ``block``; ``age`` is 0 for the block's period, 1 for the
    previous period and 2 for all earlier ones. Entries are sorted by square and time, so each count
    is a difference of prefix sums.
    """
    period, (n_rows, n_columns) = lag_limits[-1], grid

    def encode_key(
        block: np.ndarray, side: np.ndarray | int, square: np.ndarray
    ) -> np.ndarray:
        # An empty padding row of squares handles neighbor lookups beyond the poles.
        return (
            (block * (max(sides) + 1) + side) * (n_rows + 1) * n_columns + square
        ) << _TIME_BITS

    for chunk in iter_group_aligned_chunks(batches, "block"):
        row_idx = np.repeat(
            np.arange(len(chunk)), pc.list_value_length(chunk["entries"]).to_numpy()
        )
        n_events, low_bits = np.divmod(
            pc.list_flatten(chunk["entries"]).to_numpy(), 1 << COUNT_SHIFT
        )
        magnitude_class, minute = np.divmod(low_bits, 1 << CLASS_SHIFT)
        block_ids, block_idx = np.unique(chunk["block"].to_numpy(), return_inverse=True)
        squares = chunk["square"].to_numpy()
        age = chunk["age"].to_numpy().astype(np.int64)[row_idx]
        time = np.where(age < 2, (1 - age) * period + minute + 1, 0)
        keys = encode_key(block_idx, chunk["side"].to_numpy(), squares)[row_idx] + time
        keys, first_entry_idx, key_idx = np.unique(
            keys, return_index=True, return_inverse=True
        )
        prefix_sums = np.zeros((len(keys) + 1, classes), np.int64)
        prefix_sums[key_idx + 1, magnitude_class] = n_events
        events = prefix_sums[1:].sum(axis=1)
        np.cumsum(prefix_sums, axis=0, out=prefix_sums)

        target_key_idx = np.flatnonzero(
            chunk["is_own"].to_numpy()[row_idx[first_entry_idx]]
        )
        for offset in range(0, len(target_key_idx), _ROWS_PER_BATCH):
            batch_key_idx = target_key_idx[offset : offset + _ROWS_PER_BATCH]
            entry_idx = first_entry_idx[batch_key_idx]
            block, cell = block_idx[row_idx[entry_idx]], squares[row_idx[entry_idx]]
            cutoffs = np.stack(
                [time[entry_idx] - lag for lag in (*lag_limits, time[entry_idx])]
            )
            cum_counts = np.zeros((1 + len(sides), *cutoffs.shape, classes), np.int64)
            for (box, side), d_row, d_col in product(
                enumerate(sides, 1), (-1, 0, 1), (-1, 0, 1)
            ):
                row = cell // n_columns // side + d_row
                column = (cell % n_columns // side + d_col) % (n_columns // side)
                base_keys = encode_key(block, side, row * n_columns + column)
                neighbor_sums = prefix_sums.take(
                    np.searchsorted(keys, base_keys + cutoffs), axis=0
                )
                cum_counts[box] += neighbor_sums
                if (side, d_row, d_col) == (1, 0, 0):
                    cum_counts[0] = neighbor_sums
            counts = (
                (cum_counts[:, :-1] - cum_counts[:, 1:])
                .transpose(2, 0, 3, 1)
                .astype("f4", order="C")
            )
            packed = pa.Array.from_buffers(
                pa.binary(counts[0].nbytes),
                len(entry_idx),
                [None, pa.py_buffer(counts)],
            )
            minutes = (
                block_ids[block] // (n_rows * n_columns) * period + minute[entry_idx]
            )
            columns = [cell, minutes, events[batch_key_idx], packed.cast(pa.binary())]
            yield pa.record_batch(columns, ["cell", "minute", "events", "counts"])


def ring_counts(packed: pa.Array, n_rings: int) -> np.ndarray:
    """Unpack nested-box counts and difference them into per-ring counts, one row per input."""
    boxes = np.frombuffer(b"".join(packed.to_numpy(False)), "f4").reshape(
        len(packed), n_rings, -1
    )
    return np.diff(boxes, axis=1, prepend=0.0).reshape(len(packed), -1)


def triggered_rates(
    batches: Iterable[pa.RecordBatch], kernel: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Replace the ``counts`` column with ``triggered``, the rate attributed to prior events."""
    for batch in filter(len, batches):
        rates = np.einsum(
            "ij,j", ring_counts(batch["counts"], len(kernel)), kernel.ravel()
        )
        yield batch.drop_columns("counts").append_column("triggered", pa.array(rates))


def expected_origins(
    batches: Iterable[pa.RecordBatch],
    background: np.ndarray,
    coverage: np.ndarray,
    kernel: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial sums as a sparse vector of ``slot`` and ``value`` pairs.

    The vector holds the expected background event counts by cell and by year, the expected
    triggered event counts by kernel term, and the sum of the events' log rates.
    """
    sums = np.zeros(background.size + coverage.size + kernel.size + 1)
    by_cell, by_year, by_term = np.split(
        sums[:-1], np.cumsum([background.size, coverage.size])
    )
    for batch in filter(len, batches):
        cell, year, events = (
            batch[name].to_numpy() for name in ("cell", "year", "events")
        )
        counts = ring_counts(batch["counts"], len(kernel))
        background_rate = background[cell] * coverage[year]
        rate = background_rate + np.einsum("ij,j", counts, kernel.ravel())
        np.add.at(by_cell, cell, events * background_rate / rate)
        np.add.at(by_year, year, events * background_rate / rate)
        by_term += np.einsum("i,ij", events / rate, counts) * kernel.ravel()
        sums[-1] += (events * np.log(rate)).sum()
    nonzero_idx = np.flatnonzero(sums)
    yield pa.record_batch({"slot": nonzero_idx, "value": sums[nonzero_idx]})
