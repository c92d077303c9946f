"""Texts as NumPy byte buffers, a bounded block at a time, for the work done inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 2**20
# For routines that work once per distinct word of a block, and so gain from a larger one.
LARGE_BLOCK_BYTES = 4 * BLOCK_BYTES

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


class TextBlock:
    """Text ``i`` is the UTF-8 bytes ``data[offsets[i]:offsets[i + 1]]``; a null text is empty."""

    def __init__(self, texts: pa.Array) -> None:
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def cut_at(self, borders: np.ndarray) -> pa.Array:
        """The bytes between consecutive ``borders``, without a copy."""
        buffers = [
            None,
            pa.py_buffer(borders.astype(np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(borders) - 1, buffers)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The bytes of ascending spans that do not overlap."""
        borders = np.append(np.column_stack([starts, ends]), len(self.data))
        return self.cut_at(borders).take(np.arange(0, 2 * len(starts), 2))

    def borders(self, cut_before: np.ndarray) -> np.ndarray:
        """The flagged byte positions together with both ends of every text, ascending."""
        flags = np.append(cut_before, True)
        flags[self.offsets] = True
        return np.flatnonzero(flags)

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The starts and ends of the runs of flagged bytes; no run leaves its text."""
        borders = self.borders(inside != np.roll(inside, 1))
        flagged = np.flatnonzero(inside[borders[:-1]])
        return borders[flagged], borders[flagged + 1]

    def in_word(self) -> np.ndarray:
        """Flags the bytes other than ASCII white space."""
        return (self.data != 32) & (self.data - 9 > 4)

    def count(self, positions: np.ndarray) -> np.ndarray:
        """How many of the ascending byte ``positions`` lie in each text."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """The text in which each of the ascending byte ``positions`` lies."""
        return np.repeat(np.arange(len(self)), self.count(positions))


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose ``sizes`` add up to ``limit`` at most, or that hold one item."""
    totals = np.append(0, np.cumsum(sizes))
    start = 0
    while start < len(sizes):
        end = max(
            start + 1, int(np.searchsorted(totals, totals[start] + limit, "right")) - 1
        )
        yield slice(start, end)
        start = end


def text_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """:func:`bounded_slices` of whole texts."""
    return bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, block_bytes
    )


def factorize(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Each value's number, counting distinct values in order of appearance, and those values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def count_set_bits(values: np.ndarray, owners: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` owners, in how many of its bytes each bit is set, lowest bit first."""
    return (
        np.bincount(owners << 8 | values, minlength=size << 8).reshape(-1, 256)
        @ _BYTE_TO_BITS
    )


def map_text_blocks(
    compute: Callable[[pa.Array], pa.Array],
    text: str | Column,
    returns: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """The column that ``compute`` derives from ``text``; the other columns stay in the JVM.

    Bytes that are no valid UTF-8 reach it as U+FFFD.
    """

    def in_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in text_slices(texts, block_bytes):
                yield compute(texts[rows])

    return F.arrow_udf(in_blocks, returns)(F.make_valid_utf8(text))
