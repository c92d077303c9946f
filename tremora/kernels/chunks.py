"""Split arbitrarily large partitions into bounded-size chunks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    """Yield tables of ``chunk_size`` rows in input order. The last may be smaller."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffer, batch])
        while table.num_rows >= chunk_size:
            yield table.slice(0, chunk_size)
            table = table.slice(chunk_size)
        buffer = table.to_batches()
    if any(batch.num_rows for batch in buffer):
        yield pa.Table.from_batches(buffer)


def iter_group_aligned_chunks(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    """Yield tables split only at group boundaries. The input must be sorted by ``key``.

    Unlike ``applyInArrow``, this batches many small groups together.
    """
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_key = batch[key][-1]
        last_group_start = pc.index(batch[key], last_key).as_py()
        if last_group_start > 0 or (buffer and buffer[-1][key][-1] != last_key):
            yield pa.Table.from_batches([*buffer, batch.slice(0, last_group_start)])
            buffer = []
        buffer.append(batch.slice(last_group_start))
    if buffer:
        yield pa.Table.from_batches(buffer)
