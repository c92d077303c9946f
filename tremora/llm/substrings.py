"""Substring deduplication using content-defined chunking.

Texts are split at the local minima of a rolling gear hash over their bytes (Xia et al., 2014;
Bjørner et al., 2010). A chunk boundary depends only on the few dozen bytes around it, so a
passage is chunked the same way wherever it appears, and an insertion affects only the adjacent
chunks.

Passages are matched by windows, the shortest spans that meet the minimum length. Identical windows
contain identical chunks, so a window is unique if its longest chunk is unique. This prunes most of
the corpus. The remaining candidate windows are compared by 64-bit digest, and any with an earlier
occurrence is removed.

Occurrences are ordered by ``doc_id`` (nulls last) and then by position, so duplicates within a text
are also detected. The first occurrence is kept. Rows with the same id and text are treated as one
document and get the same result. Null and empty texts have no duplicate spans, and empty input
produces an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremora.llm.blocks import LARGE_BLOCK_BYTES, TextBlock, factorize, text_slices
from tremora.llm.expressions import document_key, let
from tremora.operators.joins import join_lookup, salted_join
from tremora.sources.scratch import materialize

MIN_WORDS = 50
# In scripts without spaces, this many bytes count as a word.
_BYTES_PER_WORD = 12
# A passage boundary may split a word only if at least this many of its bytes are in the passage.
_LONG_WORD_BYTES = 32

# One pseudorandom 16-bit value per byte value; a byte is shifted out of the hash after 16 more bytes.
_GEAR_TABLE = np.frombuffer(hashlib.shake_128(b"gear").digest(512), "<u2")
_HASH_SHIFTS = (1, 2, 4, 8)
_HASH_WINDOW_BYTES = 16
# Bytes of lookbehind and lookahead that determine whether a position is a chunk boundary.
_SEEN_BEHIND = 2 * _HASH_WINDOW_BYTES
_SEEN_AHEAD = 3 * _HASH_WINDOW_BYTES
_DOCUMENT_KEY = ["id", "text_hash"]
_SPAN_KEY = [*_DOCUMENT_KEY, "start"]
_SPAN_SCHEMA = "id bigint, text_hash bigint, start int, end int, digest bigint"
_CHUNK_SCHEMA = f"{_SPAN_SCHEMA}, recurs boolean"
_WINDOW_SCHEMA = f"{_SPAN_SCHEMA}, space binary"


def find_chunk_boundaries(block: TextBlock) -> np.ndarray:
    """Return the byte offsets of the chunk boundaries in ``block``. Chunks average about 33 bytes.

    Each boundary is aligned back to the start of its word or, in a long word, its character. Text
    with a short period has no strict local minimum, so ties also count, but only between words.
    """
    hashes = _GEAR_TABLE[block.data]
    for shift in _HASH_SHIFTS:
        hashes[shift:] += hashes[:-shift] << shift
    min_ahead = hashes
    for shift in _HASH_SHIFTS:
        min_ahead = np.minimum(min_ahead[:-shift], min_ahead[shift:])
    center = hashes[_HASH_WINDOW_BYTES:-_HASH_WINDOW_BYTES]
    min_behind = min_ahead[: -_HASH_WINDOW_BYTES - 1]
    is_local_min = (center <= min_behind) & (
        center <= min_ahead[_HASH_WINDOW_BYTES + 1 :]
    )
    cut_points = np.flatnonzero(is_local_min) + _HASH_WINDOW_BYTES

    text_indices = block.owners(cut_points)
    lookbehind = 2 * _HASH_WINDOW_BYTES
    has_full_context = (cut_points - lookbehind >= block.offsets[text_indices]) & (
        cut_points + _HASH_WINDOW_BYTES < block.offsets[text_indices + 1]
    )
    cut_points = cut_points[has_full_context]
    in_word = block.in_word()
    word_starts = np.append(0, np.flatnonzero(in_word[1:] > in_word[:-1]) + 1)
    word_starts = word_starts[np.searchsorted(word_starts, cut_points, "right") - 1]
    near_word_start = cut_points - word_starts < lookbehind
    is_tie = hashes[cut_points] == min_behind[cut_points - _HASH_WINDOW_BYTES]
    cut_points = np.where(near_word_start, word_starts, cut_points)[
        near_word_start | ~is_tie
    ]
    for _ in range(3):
        cut_points -= block.data[cut_points] & 0xC0 == 0x80
    is_boundary = np.zeros(len(block.data), bool)
    is_boundary[cut_points] = True
    return block.borders(is_boundary)


def mark_duplicate_spans(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Add or replace ``repeats``, the sorted spans of each text that duplicate an earlier passage.

    A span is a ``start`` and an exclusive ``end`` in UTF-8 bytes, covering at least ``min_words``
    words or ``12 * min_words`` bytes. Preceding whitespace is excluded so that neighboring words
    stay separated after removal. Trailing whitespace is included if it is also duplicated.
    """
    marked = F.col("row").withField("repeats", F.col("repeats")).alias("row")
    return _with_duplicate_spans(documents, min_words).select(marked).select("row.*")


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the byte spans produced by :func:`mark_duplicate_spans` from ``text``."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.octet_length(text))

    def concat_remaining(data: Column) -> Column:
        parts = F.zip_with(
            starts, ends, lambda start, end: data.substr(start + 1, end - start)
        )
        return F.array_join(parts.cast("array<string>"), "")

    return F.when(
        F.size(spans) > 0, let(text.cast("binary"), concat_remaining)
    ).otherwise(text)


def remove_duplicate_spans(
    documents: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove duplicate spans from each text, dropping rows whose text is entirely duplicated.

    ``n_chars``, if present, is recomputed for modified texts. All other columns are unchanged.
    """
    df = _with_duplicate_spans(documents, min_words).filter(
        "size(repeats) = 0 OR get(repeats, 0).end - get(repeats, 0).start < octet_length(row.text)"
    )
    df = df.withColumn("text", remove_spans(F.col("row.text"), F.col("repeats")))
    cleaned = F.col("row").withField("text", F.col("text"))
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        n_chars = F.when(F.size("repeats") > 0, length).otherwise(F.col("row.n_chars"))
        cleaned = cleaned.withField("n_chars", n_chars)
    return df.select(cleaned.alias("row")).select("row.*")


def _with_duplicate_spans(documents: DataFrame, min_words: int) -> DataFrame:
    keyed = documents.select(document_key().alias("key"), F.struct("*").alias("row"))
    texts = keyed.select("key.*", "row.text")
    candidates = join_lookup(
        texts, materialize(_find_candidate_spans(texts, min_words)), _DOCUMENT_KEY
    )
    duplicate_spans = _find_duplicate_spans(candidates, min_words)
    joined = salted_join(
        keyed.select("key.*", "row"), duplicate_spans, _DOCUMENT_KEY, "left"
    )
    return joined.selectExpr("row", "coalesce(spans, array()) AS repeats")


def _find_candidate_spans(texts: DataFrame, min_words: int) -> DataFrame:
    """Return per-text ``spans`` covering all occurrences of duplicate windows, including the first."""
    chunks = texts.mapInArrow(partial(_hash_longest_chunks, min_words), _CHUNK_SCHEMA)
    counted = _with_shuffle_key(chunks).withColumn(
        "n", F.count("*").over(Window.partitionBy("lot"))
    )
    return _merge_spans_per_document(
        counted.filter("digest IS NULL OR recurs OR n > 1")
    )


def _find_duplicate_spans(candidates: DataFrame, min_words: int) -> DataFrame:
    """Return per-text ``spans`` covered by windows that have an earlier occurrence."""
    windows = _with_shuffle_key(
        candidates.mapInArrow(
            partial(_hash_candidate_windows, min_words), _WINDOW_SCHEMA
        )
    )

    def is_duplicate(*partition_cols: str) -> Column:
        return (
            F.rank().over(Window.partitionBy(*partition_cols).orderBy(*_SPAN_KEY)) > 1
        )

    return _merge_spans_per_document(
        windows.withColumns(
            {"later": is_duplicate("lot"), "with_space": is_duplicate("lot", "space")}
        )
        .filter("digest IS NULL OR later")
        .withColumn("end", F.expr("end + if(with_space, octet_length(space), 0)"))
    )


def _with_shuffle_key(spans: DataFrame) -> DataFrame:
    """Add the shuffle key ``lot``, which co-locates equal digests.

    Spans already resolved within their block have a null digest and are distributed by span key.
    This limits skew: a very common passage sends only one row per block to its digest's task.
    """
    return spans.withColumn("lot", F.coalesce("digest", F.xxhash64(*_SPAN_KEY)))


def _merge_spans_per_document(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into a sorted array per document."""
    document_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("start")
    prev_max_end = F.max("end").over(
        document_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("reached", prev_max_end)
        .withColumn(
            "run",
            F.max(F.expr("if(start <= reached, NULL, start)")).over(document_window),
        )
        .groupBy(*_DOCUMENT_KEY, "run")
        .agg(F.max("end").alias("end"))
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.expr("sort_array(collect_list(struct(run AS start, end))) AS spans"))
    )


def _hash_longest_chunks(
    min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the digest of each window's longest chunk, with the span of the windows that share it.

    Only chunks whose boundaries do not depend on bytes outside the window are eligible. A window
    cannot be pruned if it has no eligible chunk or if its chunk ``recurs`` within the block.
    """
    for _, block, keys in _iter_blocks(batches):
        starts, ends = _window_bounds(block, min_words)
        boundaries = find_chunk_boundaries(block)
        low = np.searchsorted(boundaries, starts + _SEEN_BEHIND)
        high = np.searchsorted(boundaries, ends - _SEEN_AHEAD, "right") - 1
        no_chunk = low >= high
        yield _build_resolved_batch(
            block, keys, starts[no_chunk], ends[no_chunk], recurs=pa.bool_()
        )

        size_and_index = np.diff(boundaries, append=0) << 32 | np.arange(
            len(boundaries)
        )
        chunk_ranges = np.column_stack([low[~no_chunk], high[~no_chunk]]).ravel()
        longest = np.maximum.reduceat(size_and_index, chunk_ranges)[::2] & 0xFFFFFFFF
        run_starts = np.flatnonzero(np.diff(longest, prepend=-1))
        starts = starts[~no_chunk][run_starts]
        ends = np.maximum.reduceat(ends[~no_chunk], run_starts)
        digests = _hash_spans(
            block, boundaries[longest[run_starts]], boundaries[longest[run_starts] + 1]
        )
        codes, _ = factorize(digests)
        is_first = _is_first_occurrence(codes)
        recurs = np.bincount(codes)[codes] > 1
        yield _build_resolved_batch(
            block, keys, starts[~is_first], ends[~is_first], recurs=pa.bool_()
        )
        yield _build_span_batch(
            block,
            keys,
            starts[is_first],
            ends[is_first],
            digest=digests[is_first],
            recurs=recurs[is_first],
        )


def _hash_candidate_windows(
    min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the digest and trailing whitespace (``space``) of each window in the candidate ``spans``."""
    for rows, block, keys in _iter_blocks(batches):
        spans = rows["spans"].flatten()
        text_offsets = np.repeat(
            block.offsets[:-1], rows["spans"].value_lengths().to_numpy()
        )
        span_starts, span_ends = (
            text_offsets + spans.field(name).to_numpy() for name in ("start", "end")
        )
        starts, ends = _window_bounds(block, min_words)
        is_candidate = (
            ends
            <= np.append(0, span_ends)[np.searchsorted(span_starts, starts, "right")]
        )
        starts = starts[is_candidate]
        ends = ends[is_candidate]

        whitespace_ends = block.borders(block.in_word())
        whitespace_ends = whitespace_ends[np.searchsorted(whitespace_ends, ends)]
        whitespace = pa.array(_iter_slices(block, ends, whitespace_ends), pa.binary())
        digests = _hash_spans(block, starts, ends)
        is_first = _is_first_occurrence(
            factorize(factorize(digests)[0] << 32 | factorize(whitespace)[0])[0]
        )
        yield _build_resolved_batch(
            block,
            keys,
            starts[~is_first],
            whitespace_ends[~is_first],
            space=pa.binary(),
        )
        whitespace = whitespace.filter(is_first)
        yield _build_span_batch(
            block,
            keys,
            starts[is_first],
            ends[is_first],
            digest=digests[is_first],
            space=whitespace,
        )


def _window_bounds(block: TextBlock, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bounds of the shortest passage for each candidate start and end, sorted by start."""
    word_starts, word_ends = block.runs(block.in_word())
    starts, ends = _candidate_boundaries(block, word_starts, word_ends)
    min_bytes = min_words * _BYTES_PER_WORD
    sentinel = len(block.data) + 1

    last_word_idx = np.searchsorted(word_ends, starts, "right") + min_words - 1
    thresholds = np.minimum(
        np.append(word_ends, [sentinel] * min_words)[last_word_idx], starts + min_bytes
    )
    forward_ends = np.append(ends, sentinel)[np.searchsorted(ends, thresholds)]
    forward_mask = forward_ends <= block.offsets[block.owners(starts) + 1]

    first_word_idx = np.searchsorted(word_starts, ends)
    thresholds = np.maximum(
        np.append([-1] * min_words, word_starts)[first_word_idx], ends - min_bytes
    )
    start_idx = np.searchsorted(starts, thresholds, "right")
    backward_starts = np.append(-1, starts)[start_idx]
    backward_mask = (backward_starts >= block.offsets[block.owners(ends - 1)]) & (
        np.append(-1, forward_ends)[start_idx] != ends
    )

    starts = np.append(starts[forward_mask], backward_starts[backward_mask])
    ends = np.append(forward_ends[forward_mask], ends[backward_mask])
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    single_word_idx = np.flatnonzero(
        ends <= word_ends[np.searchsorted(word_ends, starts, "right")]
    )
    periodic_idx = single_word_idx[
        _is_periodic(block, starts[single_word_idx], ends[single_word_idx])
    ]
    return np.delete(starts, periodic_idx), np.delete(ends, periodic_idx)


def _candidate_boundaries(
    block: TextBlock, word_starts: np.ndarray, word_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return valid passage starts and ends: word boundaries, plus character boundaries in long words."""
    is_long = word_ends - word_starts > _LONG_WORD_BYTES
    sizes = (word_ends - word_starts)[is_long]
    offset_in_word = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    positions = np.repeat(word_starts[is_long], sizes) + offset_in_word
    can_split = (offset_in_word > 0) & (block.data[positions] & 0xC0 != 0x80)
    inner_starts = positions[
        can_split & (np.repeat(sizes, sizes) - offset_in_word >= _LONG_WORD_BYTES)
    ]
    inner_ends = positions[can_split & (offset_in_word >= _LONG_WORD_BYTES)]
    text_starts = np.unique(block.offsets)[:-1]
    indent_starts = text_starts[~block.in_word()[text_starts]]
    return (
        np.sort(
            np.concatenate([word_starts, inner_starts, indent_starts]), kind="stable"
        ),
        np.sort(np.append(word_ends, inner_ends), kind="stable"),
    )


def _is_periodic(block: TextBlock, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Flag spans with a short period, such as ``-----``, which count as one word at any length."""
    mask = np.zeros(len(starts), bool)
    if len(starts):
        for period in range(1, min(_HASH_WINDOW_BYTES, (ends - starts).min() // 2) + 1):
            mismatch_counts = np.append(
                0, np.cumsum(block.data[period:] != block.data[:-period])
            )
            mask |= mismatch_counts[ends - period] == mismatch_counts[starts]
    return mask


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield ``(rows, text block, keys)`` per block, deduplicated and sorted by document key."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], LARGE_BLOCK_BYTES):
            keys = np.column_stack([batch[name][row_slice] for name in _DOCUMENT_KEY])
            keys, unique_indices = np.unique(keys, axis=0, return_index=True)
            rows = batch[row_slice].take(unique_indices)
            yield rows, TextBlock(rows["text"]), keys


def _iter_slices(
    block: TextBlock, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    data = block.data.tobytes()
    return (data[start:end] for start, end in zip(memoryview(starts), memoryview(ends)))


def _hash_spans(block: TextBlock, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    digests = map(xxhash.xxh3_64_intdigest, _iter_slices(block, starts, ends))
    return np.fromiter(digests, np.uint64, len(starts)).view(np.int64)


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Flag the first occurrence of each code returned by :func:`factorize`."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _build_resolved_batch(
    block: TextBlock,
    keys: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    **column_types: pa.DataType,
) -> pa.RecordBatch:
    """Build a batch of spans that need no comparison, with overlaps merged and other columns null."""
    run_starts = np.flatnonzero(
        starts >= np.append(0, np.maximum.accumulate(ends))[:-1]
    )
    column_types = {"digest": pa.int64(), **column_types}
    null_columns = {
        name: pa.nulls(len(run_starts), dtype) for name, dtype in column_types.items()
    }
    return _build_span_batch(
        block,
        keys,
        starts[run_starts],
        np.maximum.reduceat(ends, run_starts),
        **null_columns,
    )


def _build_span_batch(
    block: TextBlock,
    keys: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    **columns: pa.Array,
) -> pa.RecordBatch:
    """Build a batch of spans with their document keys and document-relative byte offsets."""
    text_indices = block.owners(starts)
    start, end = (
        (positions - block.offsets[text_indices]).astype(np.int32)
        for positions in (starts, ends)
    )
    key_columns = {name: keys[text_indices, i] for i, name in enumerate(_DOCUMENT_KEY)}
    return pa.record_batch({**key_columns, "start": start, "end": end, **columns})
