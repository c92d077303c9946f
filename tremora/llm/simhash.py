"""SimHash near-duplicate detection using a range join on a grid of segment popcounts.

Each fingerprint is split into segments whose popcounts form its grid coordinates. Flipping a bit
changes one coordinate by one, so the Manhattan distance between two points is a lower bound on the
Hamming distance. Each fingerprint probes the cells within half the maximum distance of its own.
Fingerprints that share a probe cell are candidate pairs, verified by exact Hamming distance.

Fingerprints are deduplicated before the join, so exact duplicates add no cost. A cell holds only
Manhattan neighbors, so even a large group of near-duplicates does not skew the join.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremora.llm.blocks import TextBlock, count_set_bits, map_text_blocks
from tremora.llm.expressions import document_key
from tremora.operators.graph import connected_components
from tremora.operators.joins import join_lookup
from tremora.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
# With 32 two-bit segments, two random points are within Manhattan distance 2 with probability 2e-11.
SEGMENT_BITS = 2
_SEED = 42


def fingerprint(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash: the bits set in over half of a text's XXH64 word-shingle hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. Null texts and texts without words hash to 0.
    """
    return map_text_blocks(
        partial(_compute_fingerprints, shingle_words=shingle_words), text, "bigint"
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_bits: int = MAX_HAMMING_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
) -> DataFrame:
    """Return all pairs ``low < high`` of distinct fingerprints within Hamming distance ``max_bits``.

    A pair may appear more than once. By default each fingerprint probes about 49 cells. Above two
    bits that count is squared; wider segments reduce it at the cost of more candidates to verify.
    """
    if segment_bits not in (2, 4, 8, 16):
        raise ValueError("a segment must have 2, 4, 8 or 16 bits")
    low = _expand_probe_cells(fingerprints, max_bits // 2, segment_bits).toDF(
        "low", "cell", "low_axis"
    )
    high = _expand_probe_cells(fingerprints, -(-max_bits // 2), segment_bits).toDF(
        "high", "cell", "high_axis"
    )
    # A pair can match in several cells; only matches where ``high`` moves on the last axis are needed.
    return (
        low.join(high.hint("merge"), "cell")
        .filter(
            f"low < high AND low_axis <= high_axis AND bit_count(low ^ high) <= {max_bits}"
        )
        .select("low", "high")
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's lowest id).

    Grouping is transitive. Duplicate rows are preserved, texts without words form one group, and
    ``component_id`` is null only if every id in the group is null. Other columns are dropped.
    """
    hashed = materialize(
        documents.select(
            "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    representatives = _find_group_representatives(hashed, "doc_id", max_bits)
    return join_lookup(hashed, representatives, ["fingerprint"], "left").selectExpr(
        "doc_id", "fingerprint", "coalesce(leader, doc_id) AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the lowest id (nulls last) is kept. Ties on both id and text are broken arbitrarily.
    """
    key = document_key().alias("key")
    hashed = materialize(
        documents.select(key, fingerprint("text", shingle_words).alias("fingerprint"))
    )
    duplicate_keys = materialize(
        join_lookup(
            hashed,
            _find_group_representatives(hashed, "key", max_bits),
            ["fingerprint"],
        )
        .groupBy("key", F.expr("key = leader AS leads"))
        .count()
        .filter("NOT leads OR count > 1")
        .drop("count")
    )
    flagged = join_lookup(
        documents.select(key, F.struct("*").alias("row")),
        duplicate_keys,
        ["key"],
        "left",
    )
    deduplicated = flagged.filter("leads IS NULL").select("row")
    if not duplicate_keys.filter("leads").isEmpty():
        representatives = (
            flagged.filter("leads").groupBy("key").agg(F.first("row").alias("row"))
        )
        deduplicated = deduplicated.union(representatives.select("row"))
    return deduplicated.select("row.*")


def _find_group_representatives(
    hashed: DataFrame, id_col: str, max_bits: int
) -> DataFrame:
    """Map each ``fingerprint`` in a multi-row group to the group's minimum ``id_col``."""
    fingerprints = materialize(
        hashed.groupBy("fingerprint").agg(
            F.min(id_col).alias("leader"), F.count("*").alias("n")
        )
    )
    components = connected_components(find_near_duplicate_pairs(fingerprints, max_bits))
    grouped = materialize(
        fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("n > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "leader", "coalesce(component, fingerprint) AS component"
        )
    )
    representatives = grouped.groupBy("component").agg(F.min("leader").alias("leader"))
    labeled = join_lookup(
        grouped.drop("leader"), representatives, ["component"], no_larger_than=grouped
    )
    return materialize(labeled.drop("component"))


def _expand_probe_cells(
    fingerprints: DataFrame, radius: int, segment_bits: int
) -> DataFrame:
    """Explode each ``fingerprint`` into every ``cell`` within ``radius``, with the last ``axis`` moved.

    A cell id encodes the segment popcounts as digits. Axes are traversed in ascending order, and
    axis -1 marks the fingerprint's own cell.
    """
    radix = segment_bits + 1
    axes = range(64 // segment_bits)
    digits = (
        f"bit_count(fingerprint >>> {axis * segment_bits} & {2**segment_bits - 1}) * {radix**axis}L"
        for axis in axes
    )
    moves = [
        "(-1, 0, 1L)",
        *(f"({a}, {sign}, {radix**a}L)" for a in axes for sign in (-1, 1)),
    ]
    probes = fingerprints.selectExpr(
        "fingerprint", f"{' + '.join(digits)} AS cell", "-1 AS axis"
    )
    for _ in range(radius):
        probes = (
            probes.selectExpr(
                "*", f"inline(array({', '.join(moves)})) AS (along, sign, stride)"
            )
            .filter(
                f"along >= axis AND cell div stride % {radix} + sign BETWEEN 0 AND {radix - 1}"
            )
            .selectExpr("fingerprint", "cell + sign * stride AS cell", "along AS axis")
        )
    return probes


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    block = TextBlock(pc.ascii_lower(texts))
    starts, ends = block.runs(block.in_word())
    words, text_indices = block.spans(starts, ends), block.owners(starts)
    word_offsets = np.searchsorted(starts, block.offsets)
    word_idx = np.arange(len(words))
    text_start = word_offsets[text_indices]
    text_end = word_offsets[text_indices + 1]
    shingle_starts = np.flatnonzero(
        (word_idx + shingle_words <= text_end) | (word_idx == text_start)
    )
    word_columns = (
        words.take(
            pa.array(
                shingle_starts + n, mask=shingle_starts + n >= text_end[shingle_starts]
            )
        )
        for n in range(shingle_words)
    )
    separator = pa.scalar(b" ", words.type)
    shingles = pc.binary_join_element_wise(
        *word_columns, separator, null_handling="skip"
    ).to_numpy(False)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(shingle_starts)
    )

    text_indices, hash_bytes = text_indices[shingle_starts], hashes.view(np.uint8)
    bit_counts = np.hstack(
        [count_set_bits(hash_bytes[n::8], text_indices, len(block)) for n in range(8)]
    )
    majority_bits = (
        2 * bit_counts > np.bincount(text_indices, minlength=len(block))[:, None]
    )
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))
