"""Pack tokenized documents into training sequences using non-negative least squares (NNLS).

The packing plan is computed from the length histogram alone (Krell et al., 2021), so its size
depends on the context window rather than the corpus. Spark then assigns row numbers to the pieces
of each length, and each row number maps to a position in the plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremora.errors import InputError
from tremora.llm import bpe
from tremora.operators import ordered
from tremora.operators.joins import broadcast_if_small
from tremora.sources.scratch import materialize
from tremora.sources.tables import create_small_dataframe

DEFAULT_CONTEXT_WINDOW = 2048
# The number of three-length combinations is quadratic in the window size: 5.6 million at this limit.
MAX_CONTEXT_WINDOW = 8192
# Maximum padding fraction per sequence. Above this, pieces are split across sequences instead.
MAX_PADDING = 1 / 64
_ID_BYTES = 4
_SOLVER_PASSES = 40
_STEPS_PER_PASS = 30

# (piece counts by length for one sequence, number of sequences with that layout)
PackingStrategy = tuple[Counter, int]


def split_into_pieces(
    documents: DataFrame,
    vocabulary: bpe.Vocabulary,
    end_id: int,
    window: int = DEFAULT_CONTEXT_WINDOW,
) -> DataFrame:
    """Tokenize ``text``, append ``end_id``, and split only the documents longer than ``window``.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and each piece's ``ids`` as
    little-endian 32-bit integers; all other columns are dropped. A null or empty text yields only
    the end id. Every row is treated as a document, including duplicates and rows with a null id.
    """
    end_token = F.lit(end_id.to_bytes(_ID_BYTES, "little"))
    ids = F.concat(bpe.encode_packed("text", vocabulary), end_token)
    return (
        documents.select("doc_id", ids.alias("ids"))
        .selectExpr("*", f"octet_length(ids) div {_ID_BYTES} AS doc_tokens")
        .selectExpr("*", f"explode(sequence(0L, doc_tokens - 1, {window}L)) AS start")
        .selectExpr(
            "doc_id",
            "start",
            f"least(doc_tokens - start, {window}) AS length",
            "doc_tokens",
            f"substring(ids, start * {_ID_BYTES} + 1, {window * _ID_BYTES}) AS ids",
        )
    )


def place_pieces(pieces: DataFrame, window: int = DEFAULT_CONTEXT_WINDOW) -> DataFrame:
    """Add (or replace) ``sequence_id`` and ``offset`` for rows of ``doc_id, start, length``.

    Sequences are numbered consecutively from 0 and filled contiguously from offset 0. Pieces are
    never split, so padding remains where their lengths cannot sum to the window. Pieces of equal
    length are assigned in ``doc_id``, ``start`` order; each duplicate row gets its own position.
    Raises :class:`InputError` if a length is null, non-positive or larger than the window.
    """
    return _assign_positions(pieces, window, plan_sequences)


def pack_pieces(
    pieces: DataFrame,
    window: int = DEFAULT_CONTEXT_WINDOW,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Like :func:`place_pieces`, but keep padding low for any length distribution.

    Pieces from sequences that would exceed ``max_padding`` are concatenated. A piece that then
    crosses a sequence boundary is split into two rows, each with its own ``start``, ``length``
    and ``ids``; all other columns are preserved.
    """
    placed_df = _assign_positions(
        pieces,
        window,
        lambda histogram: merge_underfilled_strategies(
            plan_sequences(histogram), window, max_padding
        ),
    )
    split_df = (
        placed_df.selectExpr(
            "struct(*) AS row", f"least(length, {window} - offset) AS room"
        )
        .selectExpr(
            "row", "stack(2, 0L, room, room, row.length - room) AS (skipped, size)"
        )
        .filter("size > 0")
    )
    field_exprs = {
        "start": "row.start + skipped",
        "length": "size",
        "ids": f"substring(row.ids, skipped * {_ID_BYTES} + 1, size * {_ID_BYTES})",
        "sequence_id": f"row.sequence_id + (row.offset + skipped) div {window}",
        "offset": f"(row.offset + skipped) % {window}",
    }
    return _with_fields(split_df, field_exprs)


def _assign_positions(
    pieces: DataFrame,
    window: int,
    plan_fn: Callable[[np.ndarray], list[PackingStrategy]],
) -> DataFrame:
    """Add each piece's starting ``sequence_id`` and ``offset``, planned from the length histogram."""
    if not 0 < window <= MAX_CONTEXT_WINDOW:
        raise ValueError(
            f"the window must hold between 1 and {MAX_CONTEXT_WINDOW} tokens"
        )
    order_cols = ["doc_id", "start", "row_no"]
    materialized_df = materialize(
        pieces.selectExpr(
            "struct(*) AS row",
            "length",
            "doc_id",
            "start",
            "monotonically_increasing_id() row_no",
        )
    )
    placement_df = _build_placement_table(
        pieces.sparkSession, plan_fn(_compute_length_histogram(materialized_df, window))
    )
    numbered_df = ordered.scan(
        materialized_df.drop("row"), ["length"], order_cols, number=ordered.row_number()
    ).select("row_no", "length", "number")
    positions_df = materialize(
        numbered_df.join(F.broadcast(placement_df), "length")
        .filter("number BETWEEN first_number AND last_number")
        .selectExpr(
            "row_no",
            "first_sequence + (number - first_number) div copies AS sequence_id",
            "first_offset + (number - first_number) % copies * length AS offset",
        )
    )
    return _with_fields(
        materialized_df.join(broadcast_if_small(positions_df), "row_no"),
        {
            "sequence_id": f"sequence_id + offset div {window}",
            "offset": f"offset % {window}",
        },
    )


def _with_fields(df: DataFrame, field_exprs: dict[str, str]) -> DataFrame:
    """Flatten the ``row`` struct after adding or replacing fields with the given SQL expressions."""
    row = F.col("row")
    for name, expr in field_exprs.items():
        row = row.withField(name, F.expr(expr))
    return df.select(row.alias("row")).select("row.*")


def assemble_sequences(
    placed_df: DataFrame, pad_id: int, window: int = DEFAULT_CONTEXT_WINDOW
) -> DataFrame:
    """Return one row per sequence with its ``n_tokens``, ordered ``pieces`` and ``ids``.

    The ids are padded to ``window`` unless the token count is a power of two. Each group holds at
    most ``window`` tokens.
    """
    sequences_df = placed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.expr(
            "sort_array(collect_list(struct(offset, length, doc_id, start))) AS pieces"
        ),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
    )
    padded_ids = F.rpad(
        "ids", window * _ID_BYTES, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    is_power_of_two = F.bit_count("n_tokens") == 1
    return sequences_df.withColumn(
        "ids", F.when(is_power_of_two, F.col("ids")).otherwise(padded_ids)
    )


def plan_sequences(histogram: np.ndarray) -> list[PackingStrategy]:
    """Return strategies packing ``histogram[n]`` pieces of each length n; the last n is the window."""
    combinations = find_exact_fits(histogram > 0)
    strategies, remaining = round_repeats(
        combinations, solve_repeats(combinations, histogram), histogram
    )
    return strategies + pack_greedily(remaining)


def find_exact_fits(is_present: np.ndarray) -> np.ndarray:
    """Return all combinations of up to three available lengths that exactly fill the window.

    Each column is one combination; 0 marks an unused entry.
    """
    window = len(is_present) - 1
    is_usable = np.append(True, is_present[1:])
    combinations = []
    for shortest in np.flatnonzero(is_usable[: window // 3 + 1]):
        middle = np.arange(shortest, (window - shortest) // 2 + 1)
        middle = middle[is_usable[middle] & is_usable[window - shortest - middle]]
        combinations.append(
            [window - shortest - middle, middle, np.full_like(middle, shortest)]
        )
    return np.hstack(combinations)


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit each combination's repeat count to the histogram by non-negative least squares.

    Residuals are weighted by length, since short leftover pieces are easy to place. Each pass adds
    the steepest-descent combinations to the active set, then runs accelerated projected gradient
    steps on that set only. This keeps the solution sparse, which limits rounding error.
    """
    weights = np.arange(len(histogram)) / len(histogram)

    def count_pieces(selected: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        return sum(
            np.bincount(lengths, repeats, len(histogram)) for lengths in selected
        )

    solution = np.zeros(combinations.shape[1])
    active = np.arange(0)
    for _ in range(_SOLVER_PASSES):
        residual = weights * (
            histogram - count_pieces(combinations[:, active], solution[active])
        )
        descent = residual[combinations].sum(axis=0)
        max_descent = np.full(len(histogram), 1e-3)
        np.maximum.at(max_descent, combinations[0], descent)
        is_entering = descent == max_descent[combinations[0]]
        if not is_entering.any():
            break
        active = np.flatnonzero(is_entering | (solution > 0))
        selected = combinations[:, active]
        # The Hessian's row sums bound the curvature, so these step sizes cannot overshoot.
        step_sizes = 1 / (weights * count_pieces(selected, np.ones(len(active))))[
            selected
        ].sum(axis=0)
        repeats = lookahead = solution[active]
        for i in range(_STEPS_PER_PASS):
            residual = weights * (histogram - count_pieces(selected, lookahead))
            next_repeats = np.maximum(
                0, lookahead + step_sizes * residual[selected].sum(axis=0)
            )
            repeats, lookahead = next_repeats, next_repeats + i / (i + 3) * (
                next_repeats - repeats
            )
        solution[active] = repeats
    return solution


def round_repeats(
    combinations: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[PackingStrategy], np.ndarray]:
    """Round repeat counts to feasible integers; return the strategies and the remaining histogram.

    All counts are first rounded down, then rounded up by largest remainder while pieces are available.
    """
    remaining = histogram.tolist()
    rounded_repeats = Counter()
    active = sorted(np.flatnonzero(repeats), key=lambda i: -(repeats[i] % 1))
    length_counts = {
        i: Counter(filter(None, combinations[:, i].tolist())) for i in active
    }
    for i, max_repeats in [
        *((i, int(repeats[i])) for i in active),
        *((i, 1) for i in active),
    ]:
        rounded_repeats[i] += _consume_pieces(remaining, length_counts[i], max_repeats)
    return [
        (length_counts[i], count) for i, count in rounded_repeats.items() if count
    ], np.array(remaining)


def pack_greedily(histogram: np.ndarray) -> list[PackingStrategy]:
    """Pack sequences longest piece first, repeating each strategy while pieces are available.

    If one or two remaining pieces would exactly fill the free capacity, they are chosen instead.
    """
    remaining, strategies = histogram.copy(), []
    while remaining.any():
        length_counts = Counter()
        available = remaining.copy()
        capacity = len(remaining) - 1
        while len(candidates := np.flatnonzero(available[: capacity + 1])):
            complements = capacity - candidates
            exact_fits = candidates[
                (complements == 0)
                | (available[complements] > (complements == candidates))
            ]
            length = int(
                exact_fits[-1] if length_counts and len(exact_fits) else candidates[-1]
            )
            length_counts[length] += 1
            available[length] -= 1
            capacity -= length
        strategies.append(
            (
                length_counts,
                _consume_pieces(remaining, length_counts, int(remaining.max())),
            )
        )
    return strategies


def merge_underfilled_strategies(
    strategies: list[PackingStrategy], window: int, max_padding: float
) -> list[PackingStrategy]:
    """Merge strategies that exceed ``max_padding`` into one final strategy, if that saves a sequence.

    The merged strategy can be longer than the window and spans as many sequences as it needs.
    """
    filled_strategies = []
    merged_counts = Counter()
    n_underfilled = 0
    for length_counts, count in strategies:
        if sum(length_counts.elements()) >= (1 - max_padding) * window:
            filled_strategies.append((length_counts, count))
        else:
            merged_counts.update(
                {length: copies * count for length, copies in length_counts.items()}
            )
            n_underfilled += count
    n_tokens = sum(length * copies for length, copies in merged_counts.items())
    return (
        [*filled_strategies, (merged_counts, 1)]
        if n_tokens <= (n_underfilled - 1) * window
        else strategies
    )


def _consume_pieces(
    remaining: np.ndarray | list[int], length_counts: Counter, max_repeats: int
) -> int:
    """Deduct pieces for up to ``max_repeats`` sequences from ``remaining``; return the sequence count."""
    count = int(
        min(
            max_repeats,
            *(remaining[length] // copies for length, copies in length_counts.items()),
        )
    )
    for length, copies in length_counts.items():
        remaining[length] -= copies * count
    return count


def _compute_length_histogram(pieces: DataFrame, window: int) -> np.ndarray:
    histogram = np.zeros(window + 1, np.int64)
    length_or_zero = F.expr(f"if(length BETWEEN 1 AND {window}, length, 0)")
    for length, count in pieces.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise InputError(f"{histogram[0]} pieces have no length between 1 and {window}")
    return histogram


def _build_placement_table(
    spark: SparkSession, strategies: list[PackingStrategy]
) -> DataFrame:
    """Build a lookup table of row number ranges and start positions per strategy and length."""
    rows = []
    assigned_counts = Counter()
    sequence_id = 0
    for length_counts, count in strategies:
        offset = 0
        for length, copies in length_counts.items():
            first_number = assigned_counts[length] + 1
            assigned_counts[length] += copies * count
            rows.append(
                (
                    length,
                    first_number,
                    assigned_counts[length],
                    copies,
                    sequence_id,
                    offset,
                )
            )
            offset += copies * length
        sequence_id += count
    columns = (
        "length",
        "first_number",
        "last_number",
        "copies",
        "first_sequence",
        "first_offset",
    )
    return create_small_dataframe(
        spark, rows, ", ".join(f"{name} bigint" for name in columns)
    )
