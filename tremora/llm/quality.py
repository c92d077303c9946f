"""Quality filtering with two fixed rules and robust outlier detection per language and source.

Typical text differs between sources such as forums and code hosts, so there is no fixed threshold
on the ratio of symbols or capitals. A text is rejected if it is a multivariate outlier in its group.

A null text is treated as empty and fails the fixed rules. A null language or source is a regular
grouping value. Duplicate rows get the same result, and empty input produces empty output.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremora.llm.blocks import TextBlock, factorize, map_text_blocks
from tremora.llm.outliers import MinimumCovarianceDeterminant, RobustEstimates
from tremora.sources.scratch import materialize

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
)
SYMBOLS = b"#*$%&|<>"
BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
# Maps each feature expression to its resolution, the difference considered negligible. The square
# root stabilizes the variance of small ratios.
FEATURES = {
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_non_letters / word_chars)": 0.05,
    "n_dup_lines / n_lines": 0.12,
    "n_repeat_words / n_words": 0.1,
}
# A six-dimensional normal vector exceeds this distance with a probability of about 3e-6.
MAX_DISTANCE = 6.0


def text_statistics(text: str | Column) -> Column:
    """Return a struct of the ``STATISTICS`` for the full text, splitting words on ASCII whitespace.

    ``word_chars`` counts code points in words. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts words in a
    trigram that occurs more than once. Capital and non-letter counts cover ASCII only.
    """
    fields = ", ".join(f"{name}: bigint" for name in STATISTICS)
    return map_text_blocks(_compute_statistics, text, f"struct<{fields}>")


def assess_quality(
    documents: DataFrame, max_distance: float = MAX_DISTANCE
) -> DataFrame:
    """Return ``doc_id``, the ``STATISTICS``, ``base_failed``, ``distance`` and ``kept`` for each row.

    The estimates are fitted on all texts that pass the fixed rules; the rest have a null distance.
    """
    features_df = materialize(_compute_features(documents, F.col("doc_id")))
    return _apply_quality_rules(features_df, _fit_estimates(features_df), max_distance)


def filter_by_quality(
    documents: DataFrame, max_distance: float = MAX_DISTANCE
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, preserving all columns regardless of name.

    The statistics are computed twice, which is cheaper than shuffling the texts for a join.
    """
    estimates = _fit_estimates(_compute_features(documents))
    assessed_df = _apply_quality_rules(
        _compute_features(documents, F.struct("*").alias("row")),
        estimates,
        max_distance,
    )
    return assessed_df.filter("kept").select("row.*")


def _compute_features(documents: DataFrame, *passthrough_cols: Column) -> DataFrame:
    group_key = F.to_json(F.struct("lang", "source")).alias("group")
    # The inline() generator blocks predicate pushdown, which would compute the statistics twice.
    return (
        documents.select(
            *passthrough_cols, group_key, text_statistics("text").alias("statistics")
        )
        .selectExpr("*", "inline(array(statistics))")
        .drop("statistics")
        .withColumn("base_failed", F.expr(BASE_FAILED))
        .withColumn(
            "vector", F.expr(f"if(base_failed, NULL, array({', '.join(FEATURES)}))")
        )
    )


def _fit_estimates(features_df: DataFrame) -> RobustEstimates:
    estimator = MinimumCovarianceDeterminant(resolution=list(FEATURES.values()))
    return estimator.fit(features_df.filter("NOT base_failed"))


def _apply_quality_rules(
    features_df: DataFrame, estimates: RobustEstimates, max_distance: float
) -> DataFrame:
    passes_rules = ~F.col("base_failed") & (F.col("distance") <= max_distance)
    return (
        estimates.with_distance(features_df)
        .withColumn("kept", passes_rules)
        .drop("group", "vector")
    )


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    block = TextBlock(texts)
    data, in_word = block.data, block.in_word()
    starts, ends = block.runs(in_word)

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return block.count(np.flatnonzero(mask))

    n_lines, n_distinct_lines = _count_lines(block, starts)
    stats = {
        "n_words": block.count(starts),
        "word_chars": np.diff(block.offsets)
        - count_per_text(~in_word | (data & 0xC0 == 0x80)),
        "n_symbols": count_per_text(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
        ),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": block.count(
            starts[_flag_repeated_trigrams(block, starts, ends)]
        ),
        "n_lines": n_lines,
        "n_capitals": count_per_text(data - ord("A") < 26),
        "n_non_letters": count_per_text(
            in_word & (data < 0x80) & ((data | 0x20) - ord("a") >= 26)
        ),
    }
    return pa.StructArray.from_arrays([stats[name] for name in STATISTICS], STATISTICS)


def _count_lines(
    block: TextBlock, word_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines for each text."""
    starts, ends = block.runs(block.data != ord("\n"))
    has_word = np.searchsorted(word_starts, starts) < np.searchsorted(word_starts, ends)
    starts, ends = starts[has_word], ends[has_word]
    line_codes, _ = factorize(block.spans(starts, ends))
    distinct_keys = np.unique(line_codes * len(block) + block.owners(starts))
    return block.count(starts), np.bincount(
        distinct_keys % len(block), minlength=len(block)
    )


def _flag_repeated_trigrams(
    block: TextBlock, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Flag each word that is part of a trigram occurring more than once in the same text."""
    word_codes, vocab = factorize(block.spans(starts, ends))
    text_indices = block.owners(starts)
    trigram_starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    bigram_codes, _ = factorize(
        (text_indices[trigram_starts] * len(vocab) + word_codes[trigram_starts])
        * len(vocab)
        + word_codes[trigram_starts + 1]
    )
    trigram_codes, _ = factorize(
        bigram_codes * len(vocab) + word_codes[trigram_starts + 2]
    )
    repeated_starts = trigram_starts[np.bincount(trigram_codes)[trigram_codes] > 1]
    is_repeated = np.zeros(len(word_codes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return is_repeated
