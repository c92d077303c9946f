"""Language identification using bit-sliced Bloom filters of byte 4-grams.

Each language has a Bloom filter of its common 4-grams. The filters share their hash functions and
are stored interleaved, with one bit per language in each slot, so ANDing a 4-gram's slots gives a
bitmask of all matching languages. The predicted language is the one with the highest hit rate
after correcting for each filter's false positive rate.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremora.errors import InputError
from tremora.llm.blocks import (
    LARGE_BLOCK_BYTES,
    TextBlock,
    count_set_bits,
    map_text_blocks,
    text_slices,
)
from tremora.sources.scratch import materialize
from tremora.sources.tables import create_small_dataframe

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MIN_SCORE = 0.3

_SLOT_BITS = 20
# Odd multipliers of the three multiply-shift hash functions.
_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
# Sentinel key for a language's total count. It cannot collide: no 4-gram contains a zero byte.
_TOTAL = 0


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters, ordered by descending training data size.

    The filters use 1 MB per eight languages. Bit b of ``masks[i, slot]`` belongs to language
    ``8 * i + b``.
    """

    languages: list[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def of(cls, ngrams_by_lang: dict[str, np.ndarray]) -> LanguageFilters:
        """Build the filters from each language's 4-grams."""
        masks = np.zeros((-(-len(ngrams_by_lang) // 8), 2**_SLOT_BITS), np.uint8)
        fp_rates = []
        for index, ngrams in enumerate(ngrams_by_lang.values()):
            slots = np.unique(_hash_to_slots(ngrams.astype(np.uint32)))
            masks[index // 8, slots] |= 1 << index % 8
            fp_rates.append((len(slots) / 2**_SLOT_BITS) ** len(_MULTIPLIERS))
        return cls(list(ngrams_by_lang), masks, np.array(fp_rates))

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's 4-grams that belong to each language."""
        ngrams, text_indices = _extract_ngrams(texts)
        slots = _hash_to_slots(ngrams)
        hit_masks = (np.bitwise_and.reduce(masks.take(slots)) for masks in self.masks)
        hits = np.hstack(
            [count_set_bits(masks, text_indices, len(texts)) for masks in hit_masks]
        )
        totals = np.maximum(np.bincount(text_indices, minlength=len(texts)), 1)[:, None]
        fp_rates = self.false_positive_rates
        return np.clip(
            (hits[:, : len(fp_rates)] / totals - fp_rates) / (1 - fp_rates), 0, 1
        )


def train_language_filters(
    documents: DataFrame, min_share: float = 1e-5, min_ratio: float = 0.05
) -> LanguageFilters:
    """Train filters on the full ``text`` of every row with a non-null ``lang``.

    A 4-gram is added to a language's filter if its relative frequency is at least ``min_share``,
    which limits each filter to ``1 / min_share`` entries. That frequency must also be at least
    ``min_ratio`` times its maximum across languages, to exclude quotations and mislabeled rows.
    Raises :class:`InputError` if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    labeled = documents.filter("lang IS NOT NULL").selectExpr(
        "lang", "make_valid_utf8(text) text"
    )
    counts = materialize(
        labeled.mapInArrow(_count_ngrams, "lang string, ngram bigint, n bigint")
        .groupBy("lang", "ngram")
        .agg(F.sum("n").alias("n"))
    )
    totals = (
        counts.filter(f"ngram = {_TOTAL}").drop("ngram").orderBy(F.desc("n"), "lang")
    )
    totals = totals.take(MAX_LANGUAGES + 1)
    if len(totals) > MAX_LANGUAGES:
        raise InputError(
            f"the documents are labeled with more than {MAX_LANGUAGES} languages"
        )
    totals_df = create_small_dataframe(
        documents.sparkSession, totals, "lang string, total bigint"
    )
    selected = (
        counts.filter(f"ngram <> {_TOTAL}")
        .join(F.broadcast(totals_df), "lang")
        .filter(F.col("n") >= min_share * F.col("total"))
        .withColumn(
            "ratio", F.expr("n / total / max(n / total) OVER (PARTITION BY ngram)")
        )
        .filter(F.col("ratio") >= min_ratio)
        .groupBy("lang")
        .agg(F.collect_list("ngram"))
        .toArrow()
    )
    by_lang = {
        lang.as_py(): ngrams.values.to_numpy()
        for lang, ngrams in zip(*selected.columns)
    }
    return LanguageFilters.of(
        {lang: by_lang.get(lang, np.arange(0)) for lang, _ in totals}
    )


def identify_language(text: str | Column, filters: LanguageFilters) -> Column:
    """Predict the language of the full text, returning a struct of ``lang_pred`` and ``score``.

    The score is the estimated fraction of 4-grams that belong to the predicted language. The result
    is ``und`` with score 0 if the text is null or has no letters, or if no languages were trained.
    Ties go to the language with the most training text.
    """
    labels = pa.array([*filters.languages, UNDETERMINED])

    def predict(texts: pa.Array) -> pa.Array:
        label_ids = np.full(len(texts), len(filters.languages))
        scores = np.zeros(len(texts))
        has_letters = (
            pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(False)
        )
        if filters.languages and has_letters.any():
            shares = filters.shares(texts.filter(has_letters))
            label_ids[has_letters], scores[has_letters] = shares.argmax(
                axis=1
            ), shares.max(axis=1)
        return pa.StructArray.from_arrays(
            [labels.take(label_ids), scores], ["lang_pred", "score"]
        )

    return map_text_blocks(predict, text, "struct<lang_pred: string, score: double>")


def filter_by_language(
    documents: DataFrame,
    filters: LanguageFilters,
    wanted: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows whose predicted language is in ``wanted`` and scores at least ``min_score``.

    All columns are preserved. ``wanted`` defaults to every trained language. If no languages were
    trained, no prediction is possible and only texts without letters are dropped.
    """
    if not filters.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    allowed_langs = sorted(
        set(filters.languages if wanted is None else wanted) - {UNDETERMINED}
    )
    return (
        documents.select(
            F.struct("*").alias("row"),
            identify_language("text", filters).alias("found"),
        )
        .filter(
            F.col("found.lang_pred").isin(allowed_langs)
            & (F.col("found.score") >= min_score)
        )
        .select("row.*")
    )


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all byte 4-grams as integers, along with the index of each one's source text.

    Texts are lowercased and padded, and each run of ASCII non-letters is collapsed to one space.
    """
    lowercased = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    block = TextBlock(pc.binary_join_element_wise("", lowercased, "", " "))
    is_letter = (block.data - ord("a") < 26) | (block.data >= 0x80)
    positions = block.borders(is_letter | np.roll(is_letter, 1))[:-1]
    data = np.where(is_letter, block.data, ord(" "))[positions]
    text_indices = block.owners(positions)
    windows = np.ndarray(max(len(data) - 3, 0), "<u4", data, strides=(1,))
    in_same_text = text_indices[:-3] == text_indices[3:]
    return windows[in_same_text], text_indices[3:][in_same_text]


def _hash_to_slots(ngrams: np.ndarray) -> np.ndarray:
    return np.array(_MULTIPLIERS, np.uint32)[:, None] * ngrams >> (32 - _SLOT_BITS)


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for row_slice in text_slices(texts, LARGE_BLOCK_BYTES // 2):
                ngrams, n = np.unique(
                    _extract_ngrams(texts[row_slice])[0], return_counts=True
                )
                ngrams = np.append(ngrams, _TOTAL).astype(np.int64)
                n = np.append(n, n.sum())
                yield pa.record_batch(
                    {"lang": pa.repeat(lang, len(n)), "ngram": ngrams, "n": n}
                )
