"""License detection using the Dice coefficient of word bigrams.

A license is usually only part of a document, so templates are matched against candidate passages.
The text is split into fragments at line and sentence boundaries, and a fragment is classified as
legal text if at least half of its bigrams appear in the templates. The candidates are individual
legal fragments, consecutive legal fragments within and across paragraphs, and the full text if
legal fragments make up at least half of it.

The scan is a single expression of built-in Spark functions. It requires no shuffle and leaves rows
and other columns unchanged.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tremora.llm.expressions import let, null_to_empty
from tremora.llm.license_templates import standard_templates
from tremora.sources.tables import create_small_dataframe

MIN_DICE = 0.8
# Limit template size because templates are embedded in the query plan and sent to every executor.
MAX_TEMPLATE_CHARACTERS = 4 * 2**20

_FRAGMENT_END_PATTERN = r"\n|[.!?][ \t]+(?=\S)"
_NON_WORD_PATTERN = r"[^\p{L}\p{N}]+"
_TEMPLATES_SCHEMA = "array<struct<license: string, bigrams: array<bigint>>>"


@dataclass(frozen=True)
class LicenseScanner:
    """Matches text against templates, each a ``license`` and its distinct hashed ``bigrams``."""

    templates: list[dict]
    min_dice: float

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        templates: Iterable[tuple[str, str]] | None = None,
        min_dice: float = MIN_DICE,
    ) -> LicenseScanner:
        """Build a scanner from ``(license, text)`` pairs, defaulting to the standard templates."""
        templates = standard_templates() if templates is None else list(templates)
        if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
            raise ValueError(
                f"the templates may hold {MAX_TEMPLATE_CHARACTERS} characters in all"
            )
        if not 0 < min_dice <= 1:
            raise ValueError("min_dice must be above 0 and at most 1")
        df = create_small_dataframe(spark, templates, "license string, text string")
        bigrams = F.array_distinct(
            let(_split_words(_normalize_text("text")), _hash_bigrams)
        ).alias("bigrams")
        return cls(
            [row.asDict() for row in df.select("license", bigrams).collect()], min_dice
        )

    def scan(self, text: str | Column) -> Column:
        """Scan the full text and return an array of ``(license, dice, shared_bigrams)`` structs.

        Matching ignores case, punctuation, comment markers and line breaks, and treats "licence"
        as "license". Each passage matches only its most similar template. Results are deduplicated
        to the longest match per license and sorted by shared bigrams, Dice coefficient and license
        name, all descending. A null or empty text returns an empty array.
        """
        fragments = F.transform(
            F.split(_normalize_text(text), _FRAGMENT_END_PATTERN), _split_words
        )
        passages = let(F.transform(fragments, self._rate), _build_passages)
        bigrams = F.transform(
            passages, lambda p: F.array_distinct(let(F.split(p, " "), _hash_bigrams))
        )
        matches = F.array_compact(F.transform(bigrams, self._closest_template))
        return let(matches, _longest_match_per_license)

    def _rate(self, words: Column) -> Column:
        vocab = sorted(
            {bigram for template in self.templates for bigram in template["bigrams"]}
        )
        n_matched = F.size(
            F.filter(_hash_bigrams(words), lambda bigram: bigram.isin(vocab))
        )
        is_legal = 2 * n_matched >= F.size(words) - 1
        return F.struct(F.array_join(words, " ").alias("text"), is_legal.alias("legal"))

    def _closest_template(self, bigrams: Column) -> Column:
        def compute_dice(n_shared: Column, template: Column) -> Column:
            return 2 * n_shared / (F.size(bigrams) + F.size(template["bigrams"]))

        def within_size_bounds(template: Column) -> Column:
            max_shared = F.least(F.size(bigrams), F.size(template["bigrams"]))
            return compute_dice(max_shared, template) >= self.min_dice

        def score_template(template: Column) -> Column:
            return let(
                F.size(F.array_intersect(bigrams, template["bigrams"])),
                lambda n_shared: F.struct(
                    compute_dice(n_shared, template).alias("dice"),
                    n_shared.alias("shared_bigrams"),
                    template["license"].alias("license"),
                ),
            )

        templates = F.from_json(F.lit(json.dumps(self.templates)), _TEMPLATES_SCHEMA)
        candidates = F.transform(
            F.filter(templates, within_size_bounds), score_template
        )
        return F.array_max(
            F.filter(candidates, lambda match: match["dice"] >= self.min_dice)
        )


def _normalize_text(text: str | Column) -> Column:
    return F.replace(F.lower(null_to_empty(text)), F.lit("licenc"), F.lit("licens"))


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, _NON_WORD_PATTERN), "")


def _hash_bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return F.transform(next_words, lambda next_word, i: F.xxhash64(words[i], next_word))


def _build_passages(fragments: Column) -> Column:
    """Build the distinct candidate passages of two or more words, joined by single spaces."""

    def merge_runs(blank_line: str | None) -> Column:
        def render_fragment(fragment: Column) -> Column:
            text_or_delimiter = F.when(fragment["legal"], fragment["text"]).otherwise(
                "\n"
            )
            return F.when(fragment["text"] == "", blank_line).otherwise(
                text_or_delimiter
            )

        return F.split(
            F.array_join(F.transform(fragments, render_fragment), " "), r" ?\n[\n ]*"
        )

    def append_full_text(legal_texts: Column) -> Column:
        full_text = F.array_join(F.array_remove(fragments["text"], ""), " ")
        is_mostly_legal = 2 * F.octet_length(
            F.array_join(legal_texts, " ")
        ) >= F.octet_length(full_text)
        return F.array_append(legal_texts, F.when(is_mostly_legal, full_text))

    base_passages = let(
        F.filter(fragments, lambda fragment: fragment["legal"])["text"],
        append_full_text,
    )
    passages = F.concat(
        base_passages, merge_runs(blank_line="\n"), merge_runs(blank_line=None)
    )
    return F.array_distinct(F.filter(passages, lambda passage: passage.contains(" ")))


def _longest_match_per_license(matches: Column) -> Column:
    def reorder_fields(matches: Column, *names: str) -> Column:
        return F.transform(
            matches, lambda m: F.struct(*(m[name].alias(name) for name in names))
        )

    def get_longest_match(license_id: Column) -> Column:
        license_matches = F.filter(
            matches, lambda match: match["license"] == license_id
        )
        return F.array_max(
            reorder_fields(license_matches, "shared_bigrams", "dice", "license")
        )

    ranked = F.sort_array(
        F.transform(F.array_distinct(matches["license"]), get_longest_match), asc=False
    )
    return reorder_fields(ranked, "license", "dice", "shared_bigrams")
