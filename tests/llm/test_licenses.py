"""Tests for license detection on synthetic documents, with brute-force Dice coefficient checks."""

import textwrap
from itertools import pairwise
from random import Random

import pytest

from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tremora.llm.license_templates import standard_templates
from tremora.llm.licenses import LicenseScanner

TEMPLATE_BY_LICENSE = dict(reversed(standard_templates()))


@pytest.fixture(scope="module")
def standard_scan(spark):
    return LicenseScanner.of(spark).scan("text")


def collect_matches(spark, scan_col, texts):
    rows = documents(spark, enumerate(texts)).select("doc_id", scan_col).collect()
    return [matches for _, matches in sorted(rows)]


def test_detects_embedded_and_reformatted_licenses(spark, standard_scan):
    filler = generate_text(Random(0), 300)
    apache_comment = textwrap.indent(
        textwrap.fill(TEMPLATE_BY_LICENSE["Apache-2.0"], 50), " * "
    )
    bsd_with_holder = TEMPLATE_BY_LICENSE["BSD-3-Clause"].replace(
        "the copyright holder", "Example Inc"
    )
    cases = {
        f"Copyright (c) 2001 A. Nobody\n{TEMPLATE_BY_LICENSE['MIT']}": ["MIT"],
        f"/*\n{apache_comment}\n */\nint main() {{ return 0; }}\n{filler}": [
            "Apache-2.0"
        ],
        f"All rights reserved.\r\n\r\n{bsd_with_holder}\n{filler}": [
            "BSD-3-Clause",
            "LicenseRef-All-Rights-Reserved",
        ],
        TEMPLATE_BY_LICENSE["BSD-2-Clause"].upper(): ["BSD-2-Clause"],
        TEMPLATE_BY_LICENSE["ISC"].replace(
            "copies.", "copies.\nPlease send a postcard."
        ): ["ISC"],
        f"{filler}\n{TEMPLATE_BY_LICENSE['GPL-2.0']}\n{filler}": ["GPL-2.0"],
        f"{filler}. Released under the MIT licence! {filler}": ["MIT"],
        f"{filler * 100}\nLicensed under CC BY-NC-SA 4.0": ["CC-BY-NC-SA-4.0"],
        "Licensed under CC0 1.0\nx y\nLicensed under CC0 1.0": ["CC0-1.0"],
        "She was released under the terms of the treaty, and got a license at MIT.": [],
        **dict.fromkeys([filler, *EDGE_CASE_TEXTS], []),
    }
    actual = collect_matches(spark, standard_scan, cases)
    assert [[match.license for match in matches] for matches in actual] == list(
        cases.values()
    )


def test_size_filter_does_not_drop_matches(spark):
    rng = Random(0)
    words = [f"w{i}" for i in range(60)]
    templates = [(f"L{size:02}", " ".join(words[:size])) for size in range(4, 60, 9)]
    texts = [
        " ".join(word if rng.random() < 0.95 else "other" for word in words[:size])
        for size in [*range(2, 61)] * 3
    ]

    def find_best_match(text):
        text_bigrams = set(pairwise(text.split()))
        candidates = []
        for name, template in templates:
            template_bigrams = set(pairwise(template.split()))
            overlap = len(text_bigrams & template_bigrams)
            candidates.append(
                (
                    2 * overlap / (len(text_bigrams) + len(template_bigrams)),
                    overlap,
                    name,
                )
            )
        dice, overlap, name = max(candidates)
        return [(name, dice, overlap)] if dice >= 0.8 else []

    actual = collect_matches(
        spark, LicenseScanner.of(spark, templates).scan("text"), texts
    )
    assert (
        actual == list(map(find_best_match, texts))
        and 0 < actual.count([]) < len(texts) / 2
    )


def test_tie_break_selects_alphabetically_last_license(spark):
    scanner = LicenseScanner.of(
        spark, [("B", "free to use"), ("A", "Free to use."), ("C", "")]
    )
    assert collect_matches(spark, scanner.scan("text"), ["free to use"]) == [
        [("B", 1, 2)]
    ]


def test_scan_handles_duplicate_rows_extra_columns_and_empty_input(
    spark, standard_scan
):
    docs_df = documents(spark, [(None, "Released under the MIT License.")] * 2)
    docs_df = corpora.with_clashing_columns(docs_df, "license", "dice", "x")
    assert (
        docs_df.select("*", standard_scan).collect()
        == [(*docs_df.first(), [("MIT", 1, 4)])] * 2
    )
    assert documents(spark, []).select(standard_scan).collect() == []
