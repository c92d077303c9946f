"""Tests for text statistics against brute force and outlier detection on corrupted corpora."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    canonicalize_rows,
    generate_text,
    split_words,
)
from tremora.llm import quality
from tremora.llm.outliers import MinimumCovarianceDeterminant
from tremora.sources.tables import create_small_dataframe


def statistics_by_brute_force(text):
    words = split_words(text)
    characters = "".join(words)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_word_indices = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        len(characters),
        len(re.findall(r"[#*$%&|<>]", characters)),
        len(lines) - len(set(lines)),
        len(repeated_word_indices),
        len(lines),
        len(re.findall("[A-Z]", characters)),
        sum(c.isascii() and not c.isalpha() for c in characters),
    )


def test_statistics_match_brute_force_on_edge_case_and_long_texts(spark):
    rng = Random(0)
    texts = [*EDGE_CASE_TEXTS, generate_text(rng, 200_000)]
    texts += ["".join(rng.choices("aB# \n", k=rng.randrange(40))) for _ in range(500)]
    stats_df = documents(spark, enumerate(texts)).select(
        "doc_id", quality.text_statistics("text")
    )
    assert dict(stats_df.collect()) == dict(
        enumerate(map(statistics_by_brute_force, texts))
    )


@pytest.fixture(scope="module")
def planted():
    """Return synthetic rows, some deliberately corrupted, each with its expected `kept` flag."""
    rng = Random(1)

    def generate_prose():
        return generate_text(rng, rng.randint(80, 400))

    def generate_table_text():
        return generate_prose().replace(" ", "| ")

    cases = [(generate_prose(), "ka", "web", True) for _ in range(400)]
    cases += [(generate_table_text(), "ka", "tables", True) for _ in range(70)]
    cases += [(generate_table_text(), "ka", "web", False) for _ in range(15)]
    cases += [(generate_prose().upper(), "ka", "web", False)] * 300
    cases += [
        (generate_prose(), None, None, True),
        (generate_prose().replace(" ", "### "), None, None, False),
    ]
    cases += [
        (generate_prose().upper(), "ka", "alone", False),
        (generate_text(rng, 20_000), "ka", "web", True),
    ]
    cases += [
        (generate_text(rng, 49), "ka", "web", False),
        (generate_text(rng, 50), "ka", "web", True),
    ]
    cases += [
        (text, "ka", "odd", False) for text in [*EDGE_CASE_TEXTS, "to and fro " * 40]
    ]
    return [(doc_id or None, *case) for doc_id, case in enumerate(cases)] + [
        (1, *cases[1])
    ]


def test_outlier_detection_is_per_group_and_robust_to_duplicates(spark, planted):
    actual = quality.assess_quality(documents(spark, planted)).collect()
    assert canonicalize_rows(
        (row.doc_id, row.kept) for row in actual
    ) == canonicalize_rows((row[0], row[-1]) for row in planted)
    assert all((row.distance is None) == row.base_failed for row in actual)


def test_quality_filter_returns_passing_rows_unchanged(spark, planted):
    sample_rows = [*planted[:60], *planted[-16:]]
    docs_df = corpora.with_clashing_columns(
        documents(spark, sample_rows), "kept", "n_words", "group"
    )
    expected_ids = {row[0] for row in sample_rows if row[-1]}
    filtered_df = quality.filter_by_quality(docs_df)
    assert (
        filtered_df.columns == docs_df.columns
        and corpora.count_python_operators(filtered_df) == 1
    )
    assert canonicalize_rows(filtered_df.collect()) == canonicalize_rows(
        r for r in docs_df.collect() if r[0] in expected_ids
    )


def test_empty_input_returns_no_assessments(spark):
    assert quality.assess_quality(documents(spark, [])).collect() == []


def test_mcd_recovers_normal_distribution_under_contamination(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4, 1.6], [1.6, 1]])
    inliers = rng.multivariate_normal([3, -1], covariance, 4500)
    vectors = np.vstack([inliers, rng.normal([0, 20], 0.5, (500, 2))]).tolist()
    schema = "group string, vector array<double>"
    vectors_df = create_small_dataframe(
        spark, [("all", vector) for vector in vectors], schema
    )
    estimates = MinimumCovarianceDeterminant(resolution=[0.01, 0.01]).fit(vectors_df)

    fitted = estimates.by_group.filter("group = 'all'").first()
    a, b, c = fitted.whitening
    cholesky_factor = np.linalg.inv([[a, 0], [b, c]])
    assert fitted.center == pytest.approx([3, -1], abs=0.15)
    assert cholesky_factor @ cholesky_factor.T == pytest.approx(covariance, rel=0.35)
    unseen_group_df = estimates.with_distance(
        create_small_dataframe(spark, [("new", [0.0, 20.0])], schema)
    )
    assert unseen_group_df.first().distance > 20
