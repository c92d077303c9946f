"""Tests for language identification on held-out texts, and filter accuracy against exact sets."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    canonicalize_rows,
    generate_text,
)
from tremora.errors import InputError
from tremora.llm import language_id, reports


@pytest.fixture(scope="module")
def labeled():
    rng = Random(0)
    langs = rng.choices(list(SYLLABLES), [6, 2, 1], k=240)
    return [
        (n, generate_text(rng, rng.randint(8, 200), lang), lang)
        for n, lang in enumerate(langs)
    ]


@pytest.fixture(scope="module")
def filters(spark, labeled):
    return language_id.train_language_filters(
        documents(spark, [*labeled, (-1, None, "ka"), (-2, "qqqq", None)])
    )


def test_predicts_held_out_languages_without_label_leakage(spark, labeled, tmp_path):
    held_out = {n: zlib.crc32(str(n).encode()) % 4 == 2 for n, *_ in labeled}
    rows = [(n, text, "wrong" if held_out[n] else lang) for n, text, lang in labeled]
    data_dir = corpora.write_data_dir(tmp_path, documents(spark, rows))
    predictions = sorted(reports.predicted_languages(spark, data_dir).collect())
    assert [row[:3] for row in predictions] == [
        (n, held_out[n], lang) for n, _, lang in labeled
    ]
    assert all(0.8 < row.score <= 1 for row in predictions)


def test_handles_edge_case_texts_and_ties(spark, filters):
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "q",
        generate_text(rng, 2_000) + generate_text(rng, 150_000, "br"),
    ]
    docs = documents(spark, enumerate(texts))
    predictions = dict(
        docs.select("doc_id", language_id.identify_language("text", filters)).collect()
    )
    non_alphabetic_ids = {
        n for n, text in enumerate(texts) if not any(map(str.isalpha, text or ""))
    }
    assert {
        n for n in predictions if predictions[n] == ("und", 0)
    } == non_alphabetic_ids
    assert predictions[len(texts) - 2] == ("ka", 0)
    assert predictions[len(texts) - 1].lang_pred == "br"


def test_corrects_for_false_positives_in_saturated_filter():
    rng = np.random.default_rng(0)
    text = "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 20_000))
    ngrams = np.array(
        [int.from_bytes(text[n : n + 4].encode(), "little") for n in range(19_997)]
    )
    other_ngrams = {f"other{n}": rng.integers(0, 2**32, 100) for n in range(8)}
    saturating_ngrams = rng.integers(0, 2**32, 600_000)
    filters = language_id.LanguageFilters.of(
        {"crowded": saturating_ngrams, **other_ngrams, "own": ngrams[:6000]}
    )
    assert filters.false_positive_rates[0] > 0.5
    exact_hit_rate = np.isin(ngrams, ngrams[:6000]).mean()
    assert filters.shares(pa.array([text]))[0] == pytest.approx(
        [0] * 9 + [exact_hit_rate], abs=0.03
    )


def test_filter_keeps_requested_languages_and_preserves_columns(
    spark, labeled, filters
):
    unknown_rows = [
        (900, "qxqx vpvp fjfj " * 9, "ka"),
        (901, None, "ka"),
        (902, "1 2 3", None),
    ]
    docs = documents(spark, [*labeled, *labeled[:9], *unknown_rows])
    docs = corpora.with_clashing_columns(docs, "found", "score", "lang_pred")
    known_rows = [row for row in docs.collect() if row.doc_id < 900]
    assert canonicalize_rows(
        language_id.filter_by_language(docs, filters).collect()
    ) == canonicalize_rows(known_rows)
    zh_rows = language_id.filter_by_language(docs, filters, wanted=["zh"]).collect()
    assert canonicalize_rows(zh_rows) == canonicalize_rows(
        row for row in known_rows if row.lang == "zh"
    )


def test_empty_training_set_predicts_und_and_drops_only_texts_without_letters(spark):
    filters = language_id.train_language_filters(documents(spark, []))
    docs = documents(spark, [(1, "some words"), (2, "123")])
    assert (
        docs.select(language_id.identify_language("text", filters)).collect()
        == [(("und", 0),)] * 2
    )
    assert [
        row.doc_id for row in language_id.filter_by_language(docs, filters).collect()
    ] == [1]


def test_rejects_too_many_labels(spark):
    with pytest.raises(InputError, match="256"):
        language_id.train_language_filters(
            documents(spark, [(n, "text", f"lang{n}") for n in range(257)])
        )
