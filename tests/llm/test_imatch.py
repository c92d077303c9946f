"""Tests for I-Match: brute-force checks of the lexicon and similarity, and signature invariance."""

import math
import re
from collections import Counter, defaultdict
from functools import reduce
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tremora.llm import imatch
from tremora.operators import joins
from tremora.sources.tables import create_small_dataframe


def hash_terms(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {xxh64_intdigest(word.encode(), 42) >> 1 for word in words}


@pytest.fixture(scope="module")
def texts():
    rng = Random(0)
    return [
        *(f"the {generate_text(rng, 150)}" for _ in range(150)),
        generate_text(rng, 20_000),
        *EDGE_CASE_TEXTS,
    ]


@pytest.fixture(scope="module")
def lexicon(spark, texts):
    return imatch.build_lexicon(
        documents(spark, enumerate(texts)), min_idf=1, max_idf=4.5
    )


def collect_fingerprints(spark, texts, lexicon):
    fingerprints_df = imatch.compute_fingerprints(
        documents(spark, enumerate(texts)), lexicon
    )
    return [row.fingerprint for row in sorted(fingerprints_df.collect())]


def test_lexicon_contains_terms_within_idf_range(texts, lexicon):
    doc_frequencies = Counter(term for text in texts for term in hash_terms(text))
    expected = [
        term
        for term, n in doc_frequencies.items()
        if 1 <= math.log(len(texts) / n) <= 4.5
    ]
    assert sorted(row.term for row in lexicon.collect()) == sorted(expected)


def test_fingerprint_ignores_word_order_case_stop_words_and_typos(
    spark, texts, lexicon
):
    perturbed_text = "; ".join(reversed(split_words(texts[0])[1:])).upper() + " qwzx"
    cases = [texts[0], perturbed_text, texts[1], *EDGE_CASE_TEXTS]
    fingerprints = collect_fingerprints(spark, cases, lexicon)
    lexicon_terms = {row.term for row in lexicon.collect()}
    assert fingerprints[0] == fingerprints[1]
    hash_inputs = [hash_terms(text) & lexicon_terms or text or "" for text in cases]
    signatures = [fingerprint[:16] for fingerprint in fingerprints]
    assert list(map(signatures.index, signatures)) == list(
        map(hash_inputs.index, hash_inputs)
    )


def test_similarity_is_fraction_of_matching_term_buckets(spark, texts, lexicon):
    lexicon_terms = {row.term for row in lexicon.collect()}

    def bucket_terms(text):
        buckets = defaultdict(set)
        for term in hash_terms(text) & lexicon_terms:
            buckets[min(int(-6 * math.log2((term + 1) / 2**63)), 71)].add(term)
        return buckets

    def compute_similarity(left, right):
        bucket_ids = {*left, *right}
        return sum(left.get(n) == right.get(n) for n in bucket_ids) / len(bucket_ids)

    splice_offsets = (len(texts[0]), 900, 500, 0)
    variants = [
        texts[0],
        *(texts[0][:offset] + texts[1][offset:] for offset in splice_offsets),
        texts[150],
        "",
    ]
    fingerprints = collect_fingerprints(spark, variants, lexicon)
    df = create_small_dataframe(spark, zip([*fingerprints, None]), "other string")
    scores = [
        value
        for (value,) in df.select(
            imatch.fingerprint_similarity(F.lit(fingerprints[0]), "other")
        ).collect()
    ]
    assert scores == [
        *(
            compute_similarity(bucket_terms(texts[0]), bucket_terms(variant))
            for variant in variants
        ),
        None,
    ]
    assert scores[0] == 1 > scores[2] > scores[3] > scores[4]


def test_deduplicates_rows_and_preserves_columns_without_broadcast(
    spark, texts, lexicon, monkeypatch
):
    first, second = collect_fingerprints(spark, texts[:2], lexicon)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    docs = documents(
        spark, [(1, texts[0]), (1, texts[0]), (1, texts[1]), (None, texts[1])]
    )
    docs = corpora.with_clashing_columns(
        docs, "terms", "content", "key_0", "fingerprint"
    )
    fingerprints_df = imatch.compute_fingerprints(docs, lexicon)
    assert fingerprints_df.columns == [name for name in docs.columns if name != "text"]
    assert Counter(
        fingerprints_df.select("doc_id", "fingerprint", "terms").collect()
    ) == Counter([(1, first, "terms"), (1, second, "terms"), (None, second, "terms")])


def test_aggregates_only_out_of_lexicon_terms(spark, texts):
    docs = documents(spark, enumerate(texts))
    lexicon = imatch.build_lexicon(docs)
    lexicon_terms = {row.term for row in lexicon.collect()}
    fingerprints_df = imatch.compute_fingerprints(docs, lexicon)
    fingerprints_df.collect()

    node = fingerprints_df._jdf.queryExecution().executedPlan().executedPlan()
    while node.nodeName() != "Filter":
        node = (
            node.plan()
            if node.nodeName().endswith("QueryStage")
            else node.children().head()
        )
    n_output_rows = node.metrics().apply("numOutputRows").value()
    assert n_output_rows <= sum(
        1 + len(hash_terms(text) - lexicon_terms) for text in texts
    )
    assert (
        n_output_rows < sum(len(hash_terms(text) & lexicon_terms) for text in texts) / 2
    )


def reference_fingerprint(text, lexicon_terms):
    def compute_digest(terms):
        return reduce(
            lambda seed, t: xxh64_intdigest(t.to_bytes(8, "little"), seed), terms, 42
        )

    matched_terms = sorted(hash_terms(text) & lexicon_terms)
    signature = (
        compute_digest(matched_terms)
        if matched_terms
        else xxh64_intdigest((text or "").encode(), 42)
    )
    buckets = groupby(
        matched_terms, lambda term: min(int(-6 * math.log2((term + 1) / 2**63)), 71)
    )
    return "-".join(
        [
            f"{signature:016x}",
            *(f"{n:02x}{compute_digest(bucket) % 2**32:08x}" for n, bucket in buckets),
        ]
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_edge_case_fingerprints_match_reference(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    lexicon_terms = hash_terms("fault rift trench")
    lexicon = create_small_dataframe(
        spark, zip([*lexicon_terms, *lexicon_terms, None]), "term bigint"
    )
    # Synthetic cases where the lexicon contains the first term, all terms or no terms.
    cases = [
        None,
        "",
        " ?! ",
        "the",
        "rift",
        "rift of the fault",
        "the fault, the RIFT",
        "of the",
    ]
    rows = [
        (doc_id, text)
        for doc_id in (None, 1, 1)
        for text in [*cases, "trench rift fault"]
    ]
    fingerprints_df = imatch.compute_fingerprints(
        documents(spark, rows), lexicon
    ).select("doc_id", "fingerprint")
    assert Counter(fingerprints_df.collect()) == Counter(
        (doc_id, reference_fingerprint(text, lexicon_terms))
        for doc_id, text in {(doc_id, text or "") for doc_id, text in rows}
    )


def test_empty_input_returns_no_fingerprints(spark):
    empty_df = documents(spark, [])
    assert (
        imatch.compute_fingerprints(empty_df, imatch.build_lexicon(empty_df)).collect()
        == []
    )
