"""Tests for SimHash fingerprints, near-duplicate pairs and groups against brute-force results."""

from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    canonicalize_rows,
    generate_text,
    split_words,
)
from tremora.llm import reports, simhash
from tremora.operators import joins
from tremora.sources.tables import create_small_dataframe


def brute_force_fingerprint(text):
    words = split_words(text, lower=True)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


@pytest.fixture(scope="module")
def rows():
    """Return rows with edge cases, many exact duplicates and a chain of single-word edits."""
    rng = Random(0)
    words = split_words(generate_text(rng, 600))
    edited_texts = []
    for _ in range(60):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
        edited_texts.append(" ".join(words))
    texts = [*EDGE_CASE_TEXTS, *edited_texts, *[generate_text(rng, 40)] * 60]
    texts += [generate_text(rng, 40) for _ in range(30)]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (None, "ONE"),
        (None, "no id"),
        *[(500, "a repeated row")] * 2,
    ]


@pytest.fixture(scope="module")
def groups(rows):
    """Return each row's ID, fingerprint and the minimum ID in its connected component."""
    doc_fingerprints = [
        (doc_id, brute_force_fingerprint(text)) for doc_id, text in rows
    ]
    components = {fingerprint: {fingerprint} for _, fingerprint in doc_fingerprints}
    for a, b in combinations(components, 2):
        if (a ^ b).bit_count() <= 2:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    assert max(map(len, components.values())) > 5

    def find_min_doc_id(fingerprint):
        return min(
            (
                doc_id
                for doc_id, fp in doc_fingerprints
                if fp in components[fingerprint] and doc_id is not None
            ),
            default=None,
        )

    return [
        (doc_id, f"{fingerprint:016x}", find_min_doc_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_near_duplicate_groups_are_transitive(spark, rows, groups, tmp_path):
    groups_df = reports.near_duplicates(
        spark, corpora.write_data_dir(tmp_path, documents(spark, rows))
    )
    assert canonicalize_rows(groups_df.collect()) == canonicalize_rows(groups)


def test_deduplication_keeps_one_row_per_group_with_broadcast_disabled(
    spark, rows, groups, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    docs_df = corpora.with_clashing_columns(
        documents(spark, rows), "fingerprint", "leads", "count"
    )
    representatives = {
        row
        for row, (doc_id, _, min_doc_id) in zip(rows, groups)
        if doc_id == min_doc_id
    }
    expected = {row for row in docs_df.collect() if row[:2] in representatives}
    assert canonicalize_rows(
        simhash.drop_near_duplicates(docs_df).collect()
    ) == canonicalize_rows(expected)


@pytest.mark.parametrize(
    ("max_bits", "segment_bits"), [(0, 2), (1, 2), (2, 2), (3, 4), (4, 8)]
)
def test_range_join_returns_exactly_the_pairs_within_hamming_distance(
    spark, max_bits, segment_bits
):
    rng, fingerprints = Random(max_bits), set()
    for center in [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(9))]:
        bits = [0, 1, 62, 63, *rng.sample(range(2, 62), 5)]
        for _ in range(30):
            fingerprints.add(
                center ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4)))
            )
    signed_fingerprints = sorted(fp - (fp >> 63 << 64) for fp in fingerprints)
    fingerprints_df = create_small_dataframe(
        spark, zip(signed_fingerprints), "fingerprint bigint"
    )
    expected = {
        (a, b)
        for a, b in combinations(signed_fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_bits
    }
    assert (
        set(
            simhash.find_near_duplicate_pairs(
                fingerprints_df, max_bits, segment_bits
            ).collect()
        )
        == expected
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []
