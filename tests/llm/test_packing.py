"""Tests for sequence packing: exactly-once token placement, efficiency and solver correctness."""

import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    canonicalize_rows,
    library_ids,
    generate_text,
)
from tremora.errors import InputError
from tremora.llm import bpe, packing, reports
from tremora.sources.tables import create_small_dataframe

pytestmark = pytest.mark.usefixtures("tokenizer_file")

PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint"


@settings(deadline=None, max_examples=60)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**10]), min_size=1, max_size=40))
def test_plan_assigns_each_piece_once_within_capacity(counts):
    assigned_counts = Counter()
    for length_counts, repeats in packing.plan_sequences(np.array([0, *counts])):
        assert repeats > 0 and 0 < sum(length_counts.elements()) <= len(counts)
        assigned_counts.update(
            {length: count * repeats for length, count in length_counts.items()}
        )
    assert assigned_counts == Counter(dict(enumerate(counts, start=1)))


def test_solver_reconstructs_perfectly_packable_histogram():
    combinations = packing.find_exact_fits(np.ones(65, bool))
    assert (combinations.sum(axis=0) == 64).all() and combinations.shape[1] == round(
        67**2 / 12
    )

    def build_histogram(repeats):
        return np.append(
            0, sum(np.bincount(row, repeats, 65) for row in combinations)[1:]
        )

    histogram = build_histogram(
        np.random.default_rng(0).integers(0, 100, combinations.shape[1])
    )
    repeats = packing.solve_repeats(combinations, histogram)
    assert repeats.min() >= 0 and np.allclose(
        build_histogram(repeats), histogram, atol=0.5
    )
    _, residual = packing.round_repeats(combinations, repeats, histogram.astype(int))
    assert residual.sum() < 0.01 * histogram.sum()


@pytest.fixture(scope="module")
def rows():
    rng = Random(0)
    texts = [generate_text(rng, int(rng.lognormvariate(5, 1)) + 1) for _ in range(300)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *texts, " a" * 2047, " a" * 2048]),
        (None, "no id"),
    ]
    return rows + [(7, texts[0])] * 150


def test_each_token_is_packed_once_and_only_last_sequence_is_underfilled(
    spark, rows, tmp_path
):
    rows = [*rows, *((doc_id, " b c" * 550) for doc_id in range(1000, 1400))]
    packed_df = reports.packed_pieces(
        spark, corpora.write_data_dir(tmp_path, documents(spark, rows))
    )
    encoded_docs = [
        (doc_id, np.array([*library_ids(text), 1], "<u4")) for doc_id, text in rows
    ]
    doc_counts = Counter((doc_id, len(token_ids)) for doc_id, token_ids in encoded_docs)
    encoded_docs = {
        (doc_id, len(token_ids)): token_ids for doc_id, token_ids in encoded_docs
    }
    coverage = {
        key: np.zeros(len(token_ids)) for key, token_ids in encoded_docs.items()
    }
    sequence_lengths = Counter()
    for piece in packed_df.orderBy("sequence_id", "offset").collect():
        key, span = (piece.doc_id, piece.doc_tokens), slice(
            piece.start, piece.start + piece.length
        )
        assert (
            piece.ids_crc32 == zlib.crc32(encoded_docs[key][span]) and piece.length > 0
        )
        assert piece.offset == sequence_lengths[piece.sequence_id]
        coverage[key][span] += 1
        sequence_lengths[piece.sequence_id] += piece.length
    assert all((coverage[key] == count).all() for key, count in doc_counts.items())
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) == 2048
    )
    assert min(list(sequence_lengths.values())[:-1]) >= 2016


def test_pieces_are_split_only_to_reduce_sequence_count(spark):
    def collect_packed(n_pieces):
        rows = [(doc_id, 0, 5, bytes(range(20))) for doc_id in range(n_pieces)]
        pieces_df = create_small_dataframe(spark, rows, f"{PIECES_SCHEMA}, ids binary")
        packed_df = packing.pack_pieces(
            corpora.with_clashing_columns(pieces_df, "size", "room"), 8
        )
        columns = ["sequence_id", "offset", "doc_id", "start", "length", "ids", "room"]
        return sorted(packed_df.select(*columns).collect())

    assert collect_packed(0) == []
    assert [piece[:5] for piece in collect_packed(2)] == [
        (0, 0, 0, 0, 5),
        (1, 0, 1, 0, 5),
    ]
    assert collect_packed(3) == [
        (0, 0, 0, 0, 5, bytes(range(20)), "room"),
        (0, 5, 1, 0, 3, bytes(range(12)), "room"),
        (1, 0, 1, 3, 2, bytes(range(12, 20)), "room"),
        (1, 2, 2, 0, 5, bytes(range(20)), "room"),
    ]


def test_unsplit_pieces_cover_documents_and_fill_sequences(spark, rows):
    pieces_df = packing.split_into_pieces(
        documents(spark, rows), bpe.load_vocabulary(), 1
    )
    pieces_df = pieces_df.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS crc", "doc_tokens"
    )
    actual = packing.place_pieces(pieces_df).orderBy("sequence_id", "offset").collect()

    expected = []
    for doc_id, text in rows:
        token_ids = np.array([*library_ids(text), 1], "<u4")
        for start in range(0, len(token_ids), 2048):
            piece = token_ids[start : start + 2048]
            expected.append(
                (doc_id, start, len(piece), zlib.crc32(piece), len(token_ids))
            )
    assert canonicalize_rows(row[:5] for row in actual) == canonicalize_rows(expected)
    sequence_lengths = Counter()
    for piece in actual:
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) == 2048
    )
    assert sequence_lengths.total() > 0.98 * 2048 * len(sequence_lengths)


def test_sequences_concatenate_pieces_and_are_padded_unless_length_is_power_of_two(
    spark,
):
    docs_df = documents(
        spark, [(1, " a" * 6), (2, " b" * 4), (3, " c" * 7), (4, " d" * 9)], 1
    )
    placed_df = packing.place_pieces(
        packing.split_into_pieces(docs_df, bpe.load_vocabulary(), 1, 12), 12
    )
    sequences = packing.assemble_sequences(placed_df, pad_id=300, window=12).collect()
    a, b, c, d = (library_ids(f" {letter}") for letter in "abcd")
    assert sorted(
        np.frombuffer(row.ids, "<u4").tolist() for row in sequences
    ) == sorted([[*a * 6, 1, *b * 4, 1], [*c * 7, 1], [*d * 9, 1, 300, 300]])


def test_placement_preserves_extra_columns_and_overwrites_existing_offset(spark):
    pieces_df = create_small_dataframe(spark, [(1, 0, 5)], PIECES_SCHEMA)
    pieces_df = corpora.with_clashing_columns(pieces_df, "row_no", "number", "offset")
    expected = {**pieces_df.first().asDict(), "offset": 0, "sequence_id": 0}
    assert [row.asDict() for row in packing.place_pieces(pieces_df).collect()] == [
        expected
    ]


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(InputError, match="3 pieces"):
        packing.place_pieces(
            create_small_dataframe(
                spark, [(1, 0, length) for length in (None, 0, 9, 2049)], PIECES_SCHEMA
            )
        )
