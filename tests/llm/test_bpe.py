"""Tests for BPE, using the tokenizers library as the reference implementation."""

from hashlib import sha256
from itertools import pairwise, product
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    canonicalize_rows,
    library_ids,
    generate_text,
)
from tremora.errors import InputError
from tremora.llm import bpe, reports
from tremora.sources.tables import create_small_dataframe

pytestmark = pytest.mark.usefixtures("tokenizer_file")

EDGE_CASE_FRAGMENTS = [
    *"'stl1!a \n\t\0\x1c\x85é中٣😀 　՘",
    "re",
    "'ll",
    "<|",
    "<|endoftext|>",
]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_token_ids_match_reference_for_any_batch(texts):
    actual = bpe.Encoder(bpe.load_vocabulary()).encode(pa.array(texts))
    assert actual.to_pylist() == list(map(library_ids, texts))


def test_token_ids_match_reference_for_long_words():
    rng = Random(0)
    texts = ["".join(rng.choices("aeinrst", k=size)) for size in (127, 128, 129, 5000)]
    texts += ["a" * 1001, "=" * 777, " " * 300 + "x"]
    actual = bpe.Encoder(bpe.load_vocabulary()).encode(pa.array(texts))
    assert actual.to_pylist() == list(map(library_ids, texts))


def test_never_emits_tokens_unreachable_by_merges():
    merges = [(b"b", b"c"), (b"a", b"b"), (b"ab", b"c"), (b"a", b"a"), (b"aa", b"a")]
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        *(left + right for left, right in merges),
    ]
    vocabulary = bpe.Vocabulary(
        {token: n for n, token in enumerate(tokens)}, merges, {}
    )

    def encode_naively(text):
        parts = [bytes([byte]) for byte in text.encode()]
        while candidate_pairs := set(pairwise(parts)) & set(merges):
            n = list(pairwise(parts)).index(min(candidate_pairs, key=merges.index))
            parts[n : n + 2] = [parts[n] + parts[n + 1]]
        return list(map(tokens.index, parts))

    texts = ["".join(letters) for letters in product("abc", repeat=6)]
    actual = bpe.Encoder(vocabulary).encode(pa.array(texts))
    assert actual.to_pylist() == list(map(encode_naively, texts))


def test_token_digests_handle_edge_case_long_and_duplicate_rows(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "One"), (None, "a<|endoftext|> b")]
    rows.append((99, generate_text(Random(0), 30_000, "zh")))
    digests_df = reports.token_digests(
        spark, corpora.write_data_dir(tmp_path, documents(spark, rows))
    )

    def compute_digests(doc_id, text):
        ids = library_ids(text)
        hash_inputs = (",".join(map(str, ids)), text or "")
        return (
            doc_id,
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    assert canonicalize_rows(digests_df.collect()) == canonicalize_rows(
        compute_digests(*row) for row in rows
    )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    id_lists = [
        [15496, 50256],
        library_ids("😀東京")[1:-1],
        [],
        [60_000, 0],
        [None, -1, 0],
        None,
    ]
    df = create_small_dataframe(
        spark, enumerate(id_lists), "n int, ids array<int>"
    ).coalesce(1)
    actual = df.select(bpe.decode("ids", bpe.load_vocabulary())).collect()
    expected = corpora.library_tokenizer().decode_batch(
        id_lists[:4], skip_special_tokens=False
    )
    assert [text for (text,) in actual] == [*expected, "!", ""]


def test_encode_preserves_other_columns_and_handles_empty_input(spark):
    docs = corpora.with_clashing_columns(documents(spark, [(1, "Hello")], 1), "ids")
    ids = bpe.encode("text", bpe.load_vocabulary())
    assert docs.select("*", ids).collect() == [(*docs.first(), [15496])]
    assert docs.agg(F.sum(F.size(ids))).first() == (1,)
    assert documents(spark, []).select(ids).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(InputError, match="byte-level"):
        bpe.load_vocabulary(corpora.tokenizer_path("word_bpe_49k.json"))
