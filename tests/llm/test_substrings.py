"""Tests for chunking and substring deduplication, using brute force and injected duplicates."""

from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest

from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tremora.llm import reports, substrings
from tremora.llm.blocks import TextBlock
from tremora.operators import joins


def split_into_chunks(*texts):
    block = TextBlock(pa.array(texts, pa.string()))
    return block.cut_at(substrings.find_chunk_boundaries(block)).to_pylist()


def brute_force_repeats(rows):
    """Map each document ID to the word indices covered by a previously seen 50-word window."""
    seen, duplicate_indices = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        words, duplicate_indices[doc_id] = tuple(corpora.split_words(text)), set()
        for i in range(len(words) - 49):
            if words[i : i + 50] in seen:
                duplicate_indices[doc_id].update(range(i, i + 50))
            seen.add(words[i : i + 50])
    return duplicate_indices


def word_indices_in_spans(text, spans):
    encoded = (text or "").encode()
    return {
        i
        for start, end in spans
        for i in range(len(encoded[:start].split()), len(encoded[:end].split()))
    }


def collect_cleaned_texts(spark, texts, partitions=3):
    cleaned_df = substrings.remove_duplicate_spans(
        documents(spark, enumerate(texts), partitions)
    )
    assert corpora.count_python_operators(cleaned_df) == 1
    return [row.text for row in sorted(cleaned_df.collect())]


def test_chunks_do_not_depend_on_neighboring_texts():
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randint(1, 60), "zh") for _ in range(300)),
    ]
    assert split_into_chunks(*texts) == [
        chunk for text in texts for chunk in split_into_chunks(text)
    ]


def test_insertion_changes_only_adjacent_chunks():
    text = generate_text(Random(0), 3000)
    before = split_into_chunks(text)
    after = split_into_chunks(f"new {text[:9000]} inserted {text[9000:]}")
    assert 25 < len(text) / len(before) < 45
    assert len(set(before) - set(after)) <= 6


def test_chunks_end_at_word_boundaries_with_character_boundary_fallback():
    rng = Random(0)
    assert all(
        chunk[-1:].isspace()
        for chunk, _ in pairwise(split_into_chunks(generate_text(rng, 500)))
    )
    unspaced_text = "".join(rng.choices("東京都に行く😀é", k=2000))
    chunks = split_into_chunks(unspaced_text)
    assert (
        len(chunks) > 100
        and "".join(chunk.decode() for chunk in chunks) == unspaced_text
    )


@pytest.fixture(scope="module")
def passages():
    return [generate_text(Random(seed), 51) for seed in range(40)]


@pytest.fixture(scope="module")
def rows(passages):
    """Return rows where IDs 0-199 embed a passage (skewed to the first) and 200-299 are clean."""
    rng = Random(99)
    injected_passages = [*passages, *passages, *passages[:1] * 120]
    texts = [
        f"{generate_text(rng, rng.randint(1, 90))} <{i}> {passage} <{i}> {generate_text(rng, 30)}"
        for i, passage in enumerate(injected_passages)
    ]
    texts += [
        f"A short line that all share.\n{generate_text(rng, 150)}" for _ in range(100)
    ]
    long_text = generate_text(rng, 30_000, "zh")
    texts += [*EDGE_CASE_TEXTS, long_text + " " + long_text, texts[250]]
    duplicate_rows = [(0, texts[0]), (50, texts[50])] * 4
    return [*enumerate(texts), (None, f"{texts[260]} and more"), *duplicate_rows]


def test_duplicate_spans_match_brute_force_with_broadcast_disabled(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    actual = substrings.mark_duplicate_spans(documents(spark, rows)).collect()
    expected = brute_force_repeats(rows)
    assert len(actual) == len(rows)
    for row in actual:
        assert word_indices_in_spans(row.text, row.repeats) == expected[row.doc_id]


@pytest.mark.parametrize("partitions", [1, 5])
def test_removes_entire_duplicate_passages_unless_below_min_length(spark, partitions):
    rng = Random(5)
    min_length_text = generate_text(rng, 50)
    short_text = generate_text(rng, 49)
    periodic_text = " ".join(["la di"] * 40)
    unspaced_text = "".join(rng.choices("東京都に行く😀é", k=400))
    originals = [
        f"A {passage} B" for passage in (min_length_text, short_text, periodic_text)
    ] + [f"一{unspaced_text}丁"]
    duplicates = [
        f"C {passage} D" for passage in (min_length_text, short_text, periodic_text)
    ] + [f"亀{unspaced_text}七"]
    assert collect_cleaned_texts(spark, originals + duplicates, partitions) == [
        *(originals[0], originals[1], "A la di B", originals[3]),
        *("C D", duplicates[1], "C D", "亀七"),
    ]


@pytest.mark.parametrize("partitions", [1, 5])
def test_removes_duplicate_passage_when_its_ends_first_occur_in_other_documents(
    spark, passages, partitions
):
    partial_matches = []
    for passage in passages:
        words = passage.split(" ")
        partial_matches += [
            f"E {' '.join(part)} F" for part in (words[1:30], words[-30:-1])
        ]
    originals = partial_matches + [f"A {passage} B" for passage in passages]
    duplicates = [f"C {passage} D" for passage in passages]
    assert collect_cleaned_texts(
        spark, originals + duplicates, partitions
    ) == originals + ["C D"] * len(passages)


def test_removes_duplicate_passages_of_single_character_words(spark):
    digit_passages = [
        " ".join(Random(seed).choices("0123456789", k=51)) for seed in range(40)
    ]
    originals, duplicates = (
        [f"{prefix} {passage} {suffix}" for passage in digit_passages]
        for prefix, suffix in ("AB", "CD")
    )
    assert collect_cleaned_texts(spark, originals + duplicates) == originals + [
        "C D"
    ] * len(digit_passages)


def test_removes_exact_duplicate_including_surrounding_whitespace(spark, passages):
    text = f" \n{passages[0]}\n\n"
    assert collect_cleaned_texts(spark, [text, text]) == [text]


def test_keeps_one_copy_of_each_passage_and_preserves_clean_texts(
    spark, rows, passages, tmp_path
):
    data_dir = corpora.write_data_dir(tmp_path, documents(spark, rows))
    actual = {
        row.doc_id: row
        for row in reports.texts_without_repeats(spark, data_dir).collect()
    }
    for passage in passages:
        excerpt = passage[len(passage) // 2 - 30 :][:60]
        assert sum(excerpt in (row.text or "") for row in actual.values()) == 1
    for doc_id, text in rows[: 300 + len(EDGE_CASE_TEXTS)]:
        assert (actual[doc_id].text == text) == (not 40 <= doc_id < 200)
        assert actual[doc_id].removed_chars == len(text or "") - len(
            actual[doc_id].text or ""
        )


def test_removal_preserves_extra_columns_and_drops_fully_duplicated_rows(
    spark, passages
):
    rows = [
        (1, passages[0]),
        (2, passages[0]),
        (3, " ".join(passages[:2])),
        (4, None),
        (5, ""),
    ]
    docs_df = corpora.with_clashing_columns(
        documents(spark, rows), "repeats", "id", "text_hash"
    )
    before = sorted(docs_df.collect())
    after = sorted(substrings.remove_duplicate_spans(docs_df).collect())
    assert [after[0], *after[2:]] == [before[0], *before[3:]]
    assert after[1].n_chars == len(after[1].text)
    assert after[1].text == f" {passages[1]}" and after[1][5:] == before[2][5:]


def test_empty_input_returns_no_duplicate_spans(spark):
    assert substrings.mark_duplicate_spans(documents(spark, [])).collect() == []
