"""Tests for language model token counts, probability normalization and held-out scores."""

import math
import os
import time
import zlib
from collections import Counter
from contextlib import nullcontext
from dataclasses import replace
from pathlib import Path
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest

from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tremora.llm import language_model, reports, shards
from tremora.llm.maxent import ClassSoftmax, step
from tremora.operators import joins
from tremora.sources.scratch import materialize
from tremora.sources.tables import create_small_dataframe


def generate_markov_text(rng, n_words):
    """Generate text in which each word has two possible successors, then append rare words."""
    state, words = 0, []
    for _ in range(n_words):
        state = (2 * state + rng.randrange(2)) % 31
        words.append(f"W{state}")
    return f"{' '.join(words)} {generate_text(rng, 5)}"


@pytest.fixture(scope="module")
def rows():
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_markov_text(rng, 100) for _ in range(200)),
        generate_markov_text(rng, 70_000),
    ]
    return [*enumerate(texts), (20, texts[20]), (None, "no id")]


@pytest.fixture(scope="module")
def model(spark, rows):
    return language_model.train(documents(spark, rows), updates=2, min_share=0.001)


def compute_unigram_stats(training_texts):
    counts = Counter(
        token for text in training_texts for token in [*split_words(text, True), None]
    )
    denominator = counts.total() + len(counts) + 1

    def expected_stats(text):
        token_counts = [counts[token] for token in [*split_words(text, True), None]]
        base_score = sum(
            math.log10((count + 1) / denominator) for count in token_counts
        )
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            pytest.approx(base_score),
        )

    return expected_stats, counts.total()


def list_shuffle_files(spark):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    file_names = (
        name
        for local_dir in local_dirs
        for _, _, files in os.walk(local_dir)
        for name in files
    )
    return {name for name in file_names if name.startswith("shuffle_")}


def sum_shuffle_bytes(spark, file_names):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    files = (
        file for local_dir in local_dirs for file in Path(local_dir).rglob("shuffle_*")
    )
    return sum(
        spark._jvm.java.io.File(str(file)).length()
        for file in files
        if file.name in file_names
    )


def test_counts_are_exact_and_context_improves_held_out_scores(spark, rows, tmp_path):
    data_dir = corpora.write_data_dir(tmp_path, documents(spark, rows))
    actual = reports.language_model_scores(spark, data_dir).collect()
    held_out_ids = {
        doc_id
        for doc_id, _ in rows
        if doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    expected_stats, train_tokens = compute_unigram_stats(
        text for doc_id, text in rows if doc_id not in held_out_ids
    )
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            train_tokens,
        )
        assert (row.n_tokens, row.n_known, row.base_score) == expected_stats(
            dict(rows)[row.doc_id]
        )
        assert -math.inf < row.score < 0
        if row.held_out and row.n_tokens > 100:
            assert row.score > 0.6 * row.base_score


def test_scoring_counts_rare_tokens_exactly_and_preserves_extra_columns(
    spark, rows, model
):
    assert model.rare.count() > 300
    docs_df = corpora.with_clashing_columns(
        documents(spark, rows), "scores", "rare", "score"
    )
    expected_stats, _ = compute_unigram_stats(text for _, text in rows)
    for row in language_model.score(docs_df, model).collect():
        assert (row.n_tokens, row.n_known, row.base_score) == expected_stats(
            dict(rows)[row.doc_id]
        )
        assert (row.scores, row.rare, row["a.b c"]) == ("scores", "rare", "a.b c")


def test_shuffled_words_score_lower(spark, model):
    rng = Random(5)
    words = split_words(generate_markov_text(rng, 200))
    texts = [" ".join(words), " ".join(rng.sample(words, len(words)))]
    scored_df = language_model.score(documents(spark, enumerate(texts)), model)
    ordered, shuffled = sorted(scored_df.collect())
    assert ordered.score > ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < shuffled.base_score


def test_training_does_not_depend_on_partitioning(spark, rows, model):
    single_partition_model = language_model.train(
        documents(spark, rows, partitions=1), updates=2, min_share=0.001
    )
    assert np.allclose(
        single_partition_model.softmax.weights, model.softmax.weights, atol=1e-4
    )


def test_slots_and_updates_scale_with_corpus_size(spark, rows, model, monkeypatch):
    assert model.softmax.weights.size >= 4 * 16 * model.n_tokens
    monkeypatch.setattr(language_model, "_TOKENS_FOR_MORE_UPDATES", model.n_tokens)
    monkeypatch.setattr(
        shards.ShardedWeights, "fit", fit_spy := Mock(wraps=shards.ShardedWeights.fit)
    )
    larger_model = language_model.train(documents(spark, rows * 2))
    assert larger_model.softmax.slot_bits == model.softmax.slot_bits + 1
    assert len(fit_spy.call_args.args[1]) == 6
    assert larger_model.sharded and larger_model.softmax.weights is None


def test_sharded_scores_match_broadcast_scores(spark, rows, model, monkeypatch):
    docs_df = documents(spark, rows * 3)
    expected = {
        row.doc_id: row.score for row in language_model.score(docs_df, model).collect()
    }
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(shards, "TOKENS_PER_BLOCK", 9000)
    monkeypatch.setattr(shards, "TOKENS_PER_SHARD", 14_000)
    sharded_model = language_model.train(
        documents(spark, rows), updates=2, min_share=0.001
    )
    actual = language_model.score(docs_df, sharded_model).collect()
    assert sharded_model.sharded.n_shards > 1 and len(actual) == 3 * len(rows)
    for row in actual:
        assert row.score == pytest.approx(expected[row.doc_id], rel=1e-5)
    assert language_model.score(documents(spark, []), sharded_model).collect() == []


def test_update_writes_only_weights_used_by_its_batch(spark, monkeypatch):
    softmax = ClassSoftmax.untrained(np.ones(300), slot_bits=14)
    rng = np.random.default_rng(0)
    batches = []
    expected_slot_counts = []
    weights = np.zeros(softmax.weights.shape, np.float32)
    for update, batch_size in enumerate([3000, 10, 500]):
        tokens = np.zeros(batch_size, shards.TOKEN_DTYPE)
        offsets = np.array([0, batch_size])
        tokens["id"] = tokens["hash"] = ids = rng.integers(300, size=batch_size)
        batches.append(
            create_small_dataframe(
                spark, [(0, tokens.tobytes())], "row_no long, tokens binary"
            )
        )
        slots = softmax.slots(ids, offsets, ids)
        observed = np.zeros(weights.shape)
        np.add.at(
            observed, (slots, np.stack(np.divmod(softmax.leaf[ids], 16))[:, None]), 1
        )
        weights += step(
            observed, replace(softmax, weights=weights).expected_at(ids, slots), update
        )
        expected_slot_counts.append(len(np.unique(slots)))
    written_slot_counts = []
    original_write = shards._file

    def count_slots_and_write(df, path):
        if "weights" in df.columns:
            df = materialize(df)
            written_slot_counts.append(
                df.selectExpr("sum(length(slots)) / 8").first()[0]
            )
        original_write(df, path)

    monkeypatch.setattr(shards, "_file", count_slots_and_write)
    monkeypatch.setattr(shards, "TOKENS_PER_SHARD", 1500)
    fitted = shards.ShardedWeights.fit(replace(softmax, weights=None), batches, 3510)
    assert np.allclose(fitted.collected(softmax).weights, weights, atol=1e-6)
    assert written_slot_counts == expected_slot_counts


def test_training_and_scoring_clean_up_shuffle_files(spark):
    softmax = replace(ClassSoftmax.untrained(np.ones(300), slot_bits=14), weights=None)
    tokens = np.zeros(300, shards.TOKEN_DTYPE)
    tokens["id"] = tokens["hash"] = np.arange(300)
    tokens_df = create_small_dataframe(
        spark, [(0, tokens.tobytes())], "row_no long, tokens binary"
    )
    files_before = list_shuffle_files(spark)
    conf_before = spark.conf.getAll
    gains_df = shards.ShardedWeights.fit(softmax, [tokens_df] * 2, 600).context_gains(
        softmax, tokens_df, 300
    )
    assert gains_df.collect()[0].context_gain > 0
    # Poll because Spark removes shuffle files asynchronously.
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - files_before
    assert spark.conf.getAll == conf_before


def test_scoring_does_not_shuffle_stored_weights(spark, monkeypatch):
    softmax = replace(ClassSoftmax.untrained(np.ones(300), slot_bits=16), weights=None)
    tokens = np.zeros((2, 20_000), shards.TOKEN_DTYPE)
    tokens["id"] = tokens["hash"] = np.random.default_rng(0).integers(
        300, size=tokens.shape
    )
    *batches, short_doc_df = (
        create_small_dataframe(
            spark, [(0, doc_tokens.tobytes())], "row_no long, tokens binary"
        )
        for doc_tokens in (*tokens, tokens[0, :10])
    )
    tables_before = spark.catalog.listTables()
    monkeypatch.setattr(shards, "TOKENS_PER_SHARD", 2000)
    fitted = shards.ShardedWeights.fit(softmax, batches, tokens.size)
    (stored_bytes,) = fitted.rows.selectExpr("sum(length(weights))").first()
    expected = (
        fitted.collected(softmax)
        .log_gains(tokens["hash"][0, :10], np.array([0, 10]))
        .sum()
    )
    monkeypatch.setattr(shards, "_releasing_shuffles", nullcontext)
    files_before = list_shuffle_files(spark)
    gains_df = fitted.context_gains(softmax, short_doc_df, 10)
    assert (
        sum_shuffle_bytes(spark, list_shuffle_files(spark) - files_before)
        < stored_bytes / 100
    )
    assert gains_df.first().context_gain == pytest.approx(expected)
    assert spark.catalog.listTables() == tables_before


def test_scoring_large_input_fetches_weights_in_batches(
    spark, rows, model, monkeypatch
):
    docs_df = documents(spark, rows)
    expected = {
        row.doc_id: row.score for row in language_model.score(docs_df, model).collect()
    }
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    sharded_model = language_model.train(docs_df, updates=2, min_share=0.001)
    parallelism = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(shards, "TOKENS_PER_BLOCK", model.n_tokens // (4 * parallelism))
    monkeypatch.setattr(shards, "TOKENS_PER_SHARD", model.n_tokens // 16)
    monkeypatch.setattr(
        shards, "_in_blocks", in_blocks_spy := Mock(wraps=shards._in_blocks)
    )
    actual = language_model.score(docs_df, sharded_model).collect()
    batch_sizes = [call.args[0].count() for call in in_blocks_spy.call_args_list]
    assert max(batch_sizes) < len(rows) / 2
    assert sum(batch_sizes) == len(actual) == len(rows)
    for row in actual:
        assert row.score == pytest.approx(expected[row.doc_id], rel=1e-5)


def test_rare_word_context_predicts_next_token(spark):
    texts = ["ash left", "elm right"] * 30 + ["left", "right"] * 200
    model = language_model.train(
        documents(spark, enumerate(texts)), updates=1, min_share=0.1
    )
    assert model.rare.count() == 2
    scored_df = language_model.score(
        documents(spark, enumerate(["ash left", "elm left"])), model
    )
    seen, unseen = sorted(scored_df.collect())
    assert seen.base_score == pytest.approx(unseen.base_score)
    assert seen.score > unseen.score + 0.1


def test_next_token_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    token_counts = rng.zipf(1.7, 500).clip(max=400)
    softmax = ClassSoftmax.untrained(token_counts, slot_bits=6)
    ids = np.column_stack([np.tile([7, 300, 41], (500, 1)), np.arange(500)]).ravel()
    offsets = np.arange(0, len(ids) + 1, 4)
    assert np.allclose(softmax.log_gains(ids, offsets), 0, atol=1e-6)
    softmax = replace(
        softmax, weights=rng.normal(size=softmax.weights.shape).astype("f4")
    )
    gains = softmax.log_gains(ids, offsets)[3::4]
    assert (10**gains * token_counts).sum() / token_counts.sum() == pytest.approx(
        1, abs=1e-5
    )


def test_model_trained_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    model = language_model.train(documents(spark, []), updates=1)
    actual = language_model.score(documents(spark, [(1, "two words")]), model).first()
    assert (actual.n_tokens, actual.n_known, actual.base_score, actual.score) == (
        3,
        0,
        0,
        0,
    )
    assert language_model.score(documents(spark, []), model).collect() == []
