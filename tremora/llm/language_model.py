"""Text scoring with a hashed maximum-entropy language model.

A token's probability is factored into its class, its subclass, and the token within that subclass
(Goodman, 2001). The first two factors are softmaxes over n-gram and skip-gram context features,
hashed into a table that grows with the corpus (Mikolov et al., 2011); the last uses add-one
smoothed counts. With zero weights this reduces to the add-one unigram model, so any gain over that
baseline comes from context.

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end-of-text token.
Tokens are identified by a 64-bit hash, and every token in the corpus is counted. A bounded
vocabulary of frequent tokens is sent to executors with the model; the rest stay in a table that is
joined during scoring. Rare tokens share a class but keep their own hashes as context features.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremora.llm.blocks import (
    LARGE_BLOCK_BYTES,
    TextBlock,
    factorize,
    map_text_blocks,
    text_slices,
)
from tremora.llm.maxent import ClassSoftmax
from tremora.llm.shards import TOKEN_DTYPE, ShardedWeights, pack_binary
from tremora.operators import joins
from tremora.sources import filesystem
from tremora.sources.scratch import materialize, scratch_path

_MIN_SLOT_BITS = 15
_MIN_UPDATES = 4
# Starting at this token count, each doubling of the corpus adds one update.
_TOKENS_FOR_MORE_UPDATES = 2**22
_SCORES_SCHEMA = (
    "struct<n_tokens: bigint, log_counts: double, rare: array<bigint>, {context}>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: counts ``n`` of ``frequent`` and ``rare`` tokens, and the factored softmax.

    Weights too large to broadcast are stored in ``sharded`` instead of ``softmax``.
    """

    frequent: pa.Table
    rare: DataFrame
    n_tokens: int
    n_distinct: int
    softmax: ClassSoftmax
    sharded: ShardedWeights | None = None


def train(
    documents: DataFrame,
    updates: int | None = None,
    slot_bits: int | None = None,
    min_share: float = 2**-22,
) -> LanguageModel:
    """Train on the full ``text`` of every row, including duplicates and treating null as empty.

    Texts are hash-partitioned into ``updates`` batches. Each batch takes one gradient step, with
    gradients summed across all tasks, so the model does not depend on the input partitioning.
    Each feature type has ``2**slot_bits`` slots. Both defaults scale with the corpus: at least one
    slot per token, and four updates plus one per doubling starting at four million tokens.

    A token is frequent if its relative frequency is at least ``min_share``, which limits the
    vocabulary to ``1 / min_share`` tokens. With empty input, every token has probability 1.
    """
    spark = documents.sparkSession
    counts = materialize(
        documents.selectExpr("make_valid_utf8(text) AS text")
        .mapInArrow(_count_tokens, "token bigint, n bigint, company bigint")
        .groupBy("token")
        .agg(F.sum("n").alias("n"), F.sum("company").alias("company"))
    )
    n_tokens, n_distinct = counts.selectExpr("nvl(sum(n), 0)", "count(*)").first()
    if slot_bits is None:
        slot_bits = max(_MIN_SLOT_BITS, n_tokens.bit_length())
    if updates is None:
        updates = _MIN_UPDATES + (n_tokens // _TOKENS_FOR_MORE_UPDATES).bit_length()
    is_frequent = F.col("n") >= math.ceil(min_share * n_tokens)
    frequent = counts.filter(is_frequent).selectExpr(
        "token", "n", "company / n AS company"
    )
    frequent = frequent.toArrow().sort_by(
        [("company", "ascending"), ("token", "ascending")]
    )
    smoothed_counts = frequent["n"].to_numpy() + 1
    softmax = ClassSoftmax.untrained(
        np.append(smoothed_counts, n_tokens + n_distinct + 1 - smoothed_counts.sum()),
        slot_bits,
    )
    frequent = frequent.select(["token", "n"])
    can_broadcast = softmax.weights.nbytes <= joins.BROADCAST_BYTES
    softmax = replace(softmax, weights=None)

    with filesystem.temporary_folder(
        spark, scratch_path(spark, "training")
    ) as temp_dir:
        tokens = map_text_blocks(
            partial(_encode_packed_tokens, frequent),
            "text",
            "binary",
            LARGE_BLOCK_BYTES,
        )
        encoded = documents.select(
            tokens.alias("tokens"),
            F.pmod(F.xxhash64("text"), F.lit(updates)).alias("batch"),
        ).withColumn("row_no", F.monotonically_increasing_id())
        encoded.write.parquet(
            f"{temp_dir}/batches", partitionBy="batch", compression="zstd"
        )
        staged = spark.read.schema(encoded.schema).parquet(f"{temp_dir}/batches")
        batches = [staged.filter(f"batch = {batch_id}") for batch_id in range(updates)]
        sharded = ShardedWeights.fit(softmax, batches, n_tokens)
    if can_broadcast:
        softmax = sharded.collected(softmax)
        sharded = None
    rare = counts.filter(~is_frequent).select("token", "n")
    return LanguageModel(frequent, rare, n_tokens, n_distinct, softmax, sharded)


def score(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each document, dropping ``text`` and adding or replacing the columns below.

    ``n_tokens`` includes the end-of-text token, so it is 1 for a null or empty text. ``n_known``
    counts tokens seen in training. ``score`` is the log10 probability of the full text under the
    model, and ``base_score`` is the same under the add-one unigram baseline. Duplicate rows are
    preserved and get identical results.
    """
    score_fn = partial(_score_texts, model.frequent, model.softmax)
    context_field = "tokens: binary" if model.sharded else "context_gain: double"
    scores = map_text_blocks(
        score_fn,
        "row.text",
        _SCORES_SCHEMA.format(context=context_field),
        LARGE_BLOCK_BYTES,
    )
    row = (
        F.col("row").withField("n_tokens", F.col("scores.n_tokens")).dropFields("text")
    )
    scored = materialize(
        documents.select(F.struct("*").alias("row"))
        .withColumn("scores", scores)
        .select(
            row.alias("row"),
            "scores.*",
            F.monotonically_increasing_id().alias("row_no"),
        ),
        compression="zstd",
    )
    rare_tokens = scored.select("row_no", F.explode("rare").alias("token"))
    rare_counts = (
        joins.join_lookup(rare_tokens, model.rare, ["token"])
        .groupBy("row_no")
        .agg(
            F.count("*").alias("rare_known"),
            F.expr("sum(log10(n + 1)) AS rare_log_counts"),
        )
    )
    if model.sharded:
        (n_tokens,) = scored.selectExpr("nvl(sum(n_tokens), 0)").first()
        gains = model.sharded.context_gains(model.softmax, scored, n_tokens)
        scored = scored.drop("tokens").join(gains, "row_no")
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)
    base_score = (
        F.expr("log_counts + nvl(rare_log_counts, 0)") - F.col("n_tokens") * log_total
    )
    result = (
        F.col("row")
        .withField("n_known", F.expr("n_tokens - size(rare) + nvl(rare_known, 0)"))
        .withField("base_score", base_score)
        .withField("score", base_score + F.col("context_gain"))
    )
    return (
        scored.join(rare_counts, "row_no", "left")
        .select(result.alias("row"))
        .select("row.*")
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return dictionary-encoded tokens, the hash for each code, and per-text token offsets."""
    block = TextBlock(pc.ascii_lower(texts))
    word_spans = block.runs(block.in_word())
    offsets = np.searchsorted(word_spans[0], block.offsets)
    # Use the empty string as the end-of-text token.
    starts, ends = (
        np.insert(bounds, offsets[1:], block.offsets[1:]) for bounds in word_spans
    )
    token_codes, unique_tokens = factorize(block.spans(starts, ends))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, unique_tokens.to_numpy(False)), np.uint64
    )
    return token_codes, hashes.view(np.int64), offsets + np.arange(len(offsets))


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial token counts and co-occurrence signatures (the ``company`` column).

    Each text is reduced to a random projection of its word frequencies, and a token's signature
    sums these over its occurrences. Words that co-occur, such as those of one language, have
    similar mean projections and are therefore assigned to the same classes.
    """
    for batch in batches:
        for row_slice in text_slices(batch["text"], LARGE_BLOCK_BYTES):
            token_codes, hashes, offsets = _tokenize(batch["text"][row_slice])
            lengths = np.diff(offsets)
            projections = (
                np.add.reduceat((hashes & 1023)[token_codes], offsets[:-1]) // lengths
            )
            signatures = np.bincount(
                token_codes, np.repeat(projections, lengths)
            ).astype(np.int64)
            n = np.bincount(token_codes)
            yield pa.record_batch({"token": hashes, "n": n, "company": signatures})


def _lookup_token_ids(frequent: pa.Table, hashes: np.ndarray) -> np.ndarray:
    """Map hashes to indices in ``frequent``; out-of-vocabulary tokens get ``len(frequent)``."""
    return (
        pc.index_in(pa.array(hashes), frequent["token"])
        .fill_null(len(frequent))
        .to_numpy()
    )


def _encode(frequent: pa.Table, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's hash and ID, along with per-text token offsets."""
    token_codes, hashes, offsets = _tokenize(texts)
    unique_tokens = np.empty(len(hashes), TOKEN_DTYPE)
    unique_tokens["hash"], unique_tokens["id"] = hashes, _lookup_token_ids(
        frequent, hashes
    )
    return unique_tokens.take(token_codes), offsets


def _encode_packed_tokens(frequent: pa.Table, texts: pa.Array) -> pa.Array:
    return pack_binary(*_encode(frequent, texts))


def _score_texts(
    frequent: pa.Table, softmax: ClassSoftmax, texts: pa.Array
) -> pa.Array:
    """Compute the score components of each text.

    If the weights are sharded, return packed ``tokens`` instead of ``context_gain``.
    """
    tokens, offsets = _encode(frequent, texts)
    ids, hashes = tokens["id"], tokens["hash"]
    log_counts = np.log10(np.append(frequent["n"].to_numpy(), 0) + 1)
    rare_indices = np.flatnonzero(ids == len(frequent))
    fields = {
        "n_tokens": np.diff(offsets),
        "log_counts": np.add.reduceat(log_counts[ids], offsets[:-1]),
        "rare": pa.ListArray.from_arrays(
            np.searchsorted(rare_indices, offsets), hashes[rare_indices]
        ),
    }
    if softmax.weights is None:
        fields["tokens"] = pack_binary(tokens, offsets)
    else:
        gains = softmax.log_gains(ids, offsets, hashes)
        fields["context_gain"] = np.add.reduceat(gains, offsets[:-1])
    return pa.StructArray.from_arrays(fields.values(), fields)
