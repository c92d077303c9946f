"""Sharded storage of :class:`~tremora.llm.maxent.ClassSoftmax` weights in a Spark table.

Only slots updated during training are stored, and the shard count scales with the corpus. Each
block of texts requests the distinct slots it needs from the shards and returns counts for those
slots only, so no task holds more than one block or one shard.

The slots each batch needs are known before training starts. Each step therefore partitions the new
weights by the update that next needs them (``due``), so no update transfers weights it does not use.

In total, the blocks fetch several times as many weights as are stored. Texts are therefore scored
in a few passes, and the shuffle files of each update and pass are released once its output is written.
The stored weights are bucketed by shard, so Spark reads them without shuffling a second copy.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tremora.llm.blocks import factorize
from tremora.llm.maxent import BRANCHES, ClassSoftmax, step
from tremora.sources import filesystem
from tremora.sources.scratch import materialize, scratch_path

# An encoded text is a row with a unique ``row_no`` and its ``tokens`` packed using this dtype.
TOKEN_DTYPE = np.dtype([("hash", "<i8"), ("id", "<i4")])

TOKENS_PER_BLOCK = 2**18
TOKENS_PER_SHARD = 2**17
_SHARDS_PER_BUCKET = 8
# Every pass scans all stored weights, so more passes would add significant runtime and save little space.
_SCORING_PASSES = 4
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SLOTS_PER_ROW = 128
_UPDATE_DTYPE = np.dtype("<u2")
# A sparse entry: the index of a weight within its row, and its nonzero observed count.
_OBSERVED_DTYPE = np.dtype([("cell", "<u2"), ("n", "<u4")])
_WEIGHTS_SCHEMA = "shard int, slots binary, weights binary"
_REQUESTS_SCHEMA = "shard int, slots binary, block int, part bigint, due binary"
_RESPONSES_SCHEMA = "block int, part bigint, due binary, known binary, weights binary"
_COUNTS_SCHEMA = "shard int, slots binary, due binary, observed binary, expected binary"


@dataclass(frozen=True)
class ShardedWeights:
    """Slots and their weights, stored in ``rows`` and sharded by ``slot % n_shards``."""

    rows: DataFrame
    n_shards: int
    n_buckets: int

    @classmethod
    def fit(
        cls, softmax: ClassSoftmax, batches: Sequence[DataFrame], n_tokens: int
    ) -> ShardedWeights:
        """Train from zero-initialized weights with one gradient step per batch of encoded texts.

        ``n_tokens`` is the total token count across all batches.
        """
        n_shards = _pieces(n_tokens, TOKENS_PER_SHARD)
        batch_tokens = n_tokens // len(batches)
        spark = batches[0].sparkSession
        n_blocks = _pieces(batch_tokens, TOKENS_PER_BLOCK)
        blocks = [_in_blocks(batch, n_blocks) for batch in batches]
        n_updates = len(batches)
        parallelism = spark.sparkContext.defaultParallelism
        n_buckets = min(
            n_shards, parallelism * _pieces(n_shards, parallelism * _SHARDS_PER_BUCKET)
        )
        requests = (
            _build_requests(softmax, texts, n_shards).withColumn(
                "update", F.lit(update)
            )
            for update, texts in enumerate(blocks)
        )
        requests = _group_by_bucketed_shard(
            reduce(DataFrame.union, requests), n_buckets
        ).applyInArrow(
            lambda shard_requests: _schedule_requests(n_updates, shard_requests),
            f"{_REQUESTS_SCHEMA}, update int",
        )
        weight_store = _BucketedStore(
            scratch_path(spark, "weights"), _WEIGHTS_SCHEMA, n_buckets
        )
        with filesystem.temporary_folder(
            spark, scratch_path(spark, "requests")
        ) as path:
            request_store = _BucketedStore(path, _REQUESTS_SCHEMA, n_buckets)
            _file(requests, request_store)
            for update, texts in enumerate(blocks):
                weights_by_shard, requests_by_shard = (
                    _read_bucketed_table(spark, store, update).groupBy("shard")
                    for store in (weight_store, request_store)
                )
                responses = weights_by_shard.cogroup(requests_by_shard).applyInArrow(
                    _lookup_weights, _RESPONSES_SCHEMA
                )
                counts = texts.cogroup(
                    _group_round_robin(responses, "block", n_blocks)
                ).applyInArrow(
                    _bind_settings(_compute_counts, softmax, n_shards), _COUNTS_SCHEMA
                )
                updated_weights = weights_by_shard.cogroup(
                    _group_by_bucketed_shard(counts, n_buckets)
                ).applyInArrow(
                    _bind_settings(_apply_gradient_step, update),
                    f"{_WEIGHTS_SCHEMA}, update int",
                )
                _file(updated_weights, weight_store)
                for store in (weight_store, request_store):
                    fs, partition_path = filesystem.get_filesystem_and_path(
                        spark, store.at(update).path
                    )
                    fs.delete(partition_path, True)
        return cls(
            _read_bucketed_table(spark, weight_store, n_updates), n_shards, n_buckets
        )

    def collected(self, softmax: ClassSoftmax) -> ClassSoftmax:
        """Return a copy of ``softmax`` with all weights collected to the driver."""
        rows = self.rows.toArrow()
        weights = np.zeros((softmax.n_slots, BRANCHES), np.float32)
        weights[_unpack_slots(rows)] = _unpack_branch_matrix(rows["weights"])
        return replace(softmax, weights=weights)

    def context_gains(
        self, softmax: ClassSoftmax, texts: DataFrame, n_tokens: int
    ) -> DataFrame:
        """Compute ``context_gain`` per ``row_no`` for encoded texts totaling ``n_tokens`` tokens."""
        spark = texts.sparkSession
        concurrent_tokens = spark.sparkContext.defaultParallelism * TOKENS_PER_BLOCK
        n_passes = min(_SCORING_PASSES, _pieces(n_tokens, concurrent_tokens))
        gains = []
        for pass_index in range(n_passes):
            # Use a different hash than the block assignment, or a pass would fill only some blocks.
            pass_texts = texts.filter(
                F.pmod(F.hash("row_no"), F.lit(n_passes)) == pass_index
            )
            with _releasing_shuffles(spark):
                gains.append(
                    materialize(
                        self._gains_of(softmax, pass_texts, n_tokens // n_passes)
                    )
                )
        return reduce(DataFrame.union, gains)

    def _gains_of(
        self, softmax: ClassSoftmax, texts: DataFrame, n_tokens: int
    ) -> DataFrame:
        rows, n_shards, n_blocks = (
            self.rows,
            self.n_shards,
            _pieces(n_tokens, TOKENS_PER_BLOCK),
        )
        blocks = _in_blocks(texts, n_blocks)
        requests = _build_requests(softmax, blocks, n_shards)
        # If the input is much larger than the training set, replicate the shards and salt the requests.
        n_replicas = _pieces(n_tokens, 2 * n_shards * TOKENS_PER_SHARD)
        if n_replicas > 1:
            replica_ids_expr = (
                f"sequence(shard * {n_replicas}, (shard + 1) * {n_replicas} - 1)"
            )
            rows = rows.withColumn("shard", F.explode(F.expr(replica_ids_expr)))
            requests = requests.withColumn(
                "shard", F.expr(f"shard * {n_replicas} + block % {n_replicas}")
            )
            weights_by_shard, requests_by_shard = (
                _group_by_shard(df, n_shards * n_replicas, n_blocks)
                for df in (rows, requests)
            )
        else:
            weights_by_shard = rows.groupBy("shard")
            requests_by_shard = _group_by_bucketed_shard(requests, self.n_buckets)
        responses = weights_by_shard.cogroup(requests_by_shard).applyInArrow(
            _lookup_weights, _RESPONSES_SCHEMA
        )
        return blocks.cogroup(
            _group_round_robin(responses, "block", n_blocks)
        ).applyInArrow(
            _bind_settings(_compute_context_gains, softmax, n_shards),
            "row_no bigint, context_gain double",
        )


@dataclass(frozen=True)
class _BucketedStore:
    """A directory of Parquet files bucketed by shard."""

    path: str
    schema: str
    n_buckets: int

    def at(self, update: int) -> _BucketedStore:
        return replace(self, path=f"{self.path}/update={update}")


def _bind_settings(
    func: Callable, *settings: object
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    return lambda left, right: func(*settings, left, right)


def _group_round_robin(rows: DataFrame, key: str, n_partitions: int) -> GroupedData:
    """Group by ``key``, assigning groups to partitions round-robin to avoid skew from hashing."""
    return rows.repartitionById(n_partitions, key).groupBy(key)


def _group_by_shard(rows: DataFrame, n_shards: int, n_blocks: int) -> GroupedData:
    """Group by shard, limiting each partition to roughly one block's worth of slots."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return _group_round_robin(
        rows, "shard", min(n_shards, parallelism * _pieces(n_blocks, parallelism))
    )


def _group_by_bucketed_shard(rows: DataFrame, n_buckets: int) -> GroupedData:
    """Group by shard, co-partitioned with the stored buckets."""
    return rows.repartition(n_buckets, "shard").groupBy("shard")


def _in_blocks(texts: DataFrame, n_blocks: int) -> GroupedData:
    block_id = F.pmod(F.xxhash64("row_no"), F.lit(n_blocks)).cast("int").alias("block")
    return _group_round_robin(
        texts.select(block_id, "row_no", "tokens"), "block", n_blocks
    )


@contextmanager
def _releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a write finishes instead of at a later garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def _register_temp_table(
    spark: SparkSession, folder: _BucketedStore, partitioning: str = ""
) -> Iterator[str]:
    """Temporarily register the files as a table, since Spark supports bucketing only for tables."""
    fs, table_path = filesystem.get_filesystem_and_path(spark, folder.path)
    fs.mkdirs(table_path)
    table_name = f"spark_catalog.default.tremora_shards_{uuid.uuid4().hex}"
    spark.sql(
        f"""
        CREATE TABLE {table_name} ({folder.schema}) USING parquet
        OPTIONS ('compression' 'zstd', 'parquet.enable.dictionary' 'false')
        {partitioning} CLUSTERED BY (shard) INTO {folder.n_buckets} BUCKETS LOCATION {{path}}
        """,
        path=folder.path,
    )
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _file(rows: DataFrame, folder: _BucketedStore) -> None:
    spark = rows.sparkSession
    with (
        _register_temp_table(
            spark, folder, "PARTITIONED BY (update int)"
        ) as table_name,
        _releasing_shuffles(spark),
    ):
        rows.write.insertInto(table_name)


def _read_bucketed_table(
    spark: SparkSession, folder: _BucketedStore, update: int
) -> DataFrame:
    with _register_temp_table(spark, folder.at(update)) as table_name:
        return spark.table(table_name)


def _build_requests(
    softmax: ClassSoftmax, blocks: GroupedData, n_shards: int
) -> DataFrame:
    """Build requests for each block's distinct slots, split into numbered single-shard parts."""

    def build_block_requests(texts: pa.Table) -> pa.Table:
        columns, _ = _partition_slots(
            _decode_block(softmax, n_shards, texts)[1], n_shards
        )
        part_ids = np.arange(len(columns["shard"]))
        block_ids = np.full(len(part_ids), texts["block"][0].as_py(), np.int32)
        next_updates = pa.nulls(len(part_ids), pa.binary())
        return pa.table(
            {**columns, "block": block_ids, "part": part_ids, "due": next_updates}
        )

    return blocks.applyInArrow(build_block_requests, _REQUESTS_SCHEMA)


def _schedule_requests(updates: int, requests: pa.Table) -> pa.Table:
    """Set ``due`` in a shard's requests to the next update that needs each slot, or ``updates`` if none."""
    offsets = _element_offsets(requests["slots"], np.dtype(np.int64))
    request_updates = np.repeat(requests["update"].to_numpy(), np.diff(offsets))
    slot_indices, slots = factorize(_unpack_slots(requests))
    next_updates = np.empty(len(slot_indices), _UPDATE_DTYPE)
    next_update_by_slot = np.full(len(slots), updates, _UPDATE_DTYPE)
    for update in reversed(range(updates)):
        request_indices = np.flatnonzero(request_updates == update)
        next_updates[request_indices] = next_update_by_slot[
            slot_indices[request_indices]
        ]
        next_update_by_slot[slot_indices[request_indices]] = update
    return requests.drop_columns("due").append_column(
        "due", pack_binary(next_updates, offsets)
    )


def _lookup_weights(shard: pa.Table, requests: pa.Table) -> pa.Table:
    """Look up the requested slots, returning a ``known`` mask and the weights of those in the shard."""
    offsets = _element_offsets(requests["slots"], np.dtype(np.int64))
    slot_indices = pc.index_in(
        pa.array(_unpack_slots(requests)), pa.array(_unpack_slots(shard))
    )
    is_known = slot_indices.is_valid().to_numpy(False)
    weights = _unpack_branch_matrix(shard["weights"]).take(
        slot_indices.drop_null().to_numpy(), axis=0
    )
    return (
        requests.select(["block", "part", "due"])
        .append_column("known", pack_binary(is_known, offsets))
        .append_column(
            "weights", pack_binary(weights, np.append(0, is_known.cumsum())[offsets])
        )
    )


def _build_block_softmax(softmax: ClassSoftmax, answers: pa.Table) -> ClassSoftmax:
    """Return a copy of ``softmax`` with the weights of a block's slots, using zeros for unknown slots."""
    order = pc.sort_indices(answers["part"])
    is_known = _unpack_binary(answers["known"].take(order), np.bool_)
    weights = np.zeros((len(is_known), BRANCHES), np.float32)
    row_dtype = np.dtype((np.void, BRANCHES * weights.itemsize))
    weights.view(row_dtype).ravel()[is_known] = _unpack_binary(
        answers["weights"].take(order), row_dtype
    )
    return replace(softmax, weights=weights)


def _compute_counts(
    softmax: ClassSoftmax, n_shards: int, texts: pa.Table, answers: pa.Table
) -> pa.Table:
    ids, slots, slot_indices = _decode_block(softmax, n_shards, texts)
    columns, offsets = _partition_slots(slots, n_shards)
    columns["due"] = answers.select(["part", "due"]).sort_by("part")["due"]
    cells, counts = softmax.observed_at(ids, slot_indices)
    observed_offsets = np.searchsorted(cells, offsets * BRANCHES)
    observed = np.empty(len(counts), _OBSERVED_DTYPE)
    observed["cell"] = cells - np.repeat(
        offsets[:-1] * BRANCHES, np.diff(observed_offsets)
    )
    observed["n"] = counts
    columns["observed"] = pack_binary(observed, observed_offsets)
    columns["expected"] = pack_binary(
        _build_block_softmax(softmax, answers).expected_at(ids, slot_indices), offsets
    )
    return pa.table(columns)


def _compute_context_gains(
    softmax: ClassSoftmax, n_shards: int, texts: pa.Table, answers: pa.Table
) -> pa.Table:
    ids, _, slot_indices = _decode_block(softmax, n_shards, texts)
    gains = _build_block_softmax(softmax, answers).gains_at(ids, slot_indices)
    gains = np.add.reduceat(gains, _element_offsets(texts["tokens"], TOKEN_DTYPE)[:-1])
    return pa.table({"row_no": texts["row_no"], "context_gain": gains})


def _apply_gradient_step(update: int, old: pa.Table, counts: pa.Table) -> pa.Table:
    """Apply one gradient step to a batch's slots in a shard, and tag each with its next ``update``."""
    slot_indices, slots = factorize(
        np.append(_unpack_slots(old), _unpack_slots(counts))
    )
    old_weights = _unpack_branch_matrix(old["weights"])
    slot_indices = slot_indices[len(old_weights) :]
    weights = np.pad(old_weights, [(0, len(slots) - len(old_weights)), (0, 0)])
    cells = (slot_indices[:, None] * BRANCHES + np.arange(BRANCHES)).ravel()
    sparse_counts = _unpack_binary(counts["observed"], _OBSERVED_DTYPE)
    row_starts = _element_offsets(counts["due"], _UPDATE_DTYPE)[:-1]
    row_starts = np.repeat(
        row_starts * BRANCHES,
        np.diff(_element_offsets(counts["observed"], _OBSERVED_DTYPE)),
    )
    observed = np.bincount(
        cells[row_starts + sparse_counts["cell"]], sparse_counts["n"], weights.size
    )
    expected = np.bincount(cells, _unpack_binary(counts["expected"], np.float32))
    weights += step(observed, expected, update).reshape(weights.shape)

    next_update_by_slot = np.empty(len(slots), _UPDATE_DTYPE)
    next_update_by_slot[slot_indices] = _unpack_binary(counts["due"], _UPDATE_DTYPE)
    order = np.argsort(next_update_by_slot, kind="stable")
    next_updates, offsets = _chunk_sorted_keys(next_update_by_slot[order])
    return pa.table(
        {
            "shard": np.full_like(next_updates, counts["shard"][0].as_py()),
            "slots": pack_binary(slots.to_numpy()[order], offsets),
            "weights": pack_binary(weights.take(order, axis=0), offsets),
            "update": next_updates,
        }
    )


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary array with one element per pair of consecutive ``offsets``."""
    byte_width = values.itemsize * math.prod(values.shape[1:])
    arrays = (offsets * byte_width).astype(np.int64), values.ravel().view(np.uint8)
    buffers = [None, *map(pa.py_buffer, arrays)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _chunk_sorted_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split ascending ``keys`` into bounded single-key chunks; return the chunk keys and offsets."""
    is_chunk_start = np.diff(keys.astype(np.int32), prepend=-1) > 0
    is_chunk_start[::_SLOTS_PER_ROW] = True
    offsets = np.flatnonzero(np.append(is_chunk_start, True))
    return keys[offsets[:-1]].astype(np.int32), offsets


def _partition_slots(slots: np.ndarray, n_shards: int) -> tuple[dict, np.ndarray]:
    shard_ids, offsets = _chunk_sorted_keys(slots % n_shards)
    return {"shard": shard_ids, "slots": pack_binary(slots, offsets)}, offsets


def _decode_block(
    softmax: ClassSoftmax, n_shards: int, texts: pa.Table
) -> tuple[np.ndarray, ...]:
    """Return the token ids, the distinct slots of their contexts, and the indices into those slots.

    The slots are sorted by shard and slot number, so their order is independent of the input order.
    """
    tokens = _unpack_binary(texts["tokens"], TOKEN_DTYPE)
    offsets = _element_offsets(texts["tokens"], TOKEN_DTYPE)
    all_slots = softmax.slots(tokens["id"], offsets, tokens["hash"])
    slot_indices, slots = factorize(all_slots.ravel())
    local_indices, shard_ids = np.divmod(slots.to_numpy(), n_shards)
    order = np.argsort(shard_ids * _pieces(softmax.n_slots, n_shards) + local_indices)
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    return (
        tokens["id"],
        slots.to_numpy()[order],
        ranks[slot_indices].reshape(all_slots.shape),
    )


def _unpack_slots(rows: pa.Table) -> np.ndarray:
    return _unpack_binary(rows["slots"], np.int64)


def _unpack_branch_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return _unpack_binary(column, np.float32).reshape(-1, BRANCHES)


def _unpack_binary(column: pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    array = column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
    _, offsets, data = array.buffers()
    if not len(array) or not data:
        return np.empty(0, kind)
    offsets = np.frombuffer(offsets, np.int32, len(array) + 1, 4 * array.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(kind)


def _element_offsets(column: pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    return np.append(0, np.cumsum(pc.binary_length(column).to_numpy())) // kind.itemsize


def _pieces(total: int, size: int) -> int:
    return max(1, math.ceil(total / size))
