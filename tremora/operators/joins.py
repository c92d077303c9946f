"""Equi-joins that handle skewed join keys.

Adaptive query execution splits a skewed join only when neither its inputs nor its consumer use the
join's partitioning, and it detects skew by bytes rather than by work. These joins do not rely on it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

BROADCAST_BYTES = 32 * 2**20
ROWS_PER_PIECE = 10_000
MAX_SALT_BUCKETS = 4096
MAX_HOT_KEYS = 10_000
_SAMPLED_ROWS_PER_BUCKET = 50

# Replicates each row once per join key. It must treat each row independently of the others.
FanOut = Callable[[DataFrame], DataFrame]


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` is small enough to broadcast.

    A stored table with large files is rejected without a scan. Small files may be highly
    compressed, so in all other cases the in-memory size is estimated with one aggregation.
    """
    if _estimate_stored_bytes(rows) > BROADCAST_BYTES:
        return False
    # A row in a hash table has two words of overhead, and each of its fields takes at least one.
    size_exprs = (
        _size_estimate_sql(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    total_bytes = rows.selectExpr(f"sum(16L + {' + '.join(size_exprs)})").collect()[0][
        0
    ]
    return (total_bytes or 0) <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` is small enough. Use for unique (unskewed) join keys."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    no_larger_than: DataFrame | None = None,
    split_lookup: bool = False,
    fan_out: FanOut = lambda rows: rows,
) -> DataFrame:
    """Join ``fan_out(rows)`` to ``lookup``, by broadcast if it fits or else by :func:`salted_join`.

    The size check scans ``lookup`` an extra time. If it is expensive to compute, materialize it
    first, or pass a stored table as ``no_larger_than`` to serve as an upper bound on its size.
    """
    if fits_broadcast(lookup if no_larger_than is None else no_larger_than):
        return fan_out(rows).join(F.broadcast(lookup), list(join_keys), how)
    return salted_join(
        rows, lookup, join_keys, how, split_right=split_lookup, fan_out=fan_out
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    split_right: bool = False,
    fan_out: FanOut = lambda rows: rows,
) -> DataFrame:
    """Run an inner or left equi-join, salting only the hot keys.

    A hot key's left rows are assigned to salt buckets by a hash of the whole row, and its right
    rows are replicated to every bucket. With ``split_right``, an inner join salts both sides. The
    salt is deterministic, so task retries are safe. Exact duplicates land in the same bucket, so
    rows should include a distinguishing column.

    Hot keys are detected from a sample, which affects the plan but never the result. The sample is
    taken before ``fan_out``, so the full left side is fanned out only once.
    """
    if how != "inner" and (how != "left" or split_right):
        raise ValueError(
            "only an inner join, or a left join on its left side, can be spread"
        )
    fraction = min(1.0, _SAMPLED_ROWS_PER_BUCKET / ROWS_PER_PIECE)
    samples = [fan_out(left.sample(fraction, 0))]
    if split_right:
        samples.append(right.sample(fraction, 0))
    left = fan_out(left)
    bucket_counts = _hot_key_bucket_counts(samples, fraction, join_keys)
    if bucket_counts is None:
        return left.join(right.hint("merge"), list(join_keys), how)
    salted_left = _add_salt(left, 0, bucket_counts, join_keys)
    salted_right = _add_salt(right, 1, bucket_counts, join_keys)
    salts = ["_piece_0", "_piece_1"]
    return salted_left.join(salted_right.hint("merge"), [*join_keys, *salts], how).drop(
        *salts
    )


def _estimate_stored_bytes(rows: DataFrame) -> int:
    """Estimate the on-disk size of a projection of a stored table. Return 0 for any other plan."""
    query_execution = rows._jdf.queryExecution()
    plan = query_execution.analyzed()
    while plan.nodeName() == "Project":
        plan = plan.child()
    is_stored = plan.nodeName() == "LogicalRelation"
    return (
        int(str(query_execution.optimizedPlan().stats().sizeInBytes()))
        if is_stored
        else 0
    )


def _size_estimate_sql(value: str, kind: DataType) -> str:
    """Build a SQL expression that estimates the in-memory size of ``value`` in bytes."""
    if isinstance(kind, StructType):
        return " + ".join(
            _size_estimate_sql(f"{value}.`{field.name}`", field.dataType)
            for field in kind
        )
    if isinstance(kind, ArrayType):
        add_item_size = (
            f"(total, item) -> total + {_size_estimate_sql('item', kind.elementType)}"
        )
        return f"8L + nvl(aggregate({value}, 0L, {add_item_size}), 0)"
    if isinstance(kind, (StringType, BinaryType, MapType)):
        return f"8L + nvl(octet_length(string({value})), 0)"
    return "8L"


def _hot_key_bucket_counts(
    samples: Sequence[DataFrame], fraction: float, join_keys: Sequence[str]
) -> DataFrame | None:
    """Return each side's salt bucket count per hot key hash, or ``None`` if no key is hot.

    Only the top ``MAX_HOT_KEYS`` are returned; any other key has too small a share to need salting.
    """
    key_hashes = (
        sample_df.select(
            F.xxhash64(*join_keys).alias("_key"), F.lit(side).alias("side")
        )
        for side, sample_df in enumerate(samples)
    )
    bucket_count_exprs = (
        F.expr(
            f"ceil(count_if(side = {side}) / {fraction * ROWS_PER_PIECE}D) AS _pieces_{side}"
        )
        for side in (0, 1)
    )
    hot_keys = (
        reduce(DataFrame.union, key_hashes)
        .groupBy("_key")
        .agg(*bucket_count_exprs)
        .filter("greatest(_pieces_0, _pieces_1) > 1")
        .orderBy(F.expr("_pieces_0 + _pieces_1").desc())
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )
    return (
        samples[0].sparkSession.createDataFrame(hot_keys) if hot_keys.num_rows else None
    )


def _add_salt(
    rows: DataFrame, side: int, bucket_counts: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    buckets, other_buckets = (
        f"least(greatest(_pieces_{n}, 1), {MAX_SALT_BUCKETS})" for n in (side, 1 - side)
    )
    columns = [f"`{name}`" for name in rows.columns]
    return (
        rows.withColumn("_key", F.xxhash64(*join_keys))
        .join(F.broadcast(bucket_counts), "_key", "left")
        .selectExpr(
            *columns,
            f"if({buckets} = 1, 0, pmod(xxhash64({', '.join(columns)}), {buckets})) AS _piece_{side}",
            f"explode(sequence(0L, {other_buckets} - 1)) AS _piece_{1 - side}",
        )
    )
