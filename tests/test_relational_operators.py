"""Test joins, ordered scans and graph operators against naive implementations on skewed input."""

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.brute_force import connected_components
from tests.comparing import assert_same_rows, measure_io_rows, settings, sorted_rows
from tremora.kernels.chunks import iter_chunks, iter_group_aligned_chunks
from tremora.operators import graph, joins, ordered
from tremora.sources.scratch import materialize
from tremora.sources.tables import create_small_dataframe


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with a third of its rows on key 0, with AQE partition coalescing off."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield spark.range(3000).selectExpr(
            "id", "if(id % 3 = 0, 0, id % 50) AS key", "pmod(hash(id), 40) AS value"
        )


@pytest.mark.parametrize(
    ("how", "split"), [("inner", False), ("left", False), ("inner", True)]
)
def test_lookup_too_large_to_broadcast_uses_salted_join(
    skewed, monkeypatch, how, split
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 20)
    df = skewed.withColumn("key", F.expr("nullif(key, 7)"))
    lookup_df = df.filter("id < 150 AND (key < 40) IS NOT FALSE").selectExpr(
        "key", "id AS partner"
    )
    joined_df = joins.join_lookup(df, lookup_df, ["key"], how, split_lookup=split)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))
    hot_partitions_df = (
        joined_df.select("key", F.spark_partition_id()).filter("key = 0").distinct()
    )
    assert hot_partitions_df.count() > 4


def test_detects_fan_out_hot_keys_without_exploding_all_rows(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 400)
    input_counts = []

    def explode_with_shared_key(df):
        input_counts.append(df.count())
        return df.withColumn("key", F.expr("explode(array(key, -1))"))

    lookup_df = spark.range(-1, 40).selectExpr("id AS key", "id AS partner")
    joined_df = joins.join_lookup(
        skewed, lookup_df, ["key"], "left", fan_out=explode_with_shared_key
    )
    assert len(input_counts) == 2 and input_counts[0] < 500 and input_counts[1] == 3000
    assert_same_rows(
        joined_df, explode_with_shared_key(skewed).join(lookup_df, "key", "left")
    )
    hot_partitions_df = (
        joined_df.select("key", F.spark_partition_id()).filter("key = -1").distinct()
    )
    assert hot_partitions_df.count() > 2


def test_broadcast_size_check_includes_nested_strings(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 11_000)
    df = spark.range(11).selectExpr(
        "id", "array(struct(repeat('x', 1000) AS text), NULL) AS a"
    )
    assert [joins.fits_broadcast(df.limit(n)) for n in (0, 10, 11)] == [
        True,
        True,
        False,
    ]


@pytest.mark.parametrize("group", [[], ["key"]], ids=["whole table", "by key"])
def test_scan_matches_window_functions(skewed, group):
    actual_df = ordered.scan(
        skewed,
        group,
        ["id"],
        so_far=ordered.running_sum("value"),
        total=ordered.group_sum("value"),
        highest=ordered.preceding_max("value"),
        following=ordered.next_value("id"),
    )
    partition_clause = "PARTITION BY key" if group else ""
    expected_df = skewed.selectExpr(
        "*",
        f"sum(value) OVER ({partition_clause} ORDER BY id) AS so_far",
        f"sum(value) OVER ({partition_clause}) AS total",
        f"""max(value) OVER ({partition_clause} ORDER BY id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS highest""",
        f"lead(id) OVER ({partition_clause} ORDER BY id) AS following",
    )
    assert_same_rows(actual_df, expected_df)


def test_exact_median_matches_spark_median(skewed):
    df = skewed.filter("id > 20")
    expected_df = df.groupBy("key").agg(F.median("value").alias("middle"))
    assert_same_rows(ordered.exact_median(df, ["key"], "value", "middle"), expected_df)


def test_connected_components_merge_long_chains_and_hubs_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(graph, "EDGES_PER_TASK", 150)
    rng = Random(0)
    chain = rng.sample(range(-300, 300), 600)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, spoke) for spoke in range(1000, 1400)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2500), rng.randrange(2000, 2500)) for _ in range(200)
    ]
    rng.shuffle(edges)
    actual_df = graph.connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint")
    )
    assert sorted_rows(actual_df) == sorted(connected_components(edges).items())


def test_finds_roots_at_any_depth(spark):
    edges = [(n, n - 1) for n in range(1, 40)] + [(n, 100) for n in range(101, 200)]
    actual_df = graph.find_roots(
        create_small_dataframe(spark, edges, "child bigint, parent bigint")
    )
    expected = [(n, 0, n) for n in range(1, 40)] + [
        (n, 100, 1) for n in range(101, 200)
    ]
    assert sorted_rows(actual_df) == expected


@hypothesis_settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 6)).map(sorted), st.integers(1, 5), st.integers(1, 5))
def test_chunking_a_partition_preserves_all_rows(keys, batch_size, chunk_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    chunks = [chunk["key"].to_pylist() for chunk in iter_chunks(batches, chunk_size)]
    assert chunks == [keys[i : i + chunk_size] for i in range(0, len(keys), chunk_size)]
    aligned_chunks = [
        chunk["key"].to_pylist() for chunk in iter_group_aligned_chunks(batches, "key")
    ]
    assert sum(aligned_chunks, []) == keys
    assert all(
        prev[-1] < curr[0] for prev, curr in zip(aligned_chunks, aligned_chunks[1:])
    )


def test_estimates_large_materialized_table_size_without_scanning(spark, monkeypatch):
    materialized_df = materialize(
        spark.range(10_000).selectExpr("id", "xxhash64(id) AS hash")
    )
    assert joins.fits_broadcast(materialized_df.select("hash"))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    assert not joins.fits_broadcast(materialized_df.select("hash"))
    assert measure_io_rows(
        spark, lambda: joins.fits_broadcast(materialized_df.drop("id"))
    ) == (0, 0)
    assert joins.fits_broadcast(materialized_df.filter("id < 5"))
