"""Base classes and helpers for streaming jobs: lifecycle, deduplication and idempotent sinks."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tremora.sources import filesystem
from tremora.sources.scratch import scratch_path, scratch_scope
from tremora.sources.store import TableStore
from tremora.sources.tables import create_small_dataframe
from tremora.sources.versions import VersionedStore

# State is never evicted and would outgrow the heap. Explicit session settings override these.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables under one ``location``.

    A new job with the same location resumes from the checkpoint. Without a location, the job uses
    scratch space that lasts for the lifetime of the application.
    """

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        self.spark = spark
        self.store = TableStore(spark, location or scratch_path(spark, "stream"))

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Transform the raw input stream and return a writer configured with the job's sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or with ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(stream_df).option(
            "checkpointLocation", self.store.path("checkpoint")
        )
        # A query copies the session config on start, so these settings can be reverted right away.
        unset_keys = [
            key
            for key in _ROCKSDB_STATE_STORE_CONF
            if self.spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                self.spark.conf.set(key, _ROCKSDB_STATE_STORE_CONF[key])
            return writer.trigger(**trigger).start()
        finally:
            for key in unset_keys:
                self.spark.conf.unset(key)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all new data since the last run and return the :meth:`result`."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def append(self, table_name: str, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch to its own table partition, which is overwritten on replay."""
        return self.store.overwrite(f"{table_name}/batch={batch_id}", df)

    def read(self, table_name: str, schema: str) -> DataFrame:
        """Read an append-only table with ``schema``. The result is empty before the first batch."""
        if not filesystem.exists(self.spark, self.store.path(table_name)):
            return create_small_dataframe(self.spark, [], schema)
        return self.store.read(table_name, schema)

    def pinned(self, name: str, write_fn: Callable[[TableStore], object]) -> TableStore:
        """Return static input written by ``write_fn`` on the first run and reused on restart."""
        versions = VersionedStore(self.spark, self.store.path(name))
        if versions.latest() is None:
            with versions.commit("first-start") as version:
                write_fn(version)
        return versions.latest()

    def pinned_table(self, name: str, df: DataFrame) -> DataFrame:
        """Return the snapshot of ``df`` taken on the job's first run."""
        return self.pinned(name, lambda store: store.overwrite(name, df)).read(
            name, df.schema
        )


class VersionedJob(StreamJob):
    """A job that commits each batch atomically, so readers never see a partial batch."""

    output_mode: ClassVar[str] = "append"
    keep: ClassVar[int | None] = None

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        super().__init__(spark, location)
        self.versions = VersionedStore(spark, self.store.path("snapshots"), self.keep)

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int, version: TableStore) -> None:
        """Write the changes from one batch of :meth:`transform` output to ``version``."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        output_df = self.transform(stream_df)
        return output_df.writeStream.outputMode(self.output_mode).foreachBatch(
            self._apply_once
        )

    def _apply_once(self, batch: DataFrame, batch_id: int) -> None:
        if f"batch-{batch_id}" in self.versions.deliveries():
            # Spark only commits state when the batch is consumed, so a replay must still run.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(self.spark), self.versions.commit(
            f"batch-{batch_id}"
        ) as version:
            self.apply(batch, batch_id, version)


class SnapshotJob(VersionedJob):
    """A job that rewrites a small table, such as one row per day, on every batch."""

    schema: ClassVar[str]
    keep = 3

    def revise(self, table: DataFrame, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the snapshot after a batch of :meth:`transform` output. Defaults to the batch."""
        return batch

    def table(self) -> DataFrame:
        """Return the latest committed snapshot, or an empty DataFrame if there is none."""
        latest_version = self.versions.latest()
        if latest_version is None:
            return create_small_dataframe(self.spark, [], self.schema)
        return latest_version.read("table", self.schema)

    def result(self) -> DataFrame:
        return self.table()

    def apply(self, batch: DataFrame, batch_id: int, version: TableStore) -> None:
        version.overwrite("table", self.revise(self.table(), batch, batch_id))


def deduplicate_stream(df: DataFrame, *key_columns: str) -> DataFrame:
    """Keep the first row for each key in a stream, no matter how late duplicates arrive.

    The state store holds only the distinct keys. Duplicates of a key are shuffled to one task, but
    only within a micro-batch, so skew is bounded by the source's batch size limit.
    """
    return df.dropDuplicates(list(key_columns))
