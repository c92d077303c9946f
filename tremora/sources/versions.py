"""Versioned tables with one atomic, multi-table commit per delivery.

Parquet directories cannot be updated in place. Each delivery writes its tables, or its changes to
them, to a new directory and then creates an empty commit marker. Readers only see committed
versions, so a failed job leaves the previous version current, and the markers show where to resume.
Concurrent writers are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tremora.sources import filesystem
from tremora.sources.scratch import scratch_path
from tremora.sources.store import TableStore


class VersionedStore:
    """A sequence of :class:`TableStore` versions, each labeled with its delivery ID.

    All versions are retained by default. If ``keep`` is set, only that many of the latest versions
    written by this instance retain their data. Markers are always kept to detect duplicate
    deliveries. Data from earlier runs is never deleted; :meth:`outdated` lists it for cleanup.
    """

    def __init__(
        self, spark: SparkSession, location: str, keep: int | None = None
    ) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self._keep = keep
        self._written: list[str] = []

    @classmethod
    def temporary(cls, spark: SparkSession) -> VersionedStore:
        """Create an empty store that lasts for the lifetime of the application."""
        return cls(spark, scratch_path(spark, "versions"))

    def deliveries(self) -> dict[str, TableStore]:
        """Return the committed versions keyed by delivery ID, oldest first."""
        markers = filesystem.list_names(self.spark, f"{self.location}/_finished")
        return {
            delivery_id: TableStore(self.spark, f"{self.location}/{dir_name}")
            for _, dir_name, delivery_id in (marker.split("-", 2) for marker in markers)
        }

    def latest(self) -> TableStore | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return next(reversed(self.deliveries().values()), None)

    def outdated(self) -> list[str]:
        """List existing version directories older than the latest ``keep``, from any run."""
        existing = set(filesystem.list_names(self.spark, self.location))
        expired = list(self.deliveries().values())[: -self._keep] if self._keep else []
        return [
            version.location
            for version in expired
            if version.location.rpartition("/")[2] in existing
        ]

    @contextmanager
    def commit(self, delivery_id: str) -> Iterator[TableStore]:
        """Yield a store for the next version and commit it only if the block succeeds."""
        if not re.fullmatch(r"[\w.-]+", delivery_id):
            raise ValueError(
                f"{delivery_id!r} cannot label a delivery: it has to be a plain name"
            )
        if delivery_id in self.deliveries():
            raise ValueError(f"delivery {delivery_id} has already been applied")
        markers = filesystem.list_names(self.spark, f"{self.location}/_finished")
        version_no = int(markers[-1].partition("-")[0]) + 1 if markers else 0
        dir_name = uuid.uuid4().hex
        version_path = f"{self.location}/{dir_name}"
        yield TableStore(self.spark, version_path)

        marker_path = (
            f"{self.location}/_finished/{version_no:012d}-{dir_name}-{delivery_id}"
        )
        filesystem.create_marker(self.spark, marker_path)
        self._written.append(version_path)
        if self._keep and len(self._written) > self._keep:
            fs, hadoop_path = filesystem.get_filesystem_and_path(
                self.spark, self._written.pop(0)
            )
            fs.delete(hadoop_path, True)
