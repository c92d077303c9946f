"""Change log tables whose write cost scales with the size of each delivery.

Each version of a :class:`~tremora.sources.versions.VersionedStore` stores only its delivery's
changes, which are merged on read. Every 16th version also compacts the previous 15, every 256th
the previous 255, and so on. Both the number of directories to read and the number of times a row
is rewritten therefore grow logarithmically with the number of deliveries.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tremora.sources import filesystem
from tremora.sources.scratch import materialize
from tremora.sources.store import TableStore
from tremora.sources.tables import create_small_dataframe
from tremora.sources.versions import VersionedStore

FAN_IN = 16
# Beyond this size, planning the IN list costs more than data skipping saves.
_MAX_LOOKUP_KEYS = 4096


@dataclass(frozen=True)
class ChangeLog:
    """Change log for table ``name``. Every version after the first must call :meth:`append`.

    ``combine`` merges any set of changes into the resulting rows, and its output must itself be
    valid as a set of changes. ``index`` names an integer column used as the lookup key.
    """

    store: VersionedStore
    name: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]
    index: str | None = None

    def rows(self) -> DataFrame:
        """Return the merged table as of the last committed delivery."""
        paths = list(self._parts().values())
        return self.combine(self._read(paths)) if len(paths) > 1 else self._read(paths)

    def changes(self) -> DataFrame:
        """Return the unmerged changes from all committed deliveries."""
        return self._read(list(self._parts().values()))

    def changes_at(self, wanted: DataFrame) -> DataFrame:
        """Return a superset of the :meth:`changes` whose ``index`` value appears in ``wanted``."""
        changes_df = self.changes()
        if not changes_df.inputFiles():
            return changes_df
        keys = wanted.select(self.index).distinct().take(_MAX_LOOKUP_KEYS + 1)
        if len(keys) > _MAX_LOOKUP_KEYS:
            return changes_df
        in_list = ", ".join(str(key) for (key,) in keys)
        return (
            changes_df.filter(f"{self.index} IN ({in_list})")
            if keys
            else changes_df.limit(0)
        )

    def append(self, version: TableStore, changes_df: DataFrame) -> DataFrame:
        """Write a delivery's merged changes to ``version`` and return them materialized."""
        version_no = len(self.store.deliveries())
        paths_to_compact = [
            path
            for n, path in self._parts().items()
            if n > version_no - _count_compacted_versions(version_no)
        ]
        if not paths_to_compact:
            return self._write(version, changes_df)
        changes_df = materialize(changes_df)
        self._write(
            version, self.combine(self._read(paths_to_compact).unionByName(changes_df))
        )
        return changes_df

    def _write(self, version: TableStore, df: DataFrame) -> DataFrame:
        if self.index:
            version = replace(version, options=_data_skipping_options(self.index))
            df = df.hint("rebalance", self.index).sortWithinPartitions(self.index)
        return version.overwrite(self.name, df)

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_small_dataframe(self.store.spark, [], self.schema)
        return self.store.spark.read.schema(self.schema).parquet(*paths)

    def _parts(self) -> dict[int, str]:
        """Return the paths that cover every change exactly once, keyed by version number."""
        versions = list(self.store.deliveries().values())
        paths_by_version = {}
        version_no = len(versions) - 1
        while version_no >= 0:
            path = versions[version_no].path(self.name)
            if version_no or filesystem.exists(self.store.spark, path):
                paths_by_version[version_no] = path
            version_no -= _count_compacted_versions(version_no)
        return paths_by_version


def _data_skipping_options(column: str) -> dict[str, str]:
    """Return Parquet options for data skipping: small pages and row groups, plus Bloom filters.

    Min/max statistics alone are ineffective when one late report widens a file's range to decades,
    and partitioning by value would split each delivery into thousands of small files.
    """
    return {
        "parquet.block.size": str(8 * 2**20),
        "parquet.page.row.count.limit": "1000",
        f"parquet.bloom.filter.enabled#{column}": "true",
        f"parquet.bloom.filter.expected.ndv#{column}": "10000",
    }


def _count_compacted_versions(version_no: int) -> int:
    """Return the number of versions compacted into this version, including itself."""
    return (
        FAN_IN * _count_compacted_versions(version_no // FAN_IN)
        if version_no and version_no % FAN_IN == 0
        else 1
    )
