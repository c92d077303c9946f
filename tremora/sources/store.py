"""Read and write named tables under a common location."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tremora.concurrency import run_concurrently
from tremora.sources.scratch import scratch_path

# The key that document databases add to every stored row.
SURROGATE_KEY = "_id"


@dataclass(frozen=True)
class TableStore:
    """A collection of tables backed by any Spark data source.

    For file formats, table ``name`` is stored at ``<location>/<name>``. For connectors that
    identify tables by an option (``collection``, ``dbtable``), pass that option's name as
    ``table_option`` and the connection settings as ``options``.
    """

    spark: SparkSession
    location: str = ""
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_option: str | None = None

    def __post_init__(self) -> None:
        if not self.location and not self.table_option:
            raise ValueError("a store needs a location or a table_option")

    @classmethod
    def temporary(cls, spark: SparkSession) -> TableStore:
        """Create an empty store that lasts for the lifetime of the application."""
        return cls(spark, scratch_path(spark, "store"))

    def path(self, name: str) -> str:
        """Return the storage path of table ``name``."""
        return f"{self.location.rstrip('/')}/{name}"

    def overwrite(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the reloaded table."""
        self._save(name, df, partition_by)
        return self.read(name, df.drop(SURROGATE_KEY).schema)

    def overwrite_all(
        self, tables: Mapping[str, DataFrame], **partition_by: Sequence[str]
    ) -> dict[str, DataFrame]:
        """:meth:`overwrite` several tables concurrently. They must not depend on each other."""

        def write_table(name: str) -> DataFrame:
            return self.overwrite(name, tables[name], partition_by.get(name, ()))

        return dict(zip(tables, run_concurrently(self.spark, write_table, tables)))

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the full table, dropping the store's surrogate key.

        ``schema`` selects the columns and their types. For file sources it also avoids a schema
        inference job. Connectors infer their own schema, since many reject a user-specified one.
        """
        reader = self.spark.read.format(self.format).options(**self._address(name))
        if schema is not None and not self.table_option:
            reader = reader.schema(schema)
        df = reader.load()
        return (df if schema is None else with_schema(df, schema)).drop(SURROGATE_KEY)

    def _save(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> None:
        writer = (
            df.write.format(self.format)
            .mode("overwrite")
            .options(**self._address(name))
        )
        if partition_by and not self.table_option:
            # Force static mode: dynamic overwrite would retain partitions absent from ``df``.
            writer = writer.partitionBy(*partition_by).option(
                "partitionOverwriteMode", "static"
            )
        writer.save()

    def _address(self, name: str) -> dict[str, str]:
        target = (
            {self.table_option: name}
            if self.table_option
            else {"path": self.path(name)}
        )
        return {**self.options, **target}


def with_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with null."""
    target_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    if df.schema == target_schema:
        return df
    exprs = (
        f"`{name}`" if name in df.columns else "NULL" for name in target_schema.names
    )
    columns = (
        F.expr(expr).cast(target_field.dataType)
        for expr, target_field in zip(exprs, target_schema)
    )
    return df.select(*columns).toDF(*target_schema.names)
