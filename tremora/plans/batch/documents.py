"""Store the three ETL tables as collections in a document database.

Dashboards that query the database refer to fields by display title, such as ``AVG Magnitude``.
:class:`DocumentStore` converts column names to titles on write and back to snake case on read, so
the ETL and dashboard jobs can use it like any other store.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructField, StructType

from tremora.plans.batch.etl import FREQUENCY_TABLE, PREDICTIONS_TABLE, QUAKES_TABLE
from tremora.sources.csv_files import snake_case
from tremora.sources.store import TableStore, with_schema

# Overrides for titles that are not simply the column name in title case.
_COLUMN_TO_TITLE = {
    "id": "ID",
    "rmse": "RMSE",
    "quake_count": "Count",
    "avg_magnitude": "AVG Magnitude",
    "max_magnitude": "MAX Magnitude",
}
_TITLE_TO_COLUMN = {title: column for column, title in _COLUMN_TO_TITLE.items()}


class DocumentStore(TableStore):
    """A table store that uses display titles as its stored field names."""

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        documents = self.documents(name)
        df = documents.toDF(
            *(
                _TITLE_TO_COLUMN.get(title, snake_case(title))
                for title in documents.columns
            )
        )
        return df if schema is None else with_schema(df, schema)

    def documents(self, name: str) -> DataFrame:
        """Read a full collection with its stored field names, excluding the database's own key."""
        return super().read(name)

    def _save(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> None:
        titles = (
            _COLUMN_TO_TITLE.get(column, column.replace("_", " ").title())
            for column in df.columns
        )
        super()._save(name, df.toDF(*titles), ())


def describe_fields(
    store: DocumentStore,
    collections: Iterable[str] = (QUAKES_TABLE, FREQUENCY_TABLE, PREDICTIONS_TABLE),
) -> DataFrame:
    """Return the value type, non-null document count and numeric range of each stored field."""

    def describe_collection(name: str) -> DataFrame:
        documents = store.documents(name)
        field_stats = documents.agg(
            F.array(*map(_describe_field, documents.schema)).alias("fields")
        )
        return field_stats.select(F.lit(name).alias("collection"), F.inline("fields"))

    return reduce(DataFrame.union, map(describe_collection, collections))


def _describe_field(field: StructField) -> Column:
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, NumericType):
        value_type = "integer" if isinstance(field.dataType, IntegralType) else "double"
        numeric_value = value
    else:
        value_type, numeric_value = "text", F.lit(None)
    return F.struct(
        F.lit(field.name).alias("field"),
        F.lit(value_type).alias("value_type"),
        F.count(value).alias("document_count"),
        F.min(numeric_value.cast("double")).alias("low"),
        F.max(numeric_value.cast("double")).alias("high"),
    )
