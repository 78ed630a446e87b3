"""Read-only access to a folder that stores each table as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotlake.session import configure
from slotlake.tables import Table


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns declared in its schema."""


def require_columns(df: DataFrame, table: Table) -> None:
    """Raise ``MissingColumnsError`` if ``df`` is missing any column declared by ``table``."""
    actual_columns = {name.lower() for name in df.columns}
    missing_columns = [name for name in table.columns if name not in actual_columns]
    if missing_columns:
        raise MissingColumnsError(
            f"Table {table.name} lacks the columns {missing_columns}"
        )


class TableFolder:
    """Tables that were exported or delivered as plain Parquet files or folders.

    Spark reads missing columns as null. With ``strict``, missing columns raise an error instead.
    """

    def __init__(self, spark: SparkSession, path: str, strict: bool = True) -> None:
        self.spark = configure(spark)
        self._path = path.rstrip("/")
        self._strict = strict

    def location(self, table: Table) -> str:
        """Return the path of the table's file or folder."""
        return f"{self._path}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema."""
        if self._strict:
            require_columns(self.spark.read.parquet(self.location(table)), table)
        return self.spark.read.schema(table.schema).parquet(self.location(table))
