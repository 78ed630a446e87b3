"""Read and write tables in a relational database through Spark's JDBC data source."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from slotlake.session import configure
from slotlake.sources.folder import require_columns
from slotlake.tables import Table


class Database:
    """A user-supplied database. Its JDBC driver JAR must be on Spark's classpath.

    Args:
        url: The JDBC URL.
        options: Additional Spark JDBC options, such as ``user`` and ``password``.
        connections: The maximum number of concurrent connections per read or write.
        quote: The database's identifier quote character, used for column names.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        connections: int = 8,
        quote: str = '"',
    ) -> None:
        self.spark = configure(spark)
        self._options = {
            "url": url,
            "fetchsize": "10000",
            "batchsize": "10000",
            **(options or {}),
        }
        self._connections = connections
        self._quote = quote

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema, range-partitioned on its time column."""
        require_columns(self._load(dbtable=table.name), table)
        time_col = f"{self._quote}{table.time_column}{self._quote}"
        bounds_df = self._load(
            query=f"SELECT MIN({time_col}) AS lo, MAX({time_col}) AS hi FROM {table.name}"
        )
        lower_bound, upper_bound = bounds_df.selectExpr(
            "CAST(lo AS string)", "CAST(hi AS string)"
        ).first()
        if lower_bound is None:
            return table.conform(self._load(dbtable=table.name))
        partitioned_df = self._load(
            dbtable=table.name,
            partitionColumn=table.time_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=str(self._connections),
        )
        return table.conform(partitioned_df)

    def write(self, tables: Mapping[Table, DataFrame], mode: str) -> None:
        """Write tables in ``append`` or ``overwrite`` mode, creating any that do not exist.

        Each task commits independently, so use ``overwrite`` mode to retry a failed write.
        """
        for table, df in tables.items():
            writer = table.conform(df).write.format("jdbc").options(**self._options)
            writer.save(
                mode=mode, dbtable=table.name, numPartitions=str(self._connections)
            )

    def _load(self, **options: str) -> DataFrame:
        return self.spark.read.format("jdbc").options(**self._options).load(**options)
