"""Default reference time and table readers shared by the predefined queries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from slotlake.operators.frames import repartition_small_scan
from slotlake.sources.capture_folder import read_capture_folder
from slotlake.sources.filesystem import Folder
from slotlake.sources.folder import TableFolder
from slotlake.sources.store import Store
from slotlake.tables import CAPTURE_FILES, Table

# Default reference time for the queries, fixed so that results are reproducible.
AS_OF = datetime(2025, 7, 2, 12, tzinfo=UTC)


def read(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from ``data_dir``."""
    return TableFolder(spark, data_dir, strict=False).read(table)


def read_for_parsing(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table for JSON parsing, repartitioning small scans by its unique first column."""
    return repartition_small_scan(read(spark, data_dir, table), table.columns[0])


def read_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read saved captures from JSON files under ``capture_files/``, falling back to the table."""
    capture_dir = f"{data_dir}/{CAPTURE_FILES.name}"
    if Folder(spark, capture_dir).exists():
        return read_capture_folder(spark, capture_dir)
    return read_for_parsing(spark, data_dir, CAPTURE_FILES)


def create_scratch_store(spark: SparkSession, data_dir: str, *tables: Table) -> Store:
    """Create a scratch store linked to ``tables`` in ``data_dir``, without copying the data."""
    return Store.scratch(spark).link(TableFolder(spark, data_dir), *tables)
