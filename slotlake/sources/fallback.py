"""JSON Lines fallback storage for raw items when the main store is unavailable.

Each record includes its source and capture time. These are not used as partition columns, because
partitioning by source and capture would produce millions of small files.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlake.session import configure
from slotlake.tables import RAW_ITEMS

# Spark's default format would truncate capture timestamps to milliseconds.
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_RAW_ITEMS_WITH_PAGE_ID = replace(
    RAW_ITEMS, schema=f"{RAW_ITEMS.schema}, page_id bigint"
)


def write_fallback(items_df: DataFrame, path: str) -> None:
    """Append ``items_df`` to the fallback folder as UTF-8 JSON Lines."""
    table = _RAW_ITEMS_WITH_PAGE_ID if "page_id" in items_df.columns else RAW_ITEMS
    table.conform(items_df).write.json(
        path, mode="append", timestampFormat=_TIME_FORMAT
    )


def read_fallback(
    spark: SparkSession, path: str, with_pages: bool = False
) -> DataFrame:
    """Read fallback items, deduplicating repeated writes. Malformed records raise an error.

    ``with_pages`` includes the ``page_id`` column, which is set for items extracted from pages.
    """
    raw_df = configure(spark).read.json(
        path,
        _RAW_ITEMS_WITH_PAGE_ID.schema,
        mode="FAILFAST",
        timestampFormat=_TIME_FORMAT,
    )
    # Each capture job reassigns item IDs, so deduplicate page items by position instead.
    item_key = F.when(F.isnull("page_id"), F.col("id")).otherwise(F.col("pos"))
    deduped_df = raw_df.withColumn("number", item_key).dropDuplicates(
        ["run_id", "page_id", "number"]
    )
    return deduped_df.select(
        (_RAW_ITEMS_WITH_PAGE_ID if with_pages else RAW_ITEMS).columns
    )
