"""Count ingested items per source and time window to detect sites that stop sending data or break.

Items can arrive arbitrarily late, so every id is stored in a table partitioned by capture week.
Each batch is deduplicated only against the ids in its own capture time range, then added to the
stored counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotlake.operators.items import parse_item_fields
from slotlake.sources.store import Transaction, Store
from slotlake.streaming.batches import StreamSource, start_micro_batch_stream
from slotlake.tables import Table

WINDOW_DURATION = "8 hours"

CAPTURE_VOLUME = Table(
    "capture_volume",
    """source string, period_start timestamp, item_count bigint, unreadable_count bigint,
    last_scraped_at timestamp""",
    time_column="period_start",
    grain="week",
)

COUNTED_ITEMS = Table(
    "counted_items",
    "id bigint, source string, scraped_at timestamp, is_object boolean",
    time_column="scraped_at",
    grain="week",
)


def start_volume(
    items: StreamSource, store: Store, progress_folder: str, *, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates the ``CAPTURE_VOLUME`` table in ``store`` from raw items."""
    return start_micro_batch_stream(
        items, store, progress_folder, _update_volume, every=every
    )


def get_uncounted_items(items: DataFrame, counted_df: DataFrame) -> DataFrame:
    """Return the distinct items that have not been counted yet, with ``is_object``.

    Duplicates are combined map-side, before the shuffle.
    """
    distinct_df = parse_item_fields(items).select(*COUNTED_ITEMS.columns).distinct()
    return distinct_df.join(counted_df.select("id"), "id", "left_anti")


def merge_volume_counts(volume_df: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``items`` from ``get_uncounted_items`` to ``volume_df``, creating rows for new windows."""
    increments_df = items.select(
        "source",
        F.window("scraped_at", WINDOW_DURATION)["start"].alias("period_start"),
        F.lit(1).alias("item_count"),
        (~F.col("is_object")).cast("int").alias("unreadable_count"),
        F.col("scraped_at").alias("last_scraped_at"),
    )
    return (
        volume_df.unionByName(increments_df)
        .groupBy("source", "period_start")
        .agg(
            F.sum("item_count").alias("item_count"),
            F.sum("unreadable_count").alias("unreadable_count"),
            F.max("last_scraped_at").alias("last_scraped_at"),
        )
    )


def _update_volume(change: Transaction, batch: DataFrame, _batch_id: int) -> None:
    scraped_at = F.col("scraped_at")
    bounds_df = batch.agg(
        F.collect_set(COUNTED_ITEMS.period()), F.min(scraped_at), F.max(scraped_at)
    )
    weeks, min_ts, max_ts = bounds_df.first()
    if weeks:
        counted_df = change.read(COUNTED_ITEMS, periods=weeks).where(
            scraped_at.between(min_ts, max_ts)
        )
        new_items_df = change.append(
            COUNTED_ITEMS,
            COUNTED_ITEMS.by_period(get_uncounted_items(batch, counted_df)),
        )
        volume_df = merge_volume_counts(
            change.read(CAPTURE_VOLUME, periods=weeks), new_items_df
        )
        change.replace(CAPTURE_VOLUME, volume_df, weeks)
