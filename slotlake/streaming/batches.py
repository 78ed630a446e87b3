"""Apply each micro-batch of a stream to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotlake.session import configure
from slotlake.sources.filesystem import UNLIMITED_FILE_AGE
from slotlake.sources.store import Transaction, Store
from slotlake.tables import Table


@dataclass(frozen=True)
class Published:
    """A streaming source that emits each row added to a store's ``table`` once, after commit.

    Excludes uncommitted writes from failed jobs and rows rewritten by compaction or archiving.
    """

    store: Store
    table: Table
    max_versions_per_batch: int = 100


StreamSource = DataFrame | Published


def stream_table(
    spark: SparkSession, path: str, table: Table, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a landing folder. For a store, use :class:`Published`."""
    reader = (
        configure(spark)
        .readStream.schema(table.schema)
        .option("maxFileAge", UNLIMITED_FILE_AGE)
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(path, recursiveFileLookup=True)


def start_micro_batch_stream(
    source: StreamSource,
    store: Store,
    progress_folder: str,
    process_batch: Callable[[Transaction, DataFrame, int], object],
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that calls ``process_batch(txn, batch_df, batch_id)`` for each micro-batch.

    The batch ID is committed with the batch's writes, so a committed batch that Spark replays
    after a crash is skipped. ``progress_folder`` is the checkpoint location and must be on shared
    storage. ``every`` sets the trigger interval (e.g. ``"30 minutes"``); without it, the stream
    processes all available data and stops.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        last_batch_key = f"last batch of stream {query_id or progress_folder}"
        with store.change() as txn:
            if batch_id > txn.notes.get(last_batch_key, -1):
                process_batch(txn, batch_df, batch_id)
                txn.notes[last_batch_key] = batch_id

    def process_added_folders(folders_df: DataFrame, batch_id: int) -> None:
        # Safe to collect: a batch has one folder per period for a bounded number of writes. Empty
        # batches are not committed, or a stream reading its own store would retrigger forever.
        if folders := [row.folder for row in folders_df.collect()]:
            process_batch_once(
                source.store.current().scan(source.table, folders), batch_id
            )

    if isinstance(source, Published):
        folders_stream = source.store.additions(
            source.table, source.max_versions_per_batch
        )
        writer = folders_stream.writeStream.foreachBatch(process_added_folders)
    else:
        writer = source.writeStream.foreachBatch(process_batch_once)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", progress_folder).trigger(**trigger).start()
    )
