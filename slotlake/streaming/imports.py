"""Watch a landing folder and append every new capture file to bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from slotlake.operators.captures import IMPORT_GIT_SHA
from slotlake.plans.ingest import load_files
from slotlake.session import checkpoint, configure
from slotlake.sites import BUILT_IN_SITES, SiteRegistry
from slotlake.sources.capture_folder import stream_capture_names, read_file_contents
from slotlake.sources.store import Transaction, Store
from slotlake.streaming.batches import start_micro_batch_stream

# Lets a Python data source stream finish an interrupted batch and then process the remaining data.
_AVAILABLE_NOW_SETTINGS = {
    "spark.sql.streaming.triggerAvailableNowWrapper.enabled": "true"
}


def start_import(
    landing_folder: str,
    store: Store,
    progress_folder: str,
    *,
    every: str | None = None,
    max_files_per_batch: int | None = None,
    sites: SiteRegistry = BUILT_IN_SITES,
) -> StreamingQuery:
    """Start a stream that ingests ``.json`` files from a landing folder and its subfolders.

    A run is recorded for every file. Invalid files do not fail the stream; they are listed by
    :func:`slotlake.plans.ingest.invalid_files`. The folder is listed once per trigger, and any new
    file triggers a batch, even an empty or hidden one. If ``max_files_per_batch`` is set without
    ``every``, this call blocks until the stream has caught up and stopped.
    """

    def load_batch(txn: Transaction, batch_df: DataFrame, _batch_id: int) -> None:
        files_df = read_file_contents(checkpoint(batch_df), landing_folder)
        load_files(txn, files_df, IMPORT_GIT_SHA, sites)

    spark = configure(store.spark, _AVAILABLE_NOW_SETTINGS)
    listings_path = f"{progress_folder}/listings"
    file_names_df = stream_capture_names(
        spark, landing_folder, listings_path, max_files_per_batch
    )
    if every or not max_files_per_batch:
        return start_micro_batch_stream(
            file_names_df, store, progress_folder, load_batch, every=every
        )

    # The availableNow trigger fetches a Python source's offset only once, so drain it manually.
    query = start_micro_batch_stream(
        file_names_df, store, progress_folder, load_batch, every="0 seconds"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return query
