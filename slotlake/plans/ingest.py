"""Load extracted items and saved capture files into bronze.

A capture's run and its snapshots are committed atomically. A capture whose run is registered or
archived has therefore already been loaded, and is skipped if it is resubmitted. Stored pages are
the exception: several jobs may extract pages of the same capture, so they are tracked per page.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from types import SimpleNamespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlake.findings import new_findings_path, save_findings
from slotlake.operators import captures
from slotlake.operators.frames import deduplicate_by_key
from slotlake.operators.groups import (
    lookup_join,
    add_running_totals,
    estimate_total_bytes,
    exclude_keys,
)
from slotlake.operators.normalize import normalize
from slotlake.operators.sparse import sparse_join
from slotlake.session import checkpoint, materialize, write_with_metrics
from slotlake.sites import BUILT_IN_SITES, SiteRegistry
from slotlake.sources.fallback import read_fallback, write_fallback
from slotlake.sources.store import (
    Transaction,
    Store,
    max_id_metadata_key,
    get_partition_periods,
)
from slotlake.tables import (
    ARCHIVED_RUNS,
    BRONZE,
    BRONZE_WITH_ORIGIN,
    RUNS,
    RUNS_WITH_ORIGIN,
)

MAIN_SINK = "main"
FALLBACK_SINK = "fallback"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class FileImportResult:
    """Summary of an import. ``invalid_files`` lists the ``file_path`` of each unparsable file."""

    files_read: int
    rows_inserted: int
    invalid_files: DataFrame


def save_items(
    store: Store | None,
    items: DataFrame,
    *,
    fallback: str | None = None,
    git_sha: str | None = None,
    sites: SiteRegistry = BUILT_IN_SITES,
) -> str:
    """Normalize raw items and append them to bronze, registering one run per ``run_id``.

    Items are deduplicated by id. Their ids are preserved if they all exceed the highest stored id;
    otherwise a constant offset is added to keep ids unique and in load order. Items that have a
    ``page_id`` instead of an id must already be distinct, and are assigned ids in page order.

    If there is no store or the write fails, the items are written to the ``fallback`` folder as
    JSON, to be loaded later. Returns the sink that was used, ``main`` or ``fallback``.
    """
    if store is None and fallback is None:
        raise ValueError("Items need a store or a fallback folder")
    has_page_id = "page_id" in items.columns
    if store is not None:
        try:
            with store.change() as change:
                (_load_pages if has_page_id else _load_items)(
                    change, items, git_sha, sites
                )
            return MAIN_SINK
        except Exception as error:
            if fallback is None:
                raise
            logger.warning(
                "The store failed (%s); saving the items under %s", error, fallback
            )
    distinct_items = (
        items.withColumn("id", F.lit(None))
        if has_page_id
        else items.dropDuplicates(["id"])
    )
    write_fallback(distinct_items, fallback)
    return FALLBACK_SINK


def load_fallback(
    store: Store,
    folder: str,
    git_sha: str | None = None,
    sites: SiteRegistry = BUILT_IN_SITES,
) -> None:
    """Load the items that earlier jobs wrote to a fallback folder, leaving the files in place.

    Ids from separate jobs may collide, so they are reassigned in capture order.
    """
    fallback_items = read_fallback(store.spark, folder, with_pages=True)
    sorted_items = fallback_items.orderBy("scraped_at", "run_id", "id")
    items = checkpoint(
        sorted_items.withColumn("id", F.monotonically_increasing_id() + 1)
    )
    with store.change() as change:
        _load_items(change, items.where(F.isnull("page_id")), git_sha, sites)
        _load_pages(change, items.where(F.isnotnull("page_id")), git_sha, sites)


def _load_items(
    change: Transaction, items: DataFrame, git_sha: str | None, sites: SiteRegistry
) -> None:
    incoming_runs = items.groupBy("run_id").agg(
        F.min("source").alias("source"),
        F.min("scraped_at").alias("started_at"),
        F.min("id").alias("lowest"),
        F.max("id").alias("highest"),
    )
    new_runs, loaded_runs, run_metrics = _split_new_and_loaded(
        change,
        incoming_runs,
        lowest=F.min(_null_if_loaded("lowest")),
        highest=F.max(_null_if_loaded("highest")),
    )
    if not run_metrics.new:
        return
    max_id = _get_max_snapshot_id(change)
    id_offset = 0 if max_id is None else max(0, max_id + 1 - run_metrics.lowest)
    new_items = deduplicate_by_key(items, "id")
    if run_metrics.loaded:
        new_items = exclude_keys(new_items, loaded_runs, "run_id", spread_by=["id"])
    _append_snapshots(
        change, new_items.withColumn("id", F.col("id") + id_offset), sites
    )
    change.append(RUNS, new_runs.withColumn("git_sha", F.lit(git_sha)))
    change.notes[max_id_metadata_key(BRONZE)] = run_metrics.highest + id_offset


def _load_pages(
    change: Transaction, items: DataFrame, git_sha: str | None, sites: SiteRegistry
) -> None:
    run_aggs = [F.min(name).alias(name) for name in ("source", "scraped_at")]
    incoming_pages = items.groupBy("run_id", "page_id").agg(*run_aggs)
    new_run_pages, known_run_pages, page_metrics = _split_new_and_loaded(
        change, incoming_pages
    )
    timestamps = F.explode(F.array("scraped_at", "known_since")).alias("scraped_at")
    if page_metrics.loaded and (
        weeks := get_partition_periods(known_run_pages.select(timestamps), BRONZE)
    ):
        # A known run accepts new pages only while bronze has its page ids to deduplicate against.
        stored_pages = change.read(BRONZE_WITH_ORIGIN, periods=weeks).where(
            F.isnotnull("page_id")
        )
        stored_pages = stored_pages.select("run_id", "page_id").distinct()
        loaded_pages = known_run_pages.join(
            stored_pages, ["run_id", "page_id"], "left_semi"
        ).unionByName(
            known_run_pages.join(
                stored_pages.select("run_id").distinct(), "run_id", "left_anti"
            )
        )
        items = exclude_keys(items, loaded_pages, "page_id", spread_by=["pos"])
    page_key = ["page_id", "run_id"]
    id_count = (F.max("pos") + 1).alias("places")
    pages, id_metrics = write_with_metrics(
        items.groupBy(page_key).agg(*run_aggs, id_count), ids=F.sum("places")
    )
    if not id_metrics.ids:
        return
    items_with_first_id = _allocate_id_ranges(
        change, items, pages, page_key, id_metrics.ids, spread_by=["pos"]
    )
    _append_snapshots(
        change, items_with_first_id.withColumn("id", F.expr("first_id + pos")), sites
    )
    runs = (
        new_run_pages.groupBy("run_id")
        .agg(*run_aggs)
        .withColumn("git_sha", F.lit(git_sha))
    )
    change.append(RUNS, runs.withColumnRenamed("scraped_at", "started_at"))


def import_files(
    store: Store,
    files: DataFrame,
    git_sha: str | None = captures.IMPORT_GIT_SHA,
    sites: SiteRegistry = BUILT_IN_SITES,
) -> FileImportResult:
    """Import new ``.json`` files, registering one run per file even if it has no items."""
    with store.change() as change:
        return load_files(change, files, git_sha, sites)


def load_files(
    change: Transaction, files: DataFrame, git_sha: str | None, sites: SiteRegistry
) -> FileImportResult:
    """Import files like :func:`import_files`, but within an existing transaction."""
    incoming_files = captures.add_provenance(files).select("file_path", "run_id")
    _, loaded_files, file_metrics = _split_new_and_loaded(change, incoming_files)
    if not file_metrics.new:
        return FileImportResult(0, 0, invalid_files(change.scan(RUNS_WITH_ORIGIN, [])))
    if file_metrics.loaded:
        files = exclude_keys(files, loaded_files, "file_path")

    files_with_counts = captures.extract_class_lists(files).withColumn(
        "places", F.zeroifnull(F.array_size("items"))
    )
    parsed_files, item_metrics = write_with_metrics(
        files_with_counts, partial(materialize, label="parsed"), rows=F.sum("places")
    )
    run_cols = {"started_at": F.col("scraped_at"), "git_sha": F.lit(git_sha)}
    runs = change.append(RUNS_WITH_ORIGIN, parsed_files.withColumns(run_cols))
    files_with_first_id = _allocate_id_ranges(
        change, parsed_files, parsed_files, ["file_path"], item_metrics.rows
    )
    items = captures.explode_items(files_with_first_id).withColumn(
        "id", F.expr("first_id + pos")
    )
    _append_snapshots(change, items, sites)

    logger.info("Read %d files into %d snapshots", file_metrics.new, item_metrics.rows)
    findings_path = new_findings_path(change.uri, "import")
    invalid_df = save_findings(
        invalid_files(runs), findings_path, "invalid_files", logging.WARNING
    )
    return FileImportResult(file_metrics.new, item_metrics.rows, invalid_df)


def invalid_files(runs: DataFrame) -> DataFrame:
    """Return the imported files that were not valid JSON. ``runs`` must have the origin columns."""
    return runs.where(~F.col("is_valid")).select("file_path", "source", "run_id")


def _split_new_and_loaded(
    change: Transaction, incoming: DataFrame, **extra_metrics: Column
) -> tuple[DataFrame, DataFrame, SimpleNamespace]:
    """Split rows into new and already loaded, based on whether their ``run_id`` is in the store.

    The third return value holds the ``new`` and ``loaded`` row counts and any ``extra_metrics``.
    Known runs are prefiltered to the incoming ids, so unrelated runs are not shuffled.
    """
    known_runs = (
        change.read(RUNS)
        .select(ARCHIVED_RUNS.columns)
        .union(change.read(ARCHIVED_RUNS))
    )
    known_runs = known_runs.toDF("run_id", "known_since").withColumn(
        "is_loaded", F.lit(True)
    )
    if change.has(RUNS) or change.has(ARCHIVED_RUNS):
        incoming, size_metrics = write_with_metrics(
            incoming, bytes=estimate_total_bytes("run_id")
        )
        known_runs = sparse_join(
            known_runs,
            incoming.select("run_id"),
            ["run_id"],
            at_most=size_metrics.bytes,
        )
    count_aggs = {
        "new": F.count_if(F.isnull("is_loaded")),
        "loaded": F.count("is_loaded"),
    }
    joined, metrics = write_with_metrics(
        incoming.join(known_runs, "run_id", "left"), **count_aggs, **extra_metrics
    )
    return joined.where(F.isnull("is_loaded")), joined.where("is_loaded"), metrics


def _null_if_loaded(column: str) -> Column:
    return F.when(F.isnull("is_loaded"), F.col(column))


def _get_max_snapshot_id(change: Transaction) -> int | None:
    recorded_max_id = change.notes.get(max_id_metadata_key(BRONZE))
    if recorded_max_id is not None or not change.has(BRONZE):
        return recorded_max_id
    return change.read(BRONZE).agg(F.max("id")).first()[0]


def _allocate_id_ranges(
    change: Transaction,
    df: DataFrame,
    origins: DataFrame,
    key_cols: Sequence[str],
    total_ids: int,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Reserve ``total_ids`` ids and add the ``first_id`` of each row's file or page to ``df``.

    ``origins`` has one row per file or page, with its ``key_cols``, ``scraped_at`` and the number
    of ids it needs (``places``). Ids increase by ``scraped_at`` and then by key, regardless of the
    cluster configuration. They are prefix sums of ``places``, which avoids sorting the items.
    """
    max_id = _get_max_snapshot_id(change) or 0
    change.notes[max_id_metadata_key(BRONZE)] = max_id + total_ids
    range_sizes = origins.select(*key_cols, "scraped_at", "places")
    running_totals = add_running_totals(
        range_sizes, [], ["scraped_at", *key_cols], F.col("places")
    )
    first_id = (F.col("running") - F.col("places") + max_id + 1).alias("first_id")
    range_starts, size_metrics = write_with_metrics(
        running_totals.select(*key_cols, first_id),
        bytes=estimate_total_bytes(*key_cols, "first_id"),
    )
    return lookup_join(
        df, range_starts, key_cols, spread_by=spread_by, size=size_metrics.bytes
    )


def _append_snapshots(
    change: Transaction, items: DataFrame, sites: SiteRegistry
) -> DataFrame:
    snapshots = normalize(items, sites)
    missing_origin_cols = set(BRONZE_WITH_ORIGIN.columns) - {
        *BRONZE.columns,
        *items.columns,
    }
    return change.append(
        BRONZE_WITH_ORIGIN,
        snapshots.withColumns({name: F.lit(None) for name in missing_origin_cols}),
    )
