"""Compute the changes that roll back retracted capture runs in silver."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlake.operators import merge
from slotlake.operators.frames import union_by_name
from slotlake.operators.identity import source_from_class_id
from slotlake.operators.merge import DELETED, RESTORED, REVERTED
from slotlake.operators.sparse import might_match, sparse_join
from slotlake.session import checkpoint, write_with_metrics
from slotlake.sites import BUILT_IN_SITES, SiteRegistry


def decide(
    silver: DataFrame,
    run_ids: DataFrame,
    last_deleted: DataFrame,
    last_usable: DataFrame,
    usable_snapshots: DataFrame,
    as_of: datetime,
    sites: SiteRegistry = BUILT_IN_SITES,
) -> DataFrame:
    """Build the merge decisions that roll back the changes made to ``silver`` by ``run_ids``.

    ``last_deleted`` holds the latest ``scraped_at`` per ``source`` among the retracted snapshots.
    ``usable_snapshots`` are the remaining snapshots already processed by a refresh, and
    ``last_usable`` holds their latest ``scraped_at`` per ``source``. Both ``last_deleted`` and
    ``last_usable`` may also include earlier timestamps.

    A class whose values came from a retracted run is reverted to its latest usable snapshot, even
    if it is frozen, or deleted if it has none. Any other cancelled class is restored if only
    retracted captures of its source could have missed it. No classes are inserted, and only items
    from the affected sources are parsed.
    """
    retracted_runs = run_ids.select(F.col("run_id").alias("source_run_id"))
    join_retracted_runs = partial(
        sparse_join, batch=retracted_runs, on=["source_run_id"], spread_by=["class_id"]
    )
    orphans = merge.select_stored_states(join_retracted_runs(silver))
    other_cancelled = join_retracted_runs(silver.where("is_cancelled"), how="left_anti")
    restored = merge.select_stored_states(
        _find_missed_only_by_deleted(other_cancelled, last_deleted, last_usable)
    )
    changes = union_by_name(
        _add_replacements(orphans, usable_snapshots, as_of, sites),
        restored.withColumn("action", F.lit(RESTORED)),
    )
    return merge.build_merge_decisions(changes, F.col("action"))


def _add_replacements(
    orphans: DataFrame,
    usable_snapshots: DataFrame,
    as_of: datetime,
    sites: SiteRegistry,
) -> DataFrame:
    """Add each orphaned class's ``action`` and the ``new`` row from its latest usable snapshot.

    Snapshots are Bloom-filtered and pre-aggregated before the shuffle, so no single class can skew
    a task. The final join drops the filters' false positives.
    """
    # These metrics are only used to size the Bloom filters.
    orphans, metrics = write_with_metrics(
        orphans,
        classes=F.count("*"),
        sources=F.approx_count_distinct(source_from_class_id()),
    )
    sources = orphans.select(source_from_class_id().alias("source"))
    snapshots = usable_snapshots.where(might_match(sources, metrics.sources))

    def filter_to_orphans(df: DataFrame) -> DataFrame:
        return df.where(might_match(orphans.select("class_id"), metrics.classes))

    latest = merge.to_incoming_rows(
        merge.to_silver_rows(
            merge.get_latest_snapshots(snapshots, sites, among=filter_to_orphans), as_of
        )
    )
    action = F.when(F.isnull("new"), DELETED).otherwise(REVERTED)
    return orphans.join(latest.drop("source"), "class_id", "left").withColumn(
        "action", action
    )


def _find_missed_only_by_deleted(
    classes: DataFrame, last_deleted: DataFrame, last_usable: DataFrame
) -> DataFrame:
    """Return classes whose source has only deleted snapshots after their ``last_scraped_at``."""
    capture_times = union_by_name(
        last_deleted.select("source", F.col("scraped_at").alias("deleted")),
        last_usable.select("source", F.col("scraped_at").alias("usable")),
    )
    latest = capture_times.groupBy("source").agg(
        *(F.max(name).alias(name) for name in ("deleted", "usable"))
    )
    affected_sources = checkpoint(latest.where("deleted > usable OR usable IS NULL"))
    last_seen = F.col("last_scraped_at")
    return sparse_join(
        classes, affected_sources, ["source"], "inner", spread_by=["class_id"]
    ).where(
        (F.col("deleted") > last_seen)
        & (F.isnull("usable") | (F.col("usable") <= last_seen))
    )
