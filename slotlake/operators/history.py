"""Compute the result of merging all of bronze period by period, without iterating.

Successive merges affect a class only through its latest snapshot in each period and the days on
which its source was captured. A single window over those snapshots, at most one per class and
period, therefore replaces any number of merges.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotlake.functions.dates import next_midnight
from slotlake.operators import merge
from slotlake.operators.groups import salted_join
from slotlake.operators.merge import CANCELLED, FROZEN, INSERTED, UNCHANGED, UPDATED
from slotlake.sites import BUILT_IN_SITES, SiteRegistry
from slotlake.tables import SILVER

BACKFILL_CHUNK = timedelta(days=7)


def add_sequential_actions(
    latest_snapshots: DataFrame,
    as_of: Column | datetime,
    keys: Sequence[str] = ("class_id",),
) -> DataFrame:
    """Add the merge ``action`` for each snapshot when a class's snapshots are merged in order.

    The first snapshot with a start time before ``as_of`` freezes the class. ``is_final`` marks the
    snapshot that supplies the class's final values.
    """
    window = Window.partitionBy(*keys).orderBy("scraped_at")
    is_past = merge.starts_before(as_of)
    any_earlier_past = F.max(is_past).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    action = (
        F.when(any_earlier_past, FROZEN)
        .when(~any_earlier_past, UPDATED)
        .otherwise(INSERTED)
    )
    return latest_snapshots.withColumns(
        {"action": action, "next_seen_at": F.lead("scraped_at").over(window)}
    ).withColumn(
        "is_final", (F.col("action") != FROZEN) & (is_past | F.isnull("next_seen_at"))
    )


def get_latest_per_chunk(
    snapshots: DataFrame,
    origin: datetime,
    chunk_duration: timedelta = BACKFILL_CHUNK,
    sites: SiteRegistry = BUILT_IN_SITES,
) -> DataFrame:
    """Return each class's latest snapshot per half-open chunk of capture time from ``origin``."""
    elapsed_micros = F.unix_micros("scraped_at") - F.unix_micros(F.lit(origin))
    chunk_no = F.call_function(
        "div", elapsed_micros, F.lit(chunk_duration // timedelta(microseconds=1))
    )
    chunked = snapshots.withColumn("chunk_no", chunk_no.cast("int"))
    return merge.get_latest_snapshots(chunked, sites, per=["chunk_no"]).withColumn(
        "chunk_start", F.lit(origin) + F.lit(chunk_duration) * F.col("chunk_no")
    )


def compute_backfill_outcomes(
    latest_snapshots: DataFrame, silver: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute the per-class result of merging ``latest_snapshots`` into ``silver`` in order.

    Each row has the class's ``stored`` state, its final ``new`` row, if any, and its ``processed``,
    ``inserted`` and ``updated`` counts (see :func:`add_sequential_actions`). All chunks are merged
    at ``as_of``, so a past class is frozen in its first chunk. Snapshots are skipped if the class
    is stored as past or they are not newer than the stored row. The join, window and aggregation
    share one shuffle.
    """
    is_stale = F.col("scraped_at") <= F.col("stored.last_scraped_at")
    skip_action = F.when(F.col("stored.is_past"), FROZEN).when(is_stale, UNCHANGED)
    stored_states = merge.select_stored_states(silver).drop("source")
    joined = latest_snapshots.repartition("class_id").join(
        stored_states, "class_id", "left"
    )
    with_skip_action = joined.withColumn("passed_over", skip_action)
    first_update = F.when(
        F.isnotnull("stored") & (F.col("action") == INSERTED), UPDATED
    )
    actions = add_sequential_actions(
        with_skip_action, as_of, ["class_id", "passed_over"]
    ).withColumns(
        {
            "action": F.coalesce("passed_over", first_update, "action"),
            "is_final": F.col("is_final") & F.isnull("passed_over"),
        }
    )
    final_row = F.when(F.col("is_final"), F.struct(*SILVER.columns))
    return (
        merge.to_silver_rows(actions, as_of, keep=["stored", "action", "is_final"])
        .groupBy("class_id")
        .agg(
            *(F.any_value(name).alias(name) for name in ("source", "stored")),
            F.any_value(final_row, ignoreNulls=True).alias("new"),
            F.count("*").alias("processed"),
            *merge.action_count_columns(INSERTED, UPDATED),
        )
    )


def build_chunk_report(actions: DataFrame) -> DataFrame:
    """Count the snapshots read and the classes processed, inserted, updated and frozen per chunk."""
    return actions.groupBy("chunk_no", "chunk_start").agg(
        F.sum("observations").alias("snapshots"),
        F.count("*").alias("processed"),
        *merge.action_count_columns(INSERTED, UPDATED, FROZEN),
    )


def get_latest_per_day(
    snapshots: DataFrame, sites: SiteRegistry = BUILT_IN_SITES
) -> DataFrame:
    """Return the latest snapshot of each class on each capture ``day``."""
    return merge.get_latest_snapshots(
        snapshots.withColumn("day", F.to_date("scraped_at")), sites, per=["day"]
    )


def replay_daily(
    snapshots: DataFrame, sites: SiteRegistry = BUILT_IN_SITES
) -> DataFrame:
    """Simulate one refresh per capture day from an empty table and return the action counts.

    Each refresh runs at the following midnight. An unfrozen class is cancelled on its source's
    next capture day if it is missing then and has not yet started. It is restored on the day it
    reappears.
    """
    next_capture = F.lead("day").over(Window.partitionBy("source").orderBy("day"))
    capture_days = (
        snapshots.select("source", F.to_date("scraped_at").alias("day"))
        .distinct()
        .withColumn("next_capture", next_capture)
    )
    actions = salted_join(
        add_sequential_actions(
            get_latest_per_day(snapshots, sites), next_midnight("day")
        ),
        capture_days,
        ["source", "day"],
        spread_by=["class_id"],
    )
    next_seen_date = F.to_date("next_seen_at")
    is_cancelled_next = (
        (F.col("action") != FROZEN)
        & ~next_seen_date.eqNullSafe(F.col("next_capture"))
        & (F.col("start_ts") > next_midnight("next_capture"))
    )
    events = F.array(
        _make_event(F.col("day"), F.col("action")),
        _make_event(F.when(is_cancelled_next, F.col("next_capture")), F.lit(CANCELLED)),
        _make_event(F.when(is_cancelled_next, next_seen_date), F.lit("restored")),
    )
    per_day = (
        actions.select(F.inline(events))
        .where(F.isnotnull("batch_date"))
        .groupBy("batch_date")
        .agg(
            F.count_if(F.col("action").isin(INSERTED, UPDATED, FROZEN)).alias(
                "processed"
            ),
            *merge.action_count_columns(
                INSERTED, UPDATED, FROZEN, CANCELLED, "restored"
            ),
        )
    )
    # The unpartitioned window is safe because there is only one row per calendar day.
    return per_day.withColumn(
        "total_classes", F.sum(INSERTED).over(Window.orderBy("batch_date"))
    )


def _make_event(day: Column, action: Column) -> Column:
    return F.struct(day.alias("batch_date"), action.alias("action"))
