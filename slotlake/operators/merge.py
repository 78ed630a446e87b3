"""Rules for merging a batch of snapshots into silver.

A merge has two steps. :func:`decide` compares the batch with a few columns of silver and returns
one row per affected class. :func:`apply_decisions` then rewrites only the rows passed to it, so a
job can skip unchanged partitions.

Neither step shuffles unaffected classes: the silver scan is filtered by the batch's ids, or by a
Bloom filter of them when there are too many to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlake.operators.classes import is_upcoming
from slotlake.operators.frames import union_by_name
from slotlake.operators.groups import (
    get_latest_per_group,
    salted_join,
    estimate_total_bytes,
    exclude_keys,
)
from slotlake.operators.identity import add_class_id
from slotlake.operators.repair import repair
from slotlake.operators.sparse import sparse_join
from slotlake.session import write_with_metrics
from slotlake.sites import BUILT_IN_SITES, SiteRegistry
from slotlake.tables import PAYLOAD_COLUMNS, SILVER

INSERTED = "inserted"
UPDATED = "updated"
FROZEN = "frozen"
CANCELLED = "cancelled"
UNCHANGED = "unchanged"
CHANGING_ACTIONS = (INSERTED, UPDATED, CANCELLED)

# Actions that roll back a load's changes when it is retracted.
REVERTED = "reverted"
RESTORED = "restored"
DELETED = "deleted"

# Actions that write a decision's new row, remove the stored row, or only set ``is_cancelled``.
ROW_ADDING_ACTIONS = (INSERTED, UPDATED, REVERTED)
ROW_REMOVING_ACTIONS = (UPDATED, REVERTED, DELETED)
FLAG_UPDATE_ACTIONS = (CANCELLED, RESTORED)

FIRST_REFRESH_LOOKBACK = timedelta(hours=24)

LATEST_SNAPSHOT_COLUMNS = (
    "source",
    *PAYLOAD_COLUMNS,
    "scraped_at",
    "run_id",
    "id",
    "raw",
)


def get_last_completion_time(log: DataFrame) -> datetime | None:
    """Return the time the last refresh completed, or ``None`` if none has."""
    completed = log.coalesce(1).where(F.col("status") == "completed")
    completed_at = completed.agg(F.max("completed_at")).first()[0]
    return completed_at and completed_at.astimezone(UTC)


def get_high_water_mark(log: DataFrame, as_of: datetime) -> datetime:
    """Return the time the last refresh completed, defaulting to 24 hours before ``as_of``."""
    return get_last_completion_time(log) or as_of - FIRST_REFRESH_LOOKBACK


def filter_registered_snapshots(snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep snapshots whose run is registered. The lookup shuffles only the run ids they use."""
    run_ids, metrics = write_with_metrics(
        snapshots.select("run_id").distinct(), bytes=estimate_total_bytes("run_id")
    )
    registered_ids = sparse_join(
        runs.select("run_id"), run_ids, ["run_id"], at_most=metrics.bytes
    )
    unregistered_ids = run_ids.join(registered_ids, "run_id", "left_anti")
    return exclude_keys(snapshots, unregistered_ids, "run_id", spread_by=["id"])


def get_new_snapshots(
    snapshots: DataFrame, runs: DataFrame, high_water_mark: datetime
) -> DataFrame:
    """Return registered snapshots captured after ``high_water_mark``.

    Adds ``run_started_at`` and ``git_sha``. The filter uses capture time only, so late-arriving
    snapshots with an older capture time are excluded.
    """
    run_details = runs.select(
        "run_id", F.col("started_at").alias("run_started_at"), "git_sha"
    )
    recent = snapshots.where(F.col("scraped_at") > high_water_mark)
    return salted_join(recent, run_details, ["run_id"], spread_by=["id"])


def get_latest_snapshots(
    snapshots: DataFrame,
    sites: SiteRegistry = BUILT_IN_SITES,
    *,
    per: Sequence[str] = (),
    ties: Sequence[str] = ("id",),
    among: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return the latest snapshot per class and ``per`` columns, repaired, with its ``class_id``.

    ``observations`` is the number of snapshots in the group. Only the latest one is repaired.
    ``among`` can filter the snapshots by ``class_id`` before the shuffle.
    """
    latest = get_latest_per_group(
        among(add_class_id(snapshots, sites)),
        ["class_id", *per],
        LATEST_SNAPSHOT_COLUMNS,
        F.count("*").alias("observations"),
        ties=ties,
    )
    return repair(latest, sites)


def starts_before(cutoff: Column | datetime) -> Column:
    """Return whether the class starts before ``cutoff``; false if ``start_ts`` is null."""
    return F.coalesce(F.col("start_ts") < cutoff, F.lit(False))


def to_silver_rows(
    snapshots: DataFrame,
    as_of: datetime,
    cutoff: Column | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert the latest snapshots to silver rows, as if inserted at ``as_of``.

    ``is_past`` compares the start time with ``cutoff``, which defaults to ``as_of``. Columns in
    ``keep`` are passed through.
    """
    return snapshots.withColumns(
        {
            "first_seen_at": F.lit(as_of),
            "last_updated_at": F.lit(as_of),
            "last_scraped_at": F.col("scraped_at"),
            "is_cancelled": F.lit(False),
            "is_past": starts_before(as_of if cutoff is None else cutoff),
            "source_run_id": F.col("run_id"),
            "source_snapshot_id": F.col("id"),
            "raw_data": F.col("raw"),
        }
    ).select(*SILVER.columns, *keep)


def select_stored_states(silver: DataFrame) -> DataFrame:
    """Select ``class_id``, ``source`` and a ``stored`` struct of the columns decisions need."""
    stored = F.struct(
        *("source", "start_ts", "first_seen_at", "last_scraped_at"),
        *("source_snapshot_id", "is_cancelled", "is_past"),
    )
    return silver.select("class_id", "source", stored.alias("stored"))


def key_bytes() -> Column:
    """Return an aggregate that bounds the size of lookups built from a batch or its decisions.

    Observe it during the write and pass it as ``at_most`` to avoid measuring the lookups again.
    """
    return estimate_total_bytes("class_id", "source") + F.count("*") * len(CANCELLED)


def get_matched_states(
    silver: DataFrame, batch: DataFrame, at_most: int | None = None
) -> DataFrame:
    """Return the ``class_id`` and ``stored`` state of the batch's classes that exist in silver."""
    states = select_stored_states(silver).drop("source")
    return sparse_join(states, batch.select("class_id"), ["class_id"], at_most=at_most)


def filter_to_batch_sources(
    df: DataFrame, batch: DataFrame, at_most: int | None, spread_by: str
) -> DataFrame:
    """Keep the stored rows in ``df`` whose source appears in the batch."""
    sources = batch.select("source").distinct()
    return sparse_join(df, sources, ["source"], at_most=at_most, spread_by=[spread_by])


def get_absent_states(
    silver: DataFrame, batch: DataFrame, at_most: int | None = None
) -> DataFrame:
    """Return :func:`select_stored_states` for classes missing from a batch with their source."""
    source_states = filter_to_batch_sources(
        select_stored_states(silver), batch, at_most, spread_by="class_id"
    )
    return source_states.join(batch.select("class_id"), "class_id", "left_anti")


def to_incoming_rows(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert silver rows to ``class_id``, ``source`` and a ``new`` struct of the full row."""
    return df.select(
        "class_id", "source", F.struct(*SILVER.columns).alias("new"), *extra_columns
    )


def build_merge_decisions(joined: DataFrame, action: Column) -> DataFrame:
    """Build a decision for each class that is in the batch or changes.

    Each row of ``joined`` has a ``stored`` state, a ``new`` row or both. The result adds
    ``action``, and ``new`` becomes the row to write: an existing class keeps its ``source`` and
    ``first_seen_at``.
    """
    new_row = F.col("new")
    for name in ("source", "first_seen_at"):
        new_row = new_row.withField(name, F.coalesce(f"stored.{name}", f"new.{name}"))
    source = F.coalesce("stored.source", "source")
    decisions = joined.select("class_id", source, action, "stored.start_ts", new_row)
    decisions = decisions.toDF("class_id", "source", "action", "stored_start", "new")
    return decisions.where(F.isnotnull("new") | (F.col("action") != UNCHANGED))


def decide(
    silver: DataFrame,
    incoming: DataFrame,
    as_of: datetime,
    cancel: bool = False,
    at_most: int | None = None,
) -> DataFrame:
    """Determine each class's merge action by comparing the ``incoming`` rows with silver.

    A new class is inserted. An existing one is frozen once its stored ``is_past`` is set, and is
    otherwise updated only by a strictly newer observation, which makes replays idempotent. With
    ``cancel``, an upcoming class missing from the batch is cancelled if the batch has its source.
    ``incoming`` is read several times; ``at_most`` is its :func:`key_bytes`, if known.
    """
    action = (
        F.when(F.isnull("stored"), INSERTED)
        .when(F.isnull("new"), CANCELLED)
        .when(F.col("stored.is_past"), FROZEN)
        .when(F.col("new.last_scraped_at") > F.col("stored.last_scraped_at"), UPDATED)
        .otherwise(UNCHANGED)
    )
    joined = to_incoming_rows(incoming).join(
        get_matched_states(silver, incoming, at_most), "class_id", "left"
    )
    if cancel:
        upcoming = silver.where(is_upcoming(as_of))
        joined = union_by_name(joined, get_absent_states(upcoming, incoming, at_most))
    return build_merge_decisions(joined, action)


def decide_catch_up(
    silver: DataFrame,
    old_snapshots: DataFrame,
    as_of: datetime,
    sites: SiteRegistry = BUILT_IN_SITES,
) -> DataFrame:
    """Determine merge actions for snapshots behind the high-water mark but newer than silver.

    The rules match :func:`decide`, except that an old snapshot never cancels or restores a class.
    Ids and timestamps are compared first, so only missed snapshots are read in full and repaired.
    """
    newer = _find_newer_than_stored(silver, old_snapshots, sites).select(
        "id", "class_id", "stored"
    )
    missed, metrics = write_with_metrics(
        newer, bytes=estimate_total_bytes(*newer.columns)
    )
    snapshots = sparse_join(
        old_snapshots, missed, ["id"], "inner", at_most=metrics.bytes
    )
    joined = to_incoming_rows(
        to_silver_rows(repair(snapshots, sites), as_of, keep=["stored"]), "stored"
    )
    stored = F.col("stored")
    is_cancelled = F.when(stored.isNull(), False).otherwise(stored["is_cancelled"])
    action = (
        F.when(stored.isNull(), INSERTED)
        .when(stored["is_past"], FROZEN)
        .otherwise(UPDATED)
    )
    with_stored_flag = joined.withColumn(
        "new", F.col("new").withField("is_cancelled", is_cancelled)
    )
    return build_merge_decisions(with_stored_flag, action)


def _find_newer_than_stored(
    silver: DataFrame, old_snapshots: DataFrame, sites: SiteRegistry
) -> DataFrame:
    """Return each class's latest snapshot ``id`` and time where ``stored`` is missing or older."""
    columns = ["source", "id", "scraped_at"]
    latest = get_latest_per_group(
        add_class_id(old_snapshots, sites), ["class_id"], columns
    )
    joined = latest.join(
        select_stored_states(silver).drop("source"), "class_id", "left"
    )
    return joined.where("stored IS NULL OR scraped_at > stored.last_scraped_at")


def find_missed_snapshots(
    silver: DataFrame,
    snapshots: DataFrame,
    high_water_mark: datetime,
    sites: SiteRegistry = BUILT_IN_SITES,
) -> DataFrame:
    """Find classes whose latest snapshot up to ``high_water_mark`` was never merged into silver.

    Such a snapshot arrived after the mark had passed its capture time. ``gap`` is ``missing`` or
    ``stale`` if a catch-up would fix it, and ``frozen`` if the stored class is past.
    """
    stored = F.col("stored")
    gap = (
        F.when(stored.isNull(), "missing")
        .when(stored["is_past"], FROZEN)
        .otherwise("stale")
    )
    return _find_newer_than_stored(
        silver, snapshots.where(F.col("scraped_at") <= high_water_mark), sites
    ).select(
        "class_id",
        "source",
        gap.alias("gap"),
        F.col("id").alias("snapshot_id"),
        "scraped_at",
    )


def apply_decisions(
    silver: DataFrame, decisions: DataFrame, as_of: datetime, at_most: int | None = None
) -> DataFrame:
    """Return ``silver`` with the decisions applied. ``decisions`` is read several times."""
    action = F.col("action")
    changes = decisions.where(
        action.isin(*ROW_REMOVING_ACTIONS, *FLAG_UPDATE_ACTIONS)
    ).select("class_id", "action")
    flag_updates = {
        "is_cancelled": action == CANCELLED,
        "last_updated_at": F.lit(as_of),
    }
    with_actions = sparse_join(
        silver, changes, ["class_id"], "left", at_most=at_most, regroup=SILVER.by_period
    )
    retained = with_actions.where(
        action.isNull() | action.isin(*FLAG_UPDATE_ACTIONS)
    ).withColumns(
        {
            name: F.nvl2(action, value, F.col(name))
            for name, value in flag_updates.items()
        }
    )
    upserts = decisions.where(action.isin(*ROW_ADDING_ACTIONS)).select("new.*")
    return retained.select(*SILVER.columns).union(SILVER.by_period(upserts))


def add_merge_actions(
    silver: DataFrame, decisions: DataFrame, at_most: int | None = None
) -> DataFrame:
    """Add the ``action`` that the merge applied to each row of an already merged silver."""
    actions = decisions.select("class_id", "action")
    with_actions = sparse_join(silver, actions, ["class_id"], "left", at_most=at_most)
    return with_actions.fillna({"action": UNCHANGED})


def count_changes_by_source(df: DataFrame, as_of: datetime) -> DataFrame:
    """Count each source's total classes, classes per merge action and upcoming classes."""
    return df.groupBy("source").agg(
        F.count("*").alias("total_classes"),
        *action_count_columns(INSERTED, UPDATED, FROZEN, CANCELLED),
        F.count_if((F.col("start_ts") > as_of) & ~F.col("is_cancelled")).alias(
            "upcoming_classes"
        ),
    )


def action_count_columns(*actions: str) -> list[Column]:
    """Return one count aggregate per action, aliased to the action's name."""
    return [F.count_if(F.col("action") == action).alias(action) for action in actions]
