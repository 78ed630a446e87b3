"""Merge out-of-order daily snapshots, with the same result as one refresh per capture day.

A daily snapshot is a class's latest snapshot on a capture day. A class is frozen at its earliest
daily snapshot that shows it as past by the end of that day; otherwise it takes its latest one.
The stored row and the changed daily snapshots are nearly always enough to determine the result.
The exception is a late-arriving snapshot that might freeze the class on an earlier day, or unfreeze
it. History is re-read only for those ambiguous classes, and only from the batch's first day: their
stored row is no older than that day, so no earlier daily snapshot can be past or be the latest.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlake.functions.dates import next_midnight
from slotlake.operators import merge
from slotlake.operators.frames import union_by_name, compute_once, has_larger_input
from slotlake.operators.groups import (
    get_first_per_group,
    get_latest_per_group,
    salted_join,
    estimate_total_bytes,
)
from slotlake.operators.identity import add_class_id
from slotlake.operators.merge import CANCELLED, INSERTED, UNCHANGED, UPDATED
from slotlake.operators.repair import repair
from slotlake.operators.sparse import might_match, sparse_join
from slotlake.session import checkpoint, write_with_metrics
from slotlake.sites import BUILT_IN_SITES, SiteRegistry
from slotlake.tables import BRONZE

_CLASS_DAY_KEY = ("class_id", "day")

# Bounds on the target number of rows that each task sorts and writes as one file.
_FEWEST_TASK_ROWS = 10_000
_MOST_TASK_ROWS = 200_000


@dataclass(frozen=True)
class BatchDays:
    """Statistics on a batch's capture days per source.

    Attributes:
        rows: Materialised snapshot ``count`` per ``source`` and ``day``.
        count: The number of rows in ``rows``.
        largest: The maximum snapshot count for any source and day.
        weeks: The capture weeks that the batch covers.
        source_bytes: An upper bound on the size of the sources as a lookup table.
    """

    rows: DataFrame
    count: int
    largest: int | None
    weeks: Collection[str]
    source_bytes: int


def count_batch_days(snapshots: DataFrame) -> BatchDays:
    """Count a batch's snapshots by source and day, in one pass."""
    daily_counts, metrics = write_with_metrics(
        snapshots.groupBy("source", F.to_date("scraped_at").alias("day")).count(),
        count=F.count("*"),
        largest=F.max("count"),
        weeks=F.collect_set(BRONZE.period("day")),
        source_bytes=estimate_total_bytes("source"),
    )
    return BatchDays(daily_counts, **vars(metrics))


def get_changed_daily_latest(
    snapshots: DataFrame,
    read_daily_latest: Callable[[Collection[str]], DataFrame],
    sites: SiteRegistry = BUILT_IN_SITES,
    batch_days: BatchDays | None = None,
) -> DataFrame:
    """Return the batch's snapshots that become the latest for their class and ``day``, repaired.

    ``read_daily_latest`` returns the stored daily snapshots for the given capture weeks. Late data
    is always accepted; superseded or replayed snapshots produce no rows. ``batch_days`` is computed
    first if not provided. The batch is then read once and usually shuffled once: each output
    partition holds a single week, ready to be written.
    """
    batch_days = batch_days or count_batch_days(snapshots)
    with_day = snapshots.withColumn("day", F.to_date("scraped_at"))
    week = BRONZE.period("day")
    columns = [*_CLASS_DAY_KEY, *merge.LATEST_SNAPSHOT_COLUMNS]
    keyed = add_class_id(with_day, sites).select(columns)
    if not batch_days.count:
        return keyed
    overlapping = read_daily_latest(batch_days.weeks).where(
        might_match(batch_days.rows.drop("count"), batch_days.count)
    )
    # Checkpoint these rows: they are counted and then compared, and are usually a small part of
    # the weeks scanned.
    existing = checkpoint(overlapping.select(*_CLASS_DAY_KEY, "scraped_at", "id"))
    counts = union_by_name(
        batch_days.rows, existing.select("day", F.lit(1).alias("count"))
    )
    rows_per_week = dict(counts.groupBy(week).sum("count").collect())

    rows_per_core = (
        sum(rows_per_week.values())
        // snapshots.sparkSession.sparkContext.defaultParallelism
    )
    rows_per_task = min(max(rows_per_core, _FEWEST_TASK_ROWS), _MOST_TASK_ROWS)
    if batch_days.largest > rows_per_task:
        # Pre-aggregate to avoid skew: only here can one class and day exceed the target task size.
        keyed = get_latest_per_group(
            keyed, _CLASS_DAY_KEY, merge.LATEST_SNAPSHOT_COLUMNS
        )
    candidates = union_by_name(
        existing.withColumn("is_new", F.lit(False)),
        keyed.withColumn("is_new", F.lit(True)),
    )
    partitioned = _assign_tasks_by_week(
        candidates.select(_sort_hash(), "*"), week, rows_per_week, rows_per_task
    )
    order = [F.desc_nulls_first("scraped_at"), "id", "is_new"]
    daily_latest = get_first_per_group(
        partitioned, ["digest", *_CLASS_DAY_KEY, "task"], order
    )
    return repair(daily_latest.where("is_new").select(columns), sites)


def _assign_tasks_by_week(
    df: DataFrame, week: Column, rows_per_week: Mapping[str, int], rows_per_task: int
) -> DataFrame:
    """Hash-partition each week by ``digest``, with one ``task`` per ``rows_per_task`` rows."""
    map_entries, num_tasks = [], 0
    for week_label, row_count in rows_per_week.items():
        first_task = num_tasks
        num_tasks = num_tasks + math.ceil(row_count / rows_per_task)
        map_entries += [
            F.lit(week_label),
            F.sequence(F.lit(first_task), F.lit(num_tasks - 1)),
        ]
    task_ids = F.create_map(map_entries)[week]
    task_id = F.get(task_ids, F.pmod("digest", F.array_size(task_ids)).cast("int"))
    return df.withColumn("task", task_id).repartitionById(num_tasks, "task")


def decide(
    silver: DataFrame,
    incoming: DataFrame,
    capture_days: DataFrame,
    read_daily_latest: Callable[[], DataFrame],
    *,
    batch_days: BatchDays,
    earliest: datetime,
    as_of: datetime,
    at_most: int | None = None,
) -> DataFrame:
    """Return merge decisions for the classes in ``incoming`` and those cancelled by their absence.

    ``incoming`` has at most one snapshot per class and day, none before ``earliest``, and
    ``silver`` reflects all previously merged ones. ``capture_days`` lists each ``source`` and
    ``day`` with snapshots since ``earliest``. ``read_daily_latest`` returns all daily snapshots
    since then, and is called only if needed. ``batch_days`` supplies the batch's sources, which
    avoids extra scans of ``incoming``.
    """
    stored, new = F.col("stored"), F.col("new")
    is_open = (
        (stored["start_ts"] > earliest) & ~stored["is_cancelled"] & ~stored["is_past"]
    )
    states = merge.select_stored_states(silver)
    # Pre-filtering silver costs extra scans of the batch, so do it only if the batch is smaller.
    if has_larger_input(silver, incoming):
        open_classes = states.where(is_open).select("class_id", "stored.*")
        absent = merge.get_absent_states(open_classes, incoming, at_most)
        states = union_by_name(
            merge.get_matched_states(silver, incoming, at_most), absent
        )
    compared = _compare(_to_merge_candidates(incoming, as_of), states)
    affected, metrics = write_with_metrics(
        compared.where(new.isNotNull() | is_open), doubts=F.count_if("is_doubtful")
    )

    # Each source's array has one date per calendar day, regardless of its number of classes.
    batch_source_days = merge.filter_to_batch_sources(
        capture_days, batch_days.rows, batch_days.source_bytes, spread_by="day"
    )
    days_by_source = checkpoint(
        batch_source_days.groupBy("source").agg(
            F.collect_set("day").alias("capture_days")
        )
    )
    unambiguous = affected.where("NOT is_doubtful")
    with_days = salted_join(
        unambiguous, days_by_source, ["source"], spread_by=["class_id"]
    )
    if metrics.doubts:
        ambiguous = checkpoint(affected.where("is_doubtful").drop("new"))
        resolved = _resolve_from_history(ambiguous, read_daily_latest(), as_of, at_most)
        ambiguous_with_days = salted_join(
            ambiguous, days_by_source, ["source"], spread_by=["class_id"]
        )
        has_changed = new["source_snapshot_id"] != stored["source_snapshot_id"]
        with_days = union_by_name(
            with_days,
            ambiguous_with_days.join(resolved, "class_id").withColumn(
                "prevails", has_changed
            ),
        )

    absence_window = F.when(
        stored.isNull() | F.col("prevails"), _absence_window(new)
    ).otherwise(_absence_window(stored))
    with_absence = compute_once(
        compute_once(with_days, "gap", absence_window),
        "has_vanished",
        _is_missing_from_later_capture(),
    )
    action = (
        F.when(stored.isNull(), INSERTED)
        .when(F.col("prevails"), UPDATED)
        .when(~stored["is_cancelled"] & F.col("has_vanished"), CANCELLED)
        .otherwise(UNCHANGED)
    )
    flagged = with_absence.withColumn(
        "new", new.withField("is_cancelled", F.col("has_vanished"))
    )
    return merge.build_merge_decisions(flagged, action)


def _to_merge_candidates(daily_latest: DataFrame, as_of: datetime) -> DataFrame:
    return merge.to_incoming_rows(
        merge.to_silver_rows(daily_latest, as_of, next_midnight("scraped_at"))
    )


def _compare(candidates: DataFrame, states: DataFrame) -> DataFrame:
    """Compare each class's highest-priority candidate, ``new``, with its stored state.

    ``prevails`` marks candidates that supersede the stored row, and ``is_doubtful`` marks classes
    that must be resolved from history. Candidates are partially aggregated before the shuffle, and
    only the best one is joined to the stored state.
    """
    stored, new = F.col("stored"), F.col("new")
    open_day = F.when(~new["is_past"], _last_capture_day(new))
    best_candidates = candidates.groupBy(_sort_hash(), "class_id").agg(
        F.min_by(new, _priority_key(new)).alias("new"),
        F.min(open_day).alias("first_open"),
        F.max(open_day).alias("last_open"),
    )
    is_stale_same_day = (_last_capture_day(new) == _last_capture_day(stored)) & (
        _recency_key(new) >= _recency_key(stored)
    )
    supersedes_stored = (
        new.isNotNull()
        & ~is_stale_same_day.eqNullSafe(True)
        & (_priority_key(new) < _priority_key(stored))
    )
    may_freeze_earlier = new["is_past"] & (
        _last_capture_day(new) < _last_capture_day(stored)
    )
    may_unfreeze = stored["is_past"] & _last_capture_day(stored).between(
        F.col("first_open"), F.col("last_open")
    )
    may_mask_later_days = new["is_past"] & is_stale_same_day & ~stored["is_past"]
    return best_candidates.join(
        states.select(_sort_hash(), "*"), ["digest", "class_id"], "full"
    ).select(
        "class_id",
        F.coalesce(new["source"], "source").alias("source"),
        stored,
        new,
        supersedes_stored.alias("prevails"),
        (may_freeze_earlier | may_unfreeze | may_mask_later_days)
        .eqNullSafe(True)
        .alias("is_doubtful"),
    )


def _resolve_from_history(
    ambiguous: DataFrame, daily_latest: DataFrame, as_of: datetime, at_most: int | None
) -> DataFrame:
    """Select each ambiguous class's ``new`` row from its daily snapshots and stored state."""
    new = F.col("new")
    history = sparse_join(
        daily_latest, ambiguous.select("class_id"), ["class_id"], at_most=at_most
    )
    candidates = union_by_name(
        _to_merge_candidates(history, as_of).withColumn("is_winner", F.lit(True)),
        ambiguous.select("class_id", F.struct("class_id", "stored.*").alias("new")),
    )
    latest = F.min_by(new, F.struct(_recency_key(new), "is_winner")).alias("new")
    latest_per_day = candidates.groupBy("class_id", _last_capture_day(new)).agg(latest)
    return latest_per_day.groupBy("class_id").agg(
        F.min_by(new, _priority_key(new)).alias("new")
    )


def _sort_hash() -> Column:
    """Return a numeric key that clusters by source and sorts faster than ids sharing a prefix."""
    source_hash = F.hash(F.substring_index("class_id", ":", 1)).cast("long")
    return (F.shiftleft(source_hash, 31) + F.hash("class_id")).alias("digest")


def _last_capture_day(row: Column) -> Column:
    return F.to_date(row["last_scraped_at"])


def _recency_key(row: Column) -> Column:
    age = -F.unix_micros(row["last_scraped_at"])
    return F.struct(age.alias("age"), row["source_snapshot_id"].alias("id"))


def _priority_key(row: Column) -> Column:
    """Return a sort key that ranks the earliest past daily snapshot first, or else the latest."""
    frozen_on = F.when(row["is_past"], _last_capture_day(row))
    fields = {
        "is_open": ~row["is_past"],
        "frozen_on": frozen_on,
        "recency": _recency_key(row),
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _absence_window(row: Column) -> Column:
    """Return the exclusive date range in which captures must list the class, unless ``is_past``."""
    just_before_start = F.timestamp_micros(F.unix_micros(row["start_ts"]) - 1)
    fields = {
        "after": _last_capture_day(row),
        "before": F.to_date(just_before_start),
        "is_past": row["is_past"],
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _is_missing_from_later_capture() -> Column:
    """Return whether the class is absent on a later capture day that ended before it started."""

    def is_in_absence_window(day: Column) -> Column:
        is_before_start = F.coalesce(day < F.col("gap.before"), F.lit(False))
        return (day > F.col("gap.after")) & is_before_start

    return ~F.col("gap.is_past") & F.exists("capture_days", is_in_absence_window)
