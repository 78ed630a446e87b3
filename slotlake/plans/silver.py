"""Jobs that update the silver table: refresh, catch-up, backfill and rebuild.

Each job commits silver and its refresh log row in one transaction. On failure, it logs the error,
leaves silver and the high-water mark unchanged, and re-raises.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, fields
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlake.functions.dates import micros_to_datetime, week_start
from slotlake.operators import history, merge
from slotlake.operators.frames import repartition_small_scan
from slotlake.operators.merge import CHANGING_ACTIONS, INSERTED, UPDATED
from slotlake.operators.sparse import sparse_join
from slotlake.session import checkpoint, write_with_metrics
from slotlake.sites import BUILT_IN_SITES, SiteRegistry
from slotlake.sources.store import Transaction, Store, log_changed_weeks
from slotlake.tables import BRONZE, BRONZE_WITH_ORIGIN, REFRESH_LOG, RUNS, SILVER

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshCounts:
    """Record counts written to the refresh log."""

    processed: int = 0
    inserted: int = 0
    updated: int = 0
    cancelled: int = 0


@dataclass(frozen=True)
class RefreshResult:
    """Result of a merge: record counts, merge decisions and the updated silver table."""

    counts: RefreshCounts
    decisions: DataFrame
    silver: DataFrame
    key_bytes: int | None = None

    @property
    def classes(self) -> DataFrame:
        """The updated silver table with each row's merge ``action``."""
        return merge.add_merge_actions(self.silver, self.decisions, self.key_bytes)


@dataclass(frozen=True)
class BronzeStats:
    """Capture time range and row count of bronze, including rows from unregistered runs."""

    earliest: datetime | None
    latest: datetime | None
    snapshots: int


@dataclass(frozen=True)
class BackfillResult:
    """Result of a backfill: bronze input statistics and the logged record counts."""

    bronze: BronzeStats
    counts: RefreshCounts


def refresh(
    store: Store,
    as_of: datetime,
    run_name: str | None = None,
    *,
    since: datetime | None = None,
    sites: SiteRegistry = BUILT_IN_SITES,
) -> RefreshResult:
    """Merge the snapshots captured after the last completed refresh into silver.

    The first refresh of a store reads the last 24 hours. Pass ``since`` to override the high-water
    mark, for example to include late-arriving captures. Silver reads are pruned to the buckets of
    the sources in the batch.
    """
    run_name = run_name or _default_run_name("silver_agg", as_of)
    with _transaction_with_failure_log(store, run_name, as_of) as txn:
        high_water_mark = since or merge.get_high_water_mark(
            txn.read(REFRESH_LOG), as_of
        )
        new_snapshots = txn.read(BRONZE, since=high_water_mark).where(
            F.col("scraped_at") > high_water_mark
        )
        batch = merge.filter_registered_snapshots(new_snapshots, txn.read(RUNS))
        incoming, metrics = write_with_metrics(
            merge.to_silver_rows(merge.get_latest_snapshots(batch, sites), as_of),
            buckets=F.collect_set(txn.bucket(SILVER)),
            key_bytes=merge.key_bytes(),
        )
        existing = txn.read(SILVER, buckets=metrics.buckets)
        decisions = merge.decide(
            existing, incoming, as_of, cancel=True, at_most=metrics.key_bytes
        )
        result = write_decisions(txn, decisions, as_of)
        log_run(txn, run_name, as_of, result.counts)
    return result


def catch_up(
    store: Store, as_of: datetime, sites: SiteRegistry = BUILT_IN_SITES
) -> RefreshResult:
    """Merge late-arriving captures, loaded after the high-water mark passed their capture time.

    No class is cancelled or restored. The log row reuses the last refresh's completion time, so
    the high-water mark does not advance.
    """
    run_name = _default_run_name("silver_catch_up", as_of)
    with _transaction_with_failure_log(store, run_name, as_of) as txn:
        last_completed_at = merge.get_last_completion_time(txn.read(REFRESH_LOG))
        high_water_mark = last_completed_at or as_of - merge.FIRST_REFRESH_LOOKBACK
        snapshots = repartition_small_scan(
            txn.read(BRONZE).where(F.col("scraped_at") <= high_water_mark), "id"
        )
        batch = merge.filter_registered_snapshots(snapshots, txn.read(RUNS))
        decisions = merge.decide_catch_up(txn.read(SILVER), batch, as_of, sites)
        result = write_decisions(txn, decisions, as_of)
        log_run(txn, run_name, last_completed_at, result.counts)
    return result


def backfill(
    store: Store,
    as_of: datetime,
    chunk_interval: timedelta = history.BACKFILL_CHUNK,
    sites: SiteRegistry = BUILT_IN_SITES,
) -> BackfillResult:
    """Replay all of bronze into silver in capture-time chunks of length ``chunk_interval``.

    Classes are frozen as in a refresh, but never cancelled. A class counts as processed once per
    chunk it appears in. Metrics are observed on existing passes, so they need no extra scan. If
    silver is empty, it is written directly without an intermediate checkpoint.
    """
    run_name = _default_run_name("silver_backfill", as_of)
    with _transaction_with_failure_log(store, run_name, as_of) as txn:
        snapshots, stats = _read_registered_with_stats(txn)
        logger.info(
            "Bronze has %(snapshots)d rows, from %(earliest)s to %(latest)s",
            vars(stats),
        )
        latest_per_chunk = history.get_latest_per_chunk(
            snapshots, stats.earliest or as_of, chunk_interval, sites
        )
        outcomes = history.compute_backfill_outcomes(
            latest_per_chunk, txn.read(SILVER), as_of
        )
        sum_exprs = {
            name: F.zeroifnull(F.sum(name)) for name in ("processed", INSERTED, UPDATED)
        }
        if txn.has(SILVER):
            changed, totals = write_with_metrics(
                outcomes, _make_filtered_checkpointer(F.isnotnull("new")), **sum_exprs
            )
            action = F.when(F.isnull("stored"), INSERTED).otherwise(UPDATED)
            write_decisions(txn, merge.build_merge_decisions(changed, action), as_of)
        else:
            classes = SILVER.by_period(outcomes.select("new.*", *sum_exprs))
            _, totals = write_with_metrics(
                classes, partial(replace_silver, txn), **sum_exprs
            )
        counts = RefreshCounts(**vars(totals))
        log_run(txn, run_name, as_of, counts)
    return BackfillResult(stats, counts)


def _read_registered_with_stats(change: Transaction) -> tuple[DataFrame, BronzeStats]:
    """Return registered snapshots and bronze statistics from the scan for unregistered runs."""
    bronze = change.read(BRONZE)
    scraped_at_micros = F.unix_micros("scraped_at")
    run_stats = bronze.groupBy("run_id").agg(
        F.min(scraped_at_micros).alias("earliest"),
        F.max(scraped_at_micros).alias("latest"),
        F.count("*").alias("snapshots"),
    )
    registered_runs = (
        change.read(RUNS)
        .select("run_id")
        .distinct()
        .withColumn("is_known", F.lit(True))
    )
    unregistered_runs, metrics = write_with_metrics(
        run_stats.join(registered_runs.hint("merge"), "run_id", "left"),
        _make_filtered_checkpointer(F.isnull("is_known")),
        earliest=F.min("earliest"),
        latest=F.max("latest"),
        snapshots=F.zeroifnull(F.sum("snapshots")),
        unknown_runs=F.count_if(F.isnull("is_known")),
    )
    snapshots = repartition_small_scan(bronze, "id")
    if metrics.unknown_runs:
        unregistered_ids = unregistered_runs.select("run_id")
        snapshots = sparse_join(
            snapshots, unregistered_ids, ["run_id"], "left_anti", spread_by=["id"]
        )
    return snapshots, BronzeStats(
        micros_to_datetime(metrics.earliest),
        micros_to_datetime(metrics.latest),
        metrics.snapshots,
    )


def _make_filtered_checkpointer(condition: Column) -> Callable[[DataFrame], DataFrame]:
    return lambda df: checkpoint(df.where(condition))


def rebuild(
    store: Store,
    as_of: datetime,
    sites: SiteRegistry = BUILT_IN_SITES,
    ties: Sequence[str] = ("id",),
) -> RefreshCounts:
    """Overwrite silver with the latest observation of each class in all of bronze.

    Ties on capture time are broken by the bronze columns in ``ties``, in ascending order.
    """
    run_name = _default_run_name("silver_rebuild", as_of)
    with _transaction_with_failure_log(store, run_name, as_of) as txn:
        bronze = repartition_small_scan(txn.read(BRONZE_WITH_ORIGIN), "id")
        snapshots = merge.filter_registered_snapshots(bronze, txn.read(RUNS))
        latest = merge.to_silver_rows(
            merge.get_latest_snapshots(snapshots, sites, ties=ties), as_of
        )
        write_silver = partial(replace_silver, txn)
        _, metrics = write_with_metrics(
            SILVER.by_period(latest), write_silver, classes=F.count("*")
        )
        counts = RefreshCounts(processed=metrics.classes, inserted=metrics.classes)
        log_run(txn, run_name, as_of, counts)
    return counts


def replace_silver(change: Transaction, classes: DataFrame) -> None:
    """Overwrite the entire silver table with ``classes``."""
    change.replace(SILVER, classes)
    log_changed_weeks(change, None)


def write_decisions(
    change: Transaction, decisions: DataFrame, as_of: datetime
) -> RefreshResult:
    """Apply merge decisions to silver, rewriting only the affected monthly partitions and buckets.

    The old and new weeks of changed classes are logged in the same transaction, so downstream
    tables can be updated incrementally.
    """
    adds_row = F.col("action").isin(*merge.ROW_ADDING_ACTIONS)
    modifies_existing = F.col("action").isin(
        *merge.ROW_REMOVING_ACTIONS, *merge.FLAG_UPDATE_ACTIONS
    )

    def collect_affected_periods(to_period: Callable[[str], Column]) -> Column:
        new_periods = F.collect_set(F.when(adds_row, to_period("new.start_ts")))
        return F.array_union(
            new_periods,
            F.collect_set(F.when(modifies_existing, to_period("stored_start"))),
        )

    decisions, metrics = write_with_metrics(
        decisions,
        counters=F.array(
            F.count("new.class_id"), *merge.action_count_columns(*CHANGING_ACTIONS)
        ),
        months=collect_affected_periods(SILVER.period),
        weeks=collect_affected_periods(week_start),
        buckets=F.collect_set(
            F.when(adds_row | modifies_existing, change.bucket(SILVER))
        ),
        key_bytes=merge.key_bytes(),
    )
    if metrics.months:
        existing = change.read(SILVER, periods=metrics.months, buckets=metrics.buckets)
        merged = merge.apply_decisions(existing, decisions, as_of, metrics.key_bytes)
        change.replace(SILVER, merged, metrics.months, metrics.buckets)
        log_changed_weeks(change, metrics.weeks)
    return RefreshResult(
        RefreshCounts(*metrics.counters),
        decisions,
        change.read(SILVER),
        metrics.key_bytes,
    )


def log_run(
    change: Transaction,
    run_name: str,
    as_of: datetime | None,
    outcome: RefreshCounts | Exception,
) -> None:
    """Append a refresh log row with a completed run's counts or a failed run's error.

    ``started_at`` is the wall-clock start time. ``completed_at`` is set to ``as_of``, because the
    next refresh resumes from that point.
    """
    failed = isinstance(outcome, Exception)
    counts = {} if failed else asdict(outcome)
    values = {
        "run_id": run_name,
        "source": "all",
        "started_at": change.started_at,
        "completed_at": as_of,
        **{
            f"records_{field.name}": counts.get(field.name)
            for field in fields(RefreshCounts)
        },
        "status": "failed" if failed else "completed",
        "error_message": f"{type(outcome).__name__}: {outcome}" if failed else None,
    }
    next_id = (
        change.read(REFRESH_LOG)
        .coalesce(1)
        .agg((F.zeroifnull(F.max("id")) + 1).alias("id"))
    )
    log_row = next_id.withColumns(
        {name: F.lit(value) for name, value in values.items()}
    )
    change.append(REFRESH_LOG, log_row)
    logger.info("Run %s %s: %s", run_name, values["status"], outcome)


@contextmanager
def _transaction_with_failure_log(
    store: Store, run_name: str, as_of: datetime
) -> Iterator[Transaction]:
    try:
        with store.change() as txn:
            yield txn
    except Exception as error:
        try:
            with store.change() as txn:
                log_run(txn, run_name, as_of, error)
        except Exception:
            logger.exception("Could not log the failure of run %s", run_name)
        raise


def _default_run_name(kind: str, as_of: datetime) -> str:
    return f"{kind}_{as_of.astimezone(UTC):%Y%m%d_%H%M%S}"
