"""Incrementally update the silver table from a stream of snapshots.

Silver always matches the result of running one refresh per capture day over all snapshots so far,
regardless of batch boundaries or late-arriving captures. A state table stores the latest record
per class and day, and each batch appends the records it changes. Only those records, and the open
classes they may cancel, are merged. The same table resolves the rare cases where a late-arriving
record makes a class's state ambiguous.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotlake.functions.dates import micros_to_datetime
from slotlake.operators import daily, history, merge
from slotlake.plans.silver import RefreshCounts, log_run, write_decisions
from slotlake.session import write_with_metrics
from slotlake.sites import BUILT_IN_SITES, SiteRegistry
from slotlake.sources.store import Transaction, Store
from slotlake.streaming.batches import StreamSource, Published, start_micro_batch_stream
from slotlake.tables import PAYLOAD_SCHEMA, SILVER, Table

# Each batch appends its own latest records, so a (class, day) key may have one row per batch.
DAILY_LATEST = Table(
    "daily_winners",
    f"""class_id string, day date, source string, {PAYLOAD_SCHEMA}, scraped_at timestamp,
    run_id string, id bigint, raw string""",
    time_column="scraped_at",
    grain="week",
)

# Capture days per source, with one row for each batch that contained that source and day.
CAPTURE_DAYS = Table(
    "capture_days", "source string, day date", time_column="day", grain="month"
)


def start_refresh(
    snapshots: StreamSource,
    store: Store,
    progress_folder: str,
    *,
    every: str | None = None,
    sites: SiteRegistry = BUILT_IN_SITES,
) -> StreamingQuery:
    """Merge a stream of bronze rows into the silver table of ``store``, logging each batch once.

    A class counts as processed when the batch has a new latest daily record for it. A
    :class:`Published` delivers each row only once, so each batch's latest records are
    merged without first being compared with earlier ones. The stream must be the only writer to
    this silver table.
    """

    def merge_batch(txn: Transaction, batch_df: DataFrame, batch_id: int) -> None:
        if isinstance(snapshots, Published):
            merge_daily_latest(
                txn, history.get_latest_per_day(batch_df, sites), batch_id
            )
            return
        batch_days = daily.count_batch_days(batch_df)
        changed_df = daily.get_changed_daily_latest(
            batch_df,
            lambda weeks: txn.read(DAILY_LATEST, periods=weeks),
            sites,
            batch_days,
        )
        _merge_by_week(txn, changed_df, batch_id, batch_days)

    return start_micro_batch_stream(
        snapshots, store, progress_folder, merge_batch, every=every
    )


def merge_daily_latest(
    txn: Transaction, daily_latest_df: DataFrame, batch_id: int
) -> None:
    """Merge one batch of latest daily records into silver, reading the input only once."""
    _merge_by_week(txn, DAILY_LATEST.by_period(daily_latest_df), batch_id)


def _merge_by_week(
    txn: Transaction,
    daily_latest_df: DataFrame,
    batch_id: int,
    batch_days: daily.BatchDays | None = None,
) -> None:
    """Merge latest daily records that are already partitioned by capture week.

    ``batch_days`` may come from the full batch rather than from these records: any day with no
    changed record was already recorded by an earlier batch.
    """
    run_name = f"silver_stream_{batch_id}"
    appended_df, metrics = write_with_metrics(
        daily_latest_df,
        partial(txn.append, DAILY_LATEST),
        earliest=F.unix_micros(F.min("day").cast("timestamp")),
        latest=F.unix_micros(F.max("scraped_at")),
        buckets=F.collect_set(txn.bucket(SILVER)),
        key_bytes=merge.key_bytes(),
    )
    earliest = micros_to_datetime(metrics.earliest)
    as_of = micros_to_datetime(metrics.latest)
    if as_of is None:
        log_run(txn, run_name, None, RefreshCounts())
        return
    batch_days = batch_days or daily.count_batch_days(appended_df)
    txn.append(CAPTURE_DAYS, CAPTURE_DAYS.by_period(batch_days.rows.drop("count")))
    decisions = daily.decide(
        txn.read(SILVER, buckets=metrics.buckets),
        appended_df,
        txn.read(CAPTURE_DAYS, since=earliest),
        partial(txn.read, DAILY_LATEST, since=earliest),
        batch_days=batch_days,
        earliest=earliest,
        as_of=as_of,
        at_most=metrics.key_bytes,
    )
    log_run(txn, run_name, as_of, write_decisions(txn, decisions, as_of).counts)
