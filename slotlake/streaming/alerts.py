"""Maintain a table of alerts for spots that open up in previously full classes.

A late-arriving snapshot can either raise or retract an alert. The stream therefore persists its
readings, partitioned by class month, and recomputes the alerts for every class in a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotlake.operators.bookings import (
    CLASS_KEY,
    filter_pre_start_readings,
    detect_reopened_classes,
)
from slotlake.operators.groups import lookup_join, exclude_keys
from slotlake.session import checkpoint
from slotlake.sources.store import Transaction, Store, get_partition_periods
from slotlake.streaming.batches import StreamSource, start_micro_batch_stream
from slotlake.tables import Table

_CLASS_SCHEMA = (
    "id bigint, source string, start_ts timestamp, class_name string, location string"
)

READINGS = Table(
    "class_readings",
    f"{_CLASS_SCHEMA}, scraped_at timestamp, spots_available int, capacity int",
    time_column="start_ts",
    grain="month",
)

ALERTS = Table(
    "reopened_alerts",
    f"{_CLASS_SCHEMA}, last_full_at timestamp, opened_at timestamp, free_places bigint",
    time_column="start_ts",
    grain="month",
)


def start_alerts(
    snapshots: StreamSource,
    store: Store,
    progress_folder: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates the ``ALERTS`` table in ``store`` from bronze rows."""
    return start_micro_batch_stream(
        snapshots, store, progress_folder, _update_alerts, every=every
    )


def _update_alerts(change: Transaction, batch: DataFrame, _batch_id: int) -> None:
    """Append new alerts, rewriting only the monthly partitions that contain retracted alerts."""
    new_readings_df = change.append(READINGS, filter_pre_start_readings(batch))
    bounds_df = new_readings_df.agg(
        F.collect_set(READINGS.period()), F.min("start_ts"), F.max("start_ts")
    )
    months, min_start_ts, max_start_ts = bounds_df.first()
    if not months:
        return
    affected_keys_df = checkpoint(
        new_readings_df.select(F.struct(*CLASS_KEY).alias("class")).distinct()
    )

    def read_affected_rows(table: Table) -> DataFrame:
        df = change.read(table, periods=months).where(
            F.col("start_ts").between(min_start_ts, max_start_ts)
        )
        keyed_df = df.withColumn("class", F.struct(*CLASS_KEY))
        return lookup_join(
            keyed_df, affected_keys_df, ["class"], "left_semi", spread_by=["id"]
        ).drop("class")

    recomputed_df = detect_reopened_classes(read_affected_rows(READINGS)).withColumn(
        "balance", F.lit(1)
    )
    existing_df = read_affected_rows(ALERTS).withColumn("balance", F.lit(-1))
    net_counts_df = (
        recomputed_df.unionByName(existing_df)
        .groupBy(*ALERTS.columns)
        .agg(F.sum("balance").alias("net"))
    )
    diff_df = checkpoint(net_counts_df.where("net != 0"))
    if stale_months := get_partition_periods(
        retracted_df := diff_df.where("net < 0"), ALERTS
    ):
        retained_df = exclude_keys(
            change.read(ALERTS, periods=stale_months), retracted_df, "id"
        )
        change.replace(ALERTS, retained_df, stale_months)
    if not (new_alerts_df := diff_df.where("net > 0")).isEmpty():
        change.append(ALERTS, ALERTS.by_period(new_alerts_df))
