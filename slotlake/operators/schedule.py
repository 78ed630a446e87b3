"""Views over bronze snapshots and capture runs as stored, with no repairs applied."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlake.operators.groups import (
    get_first_per_group,
    latest_first_order,
    add_row_numbers,
    salted_join,
)
from slotlake.session import checkpoint


def get_latest_schedule(snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each item's snapshot from the most recently started run that captured it.

    Items are keyed by source, ``item_uid`` and start time. Most sites provide no id, so their
    simultaneous classes collapse into one row here; silver distinguishes them. Deduplication runs
    on the key columns only, and the full rows are then fetched by id.
    """
    item_key = ["source", "item_uid", "start_ts"]
    snapshot_keys = snapshots.select("id", "run_id", *item_key)
    run_starts = runs.select("run_id", "started_at")
    with_run_start = salted_join(
        snapshot_keys, run_starts, ["run_id"], spread_by=["id"]
    )
    latest = get_first_per_group(
        with_run_start, item_key, latest_first_order("started_at")
    )
    return snapshots.join(latest.select("id"), "id", "left_semi").select(
        *snapshots.columns
    )


def get_upcoming_schedule(
    snapshots: DataFrame, runs: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the :func:`get_latest_schedule` rows that start after ``as_of``, earliest first."""
    return get_latest_schedule(
        snapshots.where(F.col("start_ts") > as_of), runs
    ).orderBy("start_ts")


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return the most recently started run for each source."""
    latest = get_first_per_group(runs, ["source"], [F.desc("started_at"), "run_id"])
    return latest.select("source", "run_id", "started_at", "git_sha")


def count_snapshots_per_run(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add a ``snapshots`` count to every run, aggregating before the join."""
    snapshot_counts = snapshots.groupBy("run_id").agg(F.count("*").alias("snapshots"))
    return runs.join(snapshot_counts, "run_id", "left").fillna({"snapshots": 0})


def get_run_history(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the number of classes scraped per source and run start time, latest first."""
    return (
        count_snapshots_per_run(runs, snapshots)
        .where(F.col("snapshots") > 0)
        .groupBy("source", "started_at")
        .agg(F.sum("snapshots").alias("classes_scraped"))
        .orderBy(F.desc("started_at"))
    )


def get_item_history(snapshots: DataFrame, item_uid: str | None = None) -> DataFrame:
    """Return snapshots for ``item_uid``, or for all items with an id; ``recency`` 1 is the latest."""
    uid_filter = (
        F.isnotnull("item_uid") if item_uid is None else F.col("item_uid") == item_uid
    )
    value_columns = ["class_name", "start_ts", "spots_available", "scraped_at"]
    filtered = snapshots.where(uid_filter).select(
        "id", "source", "item_uid", *value_columns
    )
    return add_row_numbers(
        filtered, ["source", "item_uid"], latest_first_order()
    ).select(
        "id",
        "source",
        "item_uid",
        F.col("position").cast("int").alias("recency"),
        *value_columns,
    )


def list_source_locations(df: DataFrame) -> DataFrame:
    """List each source's distinct, non-empty locations with their sort position and total count."""
    locations = (
        df.where(F.col("location") != "").select("source", "location").distinct()
    )
    return add_row_numbers(checkpoint(locations), ["source"], ["location"]).select(
        "source",
        "location",
        F.col("position").cast("int"),
        F.col("group_size").alias("location_count"),
    )


def bronze_extent(snapshots: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row with the capture time range and the total and last-day row counts."""
    return snapshots.agg(
        F.min("scraped_at").alias("earliest"),
        F.max("scraped_at").alias("latest"),
        F.count("*").alias("total_records"),
        F.count_if(F.col("scraped_at") > as_of - timedelta(days=1)).alias(
            "last_day_records"
        ),
    )
