"""Detect gaps in each source's data delivery and count the affected classes."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotlake.operators.frames import union_by_name
from slotlake.operators.groups import salted_join

ONE_DAY = timedelta(days=1)


def find_delivery_gaps(
    snapshots: DataFrame, runs: DataFrame, as_of: datetime
) -> DataFrame:
    """Find each source's gaps of over a day between captures, or ``ongoing`` up to ``as_of``.

    For a source with runs but no snapshots, the gap starts at its first run. A gap of over a day
    cannot fit within a calendar day, so the window needs only each day's first and last capture.
    """
    daily_bounds = (
        snapshots.where(F.col("scraped_at") <= as_of)
        .groupBy("source", F.to_date("scraped_at"))
        .agg(F.min("scraped_at").alias("first"), F.max("scraped_at").alias("gap_start"))
    )
    next_capture = F.lead("first").over(Window.partitionBy("source").orderBy("first"))
    never_delivered = (
        runs.where(F.col("started_at") <= as_of)
        .groupBy("source")
        .agg(F.min("started_at").alias("gap_start"))
        .join(daily_bounds, "source", "left_anti")
    )
    gaps = union_by_name(
        daily_bounds.withColumn("next", next_capture), never_delivered
    ).select(
        "source",
        "gap_start",
        F.coalesce("next", F.lit(as_of)).alias("gap_end"),
        F.isnull("next").alias("ongoing"),
    )
    return gaps.where(F.col("gap_end") - F.col("gap_start") > ONE_DAY)


def add_affected_class_counts(gaps: DataFrame, silver: DataFrame) -> DataFrame:
    """Add ``classes_affected``, the count of uncancelled classes starting in (gap_start, gap_end].

    The range join is binned by source and week, so each start time joins to at most eight gaps.
    """
    start_counts = (
        silver.where(F.isnotnull("start_ts") & ~F.col("is_cancelled").eqNullSafe(True))
        .groupBy("source", "start_ts", F.date_trunc("week", "start_ts").alias("week"))
        .count()
    )
    first_week, last_week = (
        F.date_trunc("week", name) for name in ("gap_start", "gap_end")
    )
    gaps_by_week = gaps.withColumn(
        "week", F.explode(F.sequence(first_week, last_week, F.lit(7 * ONE_DAY)))
    )
    starts_in_gaps = salted_join(
        start_counts, gaps_by_week, ["source", "week"], spread_by=["start_ts"]
    ).where("start_ts > gap_start AND start_ts <= gap_end")
    affected_count = F.zeroifnull(F.sum("count")).alias("classes_affected")
    return (
        union_by_name(gaps, starts_in_gaps).groupBy(*gaps.columns).agg(affected_count)
    )
