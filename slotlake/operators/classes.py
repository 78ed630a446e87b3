"""Queries and aggregations over the silver table, which has one row per class.

"The last N days" is a lower bound only: future classes are included too.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlake.functions.dates import week_start
from slotlake.functions.occupancy import booking_rate, count_pct
from slotlake.operators.groups import (
    get_first_per_group,
    get_top_n,
    get_top_n_per_group,
)


def is_real_source() -> Column:
    """Return whether a row is from a non-test source, one without ``test`` in its name."""
    return ~F.col("source").rlike("(?i)test")


def is_upcoming(as_of: datetime) -> Column:
    """Return whether a class starts after ``as_of`` and is known not to be cancelled."""
    return (F.col("start_ts") > as_of) & ~F.col("is_cancelled")


def aggregate_by_source_and_overall(df: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate ``measures`` per source (``scope`` 'source') and overall ('all') in one pass.

    An all-null row is added so that the overall row exists even for empty input. Measures must
    therefore count a column, not ``*``.
    """
    null_row = df.sparkSession.range(1, numPartitions=1).select()
    scope = F.when(F.grouping("source") == 1, "all").otherwise("source")
    totals = (
        df.unionByName(null_row, allowMissingColumns=True)
        .rollup("source")
        .agg(scope.alias("scope"), *measures)
        .where(F.isnotnull("source") | (F.col("scope") == "all"))
    )
    return totals.select("scope", *(name for name in totals.columns if name != "scope"))


def summary(silver: DataFrame, as_of: datetime) -> DataFrame:
    """Return class counts and the range of start times, per source and overall.

    Past classes are counted by their stored flag, so past and future may not sum to the total.
    """
    return aggregate_by_source_and_overall(
        silver,
        F.count("source").alias("total_classes"),
        F.count_if("is_cancelled").alias("cancelled_classes"),
        F.count_if("is_past").alias("past_classes"),
        F.count_if(F.col("start_ts") > as_of).alias("future_classes"),
        F.count_if(is_upcoming(as_of)).alias("upcoming_classes"),
        F.min("start_ts").alias("earliest_class"),
        F.max("start_ts").alias("latest_class"),
    )


def _contains(column: str, term: str) -> Column:
    return F.col(column).ilike("%" + term.replace("\\", "\\\\") + "%")


def search(silver: DataFrame, term: str, as_of: datetime, limit: int = 50) -> DataFrame:
    """Return the earliest classes of the last 7 days that match ``term``.

    Searches name, instructor and location, ignoring case. In ``term``, ``_`` and ``%`` are SQL
    ``LIKE`` wildcards.
    """
    matches = silver.where(F.col("start_ts") > as_of - timedelta(days=7)).where(
        _contains("class_name", term)
        | _contains("instructor", term)
        | _contains("location", term)
    )
    return get_top_n(matches, ["start_ts", "class_id"], limit)


def get_upcoming_classes(
    silver: DataFrame, as_of: datetime, hours: int = 24, limit: int = 20
) -> DataFrame:
    """Return the next uncancelled classes within ``hours``, with ``availability`` like ``3/8``."""
    upcoming = silver.where(
        is_upcoming(as_of) & (F.col("start_ts") <= as_of + timedelta(hours=hours))
    )
    availability = F.concat("spots_available", F.lit("/"), F.nullifzero("capacity"))
    projected = upcoming.select(
        "class_id",
        "source",
        "class_name",
        "instructor",
        "location",
        "start_ts",
        "spots_available",
        "capacity",
        "status",
        F.coalesce(availability, F.lit("Unknown")).alias("availability"),
    )
    return get_top_n(projected, ["start_ts", "class_id"], limit)


def get_last_class_per_source(silver: DataFrame) -> DataFrame:
    """Return each source's latest-starting class that has both a start and an end time."""
    with_times = silver.dropna(subset=["start_ts", "end_ts"])
    return get_first_per_group(with_times, ["source"], [F.desc("start_ts"), "class_id"])


def sample_per_source(silver: DataFrame, size: int = 3, seed: int = 0) -> DataFrame:
    """Sample each non-test source uniformly and deterministically, by class id and ``seed``."""
    hash_order = [F.xxhash64(F.lit(seed), "class_id"), "class_id"]
    return get_top_n_per_group(
        silver.where(is_real_source()), ["source"], hash_order, size, "sample_no"
    )


def summarize_availability(silver: DataFrame, as_of: datetime) -> DataFrame:
    """Summarise availability of upcoming classes per source, treating the count as free places."""
    free_places = F.col("spots_available").cast("bigint")
    return (
        silver.where(is_upcoming(as_of) & (F.col("capacity") > 0))
        .groupBy("source")
        .agg(
            F.count("*").alias("total_classes"),
            F.avg(count_pct()).alias("avg_availability_pct"),
            F.count_if(free_places == 0).alias("fully_booked"),
            F.count_if(free_places * 5 > F.col("capacity").cast("bigint") * 4).alias(
                "high_availability"
            ),
        )
    )


def _weekday_and_hour() -> list[Column]:
    return [
        (F.dayofweek("start_ts") - 1).alias("day_of_week"),
        F.hour("start_ts").alias("hour_of_day"),
    ]


def location_time_profile(
    silver: DataFrame, as_of: datetime, location: str | None = None
) -> DataFrame:
    """Aggregate upcoming classes and availability by location, weekday (0 is Sunday) and hour.

    ``location`` is an optional substring filter, matched as in :func:`search`.
    """
    filtered = silver.where(_contains("location", location)) if location else silver
    return (
        filtered.where(is_upcoming(as_of))
        .groupBy("location", *_weekday_and_hour())
        .agg(
            F.count("*").alias("class_count"),
            F.avg(count_pct()).alias("avg_availability_pct"),
        )
    )


def _filter_with_capacity_since(silver: DataFrame, start: datetime) -> DataFrame:
    return silver.where((F.col("capacity") > 0) & (F.col("start_ts") > start))


def rank_popular_classes(
    silver: DataFrame, as_of: datetime, days: int = 30
) -> DataFrame:
    """Rank class and location pairs by booking rate over the last ``days``, nulls first."""
    return (
        _filter_with_capacity_since(silver, as_of - timedelta(days=days))
        .groupBy("class_name", "location")
        .agg(
            F.count("*").alias("occurrence_count"),
            F.avg(booking_rate()).alias("avg_booking_rate"),
        )
        .orderBy(F.desc_nulls_first("avg_booking_rate"))
    )


def compute_weekly_availability(
    silver: DataFrame, as_of: datetime, weeks: int = 8
) -> DataFrame:
    """Return mean availability per source and week over the last ``weeks``."""
    return (
        _filter_with_capacity_since(silver, as_of - timedelta(weeks=weeks))
        .groupBy(week_start("start_ts").alias("week_start"), "source")
        .agg(F.avg(count_pct()).alias("avg_availability_pct"))
    )


def compute_peak_times(silver: DataFrame, as_of: datetime, weeks: int = 4) -> DataFrame:
    """Return class count and booking rate by weekday (0 is Sunday) and hour for the last ``weeks``."""
    return (
        _filter_with_capacity_since(silver, as_of - timedelta(weeks=weeks))
        .groupBy(*_weekday_and_hour())
        .agg(
            F.count("*").alias("class_count"),
            F.avg(booking_rate()).alias("avg_booking_rate"),
        )
    )
