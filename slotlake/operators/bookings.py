"""Booking readings taken before a class starts, used by alerts and models.

Classes are keyed by their stored source, start, name and location. Counts are treated as booked
places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlake.functions.occupancy import has_counts, remaining_places
from slotlake.operators.groups import recency, add_previous_values

CLASS_KEY = ("source", "start_ts", "class_name", "location")
MIN_AGREEING_CLASSES = 5


def filter_pre_start_readings(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots that have counts and were captured before the class started."""
    return snapshots.where(
        has_counts() & (F.col("scraped_at") < F.col("start_ts"))
    ).select("id", *CLASS_KEY, "scraped_at", "spots_available", "capacity")


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the reading with the lowest id for each class and capture time."""
    return readings.groupBy(*CLASS_KEY, "scraped_at").agg(
        F.min("id").alias("id"),
        F.min_by("spots_available", "id").alias("spots_available"),
        F.min_by("capacity", "id").alias("capacity"),
    )


def is_full() -> Column:
    """Return whether the class is fully booked."""
    return F.col("spots_available") >= F.col("capacity")


def detect_reopened_classes(readings: DataFrame) -> DataFrame:
    """Return an alert for each reading where a class goes from full to having a free place."""
    states = deduplicate_readings(readings).withColumn("is_full", is_full())
    return (
        add_previous_values(states, CLASS_KEY, ["is_full", "scraped_at"])
        .where(F.col("previous.is_full") & ~F.col("is_full"))
        .select(
            "id",
            *CLASS_KEY,
            F.col("previous.scraped_at").alias("last_full_at"),
            F.col("scraped_at").alias("opened_at"),
            remaining_places().alias("free_places"),
        )
    )


def is_dominant_direction(
    agreeing: Column, opposing: Column, min_classes: int = MIN_AGREEING_CLASSES
) -> Column:
    """Return whether enough classes trend in one direction to infer a source's count semantics."""
    return agreeing >= F.greatest(F.lit(min_classes), opposing * 2)


def infer_count_direction(
    readings: DataFrame, min_classes: int = MIN_AGREEING_CLASSES
) -> DataFrame:
    """Classify each source's count as ``booked`` places, ``free`` places or ``unknown``.

    Sites do not state which they report. Classes fill up over time, so a count of booked places
    usually rises from a class's first reading to its last. Classification requires at least
    ``min_classes`` classes that agree, and at least twice as many as disagree.
    """
    first_count = F.min_by("spots_available", F.struct("scraped_at", "id"))
    last_count = F.min_by("spots_available", recency())
    per_source = (
        readings.groupBy(*CLASS_KEY)
        .agg(
            (last_count > first_count).alias("rose"),
            (last_count < first_count).alias("fell"),
        )
        .groupBy("source")
        .agg(F.count_if("rose").alias("rising"), F.count_if("fell").alias("falling"))
    )
    rising = F.col("rising")
    falling = F.col("falling")
    count_semantics = (
        F.when(is_dominant_direction(rising, falling, min_classes), "booked")
        .when(is_dominant_direction(falling, rising, min_classes), "free")
        .otherwise("unknown")
    )
    return per_source.withColumn("count_means", count_semantics)
